"""DataFrame-to-DataFrame operators of the attendance workflow."""
