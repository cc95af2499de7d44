"""End-to-end runs: full and incremental refresh over a state store."""
