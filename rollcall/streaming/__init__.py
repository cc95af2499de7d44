"""Structured Streaming jobs: continuous ingestion of landed exports."""
