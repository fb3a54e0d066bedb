"""Structured Streaming jobs: the reporting service and its running reports."""
