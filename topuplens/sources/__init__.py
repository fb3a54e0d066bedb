"""Readers for the service's inputs: topic dumps, live topics, log files,
the province file, stored stream positions and the counter store."""
