"""Sinks that are safe to replay: report tables, a ranking table and a key-value counter store."""
