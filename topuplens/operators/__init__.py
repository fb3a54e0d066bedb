"""Relational steps: parsing, filtering, validation, lookup, aggregation and ranking."""
