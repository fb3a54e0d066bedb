"""Tokens of a province dimension line: ``code name``, separated by single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(line: Column) -> Column:
    """Empty, or nothing but spaces."""
    return line.rlike("^ *$")


def code_token(line: Column) -> Column:
    """The text before the first single space (the whole line when there is none)."""
    return F.get(F.split(line, " ", -1), 0)


def name_token(line: Column) -> Column:
    """The text between the first and second single space; null without a space."""
    return F.get(F.split(line, " ", -1), 1)
