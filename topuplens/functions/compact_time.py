"""Compact timestamps (yyyyMMddHHmmssSSS), time bucket keys and durations.

The pattern without separators formats but does not parse under Spark's
default parser, so the milliseconds are split off with a dot first. Parsing is
strict: month 13, hour 24 or 30 February give null rather than rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_LENGTH = 17
DOTTED_PATTERN = "yyyyMMddHHmmss.SSS"


def parse_compact(text: Column) -> Column:
    """Exactly 17 digits read as a UTC timestamp with milliseconds, else null."""
    dotted = F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3))
    return F.when(
        text.rlike(r"^[0-9]{17}\z"),
        F.try_to_timestamp(dotted, F.lit(DOTTED_PATTERN)),
    )


def parse_compact_prefix(text: Column) -> Column:
    """The first 17 characters of an id read as a compact timestamp."""
    return parse_compact(F.substring(text, 1, COMPACT_LENGTH))


def day_key(request_id: Column) -> Column:
    return F.substring(request_id, 1, 8)


def hour_key(request_id: Column) -> Column:
    return F.substring(request_id, 1, 10)


def minute_key(request_id: Column) -> Column:
    return F.substring(request_id, 1, 12)


def duration_ms(start: Column, end: Column) -> Column:
    """Signed milliseconds from start to end; negative when end comes first."""
    return F.unix_millis(end) - F.unix_millis(start)
