"""JSON Lines log files, given as one row per line (file_name, line_no, line).

A line is cleaned before it is read as a record: a leading byte-order mark and
one trailing carriage return are removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.settings import LOG_TOPIC


def without_carriage_return(line):
    """Drop exactly one carriage return at the very end of the line."""
    return F.regexp_replace(line, "\r\\z", "")


def clean_line(line):
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(without_carriage_return(line), "\\A\ufeff", "")


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Each cleaned line as the ``value`` of one record, keyed by file and line."""
    return lines.select("file_name", "line_no", clean_line(F.col("line")).alias("value"))


def lines_as_messages(lines: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """One keyless message per line, blank and broken lines included.

    Only a trailing carriage return is removed; a byte-order mark stays, as the
    producer sends the line's bytes unchanged.
    """
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        without_carriage_return(F.col("line")).alias("value"),
    )


# Types of inferred VARIANT schemas as column types. A field of mixed types is read as text, like one that is always null.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}
# Quoted field names pass; an unquoted one is followed by a colon.
_VARIANT_TYPE = re.compile(r"`(?:[^`]|``)*`|\b(?:OBJECT|VOID|VARIANT)\b(?!:)")


def scan_inferred(records: DataFrame, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON texts (``value``) with a schema inferred from the data, one column per field.

    Texts that are not JSON objects land in ``_corrupt_record``; blank ones are left out. On very
    large inputs pass a ``sampling_ratio`` below 1, so inference reads a sample.
    """
    value = F.col("value")
    texts = records.where(F.trim(value) != "")
    parsed = F.try_parse_json(value)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit(False))
    sample = texts if sampling_ratio >= 1 else texts.sample(sampling_ratio)
    inferred = sample.where(is_object).agg(F.schema_of_variant_agg(parsed)).first()[0] or ""
    corrupt = F.when(~is_object, value).alias("_corrupt_record")
    if not inferred.startswith("OBJECT<"):
        return texts.select(corrupt)
    schema = _VARIANT_TYPE.sub(lambda m: _COLUMN_TYPES.get(m[0], m[0]), inferred)
    return texts.select(corrupt, F.from_json(F.when(is_object, value), schema).alias("_r")).select("_corrupt_record", "_r.*")
