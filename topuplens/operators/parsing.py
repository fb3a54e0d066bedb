"""From message payloads to the six named text fields, and notification filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.jsonfields import SNAKE_NAMES, field, is_malformed, is_notification, parse_record
from topuplens.settings import LOG_FIELDS, MESSAGE_KEY, NOTIFICATION_SERVICE
from topuplens.sources.topic import once_per_key

_RECORD = "_record"


def with_record(df: DataFrame, value: str = "value") -> DataFrame:
    """Attach the parsed record struct as a hidden column.

    The parse is the costliest step, so it runs once per row inside a
    one-element generator: filters on the parsed fields then stay above it,
    instead of being pushed below the projection with the parse inlined into
    every predicate.
    """
    return df.select("*", F.explode(F.array(parse_record(F.col(value)))).alias(_RECORD))


def parsed_fields(df: DataFrame, key: Sequence[str] = MESSAGE_KEY, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row: its key, the six fields as text and ``malformed``."""
    rec = F.col(_RECORD)
    parsed = with_record(df).select(
        *key,
        *keep,
        *[field(rec, name).alias(SNAKE_NAMES[name]) for name in LOG_FIELDS],
        is_malformed(rec).alias("malformed"),
    )
    return parsed


def parse_log_json(messages: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """The six report fields of every message, copies of a message counted once."""
    return once_per_key(parsed_fields(messages, key), key)


def notification_fields(
    df: DataFrame,
    key: Sequence[str] = MESSAGE_KEY,
    service: str = NOTIFICATION_SERVICE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parsed fields of the recharge notifications only."""
    parsed = parsed_fields(df, key, keep)
    return parsed.where(is_notification(F.col("service_name"), service))


def filter_notifications(
    messages: DataFrame, key: Sequence[str] = MESSAGE_KEY, service: str = NOTIFICATION_SERVICE
) -> DataFrame:
    """Messages whose payload is a recharge notification, payload unchanged."""
    rec = F.col(_RECORD)
    kept = with_record(messages).where(
        ~is_malformed(rec) & is_notification(field(rec, "serviceName"), service)
    )
    return once_per_key(kept.select(*key, "value"), key)
