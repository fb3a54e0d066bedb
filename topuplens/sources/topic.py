"""Messages of a topic: one row per (topic, partition, offset).

A dump of a topic can hold a message twice when a segment was read twice; such
rows are exact copies. Copies are dropped on the narrow, derived columns each
job keeps, so the shuffle never carries whole payloads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.settings import LOG_TOPIC, MESSAGE_KEY


def topic_messages(messages: DataFrame, topics: Iterable[str] = (LOG_TOPIC,)) -> DataFrame:
    """Rows of the subscribed topics only; the filter reaches the Parquet scan."""
    return messages.where(F.col("topic").isin(list(topics)))


def once_per_key(df: DataFrame, key: Iterable[str] = MESSAGE_KEY) -> DataFrame:
    """Keep one row per message key.

    Rows sharing a key are exact copies, and every column here is computed
    from the row alone, so the copies agree on all columns: dropping
    duplicate rows keeps one per key. Unlike a per-key ``first()``, this
    runs as a hash aggregation with a map-side partial step, and needs no sort.
    ``key`` must be among the columns.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in {df.columns}")
    return df.distinct()


def message_payload(messages: DataFrame, topics: Iterable[str] = (LOG_TOPIC,)) -> DataFrame:
    """The payload text of each message, key and envelope dropped."""
    keyed = once_per_key(topic_messages(messages, topics).select(*MESSAGE_KEY, "value"))
    return keyed.select("value")


def kafka_envelope(kafka_rows: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source onto the message envelope."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )
