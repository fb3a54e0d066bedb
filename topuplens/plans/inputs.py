"""Loading the service's inputs from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.session import prepare
from topuplens.settings import LOG_TOPIC, MESSAGE_KEY
from topuplens.sources.dimension import last_wins
from topuplens.sources.tables import read_table
from topuplens.sources.topic import topic_messages


def log_topic(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """The raw messages of the log topic (copies not yet dropped)."""
    prepare(spark)
    return topic_messages(read_table(spark, folder, "log_messages"), (topic,))


def log_payloads(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Key and payload of each message of the log topic."""
    return log_topic(spark, folder, topic).select(*MESSAGE_KEY, "value")


def province_map(spark: SparkSession, folder: str) -> DataFrame:
    """The province code-to-name map, last line winning."""
    return last_wins(read_table(spark, folder, "province_lines"))
