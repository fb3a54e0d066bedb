"""Jobs that read the key-value counter store back as typed rows.

The sinks write day hashes and minute counters as decimal text; these jobs
audit what is stored, so a reader can compare it with the reports without
parsing the store by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.plans import facts
from topuplens.sinks import counters as C
from topuplens.sources.tables import read_table


def stored_day_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, amount, successes and handling time per stored day; absent fields read as 0."""
    return C.stored_day_totals(read_table(spark, folder, "counter_store"))


def stored_minute_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Order count per stored minute."""
    return C.stored_minute_counts(read_table(spark, folder, "counter_store"))


def counter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the stored day counters beside the daily overview recomputed from the log.

    Days where ``matches`` is false are days the store and the log disagree on:
    a batch written twice by a sink that adds, or facts the store never saw.
    """
    stored = C.stored_day_totals(read_table(spark, folder, "counter_store"))
    return C.drift(stored, facts.daily_overview(spark, folder))
