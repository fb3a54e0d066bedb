"""Batch jobs that write the reports to their tables and the counter store.

``table`` names the table to write to and ``batch_id`` the batch of log messages
in ``folder``. A batch written again replaces itself, and other batches stay. The ranking has
no batches: each run replaces it. Without a
table, a fresh one is made under the work root. Each job returns what the table
holds afterwards, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.plans import facts as J
from topuplens.session import fresh_folder
from topuplens.sinks import counters as C
from topuplens.sinks.tables import append_batch, read_replaced, read_report, replace_table
from topuplens.sources.tables import read_table


def _append_and_read(rows: DataFrame, name: str, table: str | None, batch_id: int) -> DataFrame:
    spark = rows.sparkSession
    table = table or fresh_folder(spark, name)
    append_batch(rows, table, batch_id)
    return read_report(spark, table, like=rows)


def sink_province_failures(spark: SparkSession, folder: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """The failures table, province and hour written by name into their own columns."""
    rows = J.hourly_province_failures(spark, folder).select("province", "hour", "failures")
    return _append_and_read(rows, "province_failures", table, batch_id)


def sink_province_rate(spark: SparkSession, folder: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """The province table: orders, successes and success rate of each batch."""
    rows = J.province_success_rate(spark, folder).select("province", "orders", "successes", "success_rate")
    return _append_and_read(rows, "province_rate", table, batch_id)


def sink_hourly_totals(spark: SparkSession, folder: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """The hourly table: orders and amount of each batch, to be summed per hour."""
    rows = J.hourly_totals(spark, folder).select("hour", "orders", "amount")
    return _append_and_read(rows, "hourly_totals", table, batch_id)


def sink_ranking_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The ten provinces with the lowest success rate, in place of the ranking that ``table`` held before."""
    table = table or fresh_folder(spark, "ranking")
    replace_table(J.lowest_success_provinces(spark, folder), table)
    return read_replaced(spark, table).select("rank", "province", "success_rate")


def sink_daily_counters(spark: SparkSession, folder: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """Day counters after adding the log's daily overview to the stored ones."""
    store = read_table(spark, folder, "counter_store")
    table = table or fresh_folder(spark, "counter_store")
    return C.stored_day_totals(C.add_batch(store, table, batch_id, daily=J.daily_overview(spark, folder)))


def sink_minute_counter(spark: SparkSession, folder: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """Minute counters after adding the log's order counts to the stored ones."""
    store = read_table(spark, folder, "counter_store")
    table = table or fresh_folder(spark, "counter_store")
    return C.stored_minute_counts(C.add_batch(store, table, batch_id, minutes=J.minute_orders(spark, folder)))
