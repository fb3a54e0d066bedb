"""The fact table, the quarantine, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import audits, quality, rankings, reports
from topuplens.operators.validation import FACT_COLUMNS, classify, facts_of, rejects_of
from topuplens.operators.validation import reject_summary as _summary
from topuplens.plans.inputs import log_payloads, log_topic, province_map
from topuplens.session import fresh_folder
from topuplens.settings import MESSAGE_KEY
from topuplens.sources.tables import read_table
from topuplens.sources.topic import once_per_key


def classified(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Every notification or unreadable message of the log topic, once, with its verdict."""
    return classify(log_payloads(spark, folder), province_map(spark, folder), on_error=on_error)


def write_facts(spark: SparkSession, folder: str, table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the facts and the quarantined messages in one pass over the log; returns both, read back.

    ``table`` must be new. They are its two partitions, so reading one skips the other.
    The operators in ``topuplens.operators.reports`` take the stored facts as they are.
    """
    judged = classified(spark, folder).withColumn("rejected", F.col("reject_reason").isNotNull())
    table = table or fresh_folder(spark, "recharges")
    judged.write.partitionBy("rejected").parquet(table)
    written = spark.read.schema(judged.schema).parquet(table)
    return facts_of(written.where(~F.col("rejected"))), rejects_of(written.where("rejected"))


def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, one row per valid recharge notification."""
    return write_facts(spark, folder)[0].select(*MESSAGE_KEY, *_FACT_ORDER)


_FACT_ORDER = (
    "day",
    "hour",
    "minute",
    "province",
    "success",
    "amount",
    "duration_ms",
    "request_id",
    "request_ts",
)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined messages, each with the first reason that applies."""
    return write_facts(spark, folder)[1]


def reject_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, facts and quarantined messages per hour of arrival on the topic.

    Arrival time is when the topic took the message, so a burst of bad input
    shows in the hour it came in, whatever request time it claims.
    """
    arrived = log_topic(spark, folder).select(
        *MESSAGE_KEY, F.date_trunc("hour", "ingest_ts").alias("arrival_hour"), "value"
    )
    key = (*MESSAGE_KEY, "arrival_hour")
    messages = once_per_key(arrived.select(*key), key)
    judged = classify(arrived, province_map(spark, folder), key=key, dedupe=False)
    verdicts = once_per_key(judged.select(*key, "reject_reason"), key)
    return quality.arrival_quality(messages, verdicts)


def strict_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, failing the job on the first message that cannot become a fact."""
    return facts_of(classified(spark, folder, on_error="fail"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(rejects_of(classified(spark, folder)))


def _facts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The valid notifications, once per message, with only ``columns`` of the facts.

    Copies of a message agree on every column, so copies are dropped after
    the projection: the shuffle that drops them carries the message key and
    the columns a report reads, not the whole fact row.
    """
    judged = classify(log_payloads(spark, folder), province_map(spark, folder), dedupe=False)
    return once_per_key(facts_of(judged).select(*MESSAGE_KEY, *(columns or FACT_COLUMNS)))


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_overview(_facts(spark, folder, "day", "amount", "success", "duration_ms"))


def minute_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_orders(_facts(spark, folder, "minute"))


def hourly_province_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_province_failures(_facts(spark, folder, "hour", "province", "success"))


def province_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.province_success_rate(_facts(spark, folder, "province", "success"))


def province_hourly_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.province_hourly_amount(_facts(spark, folder, "hour", "province", "amount"))


def hourly_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_failure_rate(_facts(spark, folder, "hour", "province", "success"))


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and successful amount per request hour: the report the service runs."""
    return reports.hourly_totals(_facts(spark, folder, "hour", "amount"))


def measures_by_minute_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.measures_by_minute_province(
        _facts(spark, folder, "minute", "province", "amount", "success", "duration_ms")
    )


def failure_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.failure_count(_facts(spark, folder, "province", "success"))


def rounded_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rounded_success_rate(province_success_rate(spark, folder))


def top_provinces_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_provinces_by_orders(province_success_rate(spark, folder))


def first_provinces_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.first_provinces_by_name(province_success_rate(spark, folder))


def lowest_success_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.lowest_success_provinces(province_success_rate(spark, folder))


def double_counted_recharges(spark: SparkSession, folder: str) -> DataFrame:
    """Recharges notified more than once, and the amount that the reports count too much."""
    return audits.double_counted(_facts(spark, folder, "request_id", "day", "success", "amount"))


def handling_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slowest handling times per day and province."""
    return audits.handling_times(_facts(spark, folder, "day", "province", "duration_ms"))


def province_outages(spark: SparkSession, folder: str, least: int = 3) -> DataFrame:
    """Stretches of time in which every recharge of a province failed."""
    return audits.outages(_facts(spark, folder, "province", "day", "request_ts", "success"), least)


def late_data_report(spark: SparkSession, folder: str, allowed_ms: int = 3_600_000) -> DataFrame:
    """What the hourly report would lose to a watermark, and the lateness each hour needs."""
    key = (*MESSAGE_KEY, "ingest_ts")
    judged = classify(log_topic(spark, folder).select(*key, "value"), province_map(spark, folder), key=key, dedupe=False)
    facts = once_per_key(facts_of(judged, key).select(*key, "hour", "amount"), key)
    sends = read_table(spark, folder, "message_sends").select(*MESSAGE_KEY, "produced_ts")
    return audits.late_data(facts.join(sends, list(MESSAGE_KEY), "left"), allowed_ms)
