"""Per-message jobs over the log topic: parsing, flags, amounts, times and lookups.

Each returns one row per message (or per notification) of the topic, copies
of a message counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.compact_time import (
    day_key,
    duration_ms,
    hour_key,
    minute_key,
    parse_compact,
    parse_compact_prefix,
)
from topuplens.functions.money import fee_amount, success_flag, successful_amount
from topuplens.operators import parsing
from topuplens.operators.lookup import province_lookup
from topuplens.plans.inputs import log_payloads, log_topic, province_map
from topuplens.settings import MESSAGE_KEY, SUCCESS_CODE
from topuplens.sources.topic import message_payload as _payload
from topuplens.sources.topic import once_per_key

KEY = list(MESSAGE_KEY)


def parse_log_json(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_log_json(log_payloads(spark, folder))


def filter_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.filter_notifications(log_payloads(spark, folder))


def message_payload(spark: SparkSession, folder: str) -> DataFrame:
    return _payload(log_topic(spark, folder))


def notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields of each notification, one row per message key."""
    return parsing.notification_fields(log_payloads(spark, folder))


def success_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    n = notifications(spark, folder).select(
        *KEY, "bussiness_rst", success_flag(F.col("bussiness_rst"), SUCCESS_CODE).alias("success")
    )
    return once_per_key(n)


def fee_to_number(spark: SparkSession, folder: str) -> DataFrame:
    n = notifications(spark, folder).select(*KEY, "chargefee", fee_amount(F.col("chargefee")).alias("fee"))
    return once_per_key(n)


def successful_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    success = success_flag(F.col("bussiness_rst"), SUCCESS_CODE)
    n = notifications(spark, folder).select(
        *KEY, successful_amount(success, fee_amount(F.col("chargefee"))).alias("amount")
    )
    return once_per_key(n)


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    rid = F.col("request_id")
    n = notifications(spark, folder).where(rid.isNotNull())
    return once_per_key(
        n.select(*KEY, day_key(rid).alias("day"), hour_key(rid).alias("hour"), minute_key(rid).alias("minute"))
    )


def _compact_times(spark: SparkSession, folder: str) -> DataFrame:
    return notifications(spark, folder).select(
        *KEY,
        parse_compact_prefix(F.col("request_id")).alias("request_ts"),
        parse_compact(F.col("receive_notify_time")).alias("notify_ts"),
    )


def parse_compact_time(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_key(_compact_times(spark, folder))


def recharge_duration(spark: SparkSession, folder: str) -> DataFrame:
    t = _compact_times(spark, folder).where(F.col("request_ts").isNotNull() & F.col("notify_ts").isNotNull())
    return once_per_key(t.select(*KEY, duration_ms(F.col("request_ts"), F.col("notify_ts")).alias("duration_ms")))


def province_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    n = notifications(spark, folder).select(*KEY, "province_code")
    return once_per_key(province_lookup(n, province_map(spark, folder)).select(*KEY, "province_code", "province"))
