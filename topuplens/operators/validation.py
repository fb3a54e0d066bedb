"""Validation of recharge notifications into facts and quarantined rejects.

Every message of the log topic either becomes one fact, is quarantined with the
first reason that applies, or is dropped because it is another kind of record.
The checks run in this order:

1. ``malformed_json``: the payload is null, not JSON, or not a JSON object.
2. ``missing_service``: no ``serviceName``.
   Records of other services are dropped here, neither kept nor rejected.
3. ``missing_result``: no ``bussinessRst``.
4. ``bad_fee``: a success whose ``chargefee`` is missing or not a plain decimal.
5. ``bad_request_time``: ``requestId`` does not start with a real 17-digit time.
6. ``bad_notify_time``: ``receiveNotifyTime`` is not exactly a real 17-digit time.
7. ``unknown_province``: ``provinceCode`` is missing or not in the dimension.

All of it is narrow (the dimension is broadcast), so it runs in the scan's
stage; only the small derived columns reach the shuffle that drops copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topuplens.functions.compact_time import (
    day_key,
    duration_ms,
    hour_key,
    minute_key,
    parse_compact,
    parse_compact_prefix,
)
from topuplens.functions.jsonfields import is_notification
from topuplens.functions.money import fee_amount, success_flag, successful_amount
from topuplens.operators.lookup import province_lookup
from topuplens.operators.parsing import parsed_fields
from topuplens.settings import MESSAGE_KEY, NOTIFICATION_SERVICE, SUCCESS_CODE
from topuplens.sources.topic import once_per_key

FACT_COLUMNS = (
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


def reject_reason(success_code: str = SUCCESS_CODE) -> Column:
    """The first failed check of a parsed, looked-up notification, or null."""
    c = F.col
    return (
        F.when(c("malformed"), F.lit("malformed_json"))
        .when(c("service_name").isNull(), F.lit("missing_service"))
        .when(c("bussiness_rst").isNull(), F.lit("missing_result"))
        .when((c("bussiness_rst") == success_code) & c("fee").isNull(), F.lit("bad_fee"))
        .when(c("request_ts").isNull(), F.lit("bad_request_time"))
        .when(c("notify_ts").isNull(), F.lit("bad_notify_time"))
        .when(c("province").isNull(), F.lit("unknown_province"))
    )


def classify(
    records: DataFrame,
    dimension: DataFrame,
    key: Sequence[str] = MESSAGE_KEY,
    service: str = NOTIFICATION_SERVICE,
    success_code: str = SUCCESS_CODE,
    on_error: str = "quarantine",
    dedupe: bool = True,
) -> DataFrame:
    """Facts and rejects in one table: ``reject_reason`` is null for facts.

    ``records`` holds ``key`` and the payload ``value``. The payload is kept
    only on rejected rows. With ``on_error="fail"`` the first rejected
    message fails the job instead, as a strict service would.
    """
    c = F.col
    parsed = parsed_fields(records, key, keep=("value",))
    relevant = parsed.where(
        c("malformed") | c("service_name").isNull() | is_notification(c("service_name"), service)
    )
    looked_up = province_lookup(relevant, dimension)
    derived = (
        looked_up.withColumn("fee", fee_amount(c("chargefee")))
        .withColumn("success", success_flag(c("bussiness_rst"), success_code))
        .withColumn("request_ts", parse_compact_prefix(c("request_id")))
        .withColumn("notify_ts", parse_compact(c("receive_notify_time")))
        .withColumn("reject_reason", reject_reason(success_code))
    )
    valid = c("reject_reason").isNull()
    out = derived.select(
        *key,
        F.when(~valid, c("value")).alias("value"),
        "reject_reason",
        F.when(valid, day_key(c("request_id"))).alias("day"),
        F.when(valid, hour_key(c("request_id"))).alias("hour"),
        F.when(valid, minute_key(c("request_id"))).alias("minute"),
        F.when(valid, c("province")).alias("province"),
        F.when(valid, c("success")).alias("success"),
        F.when(valid, successful_amount(c("success"), c("fee"))).alias("amount"),
        F.when(valid, duration_ms(c("request_ts"), c("notify_ts"))).alias("duration_ms"),
        F.when(valid, c("request_id")).alias("request_id"),
        F.when(valid, c("request_ts")).alias("request_ts"),
    )
    if on_error == "fail":
        out = out.where(
            F.when(
                ~valid,
                F.raise_error(F.concat(F.lit("rejected message: "), c("reject_reason"))),
            ).otherwise(F.lit(True))
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return once_per_key(out, key) if dedupe else out


def facts_of(classified: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """The valid notifications, with the fact columns."""
    return classified.where(F.col("reject_reason").isNull()).select(*key, *FACT_COLUMNS)


def rejects_of(classified: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """The quarantined messages with their payload and reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(*key, "value", "reject_reason")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Quarantined messages per reason; reasons that never occur get no row."""
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))
