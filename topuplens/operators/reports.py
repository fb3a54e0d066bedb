"""The five recharge reports and the shared measure cube they roll up from.

Orders and duration cover every valid notification; amount covers successes
only (a failure adds 0.00). Buckets follow the request time taken from the
start of ``requestId``, however late the message arrived. Provinces group by
name, so two codes with one name merge. A repeated ``requestId`` counts again.

Each report is a hash aggregation: partial aggregates are built in the
scan's stage and only one row per key and task reaches the shuffle, so a hot
province or hour costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.rates import failure_count as _failures
from topuplens.functions.rates import rate_text, rounded_rate


def measures_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders, amount, successes and duration summed for any grouping key."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.sum("success").cast("bigint").alias("successes"),
        F.sum("duration_ms").cast("bigint").alias("duration_ms"),
    )


def measures_by_minute_province(facts: DataFrame) -> DataFrame:
    """The shared core: all four measures per (minute, province)."""
    return measures_by(facts, ["minute", "province"])


def roll_up(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate rows of the measure cube (or of any report) to coarser keys.

    Sums of partial sums are exact, so rolling the cube up gives the same
    values as aggregating the facts directly.
    """
    return cube.groupBy(*keys).agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("duration_ms").cast("bigint").alias("duration_ms"),
    )


def with_buckets(cube: DataFrame) -> DataFrame:
    """Day and hour keys of a minute-keyed table."""
    return cube.withColumn("day", F.substring("minute", 1, 8)).withColumn(
        "hour", F.substring("minute", 1, 10)
    )


def daily_overview(facts: DataFrame) -> DataFrame:
    return measures_by(facts, ["day"]).select("day", "orders", "amount", "successes", "duration_ms")


def minute_orders(facts: DataFrame) -> DataFrame:
    return facts.groupBy("minute").agg(F.count(F.lit(1)).alias("orders"))


def hourly_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )


def province_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("bigint").alias("successes")
    )


def hourly_province_failures(facts: DataFrame) -> DataFrame:
    """Failures per (hour, province); groups with only successes show 0."""
    counts = facts.groupBy("hour", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("bigint").alias("successes")
    )
    return counts.select("hour", "province", _failures(F.col("orders"), F.col("successes")).alias("failures"))


def province_hourly_amount(facts: DataFrame) -> DataFrame:
    """Orders and successful amount per (hour, province): the hourly totals split by province."""
    return facts.groupBy("hour", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )


def hourly_failure_rate(facts: DataFrame, scale: int = 2) -> DataFrame:
    """Orders, failures and the failure share per (hour, province).

    The cumulative success rate hides a channel that starts failing now; this
    shows the share of failed recharges in each hour, rounded half up.
    """
    counts = facts.groupBy("hour", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("success").cast("bigint").alias("successes")
    )
    failures = _failures(F.col("orders"), F.col("successes"))
    return counts.select(
        "hour",
        "province",
        "orders",
        failures.alias("failures"),
        rounded_rate(failures, F.col("orders"), scale).alias("failure_rate"),
    )


def with_rate(counts: DataFrame, scale: int = 2) -> DataFrame:
    """Add the rounded success rate to rows holding ``orders`` and ``successes``."""
    return counts.withColumn("success_rate", rounded_rate(F.col("successes"), F.col("orders"), scale))


def province_success_rate(facts: DataFrame, scale: int = 2) -> DataFrame:
    return with_rate(province_counts(facts), scale).select("province", "orders", "successes", "success_rate")


def failure_count(facts: DataFrame) -> DataFrame:
    counts = province_counts(facts)
    return counts.select(
        "province", "orders", "successes", _failures(F.col("orders"), F.col("successes")).alias("failures")
    )


def rounded_success_rate(rates: DataFrame, scale: int = 2) -> DataFrame:
    """The rate as a number and as the fixed-decimal text the rate table stores."""
    return rates.select("province", "success_rate", rate_text(F.col("success_rate"), scale).alias("rate_text"))


def reports_from_cube(cube: DataFrame, scale: int = 2) -> dict[str, DataFrame]:
    """All five reports rolled up from one (minute, province) measure cube."""
    bucketed = with_buckets(cube)
    daily = roll_up(bucketed, ["day"]).select("day", "orders", "amount", "successes", "duration_ms")
    minute = roll_up(bucketed, ["minute"]).select("minute", "orders")
    hourly = roll_up(bucketed, ["hour"]).select("hour", "orders", "amount")
    hp = roll_up(bucketed, ["hour", "province"])
    failures = hp.select("hour", "province", _failures(F.col("orders"), F.col("successes")).alias("failures"))
    rates = with_rate(roll_up(bucketed, ["province"]), scale).select(
        "province", "orders", "successes", "success_rate"
    )
    return {
        "daily_overview": daily,
        "minute_orders": minute,
        "hourly_province_failures": failures,
        "province_success_rate": rates,
        "hourly_totals": hourly,
    }
