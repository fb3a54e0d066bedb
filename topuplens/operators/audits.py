"""Questions that the totals hide: repeated notifications, slow handling, outages and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def double_counted(facts: DataFrame) -> DataFrame:
    """Requests with several notifications, and by how much the reports overstate each one's amount.

    A request is worth its largest amount once.
    """
    per_request = facts.groupBy("request_id", "day").agg(
        F.count("*").alias("notifications"),
        F.sum("success").cast("bigint").alias("successes"),
        F.sum("amount").cast("decimal(28,2)").alias("reported_amount"),
        F.max("amount").alias("worth"),
    )
    overstated = (F.col("reported_amount") - F.col("worth")).cast("decimal(28,2)")
    return per_request.where("notifications > 1").withColumn("overstated_amount", overstated).drop("worth")


def handling_times(facts: DataFrame) -> DataFrame:
    """Per day and province: orders, and durations that 50, 95 and 99 percent don't exceed.

    Equal durations are counted first, so the ordered step sees each value once.
    """
    key = ("day", "province")
    values = facts.groupBy(*key, "duration_ms").agg(F.count("*").alias("n"))
    below = F.sum("n").over(Window.partitionBy(*key).orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.select("*", below.alias("upto"), F.sum("n").over(Window.partitionBy(*key)).alias("total"))

    def percentile(p: int):
        return F.min(F.when(100 * F.col("upto") >= p * F.col("total"), F.col("duration_ms"))).alias(f"p{p}_ms")

    return ranked.groupBy(*key).agg(
        F.sum("n").alias("orders"), *map(percentile, (50, 95, 99)), F.max("duration_ms").alias("max_ms")
    )


def outages(facts: DataFrame, least: int = 3) -> DataFrame:
    """Stretches of at least ``least`` failures of a province with no success between them.

    Successes are numbered in time, and failures belong to the last success before them. A
    task numbers one day of a province and adds the successes of its earlier days.
    """
    rows = facts.select("province", "day", "request_ts", "success")
    per_day = rows.groupBy("province", "day").agg(F.sum("success").alias("s"))
    so_far = F.sum("s").over(Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    earlier = per_day.select("province", "day", (so_far - F.col("s")).alias("earlier"))
    # A success at the time of a failure counts as before it.
    order = Window.partitionBy("province", "day").orderBy("request_ts", F.desc("success"))
    number = F.sum("success").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("number", number).join(earlier, ["province", "day"])
    # A success closes the stretch that began after the one before it.
    stretch = F.col("earlier") + F.col("number") - F.col("success")
    failed = F.col("success") == 0
    return (
        numbered.groupBy("province", stretch.alias("stretch"))
        .agg(
            F.min(F.when(failed, F.col("request_ts"))).alias("started_at"),
            F.min(F.when(~failed, F.col("request_ts"))).alias("ended_at"),
            F.count_if(failed).alias("failures"),
        )
        .where(F.col("failures") >= least)
        .drop("stretch")
    )


def late_data(facts: DataFrame, allowed_ms: int = 3_600_000) -> DataFrame:
    """Per request hour: what a watermark of ``allowed_ms`` would leave out, and the lateness that loses nothing.

    ``facts`` also has ingest_ts and produced_ts. A fact is behind by how much earlier it was
    produced than the latest one that arrived before it. A task looks through one hour of
    arrivals and takes the latest of the earlier hours from a table with a row per hour.
    """
    timed = facts.select(
        "hour",
        "amount",
        F.unix_micros("ingest_ts").alias("arrived"),
        F.unix_millis(F.coalesce("produced_ts", "ingest_ts")).alias("produced"),
    ).withColumn("slot", F.floor(F.col("arrived") / 3_600_000_000))
    slots = timed.groupBy("slot").agg(F.max("produced").alias("latest"))
    before = F.max("latest").over(Window.partitionBy(F.lit(0)).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    earlier = slots.select("slot", before.alias("earlier"))
    sooner = F.max("produced").over(Window.partitionBy("slot").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1))
    seen = timed.withColumn("sooner", sooner).join(earlier, "slot")
    behind = F.greatest(F.lit(0), F.greatest("sooner", "earlier") - F.col("produced"))
    late = F.col("behind") > allowed_ms
    return seen.withColumn("behind", behind).groupBy("hour").agg(
        F.count("*").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.count_if(late).alias("late_orders"),
        F.sum(F.when(late, F.col("amount")).otherwise(F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("late_amount"),
        F.max("behind").cast("bigint").alias("needed_ms"),
    )
