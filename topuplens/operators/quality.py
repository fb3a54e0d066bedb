"""Input quality over arrival time: how much of what arrives can become facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.rates import rounded_rate


def arrival_quality(messages: DataFrame, judged: DataFrame, scale: int = 2) -> DataFrame:
    """Per arrival hour: messages read, facts, quarantined messages and the quarantined share.

    ``messages`` holds one row per message with its ``arrival_hour``;
    ``judged`` holds one row per fact or quarantined message with
    ``arrival_hour`` and ``reject_reason``. Records of other services count
    as read but are neither. Both sides are reduced to one row per hour
    (partial aggregation, so a hot hour costs no more than a quiet one)
    before they are joined.
    """
    read = messages.groupBy("arrival_hour").agg(F.count(F.lit(1)).alias("messages"))
    reason = F.col("reject_reason")
    verdicts = judged.groupBy("arrival_hour").agg(
        F.count_if(reason.isNull()).alias("facts"), F.count_if(reason.isNotNull()).alias("rejected")
    )
    zero = F.lit(0).cast("bigint")
    joined = read.join(verdicts, "arrival_hour", "left")
    rejected = F.coalesce(F.col("rejected"), zero)
    return joined.select(
        "arrival_hour",
        "messages",
        F.coalesce(F.col("facts"), zero).alias("facts"),
        rejected.alias("rejected"),
        rounded_rate(rejected, F.col("messages"), scale).alias("reject_share"),
    )
