"""Jobs that complete the facts afterwards: from the log files, or from the quarantine.

Each writes the completed fact table under ``table`` (a fresh folder of the work root when not
given) and replaces what an earlier run left there, so a job run again adds nothing twice. The
operators in ``topuplens.operators.reports`` build all reports from ``read_facts(spark, table)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.operators import reports
from topuplens.operators.validation import FACT_COLUMNS, classify, facts_of, rejects_of
from topuplens.plans import files
from topuplens.plans.facts import write_facts
from topuplens.session import fresh_folder
from topuplens.settings import MESSAGE_KEY
from topuplens.sinks.tables import read_replaced, replace_table
from topuplens.sources.dimension import last_wins
from topuplens.sources.tables import read_table


def read_facts(spark: SparkSession, table: str) -> DataFrame:
    """The completed facts; ``added`` marks those that the job added."""
    return read_replaced(spark, f"{table}/facts")


def _complete(facts: DataFrame, more: DataFrame, table: str) -> DataFrame:
    """Store ``facts`` and ``more`` as the fact table; returns it, read back."""
    whole = facts.select(*FACT_COLUMNS, F.lit(False).alias("added")).union(more.select(*FACT_COLUMNS, F.lit(True)))
    replace_table(whole, f"{table}/facts")
    return read_facts(facts.sparkSession, table)


def backfill_from_files(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The hourly report completed with recharges that only the log files hold.

    A line's recharge is missing when no fact of the topic has its request id. Rejected lines
    go to the quarantine table with their reason.
    """
    table = table or fresh_folder(spark, "backfill")
    in_topic, _ = write_facts(spark, folder)
    replace_table(files.classified_lines(spark, folder), f"{table}/lines")
    lines = read_replaced(spark, f"{table}/lines")
    replace_table(rejects_of(lines, files.KEY), f"{table}/quarantine")
    missing = facts_of(lines, files.KEY).join(in_topic.select("request_id"), "request_id", "left_anti")
    facts = _complete(in_topic, missing, table)
    added = F.col("added")
    return facts.groupBy("hour").agg(
        F.count("*").alias("orders"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.count_if(added).alias("added_orders"),
        F.sum(F.when(added, F.col("amount")).otherwise(0)).cast("decimal(28,2)").alias("added_amount"),
    )


def quarantine_replay(
    spark: SparkSession, folder: str, new_lines: Sequence[str] = ("999 Unassigned",), table: str | None = None
) -> DataFrame:
    """Recharges that become valid once ``new_lines`` are appended to the province file, per hour and province.

    Only messages quarantined for an unknown province are judged again. Those recovered join the
    facts, and the quarantine table keeps the others.
    """
    table = table or fresh_folder(spark, "quarantine-replay")
    lines = read_table(spark, folder, "province_lines").select(F.col("line_no").cast("bigint").alias("line_no"), "line")
    last = lines.agg(F.max("line_no")).first()[0] or 0
    appended = spark.createDataFrame([(last + k, line) for k, line in enumerate(new_lines, 1)], "line_no bigint, line string")
    facts, rejects = write_facts(spark, folder)
    unknown = F.col("reject_reason") == "unknown_province"
    judged = classify(rejects.where(unknown).select(*MESSAGE_KEY, "value"), last_wins(lines.union(appended)), dedupe=False)
    replace_table(rejects.where(~unknown).unionByName(rejects_of(judged)), f"{table}/quarantine")
    recovered = _complete(facts, facts_of(judged), table).where("added")
    return reports.measures_by(recovered, ["hour", "province"]).select("hour", "province", "orders", "amount", "successes", "duration_ms")
