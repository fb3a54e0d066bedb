"""Batch jobs over JSON Lines log files, given as the table of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.functions.jsonfields import field, is_malformed, parse_record
from topuplens.operators import reports
from topuplens.operators.validation import classify, facts_of, rejects_of
from topuplens.plans.inputs import province_map
from topuplens.session import fresh_folder, prepare
from topuplens.settings import LINE_KEY, LOG_FIELDS, LOG_TOPIC
from topuplens.sinks.tables import append_batch
from topuplens.sources import logfiles
from topuplens.sources.tables import read_table

KEY = list(LINE_KEY)


def file_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the log files, cleaned, as one record keyed by (file_name, line_no)."""
    prepare(spark)
    return logfiles.lines_as_records(read_table(spark, folder, "log_file_lines"))


def classified_lines(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Facts and rejects of the log lines. (file_name, line_no) is unique, so no copies are dropped."""
    return classify(file_records(spark, folder), province_map(spark, folder), key=KEY, on_error=on_error, dedupe=False)


def hourly_report_from_files(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Orders and successful amount per hour straight from the log files.

    The rejected lines, with their reasons, are written to ``rejects_path``
    (a fresh folder of the work root when not given) and the report is built
    from the facts of that same pass, read back from a written table.
    """
    verdicts = fresh_folder(spark, "file_verdicts")
    staged = classified_lines(spark, folder).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("fact")).otherwise(F.lit("reject"))
    )
    staged.write.partitionBy("status").parquet(verdicts)
    written = spark.read.schema(staged.schema).parquet(verdicts)
    rejects = rejects_of(written.where(F.col("status") == "reject"), KEY)
    rejects.write.mode("overwrite").parquet(rejects_path or fresh_folder(spark, "file_rejects"))
    return reports.hourly_totals(facts_of(written.where(F.col("status") == "fact"), KEY))


def file_reports_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All five reports over the log files, with quarantine, each written to its table.

    The lines are parsed and judged once; facts and rejects are written as one
    table partitioned by verdict. The (minute, province) measure cube is
    aggregated once from the facts and written too, and every report is
    rolled up from it. Returns the run's table of contents: one row per
    written table with its path and row count.
    """
    root = output or fresh_folder(spark, "file_reports")
    staged = classified_lines(spark, folder).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("fact")).otherwise(F.lit("reject"))
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(f"{root}/verdicts")
    verdicts = spark.read.schema(staged.schema).parquet(f"{root}/verdicts")
    rejects_of(verdicts.where(F.col("status") == "reject"), KEY).write.mode("overwrite").parquet(f"{root}/rejects")
    facts = facts_of(verdicts.where(F.col("status") == "fact"), KEY)
    reports.measures_by_minute_province(facts).write.mode("overwrite").parquet(f"{root}/measures")
    cube = spark.read.parquet(f"{root}/measures")
    written = {"rejects": f"{root}/rejects", "measures_by_minute_province": f"{root}/measures"}
    for name, rows in reports.reports_from_cube(cube).items():
        append_batch(rows, f"{root}/{name}", 0)
        written[name] = f"{root}/{name}"
    contents = None
    for name, path in written.items():
        part = spark.read.parquet(path).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("rows")
        )
        contents = part if contents is None else contents.unionByName(part)
    return contents


def log_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` records of the log files by requestId (records without one last)."""
    record = F.col("_r")
    parsed = file_records(spark, folder).withColumn("_r", parse_record(F.col("value")))
    objects = parsed.where(~is_malformed(record))
    shown = objects.select(*KEY, *[field(record, f).alias(f) for f in LOG_FIELDS])
    return shown.orderBy(F.col("requestId").asc_nulls_last(), "file_name", "line_no").limit(n)


def json_scan_inferred(spark: SparkSession, folder: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The log files' records with every field that occurs in them, typed as the data shows."""
    return logfiles.scan_inferred(file_records(spark, folder), sampling_ratio)


def publish_log_lines(
    spark: SparkSession, folder: str, topic: str = LOG_TOPIC, target: str | None = None, kafka_options: dict | None = None
) -> DataFrame:
    """Publish every line of the log files as one keyless message on ``topic``.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the messages
    go to Kafka; otherwise they are appended to a Parquet topic dump at
    ``target``. Returns the published messages as read back from the dump, or
    the messages sent when publishing to Kafka.
    """
    messages = logfiles.lines_as_messages(read_table(spark, folder, "log_file_lines"), topic)
    if kafka_options:
        messages.select(F.col("value"), F.col("msg_key").alias("key"), "topic").write.format("kafka").options(
            **kafka_options
        ).save()
        return messages
    path = target or fresh_folder(spark, "published")
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("topic", "msg_key", "value")
