"""Shared pieces: stored intermediate tables, safe column names, Arrow batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.session import fresh_folder, prepare

# Rows per Arrow batch handed to Python. Texts average a few KB, and a batch of long ones must still fit a worker.
ARROW_ROWS = 1000


def ready(spark: SparkSession) -> SparkSession:
    """The session with the settings these jobs rely on."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    It is computed once however often it is read, and a lost executor costs a
    re-read rather than the work before it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
