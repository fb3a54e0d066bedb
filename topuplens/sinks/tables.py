"""Report tables that are safe to replay.

Each batch has a folder of its own in a table, so a batch delivered twice leaves
one copy while other batches' rows stay. Readers of a delta table sum its rows
per key. The ranking table is replaced whole, by switching readers to a new version.

For a JDBC database the same contract is kept by ``jdbc_append``: rows carry
the batch id, and the table's unique key on (batch_id, report key) makes a
second delivery fail instead of counting twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to a Parquet report table, replacing that batch if present.

    A batch without rows leaves a file without rows.
    """
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_report(spark: SparkSession, path: str, like: DataFrame, with_batch: bool = False) -> DataFrame:
    """The rows appended to a report table, which has the columns of ``like``; none if no batch was written."""
    schema = StructType([*like.schema.fields, StructField("batch_id", LongType())])
    written = read_if_written(spark, path, schema)
    df = spark.createDataFrame([], schema) if written is None else written
    return df if with_batch else df.drop("batch_id")


# Errors that mean a table has not been written yet, rather than that reading it failed.
_NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Any other failure is raised, so a batch fails and is retried instead of
    computing totals from an incomplete history.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in _NOT_WRITTEN:
            return None
        raise


def summed_deltas(deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The totals a delta table stands for: its rows summed per key."""
    return deltas.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Rows of a change log of absolute values: the last written value per key."""
    value_cols = [c for c in changes.columns if c not in set(keys) | {order}]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def replace_table(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as the whole table at ``path``, whatever it held before.

    They are written to a new folder, to which one more row in ``versions`` then switches
    readers. A run that fails on the way leaves the table as it was.
    """
    spark = rows.sparkSession
    folder = f"rows-{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{folder}")
    versions = read_if_written(spark, f"{path}/versions")
    last = versions.agg(F.max("version")).first()[0] if versions else None
    switch = spark.range(1).select(F.lit(last or 0).cast("bigint") + 1, F.lit(folder)).toDF("version", "folder")
    switch.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last ``replace_table`` stored at ``path``."""
    folder = spark.read.parquet(f"{path}/versions").agg(F.max_by("folder", "version")).first()[0]
    return spark.read.parquet(f"{path}/{folder}")


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_id: int) -> None:
    """Append a batch to a database table through Spark's batched JDBC writer."""
    rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.jdbc(
        url, table, mode="append", properties=properties
    )


def jdbc_replace(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table's content, keeping its definition."""
    rows.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)
