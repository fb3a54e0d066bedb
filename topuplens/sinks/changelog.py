"""The latest value per key of a table to which every micro-batch appends the rows it changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.sinks.tables import append_batch, latest_per_key, read_report


class ChangeLog:
    """Absolute values per key, changed batch by batch; batches are numbered from 0 without gaps.

    Every ``snapshot_every`` batches the latest value of each key is written as a snapshot.
    A batch opens the newest snapshot before it and the folders written since, by name, so
    its work doesn't grow with the age of the stream. Which ones depends only on its number:
    a batch delivered again reads what its first delivery read.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 100):
        if snapshot_every < 1:
            raise ValueError("snapshot_every must be at least 1")
        self.path, self.keys, self.snapshot_every = path, list(keys), snapshot_every

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, in place of any that its earlier delivery wrote."""
        append_batch(rows, self.path, batch_id)
        if batch_id % self.snapshot_every == 0:
            append_batch(self.after(rows.sparkSession, batch_id), f"{self.path}_snapshots", batch_id)

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The latest row per key once ``batch_id`` is written; None before the first batch."""
        if batch_id < 0:
            return None
        snapshot = (batch_id - 1) // self.snapshot_every * self.snapshot_every
        since = [f"{self.path}/batch_id={b}" for b in range(max(snapshot + 1, 0), batch_id + 1)]
        changes = spark.read.option("basePath", self.path).parquet(*since)
        if snapshot >= 0:
            kept = spark.read.parquet(f"{self.path}_snapshots/batch_id={snapshot}")
            changes = kept.withColumn("batch_id", F.lit(snapshot)).unionByName(changes)
        return latest_per_key(changes, self.keys)

    def latest(self, like: DataFrame) -> DataFrame:
        """The latest row per key of the whole log, whose rows have the columns of ``like``."""
        spark = like.sparkSession
        rows = read_report(spark, self.path, like, with_batch=True)
        last = rows.agg(F.max("batch_id")).first()[0]
        return (rows.drop("batch_id") if last is None else self.after(spark, last)).select(*like.columns)
