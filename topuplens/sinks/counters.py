"""A key-value store of running totals, held as a table of (store_key, hash_field, store_value).

Day keys (``yyyyMMdd``) are hashes with the fields ``count``, ``money``,
``success`` and ``time``; minute keys (``yyyyMMddHHmm``) are plain counters
with a null field. Other keys share the store and are never touched.

New totals are written back as absolute values computed from the store as it
was before the batch, so writing the same batch again gives the same store.
``add_batch`` keeps such a store as a table of buckets, one per month, of which a
batch writes only those it changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topuplens.sinks.tables import read_if_written

DAY_FIELDS = {"count": "orders", "money": "amount", "success": "successes", "time": "duration_ms"}

_DAY_KEY = r"^[0-9]{8}$"
_MINUTE_KEY = r"^[0-9]{12}$"


def _number(text):
    # Scale enough for all digits of a double, so that money is rounded only once, to cents.
    return text.try_cast("decimal(38,18)")


def stored_day_totals(store: DataFrame) -> DataFrame:
    """Day hashes as typed columns; a field the hash lacks reads as 0."""
    days = store.where(F.col("store_key").rlike(_DAY_KEY) & F.col("hash_field").isin(list(DAY_FIELDS)))
    value = _number(F.col("store_value"))
    aggs = [
        F.max(F.when(F.col("hash_field") == f, value)).alias(name) for f, name in DAY_FIELDS.items()
    ]
    wide = days.groupBy(F.col("store_key").alias("day")).agg(*aggs)
    zero = F.lit(0)
    return wide.select(
        "day",
        F.coalesce(F.col("orders").cast("bigint"), zero).alias("orders"),
        F.coalesce(F.round("amount", 2), zero).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.col("successes").cast("bigint"), zero).alias("successes"),
        F.coalesce(F.col("duration_ms").cast("bigint"), zero).alias("duration_ms"),
    )


def stored_minute_counts(store: DataFrame) -> DataFrame:
    minutes = store.where(F.col("store_key").rlike(_MINUTE_KEY) & F.col("hash_field").isNull())
    # Of several values for a minute the largest counts, as for days.
    return minutes.groupBy(F.col("store_key").alias("minute")).agg(
        F.coalesce(F.max(_number(F.col("store_value"))).cast("bigint"), F.lit(0)).alias("orders")
    )


def add_day_totals(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored day totals plus a report's values per day; either side may be absent."""
    s, d = stored.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.day") == F.col("d.day"), "full")
    zero = F.lit(0)
    return joined.select(
        F.coalesce(F.col("s.day"), F.col("d.day")).alias("day"),
        (F.coalesce(F.col("s.orders"), zero) + F.coalesce(F.col("d.orders"), zero)).cast("bigint").alias("orders"),
        (F.coalesce(F.col("s.amount"), zero) + F.coalesce(F.col("d.amount"), zero)).cast("decimal(28,2)").alias("amount"),
        (F.coalesce(F.col("s.successes"), zero) + F.coalesce(F.col("d.successes"), zero)).cast("bigint").alias("successes"),
        (F.coalesce(F.col("s.duration_ms"), zero) + F.coalesce(F.col("d.duration_ms"), zero)).cast("bigint").alias("duration_ms"),
    )


def add_minute_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    s, d = stored.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.minute") == F.col("d.minute"), "full")
    return joined.select(
        F.coalesce(F.col("s.minute"), F.col("d.minute")).alias("minute"),
        (F.coalesce(F.col("s.orders"), F.lit(0)) + F.coalesce(F.col("d.orders"), F.lit(0))).cast("bigint").alias("orders"),
    )


def day_rows(totals: DataFrame) -> DataFrame:
    """Day totals as store rows, one per field."""
    return totals.select(
        F.col("day").alias("store_key"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("hash_field"), F.col(name).cast("string").alias("store_value"))
                    for f, name in DAY_FIELDS.items()
                ]
            )
        ).alias("kv"),
    ).select("store_key", "kv.hash_field", "kv.store_value")


def minute_rows(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("minute").alias("store_key"),
        F.lit(None).cast("string").alias("hash_field"),
        F.col("orders").cast("string").alias("store_value"),
    )


def updated_store(store: DataFrame, day_totals: DataFrame | None = None, minute_counts: DataFrame | None = None) -> DataFrame:
    """The whole store after writing absolute totals back; all other rows unchanged."""
    replaced = store
    parts = []
    if day_totals is not None:
        keys = day_totals.select(F.col("day").alias("store_key"))
        replaced = replaced.join(
            keys, (replaced.store_key == keys.store_key) & replaced.hash_field.isin(list(DAY_FIELDS)), "left_anti"
        )
        parts.append(day_rows(day_totals))
    if minute_counts is not None:
        keys = minute_counts.select(F.col("minute").alias("store_key"))
        replaced = replaced.join(keys, (replaced.store_key == keys.store_key) & replaced.hash_field.isNull(), "left_anti")
        parts.append(minute_rows(minute_counts))
    out = replaced.select("store_key", "hash_field", "store_value")
    for p in parts:
        out = out.unionByName(p)
    return out


_STORE = ("store_key", "hash_field", "store_value")
_STORE_DDL = "store_key string, hash_field string, store_value string, batch_id bigint, bucket string"


def _bucket(key):
    """The month of a day or minute key; all other keys share one bucket, which no batch changes."""
    return F.when(key.rlike(_DAY_KEY) | key.rlike(_MINUTE_KEY), F.substring(key, 1, 6)).otherwise("other")


def read_store(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame | None:
    """The store kept at ``table``, as of ``batch_id`` if given; None before its first batch.

    Each bucket is read from the last batch that wrote it. Columns: those of a store, and ``bucket``.
    """
    written = read_if_written(spark, table, _STORE_DDL)
    if written is not None and batch_id is not None:
        written = written.where(F.col("batch_id") <= batch_id)
    if written is None or written.isEmpty():
        return None
    last = written.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, ["bucket", "batch_id"], "left_semi").select(*_STORE, "bucket")


def add_batch(
    seed: DataFrame, table: str, batch_id: int, daily: DataFrame | None = None, minutes: DataFrame | None = None
) -> DataFrame:
    """Add one batch's day and minute measures to the store kept at ``table``; returns the store after it.

    The first batch writes the whole of ``seed`` with its measures added, and each later one only
    the buckets it changes. A batch is added to the store as it was before it, so delivered again
    it writes the same values. Batches are added in the order of their ids.
    """
    spark = seed.sparkSession
    keys = [rows.select(F.col(key).alias("store_key")) for key, rows in (("day", daily), ("minute", minutes)) if rows is not None]
    store = read_store(spark, table, batch_id - 1)
    if store is None:
        store = seed.select(*_STORE)
    else:
        none = seed.select("store_key").limit(0)
        changed = reduce(DataFrame.unionByName, keys, none).select(_bucket(F.col("store_key")).alias("bucket")).distinct()
        store = store.join(changed, "bucket", "left_semi").select(*_STORE)
    if daily is not None:
        daily = add_day_totals(stored_day_totals(store).join(daily.select("day"), "day", "left_semi"), daily)
    if minutes is not None:
        minutes = add_minute_counts(stored_minute_counts(store).join(minutes.select("minute"), "minute", "left_semi"), minutes)
    after = updated_store(store, daily, minutes).withColumn("bucket", _bucket(F.col("store_key")))
    after.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/batch_id={int(batch_id)}")
    store = read_store(spark, table, batch_id)
    return (seed.limit(0) if store is None else store).select(*_STORE)


def drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored day totals beside totals computed from the log, one row per day in either.

    A day absent on one side reads as 0 there; ``matches`` is true when all
    four measures agree.
    """
    s, c = stored.alias("s"), computed.alias("c")
    joined = s.join(c, F.col("s.day") == F.col("c.day"), "full")
    cols = [F.coalesce(F.col("s.day"), F.col("c.day")).alias("day")]
    same = []
    for name, kind in (("orders", "bigint"), ("amount", "decimal(28,2)"), ("successes", "bigint"), ("duration_ms", "bigint")):
        stored_v = F.coalesce(F.col(f"s.{name}"), F.lit(0)).cast(kind)
        log_v = F.coalesce(F.col(f"c.{name}"), F.lit(0)).cast(kind)
        cols += [stored_v.alias(f"stored_{name}"), log_v.alias(f"log_{name}")]
        same.append(stored_v == log_v)
    matches = same[0]
    for m in same[1:]:
        matches = matches & m
    return joined.select(*cols, matches.alias("matches"))
