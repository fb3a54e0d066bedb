"""Streaming reports over a stream of log messages.

Messages arrive with the envelope columns (see ``topuplens.streaming.sources``);
the source delivers each offset once, so no streaming de-duplication state is
kept. Facts are validated exactly as in batch, with the dimension joined as a
static broadcast side.

Buckets are request times taken from the message itself and no watermark is
set: a message that arrives days late still lands in its own bucket. The
state this needs grows with the number of buckets (minutes, hours, days,
provinces), not with the number of messages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.functions.rates import rounded_rate
from topuplens.operators import rankings, reports
from topuplens.operators.validation import classify, facts_of, rejects_of
from topuplens.settings import MESSAGE_KEY
from topuplens.sinks.changelog import ChangeLog
from topuplens.sinks.tables import append_batch


def classified_stream(messages: DataFrame, dimension: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return classify(messages.select(*MESSAGE_KEY, "value"), dimension, on_error=on_error, dedupe=False)


def fact_stream(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    return facts_of(classified_stream(messages, dimension))


def running_daily(facts: DataFrame) -> DataFrame:
    return reports.daily_overview(facts)


def running_minutes(facts: DataFrame) -> DataFrame:
    return reports.minute_orders(facts)


def running_hours(facts: DataFrame) -> DataFrame:
    return reports.hourly_totals(facts)


def running_province_failures(facts: DataFrame) -> DataFrame:
    return reports.hourly_province_failures(facts)


def running_province_counts(facts: DataFrame) -> DataFrame:
    """Cumulative orders and successes per province; rates are derived from these."""
    return reports.province_counts(facts)


def rate_rows(counts: DataFrame) -> DataFrame:
    """The rate recomputed from cumulative counts, never combined from batch rates."""
    return counts.select(
        "province", "orders", "successes", rounded_rate(F.col("successes"), F.col("orders")).alias("success_rate")
    )


def top_rows(counts: DataFrame, k: int = 10) -> DataFrame:
    return rankings.top_provinces_by_orders(rate_rows(counts), k)


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function appending what ``transform`` makes of each batch to a report table.

    A batch delivered again replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch), path, batch_id)

    return write


def batch_delta_writer(
    dimension: DataFrame,
    deltas_path: str,
    rejects_path: str,
    positions_path: str | None = None,
    report: Callable[[DataFrame], DataFrame] = reports.hourly_totals,
):
    """A ``foreachBatch`` function that aggregates each micro-batch on its own.

    It appends the batch's report rows and its rejects, each tagged with the
    batch, and then the positions the batch reached. Readers sum delta rows
    per key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = classified_stream(batch, dimension).persist()
        try:
            append_batch(rejects_of(judged), rejects_path, batch_id)
            append_batch(report(facts_of(judged)), deltas_path, batch_id)
        finally:
            judged.unpersist()
        if positions_path:
            append_batch(next_positions(batch), positions_path, batch_id)

    return write


def next_positions(batch: DataFrame) -> DataFrame:
    """Next offset to read per partition seen in the batch, counting every message."""
    return batch.groupBy("topic", "partition_id").agg((F.max("msg_offset") + 1).alias("next_offset"))


def intake_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy("topic", "partition_id").agg(F.count(F.lit(1)).alias("records"))


# Keeps the state of running totals on local disk rather than on the heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def totals_log(root: str, keys: Sequence[str]) -> ChangeLog:
    """Where ``keep_totals`` keeps the totals under ``root``."""
    return ChangeLog(f"{root}/changes", keys)


def keep_totals(
    totals: DataFrame,
    root: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "update",
):
    """Start a query that writes running ``totals`` to ``totals_log(root, keys)`` after each batch.

    The state is kept under the same root: started again there, with the same source, the query
    goes on from the totals it had. State never expires, so it is kept in RocksDB, with the
    changes of each batch as its checkpoint. This sets the session's state store.
    """
    for name, value in _STATE_STORE.items():
        totals.sparkSession.conf.set(name, value)
    log = totals_log(root, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(transform(batch) if transform else batch, batch_id)

    return totals.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint").start()
