"""The reporting service: one stream feeding all five reports and their sinks.

Every micro-batch (6 seconds by default) is validated once; its facts are
aggregated once into the (minute, province) measure cube, and every report is
rolled up from that cube. Per micro-batch the service then

* appends the batch's rejects and the delta rows of the hourly totals, the
  hourly failures per province and the province counts and rates, each tagged
  with the batch (a batch delivered again replaces its own rows);
* adds the batch's day and minute measures to the counter store, written as
  absolute values computed from the store as it stood before the batch, so a
  replayed batch writes the same values again;
* records the positions the batch reached, after all of its output.

The counter tables are change logs of absolute values (``topuplens.sinks.changelog``).
A batch reads only the few folders that hold the latest ones, however old the
stream is.

Spark's checkpoint records each batch's offsets and commits them only after
this function returns, so a restart resumes after the last finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import reports
from topuplens.operators.validation import facts_of, rejects_of
from topuplens.sinks import counters as C
from topuplens.sinks.changelog import ChangeLog
from topuplens.sinks.tables import append_batch
from topuplens.streaming.reports import classified_stream, next_positions


class ServiceTables:
    """Where the service writes, all under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


# Batches between two snapshots of a counter change log.
SNAPSHOT_EVERY = 100


def _counter_logs(tables: ServiceTables, snapshot_every: int) -> tuple[ChangeLog, ChangeLog]:
    """The change logs of the day totals and of the minute counts."""
    return ChangeLog(tables.day_counters, ["day"], snapshot_every), ChangeLog(tables.minute_counters, ["minute"], snapshot_every)


def all_reports_writer(
    spark: SparkSession,
    dimension: DataFrame,
    tables: ServiceTables,
    store: DataFrame,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """The ``foreachBatch`` function of the service."""
    days, minutes = _counter_logs(tables, snapshot_every)
    stored_days, stored_minutes = C.stored_day_totals(store), C.stored_minute_counts(store)

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = classified_stream(batch, dimension).persist()
        try:
            append_batch(rejects_of(judged), tables.rejects, batch_id)
            cube = reports.measures_by_minute_province(facts_of(judged)).persist()
            try:
                out = reports.reports_from_cube(cube)
                append_batch(out["hourly_totals"], tables.hourly_totals, batch_id)
                append_batch(out["hourly_province_failures"], tables.province_failures, batch_id)
                append_batch(out["province_success_rate"], tables.province_rate, batch_id)
                _add(days, stored_days, out["daily_overview"], C.add_day_totals, batch_id)
                _add(minutes, stored_minutes, out["minute_orders"], C.add_minute_counts, batch_id)
            finally:
                cube.unpersist()
        finally:
            judged.unpersist()
        append_batch(next_positions(batch), tables.positions, batch_id)

    def _add(log: ChangeLog, stored: DataFrame, delta: DataFrame, add, batch_id: int) -> None:
        """Write the batch's keys with their totals as they stood before it plus its own."""
        key = log.keys[0]
        changed = log.after(spark, batch_id - 1)
        before = stored if changed is None else _overlay(stored, changed, key)
        log.append(add(before.join(delta.select(key), key, "left_semi"), delta), batch_id)

    return write


def _overlay(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Stored values, replaced by the latest written value where one exists."""
    return stored.join(changes.select(key), key, "left_anti").unionByName(changes.select(*stored.columns))


def written_store(tables: ServiceTables, store: DataFrame, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The counter store with the service's day and minute counters written back; other keys are unchanged."""
    days, minutes = _counter_logs(tables, snapshot_every)
    return C.updated_store(store, days.latest(C.stored_day_totals(store)), minutes.latest(C.stored_minute_counts(store)))


def start_service(
    spark: SparkSession,
    messages: DataFrame,
    dimension: DataFrame,
    store: DataFrame,
    output_root: str,
    checkpoint: str,
    trigger_interval: str | None = "6 seconds",
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Start the service's streaming query; returns the running query."""
    tables = ServiceTables(output_root)
    write = all_reports_writer(spark, dimension, tables, store, snapshot_every)
    writer = messages.writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()
