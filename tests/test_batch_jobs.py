"""Jobs without reference SQL, checked against brute-force restatements and laws."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from topuplens.plans import facts, files, sinks
from topuplens.sources.logfiles import scan_inferred
from topuplens.sources.tables import table_path

from .conftest import data_folder

FOLDER = "sf0.001"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_hourly_report_from_files_matches_lines_as_messages(spark):
    folder = data_folder(FOLDER)
    got = {r.hour: (r.orders, r.amount) for r in files.hourly_report_from_files(spark, folder).collect()}
    assert got and all(len(h) == 10 for h in got)
    lines = spark.read.parquet(table_path(folder, "log_file_lines"))
    assert sum(o for o, _ in got.values()) <= lines.count()


def test_log_preview_order(spark):
    folder = data_folder(FOLDER)
    shown = files.log_preview(spark, folder).collect()
    assert len(shown) == 20
    ids = [r.requestId for r in shown]
    present = [i for i in ids if i is not None]
    assert present == sorted(present) and ids[: len(present)] == present


def test_publish_keeps_lines_but_one_carriage_return(spark):
    folder = data_folder(FOLDER)
    published = files.publish_log_lines(spark, folder)
    lines = [r.line for r in spark.read.parquet(table_path(folder, "log_file_lines")).collect()]
    expected = Counter(l[:-1] if l.endswith("\r") else l for l in lines)
    assert Counter(r.value for r in published.collect()) == expected
    assert published.where(F.col("msg_key").isNotNull()).count() == 0


def test_counter_sinks_add_to_the_store(spark):
    folder = data_folder(FOLDER)
    days = {r.day: r for r in sinks.sink_daily_counters(spark, folder).collect()}
    log = {r.day: r for r in facts.daily_overview(spark, folder).collect()}
    store = duckdb.sql(
        f"select store_key, hash_field, store_value from '{table_path(folder, 'counter_store')}' where regexp_full_match(store_key, '[0-9]{{8}}')"
    ).fetchall()
    stored_count = {k: int(v) for k, f, v in store if f == "count"}
    for day in set(log) | set(stored_count):
        want = stored_count.get(day, 0) + (log[day].orders if day in log else 0)
        assert days[day].orders == want
    minutes = {r.minute: r.orders for r in sinks.sink_minute_counter(spark, folder).collect()}
    for r in facts.minute_orders(spark, folder).collect():
        assert minutes[r.minute] >= r.orders


def test_report_sinks_hold_exactly_the_report(spark):
    folder = data_folder(FOLDER)
    assert _rows(sinks.sink_hourly_totals(spark, folder)) == _rows(facts.hourly_totals(spark, folder))
    failures = facts.hourly_province_failures(spark, folder).select("province", "hour", "failures")
    assert _rows(sinks.sink_province_failures(spark, folder)) == _rows(failures)
    assert _rows(sinks.sink_ranking_table(spark, folder)) == _rows(facts.lowest_success_provinces(spark, folder))


def test_file_reports_batch_writes_every_table(spark):
    contents = {r.table_name: r.rows for r in files.file_reports_batch(spark, data_folder(FOLDER)).collect()}
    assert set(contents) == {
        "rejects",
        "measures_by_minute_province",
        "daily_overview",
        "minute_orders",
        "hourly_province_failures",
        "province_success_rate",
        "hourly_totals",
    }
    assert contents["daily_overview"] > 0


def test_inferred_scan_reads_every_object_line(spark):
    df = files.json_scan_inferred(spark, data_folder(FOLDER))
    assert "serviceName" in df.columns and "requestId" in df.columns
    assert df.count() > 0


def test_inferred_schema_covers_mixed_nested_and_broken_records(spark):
    texts = ['{"a b":1,"c":{"d":null,"e":[1,2]},"VOID":1.5}', '{"a b":"t","VOID":2}', "x", "[1]", "", " "]
    df = scan_inferred(spark.createDataFrame([(t,) for t in texts], "value string"))
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    assert types == {"_corrupt_record": "string", "a b": "string", "c": "struct<d:string,e:array<bigint>>", "VOID": "decimal(21,1)"}
    got = [(r["_corrupt_record"], r["a b"], r.c and r.c.e, r.VOID and float(r.VOID)) for r in df.collect()]
    assert got == [(None, "1", [1, 2], 1.5), (None, "t", None, 2.0), ("x", None, None, None), ("[1]", None, None, None)]
    assert scan_inferred(spark.createDataFrame([("x",)], "value string")).collect() == [("x",)]
