"""Report tables, the counter store and running totals over several batches, with results written by hand."""

import json
from decimal import Decimal

import pytest

from topuplens.operators import reports
from topuplens.plans import facts, files, sinks
from topuplens.settings import ENVELOPE_DDL
from topuplens.sinks.changelog import ChangeLog
from topuplens.sinks.counters import add_batch, read_store
from topuplens.sinks.tables import read_replaced, replace_table
from topuplens.sources.tables import read_table
from topuplens.streaming import reports as S

STORE = [
    ("20260301", "count", "10"),
    ("20260301", "money", "123.45499999999999"),
    ("202603010800", None, "4"),
    ("202603010800", None, "3"),
    ("session:1", None, "kept"),
    ("20260301", "note", "kept too"),
]


def message(offset, day, hour, fee, result="0000", service="reChargeNotifyReq"):
    """A made-up recharge notification that took two seconds."""
    body = {
        "serviceName": service,
        "bussinessRst": result,
        "chargefee": fee,
        "requestId": f"{day}{hour}0000000" + "1" * 15,
        "receiveNotifyTime": f"{day}{hour}0002000",
        "provinceCode": "100",
    }
    return ("recharge-log", 0, offset, None, json.dumps(body), None)


FIRST = [message(0, "20260301", "08", "5.50"), message(1, "20260301", "08", "9", result="1"), message(2, "20260302", "09", "1")]
SECOND = [message(3, "20260301", "08", "2.25"), message(4, "20260303", "10", "7"), ("recharge-log", 0, 5, None, "not json", None)]
QUIET = [message(6, "20260301", "08", "1", service="queryBalanceReq")]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    made = {}
    for name, log in {"first": FIRST, "second": SECOND, "both": FIRST + SECOND, "quiet": QUIET}.items():
        made[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(log, ENVELOPE_DDL).coalesce(1).write.parquet(f"{made[name]}/log_messages.parquet")
        spark.createDataFrame([(1, "100 Anhui")], "line_no bigint, line string").write.parquet(f"{made[name]}/province_lines.parquet")
        spark.createDataFrame(STORE, "store_key string, hash_field string, store_value string").write.parquet(f"{made[name]}/counter_store.parquet")
    return made


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_report_table_gains_each_batch_once(spark, folders, tmp_path):
    table = str(tmp_path / "hourly")
    for name, batch in (("first", 0), ("second", 1), ("first", 0)):
        got = sinks.sink_hourly_totals(spark, folders[name], table, batch)
    assert rows(got) == [
        ("2026030108", 1, Decimal("2.25")),
        ("2026030108", 2, Decimal("5.50")),
        ("2026030209", 1, Decimal("1.00")),
        ("2026030310", 1, Decimal("7.00")),
    ]
    rates = sinks.sink_province_rate(spark, folders["first"], str(tmp_path / "rates"))
    assert [(r.province, r.orders, r.successes) for r in rates.collect()] == [("Anhui", 3, 2)]


def test_counter_store_counts_each_batch_once(spark, folders, tmp_path):
    days, minutes = str(tmp_path / "days"), str(tmp_path / "minutes")
    for name, batch in (("first", 3), ("second", 4), ("second", 4)):
        by_day = sinks.sink_daily_counters(spark, folders[name], days, batch)
        by_minute = sinks.sink_minute_counter(spark, folders[name], minutes, batch)
    assert rows(by_day) == [
        ("20260301", 13, Decimal("131.20"), 2, 6000),
        ("20260302", 1, Decimal("1.00"), 1, 2000),
        ("20260303", 1, Decimal("7.00"), 1, 2000),
    ]
    assert rows(by_minute) == [("202603010800", 7), ("202603020900", 1), ("202603031000", 1)]
    latest = read_store(spark, days).where("store_value like 'kept%'")
    assert rows(latest.select("store_key", "hash_field", "store_value")) == [STORE[5], STORE[4]]


def test_batch_leaves_other_months_of_the_counter_store_alone(spark, tmp_path):
    seed = spark.createDataFrame([*STORE, ("20260401", "count", "1"), ("202604010000", None, "1")], "store_key string, hash_field string, store_value string")
    table, ddl = str(tmp_path), "day string, orders bigint, amount decimal(28,2), successes bigint, duration_ms bigint"
    add_batch(seed, table, 0, daily=spark.createDataFrame([], ddl))
    assert rows(read_store(spark, table, 0).drop("bucket")) == rows(seed)
    after = add_batch(seed, table, 1, daily=spark.createDataFrame([("20260401", 2, Decimal("3"), 1, 5)], ddl))
    assert [f.name for f in (tmp_path / "batch_id=1").iterdir() if f.is_dir()] == ["bucket=202604"]
    assert rows(after.where("store_key = '20260401'")) == [("20260401", "count", "3"), ("20260401", "money", "3.00"), ("20260401", "success", "1"), ("20260401", "time", "5")]
    assert rows(after.where("store_key != '20260401'")) == rows(seed.where("store_key != '20260401'"))


def test_ranking_is_replaced_whole_or_not_at_all(spark, folders, tmp_path):
    table = str(tmp_path / "ranking")
    sinks.sink_ranking_table(spark, folders["second"], table)
    assert rows(sinks.sink_ranking_table(spark, folders["first"], table)) == [(1, "Anhui", 0.67)]
    broken = facts.lowest_success_provinces(spark, folders["second"]).selectExpr("rank", "province", "raise_error('lost') AS success_rate")
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, table)
    assert rows(read_replaced(spark, table)) == [(1, "Anhui", 0.67)]


def test_change_log_opens_a_bounded_number_of_folders(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), ["k"], snapshot_every=3)
    like = spark.createDataFrame([], "k string, v bigint")
    assert log.latest(like).count() == 0 and log.after(spark, -1) is None
    for b in range(11):
        log.append(spark.createDataFrame([(f"k{b % 4}", b)], like.schema), b)
        want = sorted((f"k{k}", max(n for n in range(b + 1) if n % 4 == k)) for k in range(min(b + 1, 4)))
        latest = log.after(spark, b)
        assert rows(latest) == want and len(latest.inputFiles()) <= 3 + len(want)
    assert rows(log.latest(like)) == want


def test_empty_log_files_give_empty_reports(spark, folders, tmp_path):
    spark.createDataFrame([], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/log_file_lines.parquet")
    read_table(spark, folders["first"], "province_lines").write.parquet(f"{tmp_path}/province_lines.parquet")
    assert files.hourly_report_from_files(spark, str(tmp_path)).count() == 0
    assert {r.rows for r in files.file_reports_batch(spark, str(tmp_path)).collect()} == {0}


def test_reports_read_stored_facts(spark, folders, tmp_path):
    stored, rejects = facts.write_facts(spark, folders["both"], str(tmp_path / "recharges"))
    assert rows(reports.hourly_totals(stored)) == rows(facts.hourly_totals(spark, folders["both"]))
    assert rows(rejects.select("msg_offset", "value", "reject_reason")) == [(5, "not json", "malformed_json")]
