"""Completing the facts from log files and from the quarantine, over a small log made up for the tests."""

import json
from decimal import Decimal

import pytest

from topuplens.operators import reports
from topuplens.plans import facts, repairs
from topuplens.settings import ENVELOPE_DDL
from topuplens.sinks.tables import read_replaced

from .conftest import data_folder


def body(number, hour, fee, province="100", result="0000"):
    """A made-up recharge notification that took two seconds."""
    return json.dumps(
        {
            "serviceName": "reChargeNotifyReq",
            "bussinessRst": result,
            "chargefee": fee,
            "requestId": f"20260301{hour}0000000{number:015}",
            "receiveNotifyTime": f"20260301{hour}0002000",
            "provinceCode": province,
        }
    )


LOG = [body(1, "08", "5"), body(1, "08", "5"), body(2, "08", "7", province="999"), body(3, "09", "1", province=None), "no json"]
FILES = [body(1, "08", "5"), body(2, "08", "7"), body(2, "08", "7"), body(4, "10", "3", result="1"), "broken line", ""]


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    made = str(tmp_path_factory.mktemp("log"))
    messages = [("recharge-log", 0, k, None, value, None) for k, value in enumerate(LOG)]
    spark.createDataFrame(messages, ENVELOPE_DDL).write.parquet(f"{made}/log_messages.parquet")
    spark.createDataFrame([("a.json", k, v) for k, v in enumerate(FILES, 1)], "file_name string, line_no bigint, line string").write.parquet(f"{made}/log_file_lines.parquet")
    spark.createDataFrame([(1, "100 Anhui")], "line_no bigint, line string").write.parquet(f"{made}/province_lines.parquet")
    return made


def test_files_add_only_recharges_that_the_topic_lacks(spark, folder, tmp_path):
    want = [
        ("2026030108", 4, Decimal("24.00"), 2, Decimal("14.00")),
        ("2026030110", 1, Decimal("0.00"), 1, Decimal("0.00")),
    ]
    for _ in range(2):
        assert rows(repairs.backfill_from_files(spark, folder, str(tmp_path))) == want
    quarantined = read_replaced(spark, f"{tmp_path}/quarantine").select("line_no", "reject_reason")
    assert rows(quarantined) == [(5, "malformed_json"), (6, "malformed_json")]


def test_known_provinces_leave_the_quarantine(spark, folder, tmp_path):
    for _ in range(2):
        got = repairs.quarantine_replay(spark, folder, table=str(tmp_path))
        assert rows(got) == [("2026030108", "Unassigned", 1, Decimal("7.00"), 1, 2000)]
    left = read_replaced(spark, f"{tmp_path}/quarantine").select("msg_offset", "reject_reason")
    assert rows(left) == [(3, "unknown_province"), (4, "malformed_json")]
    assert rows(reports.hourly_totals(repairs.read_facts(spark, str(tmp_path)))) == [("2026030108", 3, Decimal("17.00"))]


def test_completed_hours_without_their_additions_are_the_hourly_report(spark):
    folder = data_folder("odd")
    completed = repairs.backfill_from_files(spark, folder).collect()
    before = [(r.hour, r.orders - r.added_orders, r.amount - r.added_amount) for r in completed if r.orders > r.added_orders]
    assert sorted(before) == rows(facts.hourly_totals(spark, folder)) and any(r.added_orders for r in completed)
