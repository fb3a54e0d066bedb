"""The late-data report against a plain loop over the same facts."""

from collections import defaultdict

from topuplens.plans import facts
from topuplens.sources.tables import read_table

from .conftest import data_folder


def test_late_data_report_equals_a_loop(spark):
    folder = data_folder("sf0.001")
    keys = ("topic", "partition_id", "msg_offset")
    log = read_table(spark, folder, "log_messages").selectExpr(*keys, "unix_micros(ingest_ts) arrived").distinct()
    sends = read_table(spark, folder, "message_sends").selectExpr(*keys, "unix_millis(produced_ts) produced")
    rows = facts.recharge_facts(spark, folder).join(log, list(keys)).join(sends, list(keys), "left").collect()
    rows = sorted((r.arrived, r.arrived // 1000 if r.produced is None else r.produced, r.hour, r.amount) for r in rows)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    latest, waiting, at = None, None, None
    for arrived, produced, hour, amount in rows:
        if arrived != at:
            latest, at = max((x for x in (latest, waiting) if x is not None), default=None), arrived
        waiting = produced if waiting is None else max(waiting, produced)
        behind = 0 if latest is None else max(0, latest - produced)
        w = want[hour]
        w[0] += 1
        w[1] += amount
        if behind > 3_600_000:
            w[2] += 1
            w[3] += amount
        w[4] = max(w[4], behind)
    assert {r[0]: list(r[1:]) for r in facts.late_data_report(spark, folder).collect()} == dict(want)
