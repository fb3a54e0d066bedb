"""Streams replayed over a topic dump end where the batch jobs do, survive restarts and replays."""

import json
from collections import Counter

import pytest
from topuplens.plans import facts
from topuplens.plans.inputs import province_map
from topuplens.sinks.counters import add_day_totals, stored_day_totals
from topuplens.sinks.tables import read_report
from topuplens.sources.tables import read_table
from topuplens.streaming import reports as S

from .conftest import data_folder

FOLDER = "odd"


def rows(df):
    return Counter(tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def folder():
    return data_folder(FOLDER)


def distinct_offsets(messages):
    """The offsets of each partition of the log topic, in order."""
    rows = messages.where("topic = 'recharge-log'").select("partition_id", "msg_offset").distinct().collect()
    found = {}
    for r in sorted(rows):
        found.setdefault(r.partition_id, []).append(r.msg_offset)
    return found


def test_replayed_batch_replaces_its_rows(spark, folder, tmp_path):
    work = str(tmp_path)
    dim = province_map(spark, folder)
    writer = S.batch_delta_writer(dim, f"{work}/deltas", f"{work}/rejects")
    batch = read_table(spark, folder, "log_messages").where("topic = 'recharge-log'").dropDuplicates(["topic", "partition_id", "msg_offset"])
    writer(batch, 7)
    writer(batch, 7)
    writer(batch.limit(0), 8)
    got = read_report(spark, f"{work}/deltas", like=facts.hourly_totals(spark, folder))
    assert rows(got) == rows(facts.hourly_totals(spark, folder))
