"""Each defect of a notification is quarantined with the first reason that applies."""

import json

import pytest

from topuplens.operators.validation import classify, facts_of, rejects_of
from topuplens.sources.dimension import last_wins

from .golden import LOG, dimension_lines, messages

BASE = json.loads(LOG[0])


def _variant(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec)


_DROP = object()

CASES = [
    ('{"serviceName":"reChargeNotifyReq"', "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    ("[1,2]", "malformed_json"),
    (None, "malformed_json"),
    (_variant(serviceName=_DROP), "missing_service"),
    (_variant(serviceName=None), "missing_service"),
    (_variant(bussinessRst=_DROP), "missing_result"),
    (_variant(chargefee=_DROP), "bad_fee"),
    (_variant(chargefee="N/A"), "bad_fee"),
    (_variant(chargefee=""), "bad_fee"),
    (_variant(requestId="2017041203"), "bad_request_time"),
    (_variant(requestId="201713120300170000001"), "bad_request_time"),
    (_variant(requestId=_DROP), "bad_request_time"),
    (_variant(receiveNotifyTime="20170412030019"), "bad_notify_time"),
    (_variant(receiveNotifyTime="20170230030019500"), "bad_notify_time"),
    (_variant(provinceCode="999"), "unknown_province"),
    (_variant(provinceCode=_DROP), "unknown_province"),
    (_variant(provinceCode=" 100"), "unknown_province"),
]


@pytest.fixture(scope="module")
def dim(spark):
    return last_wins(dimension_lines(spark)).cache()


@pytest.mark.parametrize("value,reason", CASES)
def test_reason(spark, dim, value, reason):
    judged = classify(messages(spark, [value]).select("topic", "partition_id", "msg_offset", "value"), dim)
    got = [(r.value, r.reject_reason) for r in rejects_of(judged).collect()]
    assert got == [(value, reason)]
    assert facts_of(judged).count() == 0


def test_failure_fee_is_not_checked_and_other_services_drop(spark, dim):
    lines = [_variant(bussinessRst="0001", chargefee="N/A"), '{"serviceName":"payNotifyReq"}', '{"serviceName":" reChargeNotifyReq"}']
    judged = classify(messages(spark, lines).select("topic", "partition_id", "msg_offset", "value"), dim)
    assert rejects_of(judged).count() == 0
    facts = facts_of(judged).collect()
    assert len(facts) == 1 and facts[0].success == 0 and str(facts[0].amount) == "0.00"


def test_copies_of_a_message_count_once(spark, dim):
    df = messages(spark, [LOG[0]])
    judged = classify(df.unionByName(df).select("topic", "partition_id", "msg_offset", "value"), dim)
    assert facts_of(judged).count() == 1


def test_strict_mode_fails_the_run(spark, dim):
    judged = classify(messages(spark, [LOG[0], "not json"]).select("topic", "partition_id", "msg_offset", "value"), dim, on_error="fail")
    with pytest.raises(Exception, match="rejected message"):
        facts_of(judged).collect()
