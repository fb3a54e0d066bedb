"""The five reports over the hand-written log, value by value."""

from decimal import Decimal

import pytest

from topuplens.operators import rankings, reports
from topuplens.operators.validation import classify, facts_of
from topuplens.sources.dimension import last_wins

from .golden import dimension_lines, messages


@pytest.fixture(scope="module")
def facts(spark):
    judged = classify(messages(spark).select("topic", "partition_id", "msg_offset", "value"), last_wins(dimension_lines(spark)))
    return facts_of(judged).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily(facts):
    assert rows(reports.daily_overview(facts)) == [
        ("20170412", 6, Decimal("7520.50"), 5, 6502),
        ("20170413", 1, Decimal("0.00"), 0, -1000),
    ]


def test_minutes(facts):
    assert rows(reports.minute_orders(facts)) == [
        ("201704120300", 3),
        ("201704120301", 1),
        ("201704120359", 1),
        ("201704122359", 1),
        ("201704130000", 1),
    ]


def test_failures(facts):
    assert rows(reports.hourly_province_failures(facts)) == [
        ("2017041203", "Alpha", 1),
        ("2017041203", "Beta", 0),
        ("2017041223", "Beta", 0),
        ("2017041300", "Beta", 1),
    ]


def test_rates(facts):
    assert rows(reports.province_success_rate(facts)) == [("Alpha", 4, 3, 0.75), ("Beta", 3, 2, 0.67)]


def test_hourly(facts):
    assert rows(reports.hourly_totals(facts)) == [
        ("2017041203", 5, Decimal("7500.00")),
        ("2017041223", 1, Decimal("20.50")),
        ("2017041300", 1, Decimal("0.00")),
    ]


def test_cube_rollups_equal_direct_reports(facts):
    cube = reports.measures_by_minute_province(facts)
    rolled = reports.reports_from_cube(cube)
    assert rows(rolled["daily_overview"]) == rows(reports.daily_overview(facts))
    assert rows(rolled["minute_orders"]) == rows(reports.minute_orders(facts))
    assert rows(rolled["hourly_province_failures"]) == rows(reports.hourly_province_failures(facts))
    assert rows(rolled["province_success_rate"]) == rows(reports.province_success_rate(facts))
    assert rows(rolled["hourly_totals"]) == rows(reports.hourly_totals(facts))


def test_rankings(facts):
    rates = reports.province_success_rate(facts)
    assert rows(rankings.top_provinces_by_orders(rates)) == [(1, "Alpha", 4, 3, 0.75), (2, "Beta", 3, 2, 0.67)]
    assert rows(rankings.lowest_success_provinces(rates)) == [(1, "Beta", 0.67), (2, "Alpha", 0.75)]
    assert rows(rankings.first_provinces_by_name(rates)) == [("Alpha", 0.75), ("Beta", 0.67)]
