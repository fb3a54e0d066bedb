"""Column functions on small rows built here, odd cases included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from topuplens.functions.compact_time import duration_ms, parse_compact, parse_compact_prefix
from topuplens.functions.jsonfields import field, is_malformed, parse_record
from topuplens.functions.money import fee_amount, success_flag, successful_amount
from topuplens.functions.rates import rate_text, rounded_rate
from topuplens.sources.dimension import last_wins, split_lines


def test_json_fields_keep_number_text_and_null(spark):
    rows = [
        ('{"serviceName":"a","chargefee":1000}',),
        ('{"serviceName":"a","chargefee":"1000"}',),
        ('{"serviceName":null,"provinceCode":173}',),
        ('{"ServiceName":"b"}',),
    ]
    df = spark.createDataFrame(rows, "value string").select(parse_record(F.col("value")).alias("r"))
    got = [(r.serviceName, r.chargefee, r.provinceCode) for r, _ in (row.r for row in df.collect())]
    assert got == [("a", "1000", None), ("a", "1000", None), (None, None, "173"), (None, None, None)]


@pytest.mark.parametrize("number", ["12345678.50", "20.50", "0", "-3.10", "1e3", "123456789012345678901.5"])
def test_bare_numbers_keep_their_digits(spark, number):
    df = spark.createDataFrame([(f'{{"retMsg":"\\"chargefee\\":7,","chargefee" : {number} }}',)], "value string")
    assert df.select(field(parse_record(F.col("value")), "chargefee")).first()[0] == number


def test_large_bare_fee_is_an_amount(spark):
    df = spark.createDataFrame([("12345678.50",), ("1e3",), ("100\n",), ("20.505",)], "fee string")
    assert [str(r[0]) for r in df.select(fee_amount(F.col("fee"))).collect()] == ["12345678.50", "None", "None", "20.51"]


def test_compact_time_takes_exactly_17_characters(spark):
    df = spark.createDataFrame([("20260301000000123",), ("20260301000000123\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_compact(F.col("t"))).collect()] == [False, True]


@pytest.mark.parametrize(
    "value,malformed",
    [
        ('{"serviceName":"x"}', False),
        ("{}", False),
        ('{"serviceName":"x"', True),
        ("", True),
        ("   ", True),
        ("null", True),
        ('[{"serviceName":"x"}]', True),
        ("not json", True),
        ("{'serviceName':'x'}", True),
        ('{"chargefee":NaN}', True),
        ('{"serviceName":"x"} and more', True),
        ('{"serviceName":"x"}] and more', True),
        ('{"serviceName":"x"},{"serviceName":"y"}] and more', True),
        ('{"serviceName":"x"},{"serviceName":"y"}', True),
        ("1", True),
        (None, True),
    ],
)
def test_malformed(spark, value, malformed):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(is_malformed(parse_record(F.col("value")))).first()[0] is malformed


@pytest.mark.parametrize(
    "text,fee",
    [
        ("19.995", Decimal("20.00")),
        ("1000", Decimal("1000.00")),
        ("20.50", Decimal("20.50")),
        ("-3", Decimal("-3.00")),
        ("N/A", None),
        ("", None),
        (None, None),
        ("1e3", None),
        (".5", None),
    ],
)
def test_fee_amount(spark, text, fee):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fee_amount(F.col("t"))).first()[0] == fee


def test_success_and_amount(spark):
    rows = [("0000", "10"), ("0", "10"), ("0000 ", "10"), ("", "x"), (None, "10"), ("0000", "N/A")]
    df = spark.createDataFrame(rows, "r string, f string")
    s = success_flag(F.col("r"), "0000")
    got = [tuple(r) for r in df.select(s, successful_amount(s, fee_amount(F.col("f")))).collect()]
    assert got == [
        (1, Decimal("10.00")),
        (0, Decimal("0.00")),
        (0, Decimal("0.00")),
        (0, Decimal("0.00")),
        (None, None),
        (1, None),
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20260301093828012", dt.datetime(2026, 3, 1, 9, 38, 28, 12000)),
        ("20261301093828012", None),
        ("20260230093828012", None),
        ("20260301243828012", None),
        ("2026030109382801", None),
        ("202603010938280123", None),
        ("2026030109382801x", None),
        (None, None),
    ],
)
def test_parse_compact(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.date_format(parse_compact(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS")).first()[0]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if expected else None)


def test_request_prefix_and_duration(spark):
    df = spark.createDataFrame([("201704130000010000005", "20170413000000000")], "rid string, end string")
    start = parse_compact_prefix(F.col("rid"))
    got = df.select(duration_ms(start, parse_compact(F.col("end")))).first()[0]
    assert got == -1000


@pytest.mark.parametrize(
    "s,o,rate,text",
    [(1, 8, 0.13, "0.13"), (29, 200, 0.15, "0.15"), (57, 200, 0.29, "0.29"), (2, 3, 0.67, "0.67"), (7, 10, 0.7, "0.70"), (5, 5, 1.0, "1.00"), (0, 4, 0.0, "0.00")],
)
def test_rounded_rate(spark, s, o, rate, text):
    df = spark.createDataFrame([(s, o)], "s long, o long")
    r = rounded_rate(F.col("s"), F.col("o"))
    got = df.select(r, rate_text(r)).first()
    assert (got[0], got[1]) == (rate, text)


def test_dimension_lines(spark):
    lines = spark.createDataFrame(
        [(1, "100 A"), (2, "200 B extra"), (3, ""), (4, "   "), (5, "100 C"), (6, "311 Isbelmoor "), (7, "357 Valdéra")],
        "line_no long, line string",
    )
    split = sorted(tuple(r) for r in split_lines(lines).collect())
    assert split == [(1, "100", "A"), (2, "200", "B"), (5, "100", "C"), (6, "311", "Isbelmoor"), (7, "357", "Valdéra")]
    mapping = dict(tuple(r) for r in last_wins(lines).collect())
    assert mapping == {"100": "C", "200": "B", "311": "Isbelmoor", "357": "Valdéra"}


def test_dimension_line_without_name_fails(spark):
    lines = spark.createDataFrame([(1, "100 A"), (2, "200")], "line_no long, line string")
    with pytest.raises(Exception, match="without a name"):
        last_wins(lines).collect()


def test_shared_names_lists_every_code_of_a_merged_name(spark):
    from topuplens.sources.dimension import shared_names

    lines = [
        (1, "10 Alpha"),
        (2, "11 Alpha"),
        (3, "12 Beta"),
        (4, "13 Alpha extra"),
        (5, "12 Gamma"),
        (6, "14 Gamma"),
        (7, ""),
    ]
    dim = last_wins(spark.createDataFrame(lines, "line_no bigint, line string"))
    got = sorted(tuple(r) for r in shared_names(dim).collect())
    assert got == [
        ("Alpha", "10", 3),
        ("Alpha", "11", 3),
        ("Alpha", "13", 3),
        ("Gamma", "12", 2),
        ("Gamma", "14", 2),
    ]


def test_hourly_failure_rate_rounds_half_up(spark):
    from topuplens.operators.reports import hourly_failure_rate

    facts = [("2026030100", "P", s) for s in [0] + [1] * 7] + [("2026030101", "P", 1)]
    df = spark.createDataFrame(facts, "hour string, province string, success int")
    got = sorted(tuple(r) for r in hourly_failure_rate(df).collect())
    assert got == [("2026030100", "P", 8, 1, 0.13), ("2026030101", "P", 1, 0, 0.0)]


def test_dimension_text_file_reads_like_the_line_table(spark, tmp_path):
    from topuplens.sources.dimension import read_dimension_text

    # Made-up province lines: a repeated code, a blank line, a trailing space, CRLF endings.
    lines = ["10 Alpha", "11 Beta ", "", "10 Gamma extra", "12 Délta"]
    path = tmp_path / "provinces.txt"
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    from_file = read_dimension_text(spark, str(path))
    numbered = [(i + 1, line) for i, line in enumerate(lines)]
    from_table = spark.createDataFrame(numbered, "line_no bigint, line string")
    assert sorted(tuple(r) for r in from_file.where("line != ''").collect()) == sorted(
        t for t in numbered if t[1]
    )
    want = sorted(tuple(r) for r in last_wins(from_table).collect())
    assert sorted(tuple(r) for r in last_wins(from_file).collect()) == want
    assert want == [("10", "Gamma"), ("11", "Beta"), ("12", "Délta")]


def test_province_lookup_keeps_every_row(spark):
    from topuplens.operators.lookup import province_lookup

    dim = spark.createDataFrame([("1", "Alpha"), ("2", "Beta"), ("3", "Gamma")], "province_code string, province string")
    rows = spark.createDataFrame([("1",), ("3",), ("9",), (None,), ("1",)], "province_code string")
    got = sorted((r.province_code or "", r.province or "") for r in province_lookup(rows, dim).collect())
    assert got == [("", ""), ("1", "Alpha"), ("1", "Alpha"), ("3", "Gamma"), ("9", "")]
