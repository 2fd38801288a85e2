"""Parsing, rounding and resolution rules on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from grantscope.functions import (
    parse_amount,
    parse_export_date,
    percent_share,
    round_half_up_ratio,
    utc_date,
)
from grantscope.operators import report
from grantscope.operators.audit import row_digest
from grantscope.operators.enrich import attach_country_code
from grantscope.sources.tables import Dimensions

AMOUNTS = [
    ("123", 123),
    ("-45", -45),
    ("0007", 7),
    ("2147483648", 2147483648),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),  # beyond 64 bits
    ("1,200", None),
    ("12.5", None),
    (".5", None),
    ("junk", None),
    ("n/a", None),
    ("-", None),
    ("TBD", None),
    ("", None),
    (" 12", None),  # nothing is trimmed
    ("12\n", None),
    ("+12", None),
    (None, None),
]

DATES = [
    ("2020-03-01T00:00:00Z", dt.date(2020, 3, 1)),
    ("2020-03-01T23:00:00-05:00", dt.date(2020, 3, 1)),
    ("2020-03-01", dt.date(2020, 3, 1)),
    ("2020-03-01 10:00:00", dt.date(2020, 3, 1)),
    ("2020-02-30T00:00:00Z", None),  # impossible day
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("2021-02-29", None),
    ("TBD", None),
    ("", None),
    ("2020-3-1", None),
    ("2020-03-01X", None),
    (" 2020-03-01", None),
    (None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame(AMOUNTS, "text string, expected bigint")
    for row in df.select(parse_amount("text").alias("got"), "expected", "text").collect():
        assert row["got"] == row["expected"], row["text"]


def test_dates(spark):
    df = spark.createDataFrame(DATES, "text string, expected date")
    for row in df.select(parse_export_date("text").alias("got"), "expected", "text").collect():
        assert row["got"] == row["expected"], row["text"]


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "SELECT to_timestamp('2020-03-01T00:00:00Z') AS ts, "
            "to_timestamp('2020-03-01T23:00:00-05:00') AS late"
        )
        got = df.select(utc_date("ts").alias("a"), utc_date("late").alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got["a"] == dt.date(2020, 3, 1)
    assert got["b"] == dt.date(2020, 3, 2)


@pytest.mark.parametrize(
    "num,den,digits,expected",
    [
        (1, 8, 1, 12.5),  # 12.5% exactly
        (1, 16, 1, 6.3),  # 6.25 rounds half up
        (1, 3, 1, 33.3),
        (2, 3, 1, 66.7),
        (-1, 16, 1, -6.3),  # half away from zero
        (1, 0, 1, None),
        (None, 5, 1, None),
        (1, 3, 2, 33.33),
        (1, 200, 1, 0.5),
        (1, 2000, 1, 0.1),  # 0.05 rounds up
        (10**17, 3 * 10**17, 1, 33.3),
    ],
)
def test_shares_round_half_up_exactly(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(percent_share(F.col("n"), F.col("d"), digits).alias("s")).first()["s"]
    assert got == expected


def test_ratio_rounding(spark):
    df = spark.createDataFrame([(25, 1000)], "n bigint, d bigint")
    assert df.select(round_half_up_ratio(F.col("n"), F.col("d"), 2).alias("r")).first()["r"] == 0.03


def test_group_with_only_null_grants_sorts_first_with_null_share(spark):
    rows = spark.createDataFrame(
        [("A", 10), ("A", None), ("B", None), ("C", 30), (None, 100)],
        "income_group string, grantamt bigint",
    )
    got = [tuple(r) for r in report.grants_by_income_group(rows).collect()]
    assert got == [("B", None, None), ("A", 10, 25.0), ("C", 30, 75.0)]


def test_equal_rows_holding_null_are_one_distinct_row(spark):
    rows = spark.createDataFrame(
        [("P1", None), ("P1", None), ("P1", "x"), (None, None)], "pid string, regionname string"
    )
    assert rows.select(F.count_distinct(row_digest("pid", "regionname"))).first()[0] == 3


def _dims(spark, registry, overrides):
    reg = spark.createDataFrame(
        registry,
        "alpha_3 string, alpha_2 string, numeric_code string, name string, "
        "official_name string, common_name string",
    )
    ov = spark.createDataFrame(
        overrides, "profile string, countryname string, country_code string, kind string"
    )
    meta = spark.createDataFrame([], "country_code string, region string, income_group string")
    return Dimensions(meta, reg, ov, 0, len(registry), len(overrides))


def test_override_wins_and_respects_case(spark):
    # Invented names and codes, made up for this test.
    dims = _dims(
        spark,
        [("NOR", "NR", "901", "Norvania", "Norvania", None)],
        [("corrected", "Norvania", "XNO", "country")],
    )
    names = spark.createDataFrame(
        [("Norvania",), ("norvania",), (" Norvania",), ("901",), ("NR",), ("Nowhere",)],
        "countryname string",
    )
    got = {
        r["countryname"]: (r["country_code"], r["code_source"])
        for r in attach_country_code(names, dims).collect()
    }
    assert got["Norvania"] == ("XNO", "override")
    assert got["norvania"] == ("NOR", "registry")  # override is case-sensitive, registry is not
    assert got[" Norvania"] == (None, None)  # nothing is trimmed
    assert got["901"] == ("NOR", "registry")
    assert got["NR"] == ("NOR", "registry")
    assert got["Nowhere"] == (None, None)


def test_record_whose_name_equals_its_official_name_matches_once(spark):
    dims = _dims(spark, [("MIE", "MI", "177", "Miesh", "Miesh", "MIESH")], [])
    names = spark.createDataFrame([("miesh",), ("miesh",)], "countryname string")
    out = attach_country_code(names, dims)
    assert out.count() == 2
    assert {r["country_code"] for r in out.collect()} == {"MIE"}


def test_decimal_amounts(spark):
    from decimal import Decimal

    from grantscope.functions import parse_amount_decimal

    cases = [
        ("1,200", Decimal("1200.00")),
        ("12.5", Decimal("12.50")),
        ("-3,000,000.25", Decimal("-3000000.25")),
        ("7", Decimal("7.00")),
        ("1,20", None),
        ("junk", None),
        ("", None),
        (None, None),
        ("12.", None),
    ]
    df = spark.createDataFrame(cases, "text string, expected decimal(20,2)")
    for row in df.select(parse_amount_decimal("text").alias("got"), "expected", "text").collect():
        assert row["got"] == row["expected"], row["text"]


def test_narrow_csv_reader(spark):
    import os
    import tempfile

    from grantscope.operators.enrich import clean_narrow
    from grantscope.sources.exports import read_narrow_export

    folder = tempfile.mkdtemp(prefix="narrow-")
    # Made-up export records for this test.
    lines = [
        "Projects and operations export",
        "Generated 2021-01-01T00:00:00Z",
        "pid,regionname,countryname",
        "P1,Reg,Norvania,2020-03-01T00:00:00Z,,100,0,100,100,5",
        "P2,Reg,Solmark,2020-03-01T23:00:00-05:00,TBD,2147483648,x,1,1,",
    ]
    with open(os.path.join(folder, "n.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = {r["pid"]: r for r in clean_narrow(read_narrow_export(spark, folder)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert set(rows) == {"P1", "P2"}
    assert rows["P1"]["boardapprovaldate"] == dt.date(2020, 3, 1)
    assert rows["P2"]["boardapprovaldate"] == dt.date(2020, 3, 2)  # 04:00 UTC next day
    assert rows["P2"]["closingdate"] is None and rows["P2"]["curr_project_cost"] is None
    assert rows["P1"]["grantamt"] == 5 and rows["P2"]["grantamt"] is None
