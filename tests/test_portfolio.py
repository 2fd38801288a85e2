"""Portfolio, field type and release reports: against SQL, and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grantscope.functions import parse_amount_decimal
from grantscope.operators.audit import field_types
from grantscope.plans import audits, enrichment, history, portfolio, resolution
from grantscope.sources.schemas import EXPORT_FILES_DDL, WIDE_FIELDS, WIDE_TABLE_DDL
from tests.compare import assert_same

CASES = [
    (portfolio.portfolio_totals, portfolio.PORTFOLIO_TOTALS_SQL),
    (portfolio.possible_double_registrations, portfolio.POSSIBLE_DOUBLE_REGISTRATIONS_SQL),
    (portfolio.grant_report_restatements, portfolio.GRANT_REPORT_RESTATEMENTS_SQL),
    (audits.infer_field_types, audits.INFER_FIELD_TYPES_SQL),
    (resolution.codes_as_exported, resolution.CODES_AS_EXPORTED_SQL),
    (enrichment.enrich_projects_decimal_amounts, enrichment.ENRICH_PROJECTS_DECIMAL_AMOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_last_month_is_the_latest_report(spark, medium):
    months = portfolio.grant_report_restatements(spark, medium).collect()
    last = {r.income_group: (r.projects, r.total_grant) for r in months if r.month == max(m.month for m in months)}
    latest = history.grants_by_income_group_latest(spark, medium).collect()
    assert last == {r.income_group: (r.projects, r.total_grant or 0) for r in latest}


@pytest.mark.parametrize(
    "text,value",
    [("1200", "1200"), ("1,200", "1200"), ("12.5", "12.5"), ("-1,200.75", "-1200.75"), ("0.005", "0.01")]
    + [("-0.005", "-0.01"), ("999999999999999999.99", "999999999999999999.99")]
    + [(t, None) for t in ("12,00", ".5", "5.", "+5", "1e3", " 5", "5\n", "", "999999999999999999.995", "9" * 19)],
)
def test_decimal_amounts(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_amount_decimal("t")).first()
    assert row[0] == (value and Decimal(value))


def test_field_types_by_hand(spark):
    rows = [("1", "2020-01-02", "007", None, "x" * 100), ("-5", "2020-02-03T00:00:00Z", "7", "", "x" * 100)]
    rows += [("9223372036854775807", None, "7", None, "x" * 101), ("1", "", "8", "", "=")]
    table = spark.createDataFrame(rows, "number string, day string, code string, none string, text string")
    found = {r.field: tuple(r)[1:] for r in field_types(table, table.columns).collect()}
    assert found == {
        "number": (4, 4, 3, 4, 0, "bigint"),
        "day": (4, 2, 2, 0, 2, "date"),
        "code": (4, 4, 3, 3, 0, "string"),
        "none": (4, 0, 0, 0, 0, "string"),
        "text": (4, 4, 3, 0, 0, "string"),
    }
    assert {tuple(r)[1:] for r in field_types(table.limit(0), ["day"]).collect()} == {(0, 0, 0, 0, 0, "string")}


@pytest.fixture(scope="module")
def made_up(spark, small):
    """Tables whose projects are made up: names that differ in case and blanks, and a later revision."""
    folder = os.path.join(tempfile.mkdtemp(prefix="made-up-"), "tables")
    os.makedirs(folder)
    for name in ("country_metadata", "iso_registry", "name_overrides", "iso_registry_releases"):
        shutil.copyfile(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    country = spark.read.parquet(f"{small}/iso_registry.parquet").join(
        spark.read.parquet(f"{small}/country_metadata.parquet").where("income_group IS NOT NULL"),
        F.col("alpha_3") == F.col("country_code"),
    ).orderBy("alpha_3").first()

    def record(pid, name, grant, file_id, record_no):
        values = {"pid": pid, "countryname": country.alpha_3, "project_name": name, "grantamt": grant}
        return (*[values.get(f) for f in WIDE_FIELDS], file_id, record_no)

    rows = [record("P1", "Rural  Roads\n", "10", 1, 4), record("P2", "rural roads", "4", 1, 5)]
    rows += [record("P3", "Rural Roads II", "1", 1, 6), record("P1", "RURAL ROADS", "30", 2, 4), record("P4", " ", "2", 2, 5)]
    days = [dt.datetime(2020, 1, 31, 23), dt.datetime(2020, 3, 1)]
    files = [(n, f"{n}.csv", "wide", day, day, None, 1) for n, day in enumerate(days, 1)]
    spark.createDataFrame(rows, WIDE_TABLE_DDL).write.parquet(f"{folder}/projects.parquet")
    spark.createDataFrame(files, EXPORT_FILES_DDL).write.parquet(f"{folder}/export_files.parquet")
    return folder, country


def test_restated_months_by_hand(spark, made_up):
    folder, country = made_up
    found = [tuple(r) for r in portfolio.grant_report_restatements(spark, folder).orderBy("month").collect()]
    months, group = [dt.date(2020, m, 1) for m in (1, 2, 3)], country.income_group
    assert found == [
        (months[0], group, 3, 15, 15, 0),
        (months[1], group, 3, 15, 0, 0),
        (months[2], group, 4, 37, 2, 20),
    ]


def test_double_registrations_by_hand(spark, made_up):
    folder, country = made_up
    found = [tuple(r) for r in portfolio.possible_double_registrations(spark, folder).collect()]
    assert found == [(country.alpha_3, "rural roads", ["P1", "P2"], 34, 4)]
