"""Yearly turnover from stored summaries: against exact counts, and on records made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest

from grantscope.plans.turnover import approx_project_turnover, store_month_summaries, yearly_turnover
from grantscope.sources.schemas import EXPORT_FILES_DDL
from tests.compare import duck_rows

EXACT = """WITH r AS (SELECT year(timezone('UTC', exported_at)) AS y, pid,
    CASE WHEN regexp_full_match(grantamt, '-?[0-9]+') THEN TRY_CAST(grantamt AS BIGINT) END AS amount
  FROM projects JOIN export_files USING (file_id)
  WHERE record_no > 3 AND countryname IS NOT NULL AND pid IS NOT NULL),
years AS (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM r),
held AS (SELECT y, coalesce(list(DISTINCT pid) FILTER (pid IS NOT NULL), []) AS pids,
  coalesce(list(amount ORDER BY amount) FILTER (amount IS NOT NULL), []) AS amounts
  FROM years LEFT JOIN r USING (y) GROUP BY y)
SELECT y, pids, amounts FROM held ORDER BY y"""


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_close_to_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = approx_project_turnover(spark, folder).orderBy("year").collect()
    exact = duck_rows(folder, EXACT)[1]
    assert [r.year for r in rows] == [y for y, _, _ in exact]
    before = set()
    for row, (_, pids, amounts) in zip(rows, exact, strict=True):
        now = set(pids)
        allowed = 0.05 * len(now | before)
        assert abs(row.approx_projects - len(now)) <= allowed
        assert abs(row.approx_new - len(now - before)) <= allowed
        assert abs(row.approx_gone - len(before - now)) <= allowed
        half, reach = len(amounts) / 2, max(1, 0.02 * len(amounts))
        assert any(v == row.median_grant and abs(i - half) <= reach for i, v in enumerate(amounts, 1)) or not amounts
        before = now


def _tables(spark, records, files):
    manifest = [(f, "", "wide", day, day, None, 0) for f, day in files]
    landed = [(pid, "Peru", amount, f, 4) for pid, amount, f in records]
    columns = "pid string, countryname string, grantamt string, file_id bigint, record_no bigint"
    return spark.createDataFrame(landed, columns), spark.createDataFrame(manifest, EXPORT_FILES_DDL)


def test_late_file_changes_its_month_only(spark):
    target = tempfile.mkdtemp() + "/summaries"
    files = [(1, dt.datetime(2018, 5, 1)), (2, dt.datetime(2020, 1, 9)), (3, dt.datetime(2020, 1, 20))]
    records = [("", "5", 1), ("a", "x", 1), ("a", None, 2), (None, "7", 2), ("b", "1", 9)]
    store_month_summaries(*_tables(spark, records, files[:2]), target)
    kept = glob.glob(f"{target}/month=201805/*.parquet")

    def report():
        return [tuple(r) for r in yearly_turnover(spark.read.parquet(target)).orderBy("year").collect()]

    assert report() == [(2018, 2, 2, 0, 5), (2019, 0, 0, 2, None), (2020, 1, 1, 0, None)]
    for _ in range(2):
        store_month_summaries(*_tables(spark, [*records, ("c", "-3", 3)], files), target, months=[202001])
        assert report()[2] == (2020, 2, 2, 0, -3)
    assert glob.glob(f"{target}/month=201805/*.parquet") == kept


def test_no_records(spark):
    empty = spark.createDataFrame([], "ids binary, amounts binary, month int")
    assert yearly_turnover(empty).count() == 0
