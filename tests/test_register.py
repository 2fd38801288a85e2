"""The project register: against SQL, and on records made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from grantscope.plans.register import UNIFIED_PROJECT_REGISTER_SQL, unified, unified_project_register, write_register
from grantscope.sources.schemas import ENRICHED_DDL, ENRICHED_FIELDS
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(unified_project_register(spark, folder), folder, UNIFIED_PROJECT_REGISTER_SQL)


def test_gaps_are_filled_in_any_order(spark):
    def record(day, file_id, is_wide, **values):
        exported = day and dt.datetime(2020, 1, day)
        return tuple({"pid": "P1", **values}.get(c) for c in ENRICHED_FIELDS) + (file_id, 4, is_wide, exported)

    rows = [
        record(1, 1, True, grantamt=1, regionname="Old", countryname="Peru", country_code="PER"),
        record(2, 2, False, grantamt=2, curr_project_cost=0),
        record(3, 3, False, regionname="Narrow"),
        record(3, 3, True, regionname="Wide"),
        record(None, 9, True, regionname="Unlisted", curr_total_commit=7),
        record(5, 5, True, pid=None),
    ]
    schema = f"{ENRICHED_DDL}, file_id bigint, record_no bigint, is_wide boolean, exported_at timestamp"
    for order in (rows, rows[::-1], rows * 2):
        (row,) = unified(spark.createDataFrame(order, schema)).collect()
        assert (row.regionname, row.countryname, row.country_code, row.file_id) == ("Wide", None, None, 3)
        assert (row.grantamt, row.curr_project_cost, row.curr_total_commit) == (2, 0, 7)
        assert row.filled == ["curr_project_cost", "curr_total_commit", "grantamt"]


def test_records_without_id_are_set_aside(spark, odd, scratch):
    write_register(spark, odd, f"{scratch}/register")
    aside = spark.read.parquet(f"{scratch}/register/without_pid")
    assert aside.count() > 0 and aside.where("pid IS NOT NULL").count() == 0
