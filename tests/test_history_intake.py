"""Current-state, change-log and landing jobs against independent SQL statements."""

from __future__ import annotations

import pytest

from grantscope.plans import history as h
from grantscope.plans import intake as i
from tests.compare import assert_same

CASES = [
    (h.upsert_latest_project_state, h.UPSERT_LATEST_PROJECT_STATE_SQL),
    (h.grants_by_income_group_latest, h.GRANTS_BY_INCOME_GROUP_LATEST_SQL),
    (h.largest_projects_per_income_group, h.LARGEST_PROJECTS_PER_INCOME_GROUP_SQL),
    (h.commitments_active_on_date, h.COMMITMENTS_ACTIVE_ON_DATE_SQL),
    (h.overdue_active_projects, h.OVERDUE_ACTIVE_PROJECTS_SQL),
    (h.project_change_log, h.PROJECT_CHANGE_LOG_SQL),
    (i.export_arrival_lag, i.EXPORT_ARRIVAL_LAG_SQL),
    (i.late_files_by_month, i.LATE_FILES_BY_MONTH_SQL),
    (i.export_file_stage_counts, i.EXPORT_FILE_STAGE_COUNTS_SQL),
    (i.project_file_intake_validation, i.PROJECT_FILE_INTAKE_VALIDATION_SQL),
    (i.quarantine_bad_records, i.QUARANTINE_BAD_RECORDS_SQL),
    (i.records_by_export_month, i.RECORDS_BY_EXPORT_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_state_does_not_depend_on_input_order(spark, medium):
    """Merging the records reversed, or twice, gives the same current state."""
    from grantscope.operators import history
    from grantscope.plans.enrichment import enriched_rows

    cand = history.with_export_time(enriched_rows(spark, medium), h.bounded_manifest(spark, medium))
    payload = [*h.STATE_FIELDS, "projectstatus"]
    once = history.latest_per_key(cand, "pid", history.ORDER_FIELDS, payload)
    twice = history.latest_per_key(
        cand.unionByName(cand).repartition(7), "pid", history.ORDER_FIELDS, payload
    )
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("buckets", [1, 3, 64, 997])
def test_change_log_is_the_same_for_any_bucket_count(spark, odd, buckets):
    """Many buckets put bucket boundaries inside projects; the log must not change."""
    from grantscope.operators import history
    from grantscope.operators.enrich import keep_records
    from grantscope.sources.schemas import LOCATION_FIELDS
    from grantscope.sources.tables import read_projects

    kept = keep_records(read_projects(spark, odd)).select(
        "pid", *LOCATION_FIELDS, *history.CHANGE_FIELDS
    )
    versions = history.with_export_time(kept, h.bounded_manifest(spark, odd))
    assert_same(history.change_log(versions, buckets), odd, h.PROJECT_CHANGE_LOG_SQL)


def test_merging_file_by_file_equals_merging_all(spark, medium):
    from pyspark.sql import functions as F

    candidates = h.state_candidates(spark, medium)
    files = sorted(r["file_id"] for r in candidates.select("file_id").distinct().collect())
    state = None
    for file_id in reversed(files):  # out of export order on purpose
        state = h.merge_state(state, candidates.where(F.col("file_id") == file_id))
    again = h.merge_state(state, candidates)  # reapplying every file changes nothing
    expected = h.upsert_latest_project_state(spark, medium)
    for got in (state.select(*h.STATE_FIELDS), again.select(*h.STATE_FIELDS)):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_quarantine_is_written_to_its_own_table(spark, odd, scratch):
    import os

    target = os.path.join(scratch, "quarantine-odd")
    i.write_quarantine(spark, odd, target)
    back = spark.read.parquet(target)
    expected = i.quarantine_bad_records(spark, odd)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_narrow_audits(spark, odd):
    from grantscope.plans import reports

    audits = reports.narrow_export_audits(spark, odd)
    stages = {r["stage"]: r["rows"] for r in audits["stage_counts"].collect()}
    assert stages["after_code_join"] == stages["after_null_filter"] == stages["after_income_join"]
    dup = {r["stage"]: r for r in audits["duplicate_rows"].collect()}
    assert dup["before_join"]["rows"] == dup["after_join"]["rows"] == stages["after_null_filter"]
    assert dup["before_join"]["distinct_rows"] <= dup["before_join"]["rows"]
    assert_same(audits["report"], odd, reports.NARROW_EXPORT_GRANT_REPORT_SQL, ordered=True)


def test_change_log_without_checkpoint_folder_uses_order_buckets(spark, odd):
    from grantscope.operators import history
    from grantscope.operators.enrich import keep_records
    from grantscope.sources.schemas import LOCATION_FIELDS
    from grantscope.sources.tables import read_projects

    kept = keep_records(read_projects(spark, odd)).select(
        "pid", *LOCATION_FIELDS, *history.CHANGE_FIELDS
    )
    versions = history.with_export_time(kept, h.bounded_manifest(spark, odd))
    assert_same(history.change_log(versions, ranged=False), odd, h.PROJECT_CHANGE_LOG_SQL)


def test_change_log_spreads_a_hot_project_and_stays_exact(spark):
    """One project holds a third of the records; it must span several runs and log exactly."""
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from grantscope.operators import history

    rng = random.Random(5)
    rows = []
    base = dt.datetime(2020, 1, 1)
    # Made-up project records: "HOT" is a third of all rows, with repeated values.
    for i in range(3000):
        pid = "HOT" if i % 3 == 0 else f"P{i % 700:04d}"
        exported = None if i % 97 == 0 else base + dt.timedelta(days=i % 50)
        status = rng.choice(["Active", "Closed"])
        rows.append((pid, i % 7, i, exported, "R", "C", status, "2020-01-01", None, "1", "2", "3", "4", "5"))
    schema = (
        "pid string, file_id bigint, record_no bigint, exported_at timestamp, regionname string, "
        "countryname string, projectstatus string, boardapprovaldate string, closingdate string, "
        "curr_project_cost string, curr_ibrd_commitment string, curr_ida_commitment string, "
        "curr_total_commit string, grantamt string"
    )
    versions = spark.createDataFrame(rows, schema)
    runs = history._export_order_runs(versions, buckets=8, ranged=True)
    assert runs.where(F.col("pid") == "HOT").select("_bucket").distinct().count() >= 3

    got = {
        (r["pid"], r["version_no"]): (r["file_id"], r["record_no"], tuple(r["changed"]))
        for r in history.change_log(versions, buckets=8, ranged=True).collect()
    }
    expected = {}
    by_pid = {}
    for row in rows:
        by_pid.setdefault(row[0], []).append(row)
    for pid, items in by_pid.items():
        items.sort(key=lambda r: (r[3] is not None, r[3] or base, r[1], r[2]))
        previous, version = None, 0
        for r in items:
            fields = dict(zip(history.CHANGE_FIELDS, (r[4], r[5], r[6], r[7], r[8], *r[9:])))
            if previous is None:
                changed = ()
            else:
                changed = tuple(c for c in history.CHANGE_FIELDS if fields[c] != previous[c])
            if previous is None or changed:
                version += 1
                expected[(pid, version)] = (r[1], r[2], changed)
            previous = fields
    assert got == expected
