"""Physical plans: broadcast enrichment, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import re

import pytest

from grantscope.operators import report
from grantscope.operators.enrich import enriched_wide
from grantscope.plans import audits, breakdowns, enrichment, history, reports
from grantscope.sources.tables import load_dimensions, read_projects
from tests.compare import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def projects_scan(plan: str) -> str:
    scans = [line for line in plan.splitlines() if "projects.parquet" in line and "Scan" in line]
    assert scans, plan
    return scans[0]


def test_enrichment_is_broadcast_joins_over_one_pruned_scan(spark, medium):
    plan = plan_of(enrichment.enrich_projects(spark, medium))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    scan = projects_scan(plan)
    assert "GreaterThan(record_no,3)" in scan and "IsNotNull(countryname)" in scan
    # Unused wide text fields never leave the file.
    assert "pdo" not in scan.split("ReadSchema")[-1]
    assert "project_name" not in scan.split("ReadSchema")[-1]


def test_report_reads_three_columns(spark, medium):
    scan = projects_scan(plan_of(reports.grants_by_income_group(spark, medium)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "countryname",
        "grantamt",
        "record_no",
    ]


def test_top_k_limits_rows_before_the_shuffle(spark, medium):
    plan = plan_of(history.largest_projects_per_income_group(spark, medium))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_state_is_an_aggregate_not_a_window(spark, medium):
    plan = plan_of(history.current_state(spark, medium))
    assert "max_by" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job,key",
    [
        (breakdowns.grants_by_country, r"country_code#\d+L?, income_group"),
        (audits.within_file_repeats, "file_id"),
        (audits.pid_versions, "pid"),
        (breakdowns.status_by_income_group, "projectstatus"),
    ],
)
def test_record_aggregates_hash_rather_than_sort(spark, medium, job, key):
    """Aggregates over records keep fixed-width buffers, so Spark hashes them."""
    plan = plan_of(job(spark, medium))
    assert re.search(rf"HashAggregate\(keys=\[{key}#", plan)
    assert not re.search(rf"SortAggregate\(key=\[{key}#", plan)


def test_results_do_not_depend_on_partitioning(spark, medium):
    dims = load_dimensions(spark, medium)
    base = report.grants_by_income_group(enriched_wide(read_projects(spark, medium), dims))
    for parts in (1, 7, 23):
        shuffled = read_projects(spark, medium).repartition(parts)
        again = report.grants_by_income_group(enriched_wide(shuffled, dims))
        assert spark_rows(again) == spark_rows(base)


def test_dates_do_not_depend_on_the_session_time_zone(spark, medium):
    from grantscope.plans import intake

    jobs = (enrichment.enrich_projects_narrow, intake.late_files_by_month, breakdowns.grants_by_approval_year)
    in_utc = {job.__name__: sorted(spark_rows(job(spark, medium)), key=repr) for job in jobs}
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        for job in jobs:
            assert sorted(spark_rows(job(spark, medium)), key=repr) == in_utc[job.__name__]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_no_batch_job_runs_python_per_row(spark, small):
    """Every report and audit plans to JVM operators only."""
    import inspect

    from grantscope.plans import approx, intake, resolution

    modules = (reports, enrichment, resolution, audits, breakdowns, history, intake, approx)
    checked = 0
    for module in modules:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(job).parameters)
            if job.__module__ != module.__name__ or name.startswith("_") or params[:2] != ["spark", "folder"]:
                continue
            if name in {"register_views", "narrow_export_audits", "write_quarantine"}:
                continue
            plan = plan_of(job(spark, small))
            assert not any(node in plan for node in PYTHON_NODES), name
            checked += 1
    assert checked >= 60


def test_enrichment_is_exact_when_dimensions_are_too_large_to_broadcast(spark, medium):
    """Over the row bound, no broadcast is hinted and Spark's shuffle joins give the same rows."""
    from grantscope.operators.enrich import enriched_columns
    from grantscope.sources.tables import Dimensions

    loaded = load_dimensions(spark, medium)
    big = Dimensions(
        loaded.metadata,
        loaded.registry,
        loaded.overrides,
        loaded.metadata_rows,
        loaded.registry_rows,
        loaded.overrides_rows,
        broadcast_limit=0,
    )
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        rows = enriched_columns(enriched_wide(read_projects(spark, medium), big))
        plan = plan_of(rows)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        from tests.compare import assert_same

        assert_same(rows, medium, enrichment.ENRICH_PROJECTS_SQL)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
