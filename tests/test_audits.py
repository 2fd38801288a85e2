"""Audit jobs against independent SQL statements, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantscope.operators.report import grants_by_income_group
from grantscope.plans import audits as a
from grantscope.plans import reports
from tests.compare import assert_same

CASES = [
    (a.audit_duplicate_rows, a.AUDIT_DUPLICATE_ROWS_SQL),
    (a.audit_stage_counts, a.AUDIT_STAGE_COUNTS_SQL),
    (a.audit_missing_code, a.AUDIT_MISSING_CODE_SQL),
    (a.audit_missing_income, a.AUDIT_MISSING_INCOME_SQL),
    (a.unclassified_grants_by_reason, a.UNCLASSIFIED_GRANTS_BY_REASON_SQL),
    (a.grants_to_groups_vs_economies, a.GRANTS_TO_GROUPS_VS_ECONOMIES_SQL),
    (a.income_coverage_by_region, a.INCOME_COVERAGE_BY_REGION_SQL),
    (a.rows_without_country, a.ROWS_WITHOUT_COUNTRY_SQL),
    (a.amount_overflow_rows, a.AMOUNT_OVERFLOW_ROWS_SQL),
    (a.amount_consistency_check, a.AMOUNT_CONSISTENCY_CHECK_SQL),
    (a.within_file_repeats, a.WITHIN_FILE_REPEATS_SQL),
    (a.pid_versions, a.PID_VERSIONS_SQL),
    (a.unresolved_grants_by_file, a.UNRESOLVED_GRANTS_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_join_stages_keep_the_kept_rows(spark, odd):
    counts = {r["stage"]: r["rows"] for r in a.audit_stage_counts(spark, odd).collect()}
    assert counts["after_code_join"] == counts["after_null_filter"]
    assert counts["after_income_join"] == counts["after_null_filter"]
    assert counts["landed"] >= counts["after_preamble"] >= counts["after_null_filter"]


def test_report_and_unclassified_cover_all_grants(spark, medium):
    from grantscope.plans import enrichment, reports

    everything = enrichment.enrich_projects(spark, medium).agg(F.sum("grantamt")).first()[0]
    left_out = a.unclassified_grants_by_reason(spark, medium).agg(F.sum("total_grant")).first()[0]
    reported = reports.grants_by_income_group(spark, medium).agg(F.sum("total_grant")).first()[0]
    assert reported + left_out == everything


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_deduplicated_rows_never_exceed_distinct_raw_rows(spark, request, which):
    from grantscope.plans import enrichment

    folder = request.getfixturevalue(which)
    distinct = {
        r["stage"]: r["distinct_rows"] for r in a.audit_duplicate_rows(spark, folder).collect()
    }["after_join"]
    assert enrichment.dedupe_exact_rows(spark, folder).count() <= distinct


def test_narrow_report_logs_its_audits(spark, medium, caplog):
    with caplog.at_level("INFO", logger=reports.__name__):
        reports.narrow_export_grant_report(spark, medium)
    audits = reports.narrow_export_audits(spark, medium)
    for record in caplog.records:
        if record.args[0].startswith("missing"):
            name, size, target = record.args
            assert spark.read.parquet(target).count() == size == audits[name].count() > 20
    logged = {record.args[0] for record in caplog.records}
    assert {"duplicate_rows", "stage_counts", "missing_code", "missing_income"} == logged


def test_junk_amounts_do_not_stop_the_grant_report(spark):
    rows = [("High income", 9 * 10**18), ("High income", 9 * 10**18), ("Low income", 5), ("Low income", None)]
    enriched = spark.createDataFrame(rows, "income_group string, grantamt long")
    found = [tuple(r)[:2] for r in grants_by_income_group(enriched).collect()]
    assert found == [("High income", None), ("Low income", 5)]
