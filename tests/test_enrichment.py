"""Enrichment and the grant reports against independent SQL statements."""

from __future__ import annotations

import pytest

from grantscope.plans import enrichment, reports
from tests.compare import assert_same

CASES = [
    (enrichment.enrich_projects, enrichment.ENRICH_PROJECTS_SQL, False),
    (enrichment.enrich_projects_narrow, enrichment.ENRICH_PROJECTS_NARROW_SQL, False),
    (enrichment.preview_rows, enrichment.PREVIEW_ROWS_SQL, True),
    (enrichment.dedupe_exact_rows, enrichment.DEDUPE_EXACT_ROWS_SQL, False),
    (reports.grants_by_income_group, reports.GRANTS_BY_INCOME_GROUP_SQL, True),
    (
        reports.grants_by_income_group_all_profiles,
        reports.GRANTS_BY_INCOME_GROUP_ALL_PROFILES_SQL,
        False,
    ),
    (reports.narrow_export_grant_report, reports.NARROW_EXPORT_GRANT_REPORT_SQL, True),
    (reports.commitments_by_income_group, reports.COMMITMENTS_BY_INCOME_GROUP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


def test_enrichment_keeps_every_kept_record(spark, medium):
    from grantscope.operators.enrich import keep_records
    from grantscope.sources.tables import read_projects

    kept = keep_records(read_projects(spark, medium)).count()
    assert enrichment.enrich_projects(spark, medium).count() == kept


def test_report_plus_unclassified_equals_all_grants(spark, medium):
    from pyspark.sql import functions as F

    rows = enrichment.enrich_projects(spark, medium)
    everything = rows.agg(F.sum("grantamt")).first()[0]
    unclassified = rows.where(F.col("income_group").isNull()).agg(F.sum("grantamt")).first()[0]
    report = reports.grants_by_income_group(spark, medium).agg(F.sum("total_grant")).first()[0]
    assert report + (unclassified or 0) == everything


def test_views_answer_sql(spark, medium):
    names = enrichment.register_views(spark, medium, prefix="t_")
    assert names == ["t_enriched_projects", "t_enriched_projects_narrow", "t_country_name_map"]
    by_sql = spark.sql(
        "SELECT income_group, sum(grantamt) AS total_grant FROM t_enriched_projects "
        "WHERE income_group IS NOT NULL GROUP BY income_group"
    )
    report = reports.grants_by_income_group(spark, medium).select("income_group", "total_grant")
    assert sorted(by_sql.collect()) == sorted(report.collect())
