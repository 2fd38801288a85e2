"""Grant and commitment reports over the enriched rows of a table folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import parse_amount
from grantscope.operators import report
from grantscope.operators.enrich import enrich, enriched_narrow, keep_records
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.jobs import fresh_target
from grantscope.plans.sql import enriched_ctes, grant_report_sql, narrow_ctes, with_enriched
from grantscope.sources.sinks import write_files
from grantscope.sources.tables import (
    DEFAULT_PROFILE,
    PROFILES,
    load_dimensions,
    read_projects,
    read_projects_narrow,
)

log = logging.getLogger(__name__)


def grants_by_income_group(
    spark: SparkSession, folder: str, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """How much grant money goes to each income group, and its share of the total.

    Rows without an income group count in neither totals nor shares. Sorted by
    total ascending (NULL first), then group.
    """
    return report.grants_by_income_group(enriched_rows(spark, folder, profile))


def grants_by_income_group_all_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The grant report under each override profile side by side.

    A record's code and income group depend only on its spelling, so grants
    are first summed per spelling (partial aggregation, one row per spelling
    and task before the shuffle); the three profiles are then resolved over
    the distinct spellings only, never over the records.
    """
    dims = load_dimensions(spark, folder)
    per_name = (
        keep_records(read_projects(spark, folder))
        .groupBy("countryname")
        .agg(F.sum(parse_amount("grantamt")).alias("grantamt"))
    )
    rows = per_name.select(
        "countryname",
        "grantamt",
        F.explode(F.array(*[F.lit(p) for p in PROFILES])).alias("profile"),
    )
    enriched = enrich(rows, dims, typed=True, profile_col="profile")
    return report.grants_by_income_group(enriched, "profile")


def narrow_export_grant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Grant report over the narrow export, resolved with the notebook overrides.

    Row counts around each join are logged first. The names without a code and those without
    an income group are written to tables, whose folders and sizes are logged.
    """
    audits = narrow_export_audits(spark, folder)
    for name in ("duplicate_rows", "stage_counts"):
        for row in audits[name].collect():
            log.info("%s: %s", name, row.asDict())
    for name in ("missing_code", "missing_income"):
        target = fresh_target(spark, name.replace("_", "-"))
        write_files(audits[name], target)
        log.info("%s: %d names in %s", name, spark.read.parquet(target).count(), target)
    return audits["report"]


def commitments_by_income_group(spark: SparkSession, folder: str) -> DataFrame:
    """Records and the sums of all five money fields per income group."""
    return report.commitments_by_income_group(enriched_rows(spark, folder))


# Checks of the reports above, as DuckDB statements over the landed tables.
GRANTS_BY_INCOME_GROUP_SQL = (
    grant_report_sql(f"{enriched_ctes()}, rows AS (SELECT * FROM enriched_all)")
    + "\nORDER BY total_grant ASC NULLS FIRST, income_group"
)

GRANTS_BY_INCOME_GROUP_ALL_PROFILES_SQL = grant_report_sql(
    "rows AS ("
    + " UNION ALL ".join(
        f"SELECT * FROM (WITH {enriched_ctes(p)} "
        f"SELECT '{p}' AS profile, income_group, grantamt FROM enriched_all)"
        for p in PROFILES
    )
    + ")",
    ["profile"],
)

NARROW_EXPORT_GRANT_REPORT_SQL = (
    grant_report_sql(f"{narrow_ctes('notebook')}, rows AS (SELECT * FROM enriched_all)")
    + "\nORDER BY total_grant ASC NULLS FIRST, income_group"
)

COMMITMENTS_BY_INCOME_GROUP_SQL = with_enriched(
    """SELECT income_group, count(*) AS records,
  CAST(sum(curr_project_cost) AS DECIMAL(38,0)) AS curr_project_cost,
  CAST(sum(curr_ibrd_commitment) AS DECIMAL(38,0)) AS curr_ibrd_commitment,
  CAST(sum(curr_ida_commitment) AS DECIMAL(38,0)) AS curr_ida_commitment,
  CAST(sum(curr_total_commit) AS DECIMAL(38,0)) AS curr_total_commit,
  CAST(sum(grantamt) AS DECIMAL(38,0)) AS grantamt
FROM enriched_all GROUP BY income_group"""
)


def narrow_export_audits(
    spark: SparkSession, folder: str, profile: str = "notebook"
) -> dict[str, DataFrame]:
    """The checks run with the narrow grant report, as lazy DataFrames.

    `duplicate_rows`: total and distinct rows before and after the code join;
    `stage_counts`: rows landed, past the preamble, with a country, after each
    join; `missing_code` and `missing_income`: names left without a code or
    income group, with their records; `report`: the grant report itself.
    """
    from grantscope.operators import audit
    from grantscope.operators.enrich import clean_narrow
    from grantscope.sources.schemas import NARROW_FIELDS

    dims = load_dimensions(spark, folder)
    records = read_projects_narrow(spark, folder)
    duplicate_rows = audit.duplicate_row_counts(
        keep_records(records), dims, profile, fields=NARROW_FIELDS
    )
    enriched = enriched_narrow(records, dims, profile)
    return {
        "duplicate_rows": duplicate_rows,
        "stage_counts": audit.stage_counts(clean_narrow(records), dims, profile),
        "missing_code": enriched.where(F.col("country_code").isNull())
        .groupBy("countryname")
        .agg(F.count(F.lit(1)).alias("records")),
        "missing_income": enriched.where(F.col("income_group").isNull())
        .groupBy("countryname", "country_code", audit.missing_income_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("records")),
        "report": report.grants_by_income_group(enriched),
    }
