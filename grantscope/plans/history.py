"""Current-state and change-history jobs over a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.operators import history
from grantscope.operators.enrich import keep_records
from grantscope.operators.report import with_share
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.jobs import fresh_target
from grantscope.plans.sql import ENRICHED_COLUMNS, share_sql, with_enriched
from grantscope.sources.schemas import ENRICHED_FIELDS, LOCATION_FIELDS
from grantscope.sources.sinks import target_state, write_files
from grantscope.sources.tables import (
    BROADCAST_ROW_LIMIT,
    read_export_files,
    read_projects,
)

STATE_FIELDS = [*ENRICHED_FIELDS, "exported_at", *LOCATION_FIELDS]


def bounded_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest, hinted for broadcast while its row count is bounded."""
    manifest = read_export_files(spark, folder)
    rows = manifest.count()
    return F.broadcast(manifest) if rows <= BROADCAST_ROW_LIMIT else manifest


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per project: its latest exported record, enriched, plus raw status."""
    candidates = history.with_export_time(
        enriched_rows(spark, folder), bounded_manifest(spark, folder)
    )
    return history.latest_per_key(
        candidates, "pid", history.ORDER_FIELDS, [*STATE_FIELDS, "projectstatus"]
    )


def merge_state(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge update candidates into a current-state table keyed by pid.

    Both sides carry the state columns plus `projectstatus`; the latest
    exported version of each pid wins. Merging is order-free and idempotent:
    applying the same updates again, or files in another order, gives the
    same table.
    """
    rows = updates if state is None else state.unionByName(updates)
    return history.latest_per_key(
        rows, "pid", history.ORDER_FIELDS, [*STATE_FIELDS, "projectstatus"]
    )


def state_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records with their export time, ready to merge into the state."""
    rows = history.with_export_time(enriched_rows(spark, folder), bounded_manifest(spark, folder))
    return rows.select(*STATE_FIELDS, "projectstatus")


def update_state_table(updates: DataFrame, target: str) -> None:
    """Merge `updates` into the current-state table at `target`, which may not exist yet."""
    spark = updates.sparkSession
    known = spark.read.parquet(target) if target_state(spark, target) == "complete" else None
    write_files(merge_state(known, updates), target, mode="overwrite")


def upsert_latest_project_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table: one row per project id, the latest exported version winning."""
    target = fresh_target(spark, "project-state")
    update_state_table(state_candidates(spark, folder), target)
    return spark.read.parquet(target).select(*STATE_FIELDS)


def grants_by_income_group_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The grant report counted once per project, from each project's latest version."""
    totals = (
        current_state(spark, folder)
        .where(F.col("income_group").isNotNull())
        .groupBy("income_group")
        .agg(F.count(F.lit(1)).alias("projects"), F.sum("grantamt").alias("total_grant"))
    )
    return with_share(totals, "total_grant", "share_pct")


def largest_projects_per_income_group(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The `k` largest projects by cost in each income group, from the current state.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most `k` rows per group.
    """
    order = Window.partitionBy("income_group").orderBy(
        F.col("curr_project_cost").desc(), F.col("pid")
    )
    ranked = (
        current_state(spark, folder)
        .where(F.col("income_group").isNotNull() & F.col("curr_project_cost").isNotNull())
        .withColumn("rank", F.row_number().over(order))
    )
    return ranked.where(F.col("rank") <= k).select(
        "income_group", "rank", "pid", "country_code", "curr_project_cost"
    )


def commitments_active_on_date(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2020, 6, 30)
) -> DataFrame:
    """Commitments of projects active on `as_of`, per income group."""
    day = F.lit(as_of)
    active = (
        current_state(spark, folder)
        .where(F.col("boardapprovaldate") <= day)
        .where(F.col("closingdate").isNull() | (F.col("closingdate") > day))
    )
    return active.groupBy("income_group").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("curr_total_commit").alias("total_commit"),
        F.sum("grantamt").alias("total_grant"),
    )


def overdue_active_projects(
    spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Projects whose latest record says 'Active' after their closing date."""
    day = F.lit(as_of)
    return (
        current_state(spark, folder)
        .where(F.col("projectstatus") == F.lit("Active"))
        .where(F.col("closingdate").isNotNull() & (F.col("closingdate") < day))
        .select(
            "pid",
            "country_code",
            "income_group",
            "closingdate",
            F.datediff(day, F.col("closingdate")).alias("days_overdue"),
        )
    )


def project_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's exported versions and the fields that changed between them."""
    kept = keep_records(read_projects(spark, folder)).select(
        "pid", *LOCATION_FIELDS, *history.CHANGE_FIELDS
    )
    versions = history.with_export_time(kept, bounded_manifest(spark, folder))
    return history.change_log(versions)


# Checks of the jobs above, as DuckDB statements over the landed tables.
_STATE = with_enriched(
    f""", cand AS (
  SELECT e.*, f.exported_at FROM enriched_all e LEFT JOIN export_files f ON e.file_id = f.file_id),
state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid
      ORDER BY exported_at DESC NULLS LAST, file_id DESC, record_no DESC) AS r FROM cand)
  WHERE r = 1)"""
)

UPSERT_LATEST_PROJECT_STATE_SQL = (
    f"{_STATE}\nSELECT {ENRICHED_COLUMNS}, timezone('UTC', exported_at) AS exported_at, "
    "file_id, record_no FROM state"
)

GRANTS_BY_INCOME_GROUP_LATEST_SQL = f"""{_STATE},
t AS (SELECT income_group, count(*) AS projects, CAST(sum(grantamt) AS BIGINT) AS total_grant
      FROM state WHERE income_group IS NOT NULL GROUP BY income_group)
SELECT income_group, projects, total_grant,
  {share_sql('total_grant', 'sum(total_grant) OVER ()')} AS share_pct FROM t"""

LARGEST_PROJECTS_PER_INCOME_GROUP_SQL = f"""{_STATE}
SELECT income_group, CAST(rank AS INTEGER) AS rank, pid, country_code, curr_project_cost FROM (
  SELECT *, row_number() OVER (PARTITION BY income_group ORDER BY curr_project_cost DESC, pid) AS rank
  FROM state WHERE income_group IS NOT NULL AND curr_project_cost IS NOT NULL) WHERE rank <= 3"""

COMMITMENTS_ACTIVE_ON_DATE_SQL = f"""{_STATE}
SELECT income_group, count(*) AS projects, CAST(sum(curr_total_commit) AS BIGINT) AS total_commit,
  CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM state WHERE boardapprovaldate <= DATE '2020-06-30'
  AND (closingdate IS NULL OR closingdate > DATE '2020-06-30') GROUP BY income_group"""

OVERDUE_ACTIVE_PROJECTS_SQL = f"""{_STATE}
SELECT pid, country_code, income_group, closingdate,
  CAST(DATE '2026-01-01' - closingdate AS INTEGER) AS days_overdue
FROM state WHERE projectstatus = 'Active' AND closingdate IS NOT NULL
  AND closingdate < DATE '2026-01-01'"""

_FIELDS = [
    "regionname",
    "countryname",
    "projectstatus",
    "boardapprovaldate",
    "closingdate",
    "curr_project_cost",
    "curr_ibrd_commitment",
    "curr_ida_commitment",
    "curr_total_commit",
    "grantamt",
]

PROJECT_CHANGE_LOG_SQL = f"""WITH v AS (
  SELECT p.*, f.exported_at FROM projects p LEFT JOIN export_files f ON p.file_id = f.file_id
  WHERE p.record_no > 3 AND p.countryname IS NOT NULL),
w AS (
  SELECT pid, exported_at, file_id, record_no,
    row_number() OVER o AS rn,
    list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER o THEN '{c}' END" for c in _FIELDS)}],
                lambda x: x IS NOT NULL) AS diff
  FROM v WINDOW o AS (PARTITION BY pid ORDER BY exported_at ASC NULLS FIRST, file_id, record_no)),
logged AS (
  SELECT pid, exported_at, file_id, record_no, CASE WHEN rn = 1 THEN []::VARCHAR[] ELSE diff END AS changed
  FROM w WHERE rn = 1 OR len(diff) > 0)
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY exported_at ASC NULLS FIRST, file_id, record_no)
  AS INTEGER) AS version_no, timezone('UTC', exported_at) AS exported_at, file_id, record_no, changed
FROM logged"""
