"""One register of projects from both export layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators.enrich import enriched_narrow, enriched_wide
from grantscope.operators.history import ORDER_FIELDS, with_export_time
from grantscope.plans.history import bounded_manifest
from grantscope.plans.jobs import fresh_target
from grantscope.plans.sql import ENRICHED_COLUMNS, enriched_ctes, narrow_ctes
from grantscope.sources.schemas import AMOUNT_FIELDS, DATE_FIELDS, ENRICHED_FIELDS, LOCATION_FIELDS
from grantscope.sources.sinks import write_files
from grantscope.sources.tables import load_dimensions, read_projects, read_projects_narrow

#: Fields that an older record may fill in. The country always follows the latest record.
FILLED_FIELDS = ["regionname", *DATE_FIELDS, *AMOUNT_FIELDS]


def unified(records: DataFrame) -> DataFrame:
    """One row per `pid` of enriched records with `exported_at` and `is_wide`, gaps filled from older ones.

    Of records exported together, the larger file and record number count as later, then the wide layout.
    Each value is a maximum over the record order, so neither the order of files nor repeated loads matter,
    and a project with very many records is reduced before the shuffle.
    """
    order = [*ORDER_FIELDS, "is_wide"]
    latest = F.max(F.struct(*order, "countryname", "country_code", "income_group", *FILLED_FIELDS))
    known = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*order, c)))[c].alias(c) for c in FILLED_FIELDS
    ]
    is_filled = [F.when(F.col(f"latest.{c}").isNull() & F.col(c).isNotNull(), F.lit(c)) for c in FILLED_FIELDS]
    merged = records.where(F.col("pid").isNotNull()).groupBy("pid").agg(latest.alias("latest"), *known)
    return merged.select(
        *[c if c in ["pid", *FILLED_FIELDS] else f"latest.{c}" for c in ENRICHED_FIELDS],
        *[f"latest.{c}" for c in ORDER_FIELDS],
        F.array_compact(F.array(*is_filled)).alias("filled"),
    )


def write_register(spark: SparkSession, folder: str, target: str) -> None:
    """Write the register to `target/projects` and kept records without a project id to `target/without_pid`."""
    dims = load_dimensions(spark, folder)
    columns = [*ENRICHED_FIELDS, *LOCATION_FIELDS]
    wide = enriched_wide(read_projects(spark, folder), dims).select(*columns, F.lit(True).alias("is_wide"))
    narrow = enriched_narrow(read_projects_narrow(spark, folder), dims).select(*columns, F.lit(False).alias("is_wide"))
    records = with_export_time(wide.unionByName(narrow), bounded_manifest(spark, folder))
    write_files(unified(records), f"{target}/projects")
    write_files(records.where(F.col("pid").isNull()), f"{target}/without_pid")


def unified_project_register(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register of a table folder and return it."""
    target = fresh_target(spark, "register")
    write_register(spark, folder, target)
    return spark.read.parquet(f"{target}/projects")


# Check of the register, as a DuckDB statement over the landed tables.
_LATEST = "PARTITION BY pid ORDER BY exported_at DESC NULLS LAST, file_id DESC, record_no DESC, is_wide DESC"
_KNOWN = ", ".join(
    f"first_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS known_{c}"
    for c in FILLED_FIELDS
)
_GAPS = ", ".join(f"CASE WHEN {c} IS NULL AND known_{c} IS NOT NULL THEN '{c}' END" for c in FILLED_FIELDS)
_VALUES = ", ".join(f"known_{c} AS {c}" if c in FILLED_FIELDS else c for c in ENRICHED_FIELDS)
UNIFIED_PROJECT_REGISTER_SQL = f"""WITH wide AS (WITH {enriched_ctes()}
  SELECT {ENRICHED_COLUMNS}, file_id, record_no, true AS is_wide FROM enriched_all),
narrow AS (WITH {narrow_ctes()} SELECT {ENRICHED_COLUMNS}, file_id, record_no, false AS is_wide FROM enriched_all),
records AS (SELECT r.*, timezone('UTC', exported_at) AS exported_at
  FROM (FROM wide UNION ALL FROM narrow) r LEFT JOIN export_files USING (file_id) WHERE pid IS NOT NULL),
ranked AS (SELECT *, row_number() OVER w AS place, {_KNOWN.replace('(w ROWS', f'({_LATEST} ROWS')}
  FROM records WINDOW w AS ({_LATEST}))
SELECT {_VALUES}, exported_at, file_id, record_no, list_filter([{_GAPS}], lambda x: x IS NOT NULL) AS filled
FROM ranked WHERE place = 1"""
