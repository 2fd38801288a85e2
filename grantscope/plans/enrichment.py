"""Enrichment jobs over a table folder.

Each function takes a session and the folder holding the landed tables
(`projects.parquet`, `projects_narrow.parquet`, `export_files.parquet` and the
three dimensions) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators.enrich import (
    enrich,
    enriched_columns,
    enriched_narrow,
    enriched_wide,
    keep_records,
)
from grantscope.plans.sql import ENRICHED_COLUMNS, narrow_ctes, sql_amount, with_enriched
from grantscope.sources.schemas import AMOUNT_FIELDS, LOCATION_FIELDS
from grantscope.sources.tables import (
    DEFAULT_PROFILE,
    load_dimensions,
    read_projects,
    read_projects_narrow,
)


def enriched_rows(spark: SparkSession, folder: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Kept wide records, enriched, with every raw and helper column carried."""
    return enriched_wide(read_projects(spark, folder), load_dimensions(spark, folder), profile)


def enrich_projects(spark: SparkSession, folder: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Wide export records cleaned, resolved to country codes and given income groups.

    One row per kept record (preamble and rows without a country removed),
    repeats kept.
    """
    return enriched_columns(enriched_rows(spark, folder, profile))


def enrich_projects_narrow(
    spark: SparkSession, folder: str, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """Narrow, exporter-typed records enriched exactly like the wide ones."""
    dims = load_dimensions(spark, folder)
    return enriched_columns(enriched_narrow(read_projects_narrow(spark, folder), dims, profile))


def enrich_projects_decimal_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table with money as decimal(20,2), for exports that write separators and fractions."""
    kept = keep_records(read_projects(spark, folder))
    return enriched_columns(enrich(kept, load_dimensions(spark, folder), decimal_amounts=True))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first `n` enriched rows by landed file and record position.

    `orderBy(...).limit(n)` plans as a top-n per task followed by one small
    merge, so the preview never sorts the whole table.
    """
    rows = enriched_columns(enriched_rows(spark, folder), *LOCATION_FIELDS)
    return rows.orderBy(*LOCATION_FIELDS).limit(n)


def dedupe_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with exact repeats removed (NULLs compare equal).

    `distinct` deduplicates map-side before the shuffle, so a record copied
    many times costs one shuffled row per task.
    """
    return enrich_projects(spark, folder).distinct()


def sample_projects_by_income(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A repeatable Bernoulli sample of classified enriched rows, `fraction` per group.

    Each row is kept independently with probability `fraction`, decided by a
    hash of the seed and the record's location, so every row has the same
    chance and the same seed picks the same rows on any partitioning. Copies of
    one location are decided together and appear at most as often as landed.
    """
    rows = enriched_columns(enriched_rows(spark, folder), *LOCATION_FIELDS).where(
        F.col("income_group").isNotNull()
    )
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in LOCATION_FIELDS])
    # Map the 64-bit hash onto [0, 1) and keep rows below the fraction.
    unit = (F.pmod(draw, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
    return rows.where(unit < F.lit(fraction))


def register_views(
    spark: SparkSession, folder: str, profile: str = DEFAULT_PROFILE, prefix: str = ""
) -> list[str]:
    """Register the enriched tables as temporary views for `spark.sql`.

    Views: `enriched_projects` (wide records), `enriched_projects_narrow` and
    `country_name_map`, each optionally prefixed. They are lazy; every query
    against them plans from the landed tables.
    """
    from grantscope.operators.resolve import country_name_map

    dims = load_dimensions(spark, folder)
    views = {
        "enriched_projects": enriched_columns(
            enriched_rows(spark, folder, profile), *LOCATION_FIELDS
        ),
        "enriched_projects_narrow": enriched_columns(
            enriched_narrow(read_projects_narrow(spark, folder), dims, profile), *LOCATION_FIELDS
        ),
        "country_name_map": country_name_map(read_projects(spark, folder), dims),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


# Checks of the jobs above, as DuckDB statements over the landed tables.
ENRICH_PROJECTS_SQL = with_enriched(f"SELECT {ENRICHED_COLUMNS} FROM enriched_all")

ENRICH_PROJECTS_NARROW_SQL = f"WITH {narrow_ctes()}\nSELECT {ENRICHED_COLUMNS} FROM enriched_all"

PREVIEW_ROWS_SQL = with_enriched(
    f"SELECT {ENRICHED_COLUMNS}, file_id, record_no FROM enriched_all "
    "ORDER BY file_id, record_no LIMIT 20"
)

ENRICH_PROJECTS_DECIMAL_AMOUNTS_SQL = ENRICH_PROJECTS_SQL
for _amount in (f"k.{c}" for c in AMOUNT_FIELDS):
    ENRICH_PROJECTS_DECIMAL_AMOUNTS_SQL = ENRICH_PROJECTS_DECIMAL_AMOUNTS_SQL.replace(
        sql_amount(_amount),
        f"CASE WHEN regexp_full_match({_amount}, '-?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]+)?') "
        f"THEN TRY_CAST(replace({_amount}, ',', '') AS DECIMAL(20,2)) END",
    )

DEDUPE_EXACT_ROWS_SQL = with_enriched(f"SELECT DISTINCT {ENRICHED_COLUMNS} FROM enriched_all")
