"""Sketch-based summaries: distinct counts, quantiles and heavy spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators.enrich import keep_records
from grantscope.plans.enrichment import enriched_rows
from grantscope.sources.tables import read_projects

# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_names_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct country spellings and projects per lender region.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per region and task whatever the number of records.
    """
    return (
        keep_records(read_projects(spark, folder))
        .groupBy("regionname")
        .agg(
            F.approx_count_distinct("countryname", DISTINCT_RSD).alias("approx_names"),
            F.approx_count_distinct("pid", DISTINCT_RSD).alias("approx_pids"),
        )
    )


def approx_grant_quantiles_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of grants per income group."""
    q = F.percentile_approx("grantamt", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        enriched_rows(spark, folder)
        .where(F.col("income_group").isNotNull() & F.col("grantamt").isNotNull())
        .groupBy("income_group")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "income_group",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_country_names(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Country spellings holding at least `share` of kept records, with their counts.

    Spellings are few next to records, so the counts are exact: a partial
    aggregate per task, then one row per spelling; the share is taken of the
    number of records, counted beforehand.
    """
    counts = (
        keep_records(read_projects(spark, folder))
        .groupBy("countryname")
        .agg(F.count(F.lit(1)).alias("approx_records"))
    )
    total = keep_records(read_projects(spark, folder)).count()
    return counts.where(F.col("approx_records") >= F.lit(share * total))


# Check of the heavy-spelling report, as a DuckDB statement over the landed tables
# (the counts here are exact, so they equal the exact statement).
APPROX_HEAVY_COUNTRY_NAMES_SQL = """WITH c AS (
  SELECT countryname, count(*) AS approx_records FROM projects
  WHERE record_no > 3 AND countryname IS NOT NULL GROUP BY countryname)
SELECT countryname, approx_records FROM c
WHERE approx_records >= 0.01 * (SELECT sum(approx_records) FROM c)"""
