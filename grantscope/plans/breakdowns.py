"""Breakdowns of enriched records by year, country, region and export fields.

Each job is one grouped aggregate over the enriched records (partial
aggregation runs before the shuffle), optionally followed by a window over the
aggregated rows, whose number is bounded by the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.operators.lineage import sized_for_broadcast
from grantscope.functions import percent_share, round_half_up_ratio
from grantscope.operators.report import with_share
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.sql import share_sql, with_enriched


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("records")


def grants_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Grant totals, records and name spellings per resolved country code."""
    # The income group is a function of the code, so it is a grouping key:
    # the aggregate then hashes instead of sorting every record.
    return (
        enriched_rows(spark, folder)
        .where(F.col("country_code").isNotNull())
        .groupBy("country_code", "income_group")
        .agg(
            _count(),
            F.count_distinct("countryname").alias("names"),
            F.sum("grantamt").alias("total_grant"),
        )
    )


def top_countries_by_grant(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The `k` country codes that receive the most grant money, ranked 1..k.

    `orderBy(...).limit(k)` keeps a top-k per task and merges them, so only
    k rows per task move.
    """
    top = (
        grants_by_country(spark, folder)
        .where(F.col("total_grant").isNotNull())
        .orderBy(F.col("total_grant").desc(), "country_code")
        .limit(k)
    )
    order = Window.orderBy(F.col("total_grant").desc(), "country_code")
    return top.select(
        F.row_number().over(order).alias("rank"), "country_code", "income_group", "total_grant"
    )


def rank_countries_within_income_group(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of country codes by grant money within their income group."""
    per_country = grants_by_country(spark, folder).where(
        F.col("income_group").isNotNull() & F.col("total_grant").isNotNull()
    )
    group = Window.partitionBy("income_group")
    order = group.orderBy(F.col("total_grant").desc())
    return per_country.select(
        "income_group",
        "country_code",
        "total_grant",
        F.dense_rank().over(order).alias("rank"),
        percent_share(F.col("total_grant"), F.sum("total_grant").over(group), 2).alias(
            "share_of_group_pct"
        ),
    )


def _approval_year() -> F.Column:
    return F.year("boardapprovaldate").alias("year")


def grants_by_approval_year(spark: SparkSession, folder: str) -> DataFrame:
    """Grant totals and records per approval year and income group."""
    return (
        enriched_rows(spark, folder)
        .groupBy(_approval_year(), "income_group")
        .agg(_count(), F.sum("grantamt").alias("total_grant"))
    )


def _yearly_grants(spark: SparkSession, folder: str) -> DataFrame:
    return (
        enriched_rows(spark, folder)
        .where(F.col("income_group").isNotNull() & F.col("boardapprovaldate").isNotNull())
        .groupBy("income_group", _approval_year())
        .agg(F.sum("grantamt").alias("total_grant"))
    )


def cumulative_grants_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of grant money per income group across approval years."""
    running = (
        Window.partitionBy("income_group")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    yearly = _yearly_grants(spark, folder).withColumn(
        "year_grant", F.coalesce(F.col("total_grant"), F.lit(0).cast("bigint"))
    )
    return yearly.select(
        "income_group",
        "year",
        "year_grant",
        F.sum("year_grant").over(running).alias("cumulative_grant"),
    )


def yoy_grant_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of grant money per income group."""
    by_year = Window.partitionBy("income_group").orderBy("year")
    yearly = cumulative_grants_by_year(spark, folder).select("income_group", "year", "year_grant")
    prev = F.when(
        F.lag("year").over(by_year) == F.col("year") - 1, F.lag("year_grant").over(by_year)
    )
    with_prev = yearly.withColumn("prev_year_grant", prev)
    growth = F.when(
        F.col("prev_year_grant").isNotNull() & (F.col("prev_year_grant") != 0),
        (F.col("year_grant").cast("double") - F.col("prev_year_grant").cast("double"))
        * F.lit(100.0)
        / F.col("prev_year_grant").cast("double"),
    )
    return with_prev.withColumn("growth_pct", growth)


def yearly_income_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each income group's share of the grant money approved in each year."""
    return with_share(_yearly_grants(spark, folder), "total_grant", "share_pct", "year").select(
        "year", "income_group", "total_grant", "share_pct"
    )


def grants_by_region_and_income(spark: SparkSession, folder: str) -> DataFrame:
    """Grant totals and records by metadata region and income group."""
    return (
        enriched_rows(spark, folder)
        .groupBy("region", "income_group")
        .agg(_count(), F.sum("grantamt").alias("total_grant"))
    )


def project_duration_by_income_group(spark: SparkSession, folder: str) -> DataFrame:
    """Planned length from approval to closing, in days, per income group."""
    days = F.datediff("closingdate", "boardapprovaldate")
    return (
        enriched_rows(spark, folder)
        .where(F.col("boardapprovaldate").isNotNull() & F.col("closingdate").isNotNull())
        .groupBy("income_group")
        .agg(
            _count(),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.avg(days).alias("avg_days"),
        )
    )


def date_range_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest approval and latest closing date per resolved country code."""
    return (
        enriched_rows(spark, folder)
        .where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            _count(),
            F.min("boardapprovaldate").alias("first_approval"),
            F.max("closingdate").alias("last_closing"),
        )
    )


def status_by_income_group(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct projects by raw status and income group."""
    return (
        enriched_rows(spark, folder)
        .groupBy("projectstatus", "income_group")
        .agg(_count(), F.count_distinct("pid").alias("distinct_pids"))
    )


def financing_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each financing source is named, and the grants of records naming it."""
    pieces = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("projectfinancialtype"), ","), lambda x: F.trim(x)),
            lambda x: x != F.lit(""),
        )
    )
    return (
        enriched_rows(spark, folder)
        .select(F.explode(pieces).alias("financing_type"), "grantamt")
        .groupBy("financing_type")
        .agg(_count(), F.sum("grantamt").alias("total_grant"))
    )


def lending_instrument_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Records and total commitments by lending instrument and income group."""
    return (
        enriched_rows(spark, folder)
        .groupBy("lendinginstr", "income_group")
        .agg(_count(), F.sum("curr_total_commit").alias("total_commit"))
    )


def sector_grants(spark: SparkSession, folder: str) -> DataFrame:
    """Grant money and records per sector named in any of the three sector fields."""
    sectors = F.array_distinct(
        F.filter(F.array("sector1", "sector2", "sector3"), lambda x: x.isNotNull())
    )
    return (
        enriched_rows(spark, folder)
        .select(F.explode(sectors).alias("sector"), "sector1", "grantamt")
        .groupBy("sector")
        .agg(
            _count(),
            F.count_if(F.col("sector") == F.col("sector1")).alias("primary_records"),
            F.sum("grantamt").alias("total_grant"),
        )
        .select("sector", "records", "primary_records", "total_grant")
    )


def theme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per theme and income group across both theme fields."""
    themes = F.array_distinct(F.filter(F.array("theme1", "theme2"), lambda x: x.isNotNull()))
    return (
        enriched_rows(spark, folder)
        .select(F.explode(themes).alias("theme"), "income_group")
        .groupBy("theme", "income_group")
        .agg(_count())
    )


def env_category_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Environmental assessment categories per metadata region, with shares."""
    counts = (
        enriched_rows(spark, folder)
        .groupBy("region", "envassesmentcategorycode")
        .agg(_count())
    )
    region_total = F.sum("records").over(Window.partitionBy("region"))
    return counts.withColumn(
        "share_pct", round_half_up_ratio(F.col("records") * F.lit(100), region_total, 1)
    )


def risk_rating_by_income(spark: SparkSession, folder: str) -> DataFrame:
    """Records and project cost per overall risk rating and income group."""
    return (
        enriched_rows(spark, folder)
        .groupBy("esrc_ovrl_risk_rate", "income_group")
        .agg(_count(), F.sum(F.col("curr_project_cost").cast("decimal(38,0)")).alias("total_cost"))
    )


def impute_income_from_region(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with a missing income group filled from their region's mode.

    The mode is the income group in most of the region's classified rows, ties
    to the smallest group. It is found with two small aggregates (counts per
    region and group, then the best per region) and joined back by region,
    null-safe so that rows without a region use the NULL region's mode.
    """
    rows = enriched_rows(spark, folder)
    counts = (
        rows.where(F.col("income_group").isNotNull())
        .groupBy("regionname", "income_group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most rows first, then the smallest group text: the minimum of (-n, group).
    best = counts.groupBy(F.col("regionname").alias("_mode_region")).agg(
        F.min_by(
            "income_group", F.struct((F.lit(0) - F.col("n")).alias("neg_n"), F.col("income_group"))
        ).alias("_mode"),
    )
    joined = rows.join(
        sized_for_broadcast(best.select("_mode_region", "_mode")),
        F.col("regionname").eqNullSafe(F.col("_mode_region")),
        "left",
    )
    return joined.select(
        "pid",
        "regionname",
        "countryname",
        "boardapprovaldate",
        "closingdate",
        "curr_project_cost",
        "curr_ibrd_commitment",
        "curr_ida_commitment",
        "curr_total_commit",
        "grantamt",
        "country_code",
        "income_group",
        F.coalesce("income_group", "_mode").alias("income_group_filled"),
        (F.col("income_group").isNull() & F.col("_mode").isNotNull()).alias("imputed"),
    )


# Checks of the jobs above, as DuckDB statements over the landed tables.
GRANTS_BY_COUNTRY_SQL = with_enriched(
    """SELECT country_code, any_value(income_group) AS income_group, count(*) AS records,
  count(DISTINCT countryname) AS names, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all WHERE country_code IS NOT NULL GROUP BY country_code"""
)

_BY_COUNTRY = GRANTS_BY_COUNTRY_SQL.replace("WITH ", "WITH by_country AS (WITH ", 1) + ")"

TOP_COUNTRIES_BY_GRANT_SQL = f"""{_BY_COUNTRY}
SELECT CAST(row_number() OVER (ORDER BY total_grant DESC, country_code) AS INTEGER) AS rank,
  country_code, income_group, total_grant
FROM by_country WHERE total_grant IS NOT NULL
ORDER BY total_grant DESC, country_code LIMIT 10"""

RANK_COUNTRIES_WITHIN_INCOME_GROUP_SQL = f"""{_BY_COUNTRY}
SELECT income_group, country_code, total_grant,
  CAST(dense_rank() OVER (PARTITION BY income_group ORDER BY total_grant DESC) AS INTEGER) AS rank,
  {share_sql('total_grant', 'sum(total_grant) OVER (PARTITION BY income_group)', 100)} AS share_of_group_pct
FROM by_country WHERE income_group IS NOT NULL AND total_grant IS NOT NULL"""

GRANTS_BY_APPROVAL_YEAR_SQL = with_enriched(
    """SELECT CAST(year(boardapprovaldate) AS INTEGER) AS year, income_group, count(*) AS records,
  CAST(sum(grantamt) AS BIGINT) AS total_grant FROM enriched_all GROUP BY ALL"""
)

_YEARLY = """, yearly AS (
  SELECT income_group, CAST(year(boardapprovaldate) AS INTEGER) AS year,
    CAST(sum(grantamt) AS BIGINT) AS total_grant
  FROM enriched_all WHERE income_group IS NOT NULL AND boardapprovaldate IS NOT NULL GROUP BY ALL)"""

CUMULATIVE_GRANTS_BY_YEAR_SQL = with_enriched(
    _YEARLY
    + """
SELECT income_group, year, coalesce(total_grant, 0) AS year_grant,
  CAST(sum(coalesce(total_grant, 0)) OVER (PARTITION BY income_group ORDER BY year) AS BIGINT)
    AS cumulative_grant
FROM yearly"""
)

YOY_GRANT_GROWTH_SQL = with_enriched(
    _YEARLY
    + """, y AS (SELECT income_group, year, coalesce(total_grant, 0) AS year_grant FROM yearly)
SELECT a.income_group, a.year, a.year_grant, b.year_grant AS prev_year_grant,
  CASE WHEN b.year_grant IS NULL OR b.year_grant = 0 THEN NULL
       ELSE (CAST(a.year_grant AS DOUBLE) - b.year_grant) * 100.0 / b.year_grant END AS growth_pct
FROM y a LEFT JOIN y b ON a.income_group = b.income_group AND b.year = a.year - 1"""
)

YEARLY_INCOME_SHARE_SQL = with_enriched(
    _YEARLY
    + f"""
SELECT year, income_group, total_grant,
  {share_sql('total_grant', 'sum(total_grant) OVER (PARTITION BY year)')} AS share_pct
FROM yearly"""
)

GRANTS_BY_REGION_AND_INCOME_SQL = with_enriched(
    """SELECT region, income_group, count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all GROUP BY ALL"""
)

PROJECT_DURATION_BY_INCOME_GROUP_SQL = with_enriched(
    """SELECT income_group, count(*) AS records,
  CAST(min(closingdate - boardapprovaldate) AS INTEGER) AS min_days,
  CAST(max(closingdate - boardapprovaldate) AS INTEGER) AS max_days,
  avg(closingdate - boardapprovaldate) AS avg_days
FROM enriched_all WHERE boardapprovaldate IS NOT NULL AND closingdate IS NOT NULL GROUP BY ALL"""
)

DATE_RANGE_BY_COUNTRY_SQL = with_enriched(
    """SELECT country_code, count(*) AS records, min(boardapprovaldate) AS first_approval,
  max(closingdate) AS last_closing
FROM enriched_all WHERE country_code IS NOT NULL GROUP BY ALL"""
)

STATUS_BY_INCOME_GROUP_SQL = with_enriched(
    """SELECT projectstatus, income_group, count(*) AS records, count(DISTINCT pid) AS distinct_pids
FROM enriched_all GROUP BY ALL"""
)

FINANCING_TYPE_MIX_SQL = with_enriched(
    """, pieces AS (
  SELECT DISTINCT rid, trim(piece, ' ') AS financing_type, grantamt FROM (
    SELECT row_number() OVER () AS rid, grantamt,
      unnest(string_split(projectfinancialtype, ',')) AS piece FROM enriched_all))
SELECT financing_type, count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM pieces WHERE financing_type <> '' GROUP BY ALL"""
)

LENDING_INSTRUMENT_BY_INCOME_SQL = with_enriched(
    """SELECT lendinginstr, income_group, count(*) AS records,
  CAST(sum(curr_total_commit) AS BIGINT) AS total_commit FROM enriched_all GROUP BY ALL"""
)

SECTOR_GRANTS_SQL = with_enriched(
    """, s AS (
  SELECT DISTINCT rid, sector, sector1, grantamt FROM (
    SELECT row_number() OVER () AS rid, sector1, grantamt,
      unnest([sector1, sector2, sector3]) AS sector FROM enriched_all) WHERE sector IS NOT NULL)
SELECT sector, count(*) AS records, count(*) FILTER (WHERE sector = sector1) AS primary_records,
  CAST(sum(grantamt) AS BIGINT) AS total_grant FROM s GROUP BY ALL"""
)

THEME_COUNTS_SQL = with_enriched(
    """, t AS (
  SELECT DISTINCT rid, theme, income_group FROM (
    SELECT row_number() OVER () AS rid, income_group, unnest([theme1, theme2]) AS theme
    FROM enriched_all) WHERE theme IS NOT NULL)
SELECT theme, income_group, count(*) AS records FROM t GROUP BY ALL"""
)

ENV_CATEGORY_BY_REGION_SQL = with_enriched(
    f""", c AS (SELECT region, envassesmentcategorycode, count(*) AS records FROM enriched_all GROUP BY ALL)
SELECT region, envassesmentcategorycode, records,
  {share_sql('records', 'sum(records) OVER (PARTITION BY region)')} AS share_pct FROM c"""
)

RISK_RATING_BY_INCOME_SQL = with_enriched(
    """SELECT esrc_ovrl_risk_rate, income_group, count(*) AS records,
  CAST(sum(curr_project_cost) AS DECIMAL(38,0)) AS total_cost FROM enriched_all GROUP BY ALL"""
)

IMPUTE_INCOME_FROM_REGION_SQL = with_enriched(
    """, counts AS (
  SELECT regionname, income_group, count(*) AS n FROM enriched_all
  WHERE income_group IS NOT NULL GROUP BY ALL),
modes AS (
  SELECT regionname, income_group AS mode FROM (
    SELECT *, row_number() OVER (PARTITION BY regionname ORDER BY n DESC, income_group) AS r
    FROM counts) WHERE r = 1)
SELECT e.pid, e.regionname, e.countryname, e.boardapprovaldate, e.closingdate, e.curr_project_cost,
  e.curr_ibrd_commitment, e.curr_ida_commitment, e.curr_total_commit, e.grantamt, e.country_code,
  e.income_group, coalesce(e.income_group, m.mode) AS income_group_filled,
  e.income_group IS NULL AND m.mode IS NOT NULL AS imputed
FROM enriched_all e LEFT JOIN modes m ON e.regionname IS NOT DISTINCT FROM m.regionname"""
)


def grants_by_lender_region_and_income(spark: SparkSession, folder: str) -> DataFrame:
    """Grants by the lender's region name against the metadata region and income group.

    Shows where the lender's region of a project and the metadata region of
    its resolved country disagree, and how much money sits in each cell.
    """
    return (
        enriched_rows(spark, folder)
        .groupBy("regionname", "region", "income_group")
        .agg(_count(), F.sum("grantamt").alias("total_grant"))
    )


GRANTS_BY_LENDER_REGION_AND_INCOME_SQL = with_enriched(
    """SELECT regionname, region, income_group, count(*) AS records,
  CAST(sum(grantamt) AS BIGINT) AS total_grant FROM enriched_all GROUP BY ALL"""
)
