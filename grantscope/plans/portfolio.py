"""Reports over the current state of the portfolio: subtotals, restated months, double registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.functions import alias_key, utc_month
from grantscope.operators.history import ORDER_FIELDS, latest_per_key, with_export_time
from grantscope.operators.lineage import checkpointed
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.history import bounded_manifest
from grantscope.plans.sql import with_enriched
from grantscope.sources.tables import read_export_files

DIMENSIONS = ["region", "income_group", "country_code", "approval_year"]


def _money(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,0)")).cast("decimal(38,0)")


def _state(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """`columns` of each project's latest exported record."""
    rows = with_export_time(enriched_rows(spark, folder), bounded_manifest(spark, folder))
    return latest_per_key(rows, "pid", ORDER_FIELDS, columns)


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and money for every combination of region, income group, country and approval year.

    Projects are summed once per full combination; the subtotals are built from those few rows.
    """
    state = _state(spark, folder, ["region", "income_group", "country_code", "boardapprovaldate", "curr_total_commit", "grantamt"])
    combined = (
        state.withColumn("approval_year", F.year("boardapprovaldate"))
        .groupBy(*DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("n"),
            _money("curr_total_commit").alias("commit"),
            _money("grantamt").alias("grant"),
        )
    )
    used = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    return (
        combined.cube(*DIMENSIONS)
        .agg(
            used.alias("grouped_by"),
            F.sum("n").alias("projects"),
            _money("commit").alias("total_commit"),
            _money("grant").alias("total_grant"),
        )
        .select("grouped_by", *DIMENSIONS, "projects", "total_commit", "total_grant")
    )


def possible_double_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Project names that several project ids of one country share, and the grants that may count twice.

    Names are compared in lower case with every run of white space as one blank.
    """
    blank = F.regexp_replace(alias_key("project_name"), r"[ \t\r\n]+", " ")
    state = _state(spark, folder, ["country_code", "project_name", "grantamt"])
    named = state.select("pid", "country_code", "grantamt", F.trim(blank).alias("match_name"))
    excess = F.col("total") - F.col("largest")
    return (
        named.where("pid IS NOT NULL AND country_code IS NOT NULL AND match_name <> ''")
        .groupBy("country_code", "match_name")
        .agg(
            F.array_sort(F.collect_list("pid")).alias("pids"),
            _money("grantamt").alias("total"),
            F.max("grantamt").alias("largest"),
        )
        .where(F.size("pids") > 1)
        .select(
            "country_code",
            "match_name",
            "pids",
            F.col("total").try_cast("bigint").alias("total_grant"),
            excess.try_cast("bigint").alias("excess_grant"),
        )
    )


def grant_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """The grant report at each month end, with what new projects and later revisions changed.

    A project's versions are first reduced to the best one per month of arrival. A version is current
    from its month until a later export takes its place, so it enters the sums of one month and leaves
    them in another; running sums over these few changes give every month without rebuilding it.
    """
    files = read_export_files(spark, folder).where("layout = 'wide'")
    arrival = files.select("file_id", "exported_at", utc_month("arrived_at").alias("month"))
    payload = F.struct(*[F.col(c) for c in ORDER_FIELDS], "income_group", "grantamt")
    best = (
        enriched_rows(spark, folder)
        .select("pid", "file_id", "record_no", "income_group", "grantamt")
        .join(arrival, "file_id")
        .groupBy("pid", "month")
        .agg(F.max(payload).alias("version"))
    )
    by_month = Window.partitionBy("pid").orderBy("month")
    spans = best.select(
        "month",
        F.max("version").over(by_month).alias("new"),
        F.max("version").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
    ).where("old IS NULL OR new > old")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    grant = {k: F.coalesce(F.col(f"{k}.grantamt").cast("decimal(38,0)"), F.lit(0)) for k in ("new", "old")}
    entry = F.struct(
        F.col("new.income_group").alias("income_group"),
        one.alias("projects"),
        grant["new"].cast("decimal(38,0)").alias("amount"),
        F.when(F.col("old").isNull(), grant["new"]).otherwise(F.lit(0)).cast("decimal(38,0)").alias("first"),
    )
    leaving = F.struct(
        F.col("old.income_group").alias("income_group"),
        (-one).alias("projects"),
        (-grant["old"]).cast("decimal(38,0)").alias("amount"),
        none.cast("decimal(38,0)").alias("first"),
    )
    changes = checkpointed(
        spans.select("month", F.explode(F.array(entry, F.when(F.col("old").isNotNull(), leaving))).alias("c"))
        .where("c.income_group IS NOT NULL")
        .groupBy("month", "c.income_group")
        .agg(*[F.sum(f"c.{c}").alias(c) for c in ("projects", "amount", "first")])
    )
    first, last = arrival.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = changes.select("income_group").distinct().withColumn("month", F.explode(months))
    so_far = Window.partitionBy("income_group").orderBy("month")
    totals = grid.join(changes, ["income_group", "month"], "left").select(
        "month",
        "income_group",
        F.coalesce(F.sum("projects").over(so_far), none).alias("projects"),
        F.coalesce(F.sum("amount").over(so_far), none).alias("total"),
        F.coalesce("first", none).alias("first"),
        F.coalesce("amount", none).alias("change"),
    )
    return (
        totals.withColumn("before", F.lag("projects", 1, 0).over(so_far))
        .where("projects > 0 OR before > 0")
        .select(
            "month",
            "income_group",
            "projects",
            F.col("total").try_cast("bigint").alias("total_grant"),
            F.col("first").try_cast("bigint").alias("new_grant"),
            (F.col("change") - F.col("first")).try_cast("bigint").alias("restated_grant"),
        )
    )


# Checks of the reports above, as DuckDB statements over the landed tables.
_VERSIONS = "versions AS (SELECT e.*, f.exported_at, f.arrived_at, f.layout FROM enriched_all e LEFT JOIN export_files f USING (file_id))"
_FIRST = "ORDER BY exported_at DESC NULLS LAST, file_id DESC, record_no DESC) = 1"
_STATE = f"{_VERSIONS}, state AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY pid {_FIRST})"

PORTFOLIO_TOTALS_SQL = with_enriched(
    f""", {_STATE}
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END,
    CASE WHEN grouping(income_group) = 0 THEN 'income_group' END,
    CASE WHEN grouping(country_code) = 0 THEN 'country_code' END,
    CASE WHEN grouping(approval_year) = 0 THEN 'approval_year' END) AS grouped_by,
  region, income_group, country_code, approval_year, count(*) AS projects,
  sum(curr_total_commit) AS total_commit, sum(grantamt) AS total_grant
FROM (SELECT *, CAST(year(boardapprovaldate) AS INTEGER) AS approval_year FROM state)
GROUP BY CUBE (region, income_group, country_code, approval_year)"""
)

POSSIBLE_DOUBLE_REGISTRATIONS_SQL = with_enriched(
    f""", {_STATE}
SELECT country_code, match_name, list_sort(list(pid)) AS pids, CAST(sum(grantamt) AS BIGINT) AS total_grant,
  CAST(sum(grantamt) - max(grantamt) AS BIGINT) AS excess_grant
FROM (SELECT *, trim(regexp_replace(lower(project_name), '[ \\t\\r\\n]+', ' ', 'g')) AS match_name FROM state)
WHERE pid IS NOT NULL AND country_code IS NOT NULL AND match_name <> ''
GROUP BY country_code, match_name HAVING count(*) > 1"""
)

# Every month is rebuilt from all versions that had arrived.
GRANT_REPORT_RESTATEMENTS_SQL = with_enriched(
    f""", {_VERSIONS},
wide AS (SELECT date_trunc('month', timezone('UTC', arrived_at)) AS m FROM export_files WHERE layout = 'wide'),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM wide),
states AS (SELECT month, pid, income_group, coalesce(grantamt, 0) AS grantamt
  FROM months JOIN versions ON layout = 'wide' AND timezone('UTC', arrived_at) < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, pid {_FIRST}),
fresh AS (SELECT s.*, p.month IS NULL AS is_new FROM states s LEFT JOIN states p
  ON p.month = s.month - INTERVAL 1 MONTH AND p.pid IS NOT DISTINCT FROM s.pid),
t AS (SELECT month, income_group, count(*) AS projects, sum(grantamt) AS total,
  sum(CASE WHEN is_new THEN grantamt ELSE 0 END) AS fresh FROM fresh WHERE income_group IS NOT NULL GROUP BY ALL),
grid AS (SELECT month, income_group FROM months, (SELECT DISTINCT income_group FROM t)),
g AS (SELECT month, income_group, coalesce(projects, 0) AS projects, coalesce(total, 0) AS total, coalesce(fresh, 0) AS fresh
  FROM grid LEFT JOIN t USING (month, income_group)),
w AS (SELECT *, lag(projects, 1, 0) OVER o AS before, lag(total, 1, 0) OVER o AS earlier
  FROM g WINDOW o AS (PARTITION BY income_group ORDER BY month))
SELECT month, income_group, projects, CAST(total AS BIGINT) AS total_grant, CAST(fresh AS BIGINT) AS new_grant,
  CAST(total - fresh - earlier AS BIGINT) AS restated_grant FROM w WHERE projects > 0 OR before > 0"""
)
