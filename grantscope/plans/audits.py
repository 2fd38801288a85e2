"""Audit jobs over a table folder: repeats, lost rows and unmatched keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import audit
from grantscope.operators.enrich import PREAMBLE_RECORDS, keep_records, skip_preamble
from grantscope.plans.enrichment import enriched_rows
from grantscope.plans.sql import (
    ALIASES_CTE,
    AMOUNTS,
    overrides_cte,
    sql_amount,
    sql_date,
    with_enriched,
)
from grantscope.sources.schemas import METADATA_DDL, REGISTRY_DDL, WIDE_FIELDS
from grantscope.sources.tables import load_dimensions, read_projects, read_table


def audit_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Total against distinct rows, before and after the code join; nothing removed."""
    kept = keep_records(read_projects(spark, folder))
    return audit.duplicate_row_counts(kept, load_dimensions(spark, folder))


def audit_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the batch job, to expose lost or multiplied records."""
    return audit.stage_counts(read_projects(spark, folder), load_dimensions(spark, folder))


def audit_missing_code(spark: SparkSession, folder: str) -> DataFrame:
    """Names still without a code after overrides, with their records and grants."""
    return (
        enriched_rows(spark, folder)
        .where(F.col("country_code").isNull())
        .groupBy("countryname")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("grantamt").alias("total_grant"))
    )


def audit_missing_income(spark: SparkSession, folder: str) -> DataFrame:
    """Names that end without an income group, and why."""
    return (
        enriched_rows(spark, folder)
        .where(F.col("income_group").isNull())
        .groupBy("countryname", "country_code", audit.missing_income_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unclassified_grants_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Grant money the report leaves out, by why the record has no income group."""
    return (
        enriched_rows(spark, folder)
        .where(F.col("income_group").isNull())
        .groupBy(audit.missing_income_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("grantamt").alias("total_grant"))
    )


def grants_to_groups_vs_economies(spark: SparkSession, folder: str) -> DataFrame:
    """Grant money to single economies, multi-country aggregates and unknown codes."""
    target = (
        F.when(F.col("country_code").isNull(), F.lit("no_code"))
        .when(~F.col("has_metadata"), F.lit("no_metadata"))
        .when(F.col("region").isNotNull(), F.lit("economy"))
        .otherwise(F.lit("aggregate"))
    )
    return (
        enriched_rows(spark, folder)
        .groupBy(target.alias("target"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("grantamt").alias("total_grant"))
    )


def income_coverage_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records that receive an income group, per lender region name."""
    from grantscope.functions import round_half_up_ratio

    counts = (
        enriched_rows(spark, folder)
        .groupBy("regionname")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("country_code").alias("with_code"),
            F.count("income_group").alias("with_income"),
        )
    )
    return counts.withColumn(
        "coverage_pct",
        round_half_up_ratio(F.col("with_income") * F.lit(100), F.col("records"), 1),
    )


def rows_without_country(spark: SparkSession, folder: str) -> DataFrame:
    """Records past the preamble that lack a country name, traceable to their file."""
    return (
        read_projects(spark, folder)
        .where((F.col("record_no") > F.lit(PREAMBLE_RECORDS)) & F.col("countryname").isNull())
        .select("pid", "regionname", "file_id", "record_no", "grantamt")
    )


def amount_overflow_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Money values too large for a 32-bit field, one row per record and field."""
    return audit.amount_overflows(keep_records(read_projects(spark, folder)))


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose total commitment differs from IBRD plus IDA."""
    return audit.inconsistent_totals(keep_records(read_projects(spark, folder))).select(
        "pid",
        "file_id",
        "record_no",
        "curr_total_commit",
        "curr_ibrd_commitment",
        "curr_ida_commitment",
        "difference",
    )


def within_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Records written more than once inside the same export file."""
    return audit.repeats_within_file(read_projects(spark, folder))


def pid_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Project ids that the exports carry in two or more different versions."""
    return audit.pid_versions(keep_records(read_projects(spark, folder)))


# Checks of the jobs above, as DuckDB statements over the landed tables.
_KEPT = "kept AS (SELECT * FROM projects WHERE record_no > 3 AND countryname IS NOT NULL)"
_VERSION = (
    "pid, regionname, countryname, boardapprovaldate, closingdate, curr_project_cost, "
    "curr_ibrd_commitment, curr_ida_commitment, curr_total_commit, grantamt"
)

AUDIT_DUPLICATE_ROWS_SQL = f"""WITH {_KEPT},{overrides_cte()},{ALIASES_CTE},
coded AS (SELECT {_VERSION}, coalesce(ov.ov_code, al.alias_code) AS country_code
  FROM kept k LEFT JOIN ov ON k.countryname = ov.ov_name LEFT JOIN al ON lower(k.countryname) = al.alias)
SELECT 'before_join' AS stage, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_VERSION} FROM coded)) AS distinct_rows FROM coded
UNION ALL
SELECT 'after_join', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT {_VERSION}, country_code FROM coded)) FROM coded"""

AUDIT_STAGE_COUNTS_SQL = with_enriched(
    """, counts AS (SELECT
  (SELECT count(*) FROM projects) AS landed,
  (SELECT count(*) FROM projects WHERE record_no > 3) AS after_preamble,
  (SELECT count(*) FROM kept) AS after_null_filter,
  (SELECT count(*) FROM coded) AS after_code_join,
  (SELECT count(*) FROM enriched_all) AS after_income_join,
  (SELECT count(country_code) FROM enriched_all) AS with_code,
  (SELECT count(income_group) FROM enriched_all) AS with_income)
SELECT stage, rows FROM counts UNPIVOT (rows FOR stage IN
  (landed, after_preamble, after_null_filter, after_code_join, after_income_join, with_code, with_income))"""
)

AUDIT_MISSING_CODE_SQL = with_enriched(
    """SELECT countryname, count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all WHERE country_code IS NULL GROUP BY countryname"""
)

_REASON = (
    "CASE WHEN country_code IS NULL THEN 'no_code' WHEN NOT has_metadata THEN 'no_metadata' "
    "ELSE 'no_income_group' END"
)

AUDIT_MISSING_INCOME_SQL = with_enriched(
    f"""SELECT countryname, country_code, {_REASON} AS reason, count(*) AS records
FROM enriched_all WHERE income_group IS NULL GROUP BY ALL"""
)

UNCLASSIFIED_GRANTS_BY_REASON_SQL = with_enriched(
    f"""SELECT {_REASON} AS reason, count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all WHERE income_group IS NULL GROUP BY ALL"""
)

GRANTS_TO_GROUPS_VS_ECONOMIES_SQL = with_enriched(
    """SELECT CASE WHEN country_code IS NULL THEN 'no_code' WHEN NOT has_metadata THEN 'no_metadata'
  WHEN region IS NOT NULL THEN 'economy' ELSE 'aggregate' END AS target,
  count(*) AS records, CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all GROUP BY ALL"""
)

INCOME_COVERAGE_BY_REGION_SQL = with_enriched(
    """SELECT regionname, count(*) AS records, count(country_code) AS with_code,
  count(income_group) AS with_income,
  CAST((count(income_group) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS coverage_pct
FROM enriched_all GROUP BY regionname"""
)

ROWS_WITHOUT_COUNTRY_SQL = """SELECT pid, regionname, file_id, record_no, grantamt FROM projects
WHERE record_no > 3 AND countryname IS NULL"""

_AMOUNT_CELLS = "\n  UNION ALL ".join(
    f"SELECT pid, file_id, record_no, '{c}' AS \"column\", {sql_amount(c)} AS amount FROM kept"
    for c in AMOUNTS
)

AMOUNT_OVERFLOW_ROWS_SQL = f"""WITH {_KEPT}
SELECT pid, file_id, record_no, "column", amount FROM (
  {_AMOUNT_CELLS}
) WHERE amount > 2147483647"""

AMOUNT_CONSISTENCY_CHECK_SQL = f"""WITH {_KEPT}, typed AS (
  SELECT pid, file_id, record_no, {sql_amount('curr_total_commit')} AS curr_total_commit,
    {sql_amount('curr_ibrd_commitment')} AS curr_ibrd_commitment,
    {sql_amount('curr_ida_commitment')} AS curr_ida_commitment FROM kept)
SELECT pid, file_id, record_no, curr_total_commit, curr_ibrd_commitment, curr_ida_commitment,
  TRY_CAST(CAST(curr_total_commit AS HUGEINT)
           - (CAST(curr_ibrd_commitment AS HUGEINT) + curr_ida_commitment) AS BIGINT) AS difference
FROM typed WHERE curr_total_commit IS NOT NULL AND curr_ibrd_commitment IS NOT NULL
  AND curr_ida_commitment IS NOT NULL
  AND CAST(curr_total_commit AS HUGEINT) <> CAST(curr_ibrd_commitment AS HUGEINT) + curr_ida_commitment"""

_WIDE = (
    "pid, regionname, countryname, projectstatus, project_name, pdo, impagency, cons_serv_reqd_ind, "
    "url, boardapprovaldate, closingdate, projectfinancialtype, curr_project_cost, "
    "curr_ibrd_commitment, curr_ida_commitment, curr_total_commit, grantamt, borrower, lendinginstr, "
    "envassesmentcategorycode, esrc_ovrl_risk_rate, sector1, sector2, sector3, theme1, theme2"
)

WITHIN_FILE_REPEATS_SQL = f"""SELECT min(pid) AS pid, file_id, count(DISTINCT record_no) AS copies,
  min(record_no) AS first_record_no
FROM projects WHERE record_no > 3 GROUP BY file_id, {_WIDE}
HAVING count(DISTINCT record_no) >= 2"""

PID_VERSIONS_SQL = f"""WITH {_KEPT}
SELECT pid, count(*) AS records, count(DISTINCT ({_VERSION})) AS versions,
  count(DISTINCT file_id) AS files
FROM kept GROUP BY pid HAVING count(DISTINCT ({_VERSION})) >= 2"""


def unresolved_grants_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: kept records and grant money whose country resolves to no code.

    Points at the exports whose spellings need new overrides; files without
    unresolved records do not appear.
    """
    return (
        enriched_rows(spark, folder)
        .where(F.col("country_code").isNull())
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("countryname").alias("names"),
            F.sum("grantamt").alias("total_grant"),
        )
    )


UNRESOLVED_GRANTS_BY_FILE_SQL = with_enriched(
    """SELECT file_id, count(*) AS records, count(DISTINCT countryname) AS names,
  CAST(sum(grantamt) AS BIGINT) AS total_grant
FROM enriched_all WHERE country_code IS NULL GROUP BY file_id"""
)


def infer_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """How full each text field of exports, country metadata and registry is, and which type fits it."""
    tables = {
        "projects": skip_preamble(read_projects(spark, folder)).select(*WIDE_FIELDS),
        "country_metadata": read_table(spark, folder, "country_metadata"),
        "iso_registry": read_table(spark, folder, "iso_registry"),
    }
    found = [
        audit.field_types(df, df.columns).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, found)


def _field_type_sql(table: str, field: str, where: str = "") -> str:
    filled = f"count(nullif({field}, ''))"
    whole = f"count(*) FILTER ({field} <> '' AND CAST(TRY_CAST({field} AS BIGINT) AS VARCHAR) = {field})"
    dates = f"count({sql_date(field)})"
    return f"""SELECT '{table}' AS table_name, '{field}' AS field, count(*) AS records, {filled} AS filled,
  count(DISTINCT nullif({field}, '')) AS distinct_values, {whole} AS whole_numbers, {dates} AS dates,
  CASE WHEN {filled} = 0 THEN 'string' WHEN {whole} = {filled} THEN 'bigint'
    WHEN {dates} = {filled} THEN 'date' ELSE 'string' END AS inferred_type FROM {table} {where}"""


INFER_FIELD_TYPES_SQL = "\nUNION ALL ".join(
    [_field_type_sql("projects", f, "WHERE record_no > 3") for f in WIDE_FIELDS]
    + [
        _field_type_sql(table, field.split()[0])
        for table, ddl in (("country_metadata", METADATA_DDL), ("iso_registry", REGISTRY_DDL))
        for field in ddl.split(", ")
    ]
)
