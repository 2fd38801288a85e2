"""Landing checks: file arrival, per-file validation and quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.functions import amount_is_bad, date_is_bad, utc_month
from grantscope.operators.enrich import PREAMBLE_RECORDS, enrich
from grantscope.plans.jobs import fresh_target
from grantscope.plans.sql import sql_amount, sql_date
from grantscope.sources.schemas import AMOUNT_FIELDS, DATE_FIELDS
from grantscope.sources.sinks import write_files
from grantscope.sources.tables import (
    load_dimensions,
    read_export_files,
    read_projects,
    read_projects_narrow,
)

LATE_AFTER_HOURS = 720.0
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _lag_micros() -> F.Column:
    return F.unix_micros("arrived_at") - F.unix_micros("exported_at")


def export_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Landing delay of each file, whether it was late, and whether it overtook another.

    A file is out of order when another file of its layout was exported
    earlier but arrived later. The latest arrival among files exported before
    is taken from earlier days, reduced to one row each, and from the file's
    own day. So no task sorts all files of a layout.
    """
    day = F.floor(F.unix_micros("exported_at") / F.lit(MICROS_PER_DAY)).alias("day")
    files = read_export_files(spark, folder).select("*", day)
    earlier_days = (
        Window.partitionBy("layout").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    days = (
        files.groupBy("layout", "day")
        .agg(F.max("arrived_at").alias("latest"))
        .select("layout", "day", F.max("latest").over(earlier_days).alias("latest_before"))
        .alias("d")
    )
    same_day = F.col("f.layout").eqNullSafe(F.col("d.layout")) & F.col("f.day").eqNullSafe(
        F.col("d.day")
    )
    files = files.alias("f").join(days, same_day).select("f.*", "latest_before")
    earlier_that_day = (
        Window.partitionBy("layout", "day")
        .orderBy(F.unix_micros("exported_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_before = F.greatest("latest_before", F.max("arrived_at").over(earlier_that_day))
    lag_hours = _lag_micros().cast("double") / F.lit(float(MICROS_PER_HOUR))
    return files.select(
        "file_id",
        "layout",
        "exported_at",
        "arrived_at",
        lag_hours.alias("lag_hours"),
        (lag_hours > F.lit(LATE_AFTER_HOURS)).alias("late"),
        F.coalesce(latest_before > F.col("arrived_at"), F.lit(False)).alias("out_of_order"),
    )


def late_files_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Files and late files per export month and layout, with the longest delay."""
    lag = _lag_micros()
    return (
        read_export_files(spark, folder)
        .groupBy(utc_month("exported_at").alias("month"), "layout")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(lag > F.lit(int(LATE_AFTER_HOURS) * MICROS_PER_HOUR)).alias("late_files"),
            F.max(F.floor(lag / F.lit(MICROS_PER_DAY))).cast("int").alias("max_lag_days"),
        )
    )


def export_file_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed wide file: records landed, kept, coded, classified, and their grants.

    All records are enriched in one pass with flags and counted per file;
    files without records still appear with zeros.
    """
    dims = load_dimensions(spark, folder)
    records = read_projects(spark, folder).select(
        "file_id",
        "countryname",
        "grantamt",
        ((F.col("record_no") > F.lit(PREAMBLE_RECORDS)) & F.col("countryname").isNotNull()).alias(
            "_kept"
        ),
    )
    flagged = enrich(records, dims)
    per_file = flagged.groupBy(F.col("file_id").alias("_fid")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("_kept").alias("kept"),
        F.count_if(F.col("_kept") & F.col("country_code").isNotNull()).alias("with_code"),
        F.count_if(F.col("_kept") & F.col("income_group").isNotNull()).alias("with_income"),
        F.sum(F.when(F.col("_kept") & F.col("income_group").isNotNull(), F.col("grantamt"))).alias(
            "file_grant"
        ),
    )
    wide_files = read_export_files(spark, folder).where(F.col("layout") == F.lit("wide"))
    joined = wide_files.join(per_file, F.col("file_id") == F.col("_fid"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_id",
        *[F.coalesce(c, zero).alias(c) for c in ("landed", "kept", "with_code", "with_income")],
        "file_grant",
    )


def _file_checks(records: DataFrame, typed_texts: bool) -> DataFrame:
    past = F.col("record_no") > F.lit(PREAMBLE_RECORDS)
    header = (
        (F.col("record_no") == F.lit(PREAMBLE_RECORDS))
        & (F.col("pid") == F.lit("pid"))
        & (F.col("countryname") == F.lit("countryname"))
    )
    if typed_texts:
        bad_amount = F.lit(False)
        for c in AMOUNT_FIELDS:
            bad_amount = bad_amount | amount_is_bad(c)
        bad_date = F.lit(False)
        for c in DATE_FIELDS:
            bad_date = bad_date | date_is_bad(c)
    else:
        bad_amount = bad_date = F.lit(False)
    return records.groupBy(F.col("file_id").alias("_fid")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.coalesce(header, F.lit(False))).alias("header_ok"),
        F.count_if(past & F.col("countryname").isNull()).alias("null_country"),
        F.count_if(past & bad_amount).alias("bad_amount"),
        F.count_if(past & bad_date).alias("bad_date"),
    )


def project_file_intake_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed file: preamble, declared count and type checks."""
    wide = _file_checks(read_projects(spark, folder), typed_texts=True).withColumn(
        "_layout", F.lit("wide")
    )
    narrow = _file_checks(read_projects_narrow(spark, folder), typed_texts=False).withColumn(
        "_layout", F.lit("narrow")
    )
    checks = wide.unionByName(narrow)
    files = read_export_files(spark, folder)
    joined = files.join(
        checks,
        (F.col("file_id") == F.col("_fid")) & (F.col("layout") == F.col("_layout")),
        "left",
    )
    zero = F.lit(0).cast("bigint")
    records = F.coalesce("records", zero)
    return joined.select(
        "file_id",
        "layout",
        records.alias("records"),
        "declared_records",
        (F.col("declared_records") == records).alias("count_matches"),
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        *[F.coalesce(c, zero).alias(c) for c in ("null_country", "bad_amount", "bad_date")],
    )


def bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per wide record and failed check, with the offending text."""
    checks = [
        F.when(
            F.col("countryname").isNull(),
            F.struct(
                F.lit("null_country").alias("reason"),
                F.lit(None).cast("string").alias("column"),
                F.lit(None).cast("string").alias("value"),
            ),
        )
    ]
    checks += [
        F.when(
            amount_is_bad(c),
            F.struct(F.lit("bad_amount").alias("reason"), F.lit(c).alias("column"), F.col(c).alias("value")),
        )
        for c in AMOUNT_FIELDS
    ]
    checks += [
        F.when(
            date_is_bad(c),
            F.struct(F.lit("bad_date").alias("reason"), F.lit(c).alias("column"), F.col(c).alias("value")),
        )
        for c in DATE_FIELDS
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        read_projects(spark, folder)
        .where(F.col("record_no") > F.lit(PREAMBLE_RECORDS))
        .select("pid", "file_id", "record_no", F.inline(failed))
    )


def records_by_export_month(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files, records and kept records per UTC export month and layout.

    Records of both layouts are counted per file first (one row per file),
    then joined to the manifest, so the records are never joined themselves.
    """
    past = (F.col("record_no") > F.lit(PREAMBLE_RECORDS)) & F.col("countryname").isNotNull()
    per_file = (
        read_projects(spark, folder)
        .select("file_id", past.alias("_kept"), F.lit("wide").alias("_layout"))
        .unionByName(
            read_projects_narrow(spark, folder).select(
                "file_id", past.alias("_kept"), F.lit("narrow").alias("_layout")
            )
        )
        .groupBy(F.col("file_id").alias("_fid"), "_layout")
        .agg(F.count(F.lit(1)).alias("_records"), F.count_if("_kept").alias("_kept"))
    )
    files = read_export_files(spark, folder)
    joined = files.join(
        per_file, (F.col("file_id") == F.col("_fid")) & (F.col("layout") == F.col("_layout")), "left"
    )
    zero = F.lit(0).cast("bigint")
    return joined.groupBy(utc_month("exported_at").alias("month"), "layout").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("_records", zero)).alias("records"),
        F.sum(F.coalesce("_kept", zero)).alias("kept_records"),
    )


def write_quarantine(
    spark: SparkSession,
    folder: str,
    target: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    table_name: str | None = None,
) -> None:
    """Write the quarantined records of a table folder to their own table."""
    write_files(
        bad_records(spark, folder),
        target,
        file_format=file_format,
        mode=mode,
        table_name=table_name,
    )


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per wide record and failed check, written to a table of their own and read back."""
    target = fresh_target(spark, "quarantine")
    write_quarantine(spark, folder, target)
    return spark.read.parquet(target)


# Checks of the jobs above, as DuckDB statements over the landed tables.
EXPORT_ARRIVAL_LAG_SQL = """SELECT f.file_id, f.layout, timezone('UTC', f.exported_at) AS exported_at,
  timezone('UTC', f.arrived_at) AS arrived_at,
  (epoch_us(f.arrived_at) - epoch_us(f.exported_at)) / 3600000000.0 AS lag_hours,
  (epoch_us(f.arrived_at) - epoch_us(f.exported_at)) / 3600000000.0 > 720 AS late,
  EXISTS (SELECT 1 FROM export_files g WHERE g.layout = f.layout AND g.exported_at < f.exported_at
          AND g.arrived_at > f.arrived_at) AS out_of_order
FROM export_files f"""

LATE_FILES_BY_MONTH_SQL = """SELECT CAST(date_trunc('month', timezone('UTC', exported_at)) AS DATE) AS month,
  layout, count(*) AS files,
  count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(exported_at) > 720 * 3600000000) AS late_files,
  CAST(max(floor((epoch_us(arrived_at) - epoch_us(exported_at)) / 86400000000.0)) AS INTEGER) AS max_lag_days
FROM export_files GROUP BY ALL"""

_DIMS = """ov AS (SELECT countryname AS ov_name, min(country_code) AS ov_code FROM name_overrides
  WHERE profile = 'corrected' GROUP BY ALL),
al AS (SELECT alias, min(alpha_3) AS alias_code FROM (
  SELECT alpha_3, unnest([lower(alpha_2), lower(alpha_3), lower(numeric_code), lower(name),
    lower(official_name), lower(common_name)]) AS alias FROM iso_registry) WHERE alias IS NOT NULL GROUP BY ALL),
md AS (SELECT country_code AS meta_code, min(income_group) AS income_group FROM country_metadata GROUP BY ALL)"""

EXPORT_FILE_STAGE_COUNTS_SQL = f"""WITH {_DIMS},
e AS (
  SELECT p.file_id, p.record_no > 3 AND p.countryname IS NOT NULL AS kept,
    coalesce(ov.ov_code, al.alias_code) AS country_code, md.income_group,
    {sql_amount('p.grantamt')} AS grantamt
  FROM projects p LEFT JOIN ov ON p.countryname = ov.ov_name
  LEFT JOIN al ON lower(p.countryname) = al.alias
  LEFT JOIN md ON coalesce(ov.ov_code, al.alias_code) = md.meta_code),
per_file AS (
  SELECT file_id, count(*) AS landed, count(*) FILTER (WHERE kept) AS kept,
    count(*) FILTER (WHERE kept AND country_code IS NOT NULL) AS with_code,
    count(*) FILTER (WHERE kept AND income_group IS NOT NULL) AS with_income,
    CAST(sum(grantamt) FILTER (WHERE kept AND income_group IS NOT NULL) AS BIGINT) AS file_grant
  FROM e GROUP BY file_id)
SELECT f.file_id, coalesce(landed, 0) AS landed, coalesce(kept, 0) AS kept,
  coalesce(with_code, 0) AS with_code, coalesce(with_income, 0) AS with_income, file_grant
FROM export_files f LEFT JOIN per_file p ON f.file_id = p.file_id WHERE f.layout = 'wide'"""

_BAD_AMOUNT = " OR ".join(f"({c} IS NOT NULL AND ({sql_amount(c)}) IS NULL)" for c in AMOUNT_FIELDS)
_BAD_DATE = " OR ".join(f"({c} IS NOT NULL AND ({sql_date(c)}) IS NULL)" for c in DATE_FIELDS)

PROJECT_FILE_INTAKE_VALIDATION_SQL = f"""WITH w AS (
  SELECT file_id, 'wide' AS layout, count(*) AS records,
    coalesce(bool_or(record_no = 3 AND pid = 'pid' AND countryname = 'countryname'), false) AS header_ok,
    count(*) FILTER (WHERE record_no > 3 AND countryname IS NULL) AS null_country,
    count(*) FILTER (WHERE record_no > 3 AND ({_BAD_AMOUNT})) AS bad_amount,
    count(*) FILTER (WHERE record_no > 3 AND ({_BAD_DATE})) AS bad_date
  FROM projects GROUP BY file_id
  UNION ALL
  SELECT file_id, 'narrow', count(*),
    coalesce(bool_or(record_no = 3 AND pid = 'pid' AND countryname = 'countryname'), false),
    count(*) FILTER (WHERE record_no > 3 AND countryname IS NULL), 0, 0
  FROM projects_narrow GROUP BY file_id)
SELECT f.file_id, f.layout, coalesce(w.records, 0) AS records, f.declared_records,
  f.declared_records = coalesce(w.records, 0) AS count_matches,
  coalesce(w.header_ok, false) AS header_ok, coalesce(w.null_country, 0) AS null_country,
  coalesce(w.bad_amount, 0) AS bad_amount, coalesce(w.bad_date, 0) AS bad_date
FROM export_files f LEFT JOIN w ON f.file_id = w.file_id AND f.layout = w.layout"""

QUARANTINE_BAD_RECORDS_SQL = (
    """WITH r AS (SELECT * FROM projects WHERE record_no > 3)
SELECT pid, file_id, record_no, 'null_country' AS reason, NULL::VARCHAR AS "column", NULL::VARCHAR AS value
FROM r WHERE countryname IS NULL"""
    + "".join(
        f"""
UNION ALL SELECT pid, file_id, record_no, 'bad_amount', '{c}', {c} FROM r
WHERE {c} IS NOT NULL AND ({sql_amount(c)}) IS NULL"""
        for c in AMOUNT_FIELDS
    )
    + "".join(
        f"""
UNION ALL SELECT pid, file_id, record_no, 'bad_date', '{c}', {c} FROM r
WHERE {c} IS NOT NULL AND ({sql_date(c)}) IS NULL"""
        for c in DATE_FIELDS
    )
)

RECORDS_BY_EXPORT_MONTH_SQL = """WITH per_file AS (
  SELECT file_id, 'wide' AS layout, count(*) AS records,
    count(*) FILTER (WHERE record_no > 3 AND countryname IS NOT NULL) AS kept
  FROM projects GROUP BY file_id
  UNION ALL
  SELECT file_id, 'narrow', count(*),
    count(*) FILTER (WHERE record_no > 3 AND countryname IS NOT NULL)
  FROM projects_narrow GROUP BY file_id)
SELECT CAST(date_trunc('month', timezone('UTC', f.exported_at)) AS DATE) AS month, f.layout,
  count(*) AS files, CAST(sum(coalesce(p.records, 0)) AS BIGINT) AS records,
  CAST(sum(coalesce(p.kept, 0)) AS BIGINT) AS kept_records
FROM export_files f LEFT JOIN per_file p ON f.file_id = p.file_id AND f.layout = p.layout
GROUP BY ALL"""
