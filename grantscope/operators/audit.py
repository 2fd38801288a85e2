"""Data-quality audits: counts per stage, repeats, and unmatched keys.

Counts that belong together are taken in one aggregate, so each audit scans
the records once. Whole-row identities are compared through a SHA-256 digest
of the row, so a shuffle carries 32 bytes per row instead of every text field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import parse_amount, parse_export_date
from grantscope.operators.enrich import PREAMBLE_RECORDS, attach_country_code, enrich
from grantscope.sources.schemas import AMOUNT_FIELDS, VERSION_FIELDS, WIDE_FIELDS
from grantscope.sources.tables import DEFAULT_PROFILE, Dimensions

INT32_MAX = 2_147_483_647


def row_digest(*cols: str) -> Column:
    """SHA-256 of the listed columns; equal exactly when every value is equal.

    The struct is rendered as JSON, which keeps field boundaries and tells a
    NULL apart from any text, so distinct rows cannot share a rendering.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.sha2(doc, 256)


def missing_income_reason() -> Column:
    """Why an enriched row has no income group."""
    return (
        F.when(F.col("country_code").isNull(), F.lit("no_code"))
        .when(~F.col("has_metadata"), F.lit("no_metadata"))
        .otherwise(F.lit("no_income_group"))
    )


def stage_counts(records: DataFrame, dims: Dimensions, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Rows at each stage of the batch job, from one scan of the records.

    Every landed row flows through the joins (the left joins keep them all);
    flags mark which stage each row reaches, and one aggregate counts them.
    """
    flagged = records.select(
        "countryname",
        (F.col("record_no") > F.lit(PREAMBLE_RECORDS)).alias("_past_preamble"),
    ).withColumn("_kept", F.col("_past_preamble") & F.col("countryname").isNotNull())
    coded = enrich(flagged, dims, profile)
    counts = coded.agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("_past_preamble").alias("after_preamble"),
        F.count_if("_kept").alias("after_null_filter"),
        F.count_if("_kept").alias("after_code_join"),
        F.count_if("_kept").alias("after_income_join"),
        F.count_if(F.col("_kept") & F.col("country_code").isNotNull()).alias("with_code"),
        F.count_if(F.col("_kept") & F.col("income_group").isNotNull()).alias("with_income"),
    )
    stages = [
        "landed",
        "after_preamble",
        "after_null_filter",
        "after_code_join",
        "after_income_join",
        "with_code",
        "with_income",
    ]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
                    for s in stages
                ]
            )
        )
    )


def duplicate_row_counts(
    kept: DataFrame,
    dims: Dimensions,
    profile: str = DEFAULT_PROFILE,
    fields: list[str] | None = None,
) -> DataFrame:
    """Total and distinct rows of `fields`, before and after the code join.

    `fields` defaults to the raw texts of a wide record's version. NULLs
    compare equal. Nothing is removed; the counts only expose repeats.
    """
    fields = fields or VERSION_FIELDS
    coded = attach_country_code(kept.select(*fields), dims, profile).select(
        row_digest(*fields).alias("_row"), "country_code"
    )
    # The row after the join is the row plus its code: one digest serves both.
    before = F.col("_row")
    after = F.struct("_row", "country_code")
    counts = coded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(before).alias("before"),
        F.count_distinct(after).alias("after"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("before_join").alias("stage"), "rows", F.col("before").alias("distinct_rows")),
                F.struct(F.lit("after_join").alias("stage"), "rows", F.col("after").alias("distinct_rows")),
            )
        )
    )


def amount_overflows(kept: DataFrame) -> DataFrame:
    """(pid, file_id, record_no, column, amount) for parsed amounts above 32 bits."""
    cells = kept.select(
        "pid",
        "file_id",
        "record_no",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), parse_amount(c).alias("amount"))
                    for c in AMOUNT_FIELDS
                ]
            )
        ),
    )
    return cells.where(F.col("amount") > F.lit(INT32_MAX))


def inconsistent_totals(kept: DataFrame) -> DataFrame:
    """Records whose total commitment differs from IBRD plus IDA."""
    total = parse_amount("curr_total_commit")
    ibrd = parse_amount("curr_ibrd_commitment")
    ida = parse_amount("curr_ida_commitment")
    typed = kept.select(
        "pid",
        "file_id",
        "record_no",
        total.alias("curr_total_commit"),
        ibrd.alias("curr_ibrd_commitment"),
        ida.alias("curr_ida_commitment"),
    )
    # Compared as decimals, so two large commitments cannot overflow their sum.
    wide_sum = F.col("curr_ibrd_commitment").cast("decimal(38,0)") + F.col(
        "curr_ida_commitment"
    ).cast("decimal(38,0)")
    gap = F.col("curr_total_commit").cast("decimal(38,0)") - wide_sum
    return (
        typed.where(
            F.col("curr_total_commit").isNotNull()
            & F.col("curr_ibrd_commitment").isNotNull()
            & F.col("curr_ida_commitment").isNotNull()
        )
        .where(gap != F.lit(0))
        .withColumn("difference", gap.try_cast("bigint"))
    )


def repeats_within_file(records: DataFrame) -> DataFrame:
    """Rows of one file equal in all 26 fields under two or more record numbers."""
    digest = row_digest(*WIDE_FIELDS)
    return (
        records.where(F.col("record_no") > F.lit(PREAMBLE_RECORDS))
        .select("file_id", "record_no", "pid", digest.alias("_row"))
        .groupBy("file_id", "_row", "pid")
        .agg(
            F.count_distinct("record_no").alias("copies"),
            F.min("record_no").alias("first_record_no"),
        )
        .where(F.col("copies") >= 2)
        .select("pid", "file_id", "copies", "first_record_no")
    )


def pid_versions(kept: DataFrame) -> DataFrame:
    """Project ids carried in two or more distinct versions of their raw texts.

    Spark splits the distinct counts into an aggregate on (pid, version)
    followed by one on pid, so a project with many versions is spread over
    many tasks before its versions are counted.
    """
    return (
        kept.groupBy("pid")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(row_digest(*VERSION_FIELDS)).alias("versions"),
            F.count_distinct("file_id").alias("files"),
        )
        .where(F.col("versions") >= 2)
    )


#: Longest text that is compared as it is when counting distinct values; of longer ones the SHA-256.
PLAIN_VALUE_LENGTH = 64


def field_types(df: DataFrame, fields: list[str]) -> DataFrame:
    """Per text field: how many values are filled and distinct, and which type fits them all.

    Each value is passed on once, by its field, and equal values are added up before they are
    shuffled; long texts travel as digests. Types are then judged once per distinct value.
    A whole number counts only in its plain shortest form, so reading a field as `bigint` and
    writing it back changes no text.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])))
    value = F.col("value")
    short = F.length(value) <= PLAIN_VALUE_LENGTH
    values = (
        pairs.select(
            "field",
            F.when(short, F.concat(F.lit("="), value)).otherwise(F.sha2(value, 256)).alias("key"),
            F.coalesce(value != "", F.lit(False)).alias("filled"),
            F.coalesce(value.try_cast("bigint").cast("string") == value, F.lit(False)).alias("whole"),
            parse_export_date(value).isNotNull().alias("dated"),
        )
        .groupBy("field", "key", "filled", "whole", "dated")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def rows(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(condition), F.col("n"))), F.lit(0)).cast("long")

    counted = values.groupBy("field").agg(
        F.sum("n").alias("records"),
        rows("filled").alias("filled"),
        F.count_if("filled").alias("distinct_values"),
        rows("whole").alias("whole_numbers"),
        rows("dated").alias("dates"),
    )
    named = df.sparkSession.createDataFrame([(c,) for c in fields], "field string")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counted.columns[1:]]
    all_of = lambda c: (F.col("filled") > 0) & (F.col(c) == F.col("filled"))
    return (
        named.join(counted, "field", "left")
        .select("field", *counts)
        .withColumn(
            "inferred_type",
            F.when(all_of("whole_numbers"), "bigint").when(all_of("dates"), "date").otherwise("string"),
        )
    )
