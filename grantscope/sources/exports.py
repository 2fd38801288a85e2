"""Readers for export files as they land: headerless CSV (or any Spark format).

Landed CSV exports open with a preamble of three records (a title, a
"Generated ..." line and the header repeated as values). Every record is
numbered within its file without a global row order (`number_records`), and
the preamble is the records numbered 1 to 3. Numbering costs a second, light
pass over the files and a join with one small row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from grantscope.sources.quoted import read_quoted_records
from grantscope.sources.schemas import narrow_schema, wide_schema

PREAMBLE_RECORDS = 3


def number_records(df: DataFrame) -> DataFrame:
    """Add `source_file` and `record_no`, the 1-based position of each record in its file.

    `df` must come straight from a file scan. A split's records are read in
    order by one task, so a record's position in its split is its row number
    in the task minus the split's first; a small aggregate (one row per split)
    gives each split's first row number and size, and a window over those
    rows gives each split's offset in its file. Blank lines are not records.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    # Both uses of the scan read the same splits in the same task layout, so
    # their row numbers agree; nothing here filters splits.
    splits = tagged.groupBy(
        F.col("source_file").alias("_s_file"), F.col("_block").alias("_s_block")
    ).agg(F.min("_rid").alias("_s_first"), F.count(F.lit(1)).alias("_s_rows"))
    earlier = (
        Window.partitionBy("_s_file")
        .orderBy("_s_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_s_offset", F.coalesce(F.sum("_s_rows").over(earlier), F.lit(0)))
    joined = tagged.join(
        splits,
        (F.col("source_file") == F.col("_s_file")) & (F.col("_block") == F.col("_s_block")),
        "left",
    )
    record_no = F.col("_s_offset") + (F.col("_rid") - F.col("_s_first")) + F.lit(1)
    return joined.select(*df.columns, "source_file", record_no.alias("record_no"))


def drop_file_preamble(df: DataFrame, records: int = PREAMBLE_RECORDS) -> DataFrame:
    """Drop the first `records` records of every file the DataFrame was read from.

    Returns the same columns plus `source_file` and `record_no`.
    """
    return number_records(df).where(F.col("record_no") > F.lit(records))


def read_wide_export(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    preamble: int | None = None,
    multi_line: bool = False,
    path_glob: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Wide export records under the 26-field text schema, with `source_file`.

    CSV binds fields by position; missing fields become NULL and extra ones
    are cut, and the row is kept. The preamble defaults to 3 records for CSV
    and 0 for formats that carry no preamble, such as Parquet.
    `multi_line=True` allows line breaks in quoted texts of CSV files, which are still read
    in splits (see `sources.quoted`); quotes within texts are then doubled, and empty texts NULL.
    `path_glob` keeps only files whose names match, such as `export_*.csv`.
    Records carry `record_no` when a preamble is removed or `numbered` is set;
    numbering costs a second, light pass, so it is skipped otherwise. Records with line breaks
    are not numbered.
    """
    if multi_line and file_format == "csv":
        if numbered:
            raise ValueError("records with quoted line breaks cannot be numbered")
        skipped = PREAMBLE_RECORDS if preamble is None else preamble
        return read_quoted_records(spark, path, wide_schema(), skipped, path_glob)
    reader = spark.read.schema(wide_schema()).format(file_format)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if file_format == "csv":
        reader = reader.options(header=False, mode="PERMISSIVE")
    df = reader.load(path)
    n = preamble if preamble is not None else (PREAMBLE_RECORDS if file_format == "csv" else 0)
    if n:
        return drop_file_preamble(df, n)
    if numbered:
        return number_records(df)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_narrow_export(
    spark: SparkSession,
    path: str,
    preamble: int = PREAMBLE_RECORDS,
    amount_type: DataType | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """Narrow 10-field CSV exports with typed timestamps and money.

    A value that does not parse becomes NULL and its row is kept. Timestamps
    without an offset are read in the session time zone. `path_glob` keeps
    only files whose names match.
    """
    reader = spark.read.schema(narrow_schema(amount_type)).options(
        header=False, mode="PERMISSIVE"
    )
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    df = reader.csv(path)
    if preamble:
        return drop_file_preamble(df, preamble)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


# Header names of the published country metadata file, and the names used here.
METADATA_HEADER = {
    "Country Code": "country_code",
    "Region": "region",
    "IncomeGroup": "income_group",
    "SpecialNotes": "special_notes",
    "TableName": "table_name",
}


def read_country_metadata(
    spark: SparkSession, path: str, file_format: str = "csv", infer_types: bool = False
) -> DataFrame:
    """Country metadata with a header line, renamed to this library's column names.

    CSV is read with `multiLine` so a quoted note with line breaks stays one
    record; a byte-order mark is dropped and a trailing comma's empty column
    is discarded. Values stay text unless `infer_types` is set.
    """
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', inferSchema=infer_types)
    df = reader.load(path)
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in METADATA_HEADER.items() if src in df.columns]
    kept = [F.col(c) for c in df.columns if c in METADATA_HEADER.values()]
    return df.select(*cols, *kept) if cols else df.select(*kept)
