"""The batch job: read landed exports and dimensions, enrich, validate, write.

`run_batch_job` is the job a scheduler runs. The `(spark, folder)` functions
below run it over a table folder into a fresh folder under the session's
output root and read the written table back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import resolve
from grantscope.operators.enrich import enrich, enriched_columns, keep_records
from grantscope.sources import sinks
from grantscope.sources.exports import read_country_metadata, read_wide_export
from grantscope.sources.schemas import ENRICHED_DDL
from grantscope.sources.tables import DEFAULT_PROFILE, Dimensions, load_dimensions, read_projects


class DimensionError(ValueError):
    """A dimension table would make the joins multiply or misroute rows."""


def validate_dimensions(dims: Dimensions) -> None:
    """Fail when a metadata code repeats or a registry alias has two codes.

    Both checks run on the small dimension tables only, before any output is
    written, and fetch at most a few offending keys for the message.
    """
    repeated = [r["country_code"] for r in resolve.repeated_metadata_codes(dims).take(5)]
    if repeated:
        raise DimensionError(f"country_metadata repeats country codes: {repeated}")
    clashing = [r["alias"] for r in resolve.alias_conflicts(dims).take(5)]
    if clashing:
        raise DimensionError(f"iso_registry aliases belong to two codes: {clashing}")


def enriched_table(
    records: DataFrame, dims: Dimensions, profile: str = DEFAULT_PROFILE
) -> DataFrame:
    """The enriched rows of landed wide records.

    Records that carry `record_no` lose their file preamble here; records
    read from files have lost it at the scan.
    """
    if "record_no" in records.columns:
        kept = keep_records(records)
    else:
        kept = records.where(F.col("countryname").isNotNull())
    return enriched_columns(enrich(kept, dims, profile))


def run_batch_job(
    records: DataFrame,
    dims: Dimensions,
    target: str,
    file_format: str = "parquet",
    table_name: str | None = None,
    mode: str = "errorifexists",
    profile: str = DEFAULT_PROFILE,
    partition_by: list[str] | None = None,
) -> None:
    """Validate the dimensions, enrich the records and write one table.

    Nothing is written when a dimension check fails. The default mode fails
    on an existing or partial target without touching it; `overwrite`
    replaces it, so a rerun after a stopped attempt leaves exactly one copy.
    """
    validate_dimensions(dims)
    sinks.write_files(
        enriched_table(records, dims, profile),
        target,
        file_format=file_format,
        mode=mode,
        partition_by=partition_by,
        table_name=table_name,
    )


def publish_from_files(
    spark: SparkSession,
    exports: str,
    metadata: str,
    dims: Dimensions,
    target: str,
    exports_format: str = "csv",
    metadata_format: str = "csv",
    file_format: str = "parquet",
    table_name: str = "finalData",
    mode: str = "errorifexists",
) -> DataFrame:
    """Enrich landed project files and publish them as a catalog table, which is returned.

    `exports` holds wide project files, in CSV with a preamble of three records each and possibly
    line breaks in quoted texts. `metadata` is the country metadata file; it takes the place of
    the metadata in `dims`. Nothing is written when a metadata code repeats.
    """
    records = read_wide_export(spark, exports, exports_format, multi_line=True)
    countries = read_country_metadata(spark, metadata, metadata_format)
    dims = Dimensions.from_frames(countries, dims.registry, dims.overrides)
    run_batch_job(records, dims, target, file_format, table_name, mode)
    return spark.table(table_name)


def output_root(spark: SparkSession) -> str:
    """Shared folder for job output: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return root.rstrip("/")


def fresh_target(spark: SparkSession, job: str) -> str:
    return os.path.join(output_root(spark), "grantscope-output", f"{job}-{uuid.uuid4().hex}")


def read_enriched(spark: SparkSession, target: str, file_format: str = "parquet") -> DataFrame:
    """Read a written enriched table back under its declared layout."""
    reader = spark.read.schema(ENRICHED_DDL).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", True)
    return reader.load(target)


def etl_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job over a table folder and return the written table, read back."""
    target = fresh_target(spark, "enriched")
    run_batch_job(read_projects(spark, folder), load_dimensions(spark, folder), target)
    return read_enriched(spark, target)


def write_enriched_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write enriched rows partitioned by income group and return them read back.

    One folder per income group; NULL goes to Spark's default partition and
    reads back as NULL. A report on one group then reads only its folder.
    """
    target = fresh_target(spark, "enriched-by-income")
    run_batch_job(
        read_projects(spark, folder),
        load_dimensions(spark, folder),
        target,
        partition_by=["income_group"],
    )
    return read_enriched(spark, target)
