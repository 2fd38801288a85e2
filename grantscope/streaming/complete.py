"""Streaming intake that publishes an export file only once all of it has arrived.

Records and manifest entries are two streams that may bring a file in any order, in pieces and long
apart. Each micro-batch enriches what it brought and writes it to `arrived`, then brings the counts of the
files it touched up to date in `progress`. That log publishes: `published_records` returns the records of
the files that are complete in it, so all waiting records of a file appear at once and none is read or
written again for it. A batch replaces its own folders, and its records count once its part of the log is
written, so one that stopped half-way is repeated without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantscope.operators.enrich import enrich, keep_records
from grantscope.sources.schemas import ENRICHED_DDL, ENRICHED_FIELDS, LOCATION_FIELDS, NARROW_FIELDS
from grantscope.sources.tables import Dimensions
from grantscope.streaming.intake import read_update_log, start_with_rocksdb

LISTED_DDL = "struct<layout string, declared_records bigint, exported_at timestamp>"
ARRIVED_DDL = f"{ENRICHED_DDL}, file_id bigint, record_no bigint, listed {LISTED_DDL}, batch_id bigint"
PROGRESS_DDL = f"file_id bigint, arrived_records bigint, listed {LISTED_DDL}, complete boolean, batch_id bigint"


def _collector(root: str, dims: Dimensions):
    """foreachBatch function that stores a batch and logs how complete the files that it touched are."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The preamble stays in, as it counts towards a file's declared records.
        rows = enrich(batch, dims).select(*ENRICHED_FIELDS, *LOCATION_FIELDS, "listed")
        own = f"{root}/arrived/batch_id={batch_id}"
        rows.hint("rebalance").write.mode("overwrite").parquet(own)
        new = (
            spark.read.schema(ARRIVED_DDL)
            .parquet(own)
            .groupBy("file_id")
            .agg(F.count("record_no").alias("n"), F.max("listed").alias("entry"))
        )
        if batch_id:
            log = spark.read.schema(PROGRESS_DDL).parquet(f"{root}/progress").where(F.col("batch_id") < batch_id)
            before = log.groupBy("file_id").agg(
                F.max_by(F.struct("arrived_records", "listed", "complete"), "batch_id").alias("old")
            )
        else:
            nothing = f"CAST(NULL AS struct<arrived_records: bigint, listed: {LISTED_DDL}, complete: boolean>) AS old"
            before = spark.range(0).selectExpr("id AS file_id", nothing)
        is_complete = (F.col("listed.layout") == "wide") & (
            F.col("arrived_records") >= F.coalesce("listed.declared_records", F.lit(0))
        )
        touched = (
            new.join(before, "file_id", "left")
            .select(
                "file_id",
                (F.col("n") + F.coalesce("old.arrived_records", F.lit(0))).alias("arrived_records"),
                F.coalesce("entry", "old.listed").alias("listed"),
                F.coalesce("old.complete", F.lit(False)).alias("was_complete"),
            )
            # What is published stays so.
            .withColumn("complete", F.col("was_complete") | F.coalesce(is_complete, F.lit(False)))
        )
        touched.drop("was_complete").write.mode("overwrite").parquet(f"{root}/progress/batch_id={batch_id}")

    return process


def start_complete_files(
    records: DataFrame,
    manifest: DataFrame,
    dims: Dimensions,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the kept records of each wide file once it is complete, for `published_records` of `root`.

    `records` and `manifest` are streams. A file is complete when it is listed and as many different
    records as it declares have arrived, its preamble included. Records that arrive after that are
    published with their batch. The numbers of all records seen stay in RocksDB state, so a repeated
    record counts and is published once, however late.
    """
    entries = manifest.select("file_id", F.struct("layout", "declared_records", "exported_at").alias("listed"))
    distinct = records.select(*NARROW_FIELDS, *LOCATION_FIELDS).dropDuplicates(LOCATION_FIELDS)
    arriving = distinct.unionByName(entries, allowMissingColumns=True)
    writer = (
        arriving.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_collector(root.rstrip("/"), dims))
    )
    return start_with_rocksdb(records.sparkSession, writer, available_now)


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The enriched records of all complete files."""
    root = root.rstrip("/")
    progress = spark.read.schema(PROGRESS_DDL).parquet(f"{root}/progress")
    files = progress.where("complete").groupBy("file_id").agg(
        F.max_by("listed.exported_at", "batch_id").alias("exported_at")
    )
    arrived = keep_records(spark.read.schema(ARRIVED_DDL).parquet(f"{root}/arrived"))
    stored = arrived.join(progress.select("batch_id").distinct(), "batch_id", "left_semi")
    return stored.join(files, "file_id").select(*ENRICHED_FIELDS, *LOCATION_FIELDS, "exported_at")


def held_files(spark: SparkSession, root: str) -> DataFrame:
    """Wide or unlisted files that are not complete: whether they are listed, and their declared and arrived records."""
    files = read_update_log(spark, f"{root.rstrip('/')}/progress", ["file_id"])
    awaited = ~F.col("complete") & (F.col("listed").isNull() | (F.col("listed.layout") == "wide"))
    return files.where(awaited).select(
        "file_id",
        F.col("listed").isNotNull().alias("is_listed"),
        F.col("listed.declared_records").alias("declared_records"),
        "arrived_records",
    )
