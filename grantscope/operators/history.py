"""Project history across exports: current state and version changes.

The current state keeps, per project id, the record of the latest export.
It is an aggregate (`max_by` over an ordering struct), not a window, so
Spark reduces each project's records map-side before the shuffle and a
project with very many records never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.sources.schemas import AMOUNT_FIELDS, DATE_FIELDS

# Raw texts compared between consecutive versions of a project, in report order.
CHANGE_FIELDS = [
    "regionname",
    "countryname",
    "projectstatus",
    *DATE_FIELDS,
    *AMOUNT_FIELDS,
]

# The export order of a record: export time (NULL earliest), then file, then position.
ORDER_FIELDS = ["exported_at", "file_id", "record_no"]


def with_export_time(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach each record's file `exported_at` (NULL when the file is not listed).

    The manifest has one row per landed file; callers pass it already hinted
    for broadcast when its size is bounded.
    """
    files = manifest.select(F.col("file_id").alias("_mf_id"), F.col("exported_at"))
    return records.join(files, F.col("file_id") == F.col("_mf_id"), "left").drop("_mf_id")


def latest_per_key(rows: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per `key`: the row whose `order` struct is greatest.

    Struct ordering puts NULL fields first, so a NULL export time loses to any
    known one. Equal order values only occur for copies of one record.
    Applying the same rows again, or in another order, gives the same result.
    """
    cols = [c for c in payload if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(key).agg(best.alias("_latest")).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in cols]
    )


def _same_bucket(pid: str, bucket: str) -> Column:
    """Null-safe match on (pid, bucket): a NULL pid is a project of its own."""
    return F.col("pid").eqNullSafe(F.col(pid)) & F.col("_bucket").eqNullSafe(F.col(bucket))


def _export_order_runs(
    versions: DataFrame, buckets: int | None, ranged: bool | None = None
) -> DataFrame:
    """Add `_bucket`: runs of records that are contiguous in (pid, export order).

    With a checkpoint folder (or `ranged=True`), range partitioning cuts the records into
    `buckets` runs of similar size, so even a single project is split; the
    result is checkpointed so that every later branch sees the same runs
    (range bounds come from sampling and could differ between evaluations).
    Without one, runs are (exported_at, file_id, record_no div 10000), which
    are deterministic and split a project at file boundaries and within long
    files.
    """
    spark = versions.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if ranged is None:
        ranged = bool(folder)
    if not ranged:
        return versions.withColumn(
            "_bucket",
            F.struct(
                F.col("exported_at"),
                F.col("file_id"),
                F.floor(F.col("record_no") / F.lit(10_000)).alias("part"),
            ),
        )
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("exported_at").asc_nulls_first(), F.col("file_id"), F.col("record_no")]
    runs = versions.repartitionByRange(n, F.col("pid").asc_nulls_first(), *order)
    return runs.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def change_log(
    versions: DataFrame, buckets: int | None = None, ranged: bool | None = None
) -> DataFrame:
    """Logged versions per pid with the fields that changed since the previous one.

    `versions` holds pid, the export order columns and the change fields as
    raw text. A version is logged when it is the pid's first or differs from
    the previous record in any change field (NULLs compare equal).

    A project may hold a large share of all records, so its records are not
    windowed as one group. They are cut into runs that are contiguous in
    export order (`_export_order_runs`), so one project can span many runs.
    Comparisons and numbering run per (pid, run). The first record of a run
    is compared with the last record of the project's previous run, and
    version numbers continue from the logged counts of earlier runs; both
    come from windows over one summary row per (pid, run).
    """
    order_cols = [F.col("exported_at").asc_nulls_first(), F.col("file_id"), F.col("record_no")]
    rows = _export_order_runs(versions, buckets, ranged)
    in_bucket = Window.partitionBy("pid", "_bucket").orderBy(*order_cols)
    fields = F.struct(*[F.col(c) for c in CHANGE_FIELDS])
    order_key = F.struct(*[F.col(c) for c in ORDER_FIELDS])

    # One summary row per (pid, bucket): its last record and the previous bucket's.
    buckets = rows.groupBy("pid", "_bucket").agg(F.max_by(fields, order_key).alias("_last"))
    by_bucket = Window.partitionBy("pid").orderBy(F.col("_bucket").asc_nulls_first())
    buckets = buckets.select(
        F.col("pid").alias("_b_pid"),
        F.col("_bucket").alias("_b_bucket"),
        F.lag("_last").over(by_bucket).alias("_prev_bucket_last"),
    )

    # Rank and previous values come from one window pass, so copies that tie
    # on the export order are ordered the same way for both.
    ranked = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in CHANGE_FIELDS],
    ).join(buckets, _same_bucket("_b_pid", "_b_bucket"))

    def previous(c: str) -> Column:
        return F.when(F.col("_rn") > 1, F.col(f"_lag_{c}")).otherwise(
            F.col(f"_prev_bucket_last.{c}")
        )

    first = (F.col("_rn") == 1) & F.col("_prev_bucket_last").isNull()
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(previous(c)), F.lit(c)) for c in CHANGE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    marked = ranked.select(
        "pid",
        "_bucket",
        *ORDER_FIELDS,
        F.when(first, F.array().cast("array<string>")).otherwise(changed).alias("changed"),
        first.alias("_first"),
    )
    logged = marked.where(F.col("_first") | (F.size("changed") > 0))

    # Version numbers: logged records of earlier buckets, plus the rank in this one.
    counts = logged.groupBy("pid", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("pid").alias("_o_pid"),
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    return logged.join(offsets, _same_bucket("_o_pid", "_o_bucket")).select(
        "pid",
        (F.col("_offset") + F.row_number().over(in_bucket)).cast("int").alias("version_no"),
        "exported_at",
        "file_id",
        "record_no",
        "changed",
    )
