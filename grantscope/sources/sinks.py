"""Writers for enriched tables: folders in any Spark format, optionally in the catalog."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for `path`, or None without a JVM gateway."""
    context = getattr(spark, "sparkContext", None)
    jvm = getattr(context, "_jvm", None) if context is not None else None
    if jvm is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(context._jsc.hadoopConfiguration()), hpath


def target_state(spark: SparkSession, path: str) -> str:
    """'absent', 'complete' (a committed write left `_SUCCESS`), 'partial' or 'unknown'.

    'unknown' means the file system cannot be asked from this process (for
    example over Spark Connect); Spark's own save mode then decides.
    """
    try:
        found = _hadoop_path(spark, path)
    except Exception:
        found = None
    if found is None:
        return "unknown"
    fs, hpath = found
    if not fs.exists(hpath):
        return "absent"
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    return "complete" if fs.exists(marker) else "partial"


def _swap_in(spark: SparkSession, written: str, target: str) -> None:
    """Move a finished table to `target`; a table that was there stays beside it."""
    fs, new = _hadoop_path(spark, written)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old = path(target)
    if fs.exists(old) and not fs.rename(old, path(f"{target.rstrip('/')}-replaced-{uuid4().hex}")):
        raise OSError(f"cannot move the old table away: {target}")
    if not fs.rename(new, old):
        raise OSError(f"cannot move {written} to {target}")


def _register(
    df: DataFrame, table: str, target: str, file_format: str, partition_by: list[str] | None
) -> None:
    """Let catalog table `table` read the files at `target`, with the columns of `df`.

    A table of that name is replaced if its files belong to someone else (an external table), so no file is
    removed. One whose files belong to the catalog is left alone and reported.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; drop it or choose another name")
        spark.sql(f"DROP TABLE {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    options = "OPTIONS (header 'true')" if file_format == "csv" else ""
    location = target.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {file_format} {options} {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)


def write_files(
    df: DataFrame,
    target: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    table_name: str | None = None,
) -> None:
    """Write `df` as a folder, optionally registering it as an external catalog table.

    The default mode fails when the target exists and leaves it untouched.
    Under `overwrite` the new table is written to a folder beside the target
    and moved into place when it is complete, so a run that fails leaves the old
    table as it was. The old table stays beside the new one, in a folder whose
    name ends in `-replaced-` and a number, for the owner to remove. Text formats
    carry a header line. A catalog table `table_name` reads the new files from then on, wherever
    it read before; under the default mode it must not exist yet.
    """
    spark = df.sparkSession
    state = target_state(spark, target)
    if mode in ("error", "errorifexists") and state in ("complete", "partial"):
        raise FileExistsError(f"target exists ({state}): {target}")
    if table_name and mode in ("error", "errorifexists") and spark.catalog.tableExists(table_name):
        raise ValueError(f"table exists: {table_name}")
    swaps = mode == "overwrite" and state in ("complete", "partial")
    writer = df.write.format(file_format).mode("errorifexists" if swaps else mode)
    if file_format == "csv":
        writer = writer.option("header", True)
        # Spark would trim blanks at the ends of texts.
        writer = writer.option("ignoreLeadingWhiteSpace", False)
        writer = writer.option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if swaps:
        written = f"{target.rstrip('/')}-incoming-{uuid4().hex}"
        writer.save(written)
        _swap_in(spark, written, target)
    else:
        writer.save(target)
    if table_name:
        _register(df, table_name, target, file_format, partition_by)
