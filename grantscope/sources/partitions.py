"""Catalog tables that are changed partition by partition.

A changed partition is written to a new folder, and the catalog then reads it there. Files
are never changed or removed, so queries that are running finish on the old ones, and the files
of all other partitions stay in place. The catalog has to manage partitions, as it does by default.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.sources.sinks import write_files


def create_partitioned(df: DataFrame, table: str, folder: str, by: str) -> None:
    """Write `df` below `folder`, partitioned by `by`, as the new catalog table `table`.

    Rows are dealt out by partition first, with large partitions split, so each has few files.
    """
    write_files(df.hint("rebalance", by), f"{folder}/first", partition_by=[by], table_name=table)


def replace_partitions(df: DataFrame, table: str, folder: str, by: str, values: list[int]) -> None:
    """Let the partitions `values` of `table` hold the rows of `df`, which has no others.

    A partition without rows is taken out of the table. Partitions are switched one after
    the other; a caller that stops in between runs its change again.
    """
    if not values:
        return
    spark = df.sparkSession
    written = f"{folder}/change-{uuid4().hex}"
    df.hint("rebalance", by).write.partitionBy(by).parquet(written)
    schema = spark.table(table).schema
    held = {r[0] for r in spark.read.schema(schema).parquet(written).select(by).distinct().collect()}
    for value in values:
        part = f"ALTER TABLE {table} {{}} PARTITION ({by} = {value})"
        if value in held:
            place = f"'{written}/{by}={value}'"
            spark.sql(part.format("ADD IF NOT EXISTS") + f" LOCATION {place}")
            spark.sql(part.format("") + f" SET LOCATION {place}")
        else:
            spark.sql(part.format("DROP IF EXISTS"))
    spark.catalog.refreshTable(table)


def partition_values(df: DataFrame, by: str) -> list[int]:
    """The partitions that `df` has rows in; there are at most as many as the table has partitions."""
    return sorted(r[0] for r in df.select(by).distinct().collect())


def dealt(column: str, parts: int) -> Column:
    """A partition number below `parts` for each value of a column; NULL is a value like any other."""
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

