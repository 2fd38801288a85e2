"""Large CSV files whose quoted texts hold line breaks, read in splits.

A line that holds an odd number of quotes opens or closes a text that runs over lines.
A first pass counts such lines per split; whether a split starts inside a text follows from
the counts of the splits before it. The second pass then joins the lines of each record within its
split. Only a record that crosses the border of two splits comes in pieces; those few pieces are read
once more, grouped and joined. Whole records are never shuffled.

Quotes within a text are doubled, as the CSV standard has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.operators.lineage import checkpointed

#: Splits that records cross out of or into, looked up by broadcast; with more, lines are sorted instead.
BROADCAST_SPLITS = 500_000

COLUMNS = ["source_file", "start", "place", "position", "text", "part"]
RECORDS = "source_file string, start long, place long, position long, text string, part boolean"


def _lines(spark: SparkSession, path: str, path_glob: str | None) -> DataFrame:
    """Lines with their file, split and whether they hold an odd number of quotes."""
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return reader.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("place"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("has_more"),
        (quotes % 2 == 1).alias("odd"),
    )


def _crossed_splits(lines: DataFrame) -> DataFrame:
    """(source_file, place, start): splits that start or end inside a text.

    `start` is the split where the record starts that a split starts in, else NULL.
    """
    splits = lines.groupBy("source_file", "place").agg(F.count_if("odd").alias("odd"))
    earlier = (
        Window.partitionBy("source_file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("odd").over(earlier), F.lit(0))
    opened = F.last(F.when(F.col("odd") > 0, F.col("place")), ignorenulls=True).over(earlier)
    crossed = splits.select("*", before.alias("before"), opened.alias("opened")).where(
        "before % 2 = 1 OR (before + odd) % 2 = 1"
    )
    return crossed.select("source_file", "place", F.when(F.expr("before % 2 = 1"), F.col("opened")).alias("start"))


def _joined_lines(preamble: int):
    """A function that joins the lines of each record; parts of records that cross a border are marked."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, has_more = None, False
        position, start, inside = 0, None, False
        held: list[str] = []
        found: list[tuple] = []

        def end_split() -> None:
            if held:
                begun = split[1] if start is None else start
                found.append((split[0], begun, split[1], position, "\n".join(held), True))
                held.clear()
            if split and split[1] == 0 and has_more and position < preamble:
                raise ValueError(f"the preamble of {split[0]} does not fit in the file's first split")

        for batch in batches:
            columns = (batch[c] for c in ("source_file", "place", "start", "has_more", "odd", "value"))
            for file, place, opened, more, odd, line in zip(*columns, strict=True):
                if (file, place) != split:
                    end_split()
                    split, has_more, position = (file, place), more, 0
                    start = None if pd.isna(opened) else int(opened)
                    inside = start is not None
                if not held and not inside:
                    if not line.strip("\r"):
                        continue  # a blank line is no record
                    position += 1
                held.append(line)
                inside ^= odd
                if not inside:
                    begun = place if start is None else start
                    found.append((file, begun, place, position, "\n".join(held), start is not None))
                    held.clear()
                    start = None
            yield pd.DataFrame(found, columns=COLUMNS)
            found = []
        end_split()
        yield pd.DataFrame(found, columns=COLUMNS)

    return joined


def _parsed(records: DataFrame, schema: StructType) -> DataFrame:
    """The fields of each record's text, and its file."""
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    text = F.regexp_replace("text", r"\r\z", "")
    fields = F.from_csv(text, ", ".join(f"`{name}` string" for name in schema.names), options)
    return records.select(fields.alias("fields"), "source_file").select(
        *[F.nullif(F.col(f"fields.{name}"), F.lit("")).alias(name) for name in schema.names], "source_file"
    )


def read_quoted_records(
    spark: SparkSession, path: str, schema: StructType, preamble: int = 0, path_glob: str | None = None
) -> DataFrame:
    """Records of headerless CSV files under `schema`, all texts, with `source_file`.

    The first `preamble` records of each file are left out; they must lie in its first
    split. Empty and missing fields are NULL, extra ones are cut, and every other text comes
    through unchanged. A text that is still open at the end of a file ends there.
    """
    lines, keys = _lines(spark, path, path_glob), ["source_file", "place"]
    crossed = checkpointed(_crossed_splits(lines))
    crossings = crossed.count()

    def joined(how: str) -> DataFrame:
        if crossings <= BROADCAST_SPLITS:
            ordered = lines.join(F.broadcast(crossed), keys, how)
        else:
            numbered = lines.withColumn("line", F.monotonically_increasing_id())
            ordered = numbered.join(crossed, keys, how).repartition(*keys)
            ordered = ordered.sortWithinPartitions(*keys, "line").drop("line")
        return ordered.mapInPandas(_joined_lines(preamble), RECORDS)

    columns = "source_file", "start", "position", "text"
    records = joined("left").where("NOT part").select(*columns)
    if crossings:
        parts = F.array_sort(F.collect_list(F.struct("place", "text")))
        # A record's position is known where it starts; its later parts come before any record of their split.
        crossing = joined("inner").where("part").groupBy("source_file", "start").agg(
            F.max(F.when(F.col("start") == F.col("place"), F.col("position"))).alias("position"),
            F.array_join(F.transform(parts, lambda p: p.text), "\n").alias("text"),
        )
        records = records.union(crossing.select(*columns))
    return _parsed(records.where((F.col("start") > 0) | (F.col("position") > preamble)), schema)
