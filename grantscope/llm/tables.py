"""Reading the text tables and keeping whole rows beside computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that computed columns cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns])


def blank_separated_words(text: Column) -> Column:
    """The words of a text between ASCII blanks; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")
