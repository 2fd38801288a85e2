"""Nearest spelling within a small edit distance, by partition-based blocking.

Pairing every query string with every candidate grows with their product.
Instead each candidate of length L is cut into `t + 1` segments; if a query
string is within `t` edits of it, one segment survives unedited and appears
in the query string within `t` positions of where it sits in the candidate
(the pigeonhole argument of Pass-Join, Li et al., VLDB 2011). Query strings
are therefore exploded into the substrings at those positions for each
length within `t` of their own, and joined to the candidate segments on
(length, segment index, text). Only the surviving pairs are measured, with
Spark's own bounded `levenshtein`. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """0-based start and length of segment `i` when `length` chars are cut in `parts`."""
    base = F.floor(length / F.lit(parts)).cast("int")
    extra = (length % F.lit(parts)).cast("int")
    longer_from = F.lit(parts) - extra
    seg_len = base + F.when(i >= longer_from, F.lit(1)).otherwise(F.lit(0))
    start = i * base + F.greatest(F.lit(0), i - longer_from)
    return start, seg_len


def nearest_within(
    queries: DataFrame,
    candidates: DataFrame,
    max_distance: int = 3,
    query_col: str = "query",
    text_col: str = "text",
    label_col: str = "label",
) -> DataFrame:
    """For each query string, the candidate label at the least edit distance.

    `queries` holds distinct `query_col` strings; `candidates` holds
    (`text_col`, `label_col`). Ties go to the smallest label. Queries with no
    candidate within `max_distance` get NULL label and distance. Distances
    count single-character inserts, deletes and substitutions over code points.
    """
    t = max_distance
    parts = t + 1
    index = (
        candidates.select(F.col(text_col).alias("_c"), F.col(label_col).alias("_label"))
        .distinct()
        .withColumn("_L", F.length("_c"))
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    c_start, c_len = _segment(F.col("_L"), F.col("_i"), parts)
    index = index.select("_c", "_label", "_L", "_i", F.substring("_c", c_start + 1, c_len).alias("_seg"))

    probes = (
        queries.select(F.col(query_col).alias("_q"))
        .withColumn("_n", F.length("_q"))
        .withColumn(
            "_L", F.explode(F.sequence(F.greatest(F.col("_n") - t, F.lit(0)), F.col("_n") + t))
        )
        .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("_d", F.explode(F.sequence(F.lit(-t), F.lit(t))))
    )
    q_start, q_len = _segment(F.col("_L"), F.col("_i"), parts)
    at = q_start + F.col("_d")
    probes = probes.where((at >= 0) & (at + q_len <= F.col("_n"))).select(
        "_q", "_L", "_i", F.substring("_q", at + 1, q_len).alias("_seg")
    ).distinct()

    pairs = probes.join(index, ["_L", "_i", "_seg"]).select("_q", "_c", "_label").distinct()
    scored = pairs.select(
        "_q", "_label", F.levenshtein("_q", "_c", t).alias("_dist")
    ).where(F.col("_dist") >= 0)
    best = scored.groupBy("_q").agg(
        F.min_by(F.struct("_dist", "_label"), F.struct("_dist", "_label")).alias("_best")
    )
    return (
        queries.select(F.col(query_col))
        .join(best, F.col(query_col) == F.col("_q"), "left")
        .select(
            F.col(query_col),
            F.col("_best._label").alias(label_col),
            F.col("_best._dist").alias("distance"),
        )
    )
