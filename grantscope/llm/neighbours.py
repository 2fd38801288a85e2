"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are scaled to length one and projected on random Gaussian directions;
the projections are cut into slots, and the slots of a table's directions make
up a bucket. A query visits its own bucket and those next to it in the order in
which they probably hold near vectors: by the distances from the query to the
slot borders that have to be crossed. Candidates of all tables are merged and
ranked by their exact cosine.

Each bucket is compared as a block of queries against blocks of vectors, so no
pairs are written out. Buckets with many vectors are dealt out over several
tasks. A query whose buckets hold too few vectors is compared with all of them.

Vectors that are NULL, zero, or hold a NULL or a number that is not finite take
no part. Only vectors of the same length are compared. Repeated rows count once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table
from grantscope.operators.lineage import checkpointed, sized_for_broadcast

TABLES = 4
DIRECTIONS = 6
SLOT_WIDTH = 2.0
PROBES = 40
NEAREST = 5
#: Vectors that one task compares with queries at once.
BLOCK_ROWS = 20_000

NEAR = "query_id long, vec_id long, score double"


@cache
def _directions(size: int, table: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([size, table])
    return random.standard_normal((size, DIRECTIONS)), random.uniform(0, SLOT_WIDTH, DIRECTIONS)


@cache
def _steps() -> np.ndarray:
    """All ways to leave a bucket by at most one slot in each direction, staying first."""
    return np.array(list(itertools.product((0, -1, 1), repeat=DIRECTIONS)))


def probed(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The `probes` most promising buckets of each vector in a table; the first is its own."""
    directions, offsets = _directions(vectors.shape[1], table)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    position = (unit @ directions + offsets) / SLOT_WIDTH
    slots = np.floor(position).astype(np.int64)
    steps = np.zeros((1, DIRECTIONS), np.int64)
    chosen = np.zeros((len(vectors), 1), np.int64)
    if probes > 1:
        steps, inside = _steps(), position - slots
        # Indexed by the step: 0 stays, 1 crosses the upper border, -1 (the last) the lower one.
        border = np.stack([np.zeros_like(inside), (1 - inside) ** 2, inside**2], axis=2)
        # Sum of squared distances to the borders that a step crosses.
        cost = sum(border[:, k, steps[:, k]] for k in range(DIRECTIONS))
        chosen = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    visited = slots[:, None, :] + steps[chosen]
    keys = np.full(visited.shape[:2], table, np.int64)
    for k in range(DIRECTIONS):
        keys = keys * 1_000_003 + visited[:, :, k]
    return keys


def bucket_keys(probes: int):
    """A pandas UDF from a vector to its buckets in all tables."""

    def keyed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            keys = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            for _, same in batch.groupby(batch.map(len)):
                vectors = np.stack(same.to_list()).astype(np.float64)
                found = np.hstack([probed(vectors, t, probes) for t in range(TABLES)])
                keys[same.index] = pd.Series(list(found), index=same.index)
            yield keys

    keyed.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(keyed, "array<long>")


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact cosines, summed in the same order for every row, so equal vectors tie."""
    lengths = np.sqrt((vectors**2).sum(axis=1) * (query**2).sum())
    return (vectors * query).sum(axis=1) / lengths


def nearest_in_block(key, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of the block for each query that visits it."""
    found = []
    if len(queries) and len(vectors):
        ids = vectors["vec_id"].to_numpy()
        matrix = np.stack(vectors["vector"].to_list())
        unit = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).T
        for query_id, query in zip(queries["query_id"], queries["query"], strict=True):
            rough = (query / np.linalg.norm(query)) @ unit
            rough[ids == query_id] = -np.inf
            least = np.partition(rough, -NEAREST)[-NEAREST] if len(rough) > NEAREST else -2.0
            near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
            score = cosines(query, matrix[near])
            best = np.lexsort((ids[near], -score))[:NEAREST]
            found.append(
                pd.DataFrame(
                    {"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}
                )
            )
    return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])


def _compared(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) over the blocks that share a (bucket, part, size)."""
    return (
        queries.groupBy("bucket", "part", "query_dimensions")
        .cogroup(vectors.groupBy("bucket", "part", "dimensions"))
        .applyInPandas(nearest_in_block, NEAR)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each row where `is_query` holds.

    `vectors` has the columns vec_id and vector (an array of numbers). Ties
    go to the smaller vec_id.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        "vec_id",
        F.col("vector").cast("array<double>").alias("vector"),
        F.size("vector").alias("dimensions"),
        is_query.alias("is_query"),
    )
    queries = vectors.where("is_query").select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        F.col("dimensions").alias("query_dimensions"),
    )
    indexed = vectors.select(
        "vec_id", "vector", "dimensions", F.explode(bucket_keys(1)("vector")).alias("bucket")
    )
    parts = sized_for_broadcast(
        indexed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    indexed = indexed.join(parts, "bucket").select(
        "bucket", part, "dimensions", "vec_id", "vector"
    )
    visits = (
        queries.select("*", F.explode(bucket_keys(PROBES)("query")).alias("bucket"))
        .join(parts, "bucket")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("bucket", "part", "query_dimensions", "query_id", "query")
    )
    found = checkpointed(_compared(visits, indexed))

    # Queries that found too few are compared with everything, in blocks.
    enough = found.groupBy("query_id").count().where(F.col("count") >= NEAREST)
    missed = checkpointed(queries.join(enough, "query_id", "anti"))
    if not missed.isEmpty():
        blocks = -(-vectors.count() // BLOCK_ROWS)
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)))
        bucket = F.lit(0).cast("long").alias("bucket")
        more = _compared(
            missed.select(bucket, everywhere.alias("part"), "query_dimensions", "query_id", "query"),
            vectors.select(
                bucket,
                F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("part"),
                "dimensions",
                "vec_id",
                "vector",
            ),
        )
        found = found.union(more).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= NEAREST)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
