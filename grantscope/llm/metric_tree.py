"""Exact search for the largest inner products, best first through M-trees.

The vectors are dealt out over trees of bounded size. A tree consists of pages. An
inner page holds routing vectors, each with the radius that covers all vectors below
it, the largest squared length among them and its distance to the routing vector
of the page itself; a leaf page holds vectors with that same distance. Since

    2 * q.x = |q|^2 + |x|^2 - distance(q, x)^2,

the triangle inequality gives the largest score that a page can hold. A query opens
the most promising page first and stops when no page can beat its results. Stored
distances to the page's routing vector rule out most entries before their own distance
to the query is computed.

Every query first searches one tree. The score of its last result then prunes the
others, so that only trees with better vectors cost much. Queries are searched in
blocks, so neither side of a task grows with the table. Bounds are widened by more than
their rounding error and scores are computed in whole numbers, so results are exact.

Vectors that are NULL or empty or hold a NULL take no part, nor do those with a squared length
of 2^62 or more, whose scores might not fit 64 bits. Only vectors of the same length
are compared. Rows without an id are left out; of rows that share an id, the one with the
smallest vector counts.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table
from grantscope.operators.lineage import checkpointed

NEAREST = 5
#: Vectors of one tree, entries of one page, and queries that one task searches for.
TREE_ROWS = 16_384
PAGE_ROWS = 256
QUERY_ROWS = 2_048
#: Relative widening of score bounds; rounding moves them by about a tenth of this.
SLACK = 1e-7

PAGES = (
    "tree long, dimensions int, page int, leaf boolean, targets binary, vectors binary, "
    "to_parent binary, radius binary, longest binary"
)
SCORES = "query_id long, vec_id long, score long"


@dataclass
class Page:
    """Entries of one node. `targets` are ids in a leaf and page numbers elsewhere."""

    leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray
    longest: np.ndarray


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors.astype(float) - centre) ** 2).sum(axis=1))


def _parted(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows grouped by their nearest routing vector; evenly where all are alike."""
    routes = min(PAGE_ROWS, -(-2 * len(vectors) // PAGE_ROWS))
    places = np.linspace(0, len(vectors) - 1, routes).astype(int)
    chosen = np.unique(vectors[places], axis=0).astype(float)
    if len(chosen) > 1:
        near = ((chosen**2).sum(axis=1) - 2 * vectors.astype(float) @ chosen.T).argmin(axis=1)
        parts = [np.flatnonzero(near == k) for k in range(len(chosen))]
        parts = [p for p in parts if len(p)]
        if len(parts) > 1:
            return parts
    return np.array_split(np.arange(len(vectors)), routes)


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """The pages of one tree; the first is the root, whose routing vector is its mean."""
    pages: list[Page] = []
    waiting = [(np.arange(len(ids)), vectors.mean(axis=0).round())]
    while waiting:
        rows, parent = waiting.pop(0)
        if len(rows) <= PAGE_ROWS:
            held = vectors[rows]
            lengths = (held.astype(float) ** 2).sum(axis=1)
            none = np.zeros(len(rows))
            pages.append(Page(True, ids[rows], held, _distances(held, parent), none, lengths))
            continue
        parts = [rows[p] for p in _parted(vectors[rows])]
        centres = np.stack([vectors[p].mean(axis=0).round() for p in parts])
        radius = [_distances(vectors[p], c).max() for p, c in zip(parts, centres, strict=True)]
        longest = [(vectors[p].astype(float) ** 2).sum(axis=1).max() for p in parts]
        # Pages are numbered in the order in which they leave the queue.
        first = len(pages) + 1 + len(waiting)
        targets = np.arange(first, first + len(parts))
        entries = _distances(centres, parent), np.array(radius), np.array(longest)
        pages.append(Page(False, targets, centres.astype(np.int64), *entries))
        waiting += list(zip(parts, centres, strict=True))
    return pages


@dataclass
class Best:
    """The best results of one query so far, and the least score that still matters."""

    k: int
    floor: float = -np.inf
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.floor = max(self.floor, float(self.scores[-1]))


def search(pages: list[Page], query_id: int, query: np.ndarray, best: Best) -> int:
    """Add the tree's best vectors for a query to `best`; return the number of scores computed."""
    query = query.astype(np.int64)
    squared, computed = float((query.astype(float) ** 2).sum()), 0

    def most(distance: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """Upper bounds of scores from lower bounds of distances."""
        whole = squared + longest
        return (whole - np.maximum(distance, 0) ** 2) / 2 + SLACK * whole + 1

    # The root's routing vector is not stored, so its entries are not ruled out by it.
    opened = [(-np.inf, 0, None)]
    while opened:
        bound, number, to_query = heapq.heappop(opened)
        if -bound < best.floor:
            break
        page = pages[number]
        live = np.arange(len(page.targets))
        if to_query is not None:
            apart = np.abs(to_query - page.to_parent) - page.radius
            live = np.flatnonzero(most(apart, page.longest) >= best.floor)
        computed += len(live)
        if page.leaf:
            live = live[page.targets[live] != query_id]
            best.add(page.vectors[live] @ query, page.targets[live])
            continue
        distance = _distances(page.vectors[live], query)
        bounds = most(distance - page.radius[live], page.longest[live])
        for k in np.flatnonzero(bounds >= best.floor):
            heapq.heappush(opened, (-bounds[k], int(page.targets[live[k]]), distance[k]))
    return computed


def _stored(key, rows: pd.DataFrame) -> pd.DataFrame:
    """The pages of the tree over `rows`, one row each."""
    tree, dimensions = key
    rows = rows.sort_values("vec_id")
    pages = build_pages(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()).astype(np.int64))
    return pd.DataFrame(
        {
            "tree": tree,
            "dimensions": dimensions,
            "page": range(len(pages)),
            "leaf": [p.leaf for p in pages],
            "targets": [p.targets.astype(np.int64).tobytes() for p in pages],
            "vectors": [p.vectors.astype(np.int32).tobytes() for p in pages],
            "to_parent": [p.to_parent.tobytes() for p in pages],
            "radius": [p.radius.tobytes() for p in pages],
            "longest": [p.longest.tobytes() for p in pages],
        }
    )


def _loaded(rows: pd.DataFrame) -> list[Page]:
    pages = []
    for r in rows.sort_values("page").itertuples():
        targets = np.frombuffer(r.targets, np.int64)
        vectors = np.frombuffer(r.vectors, np.int32).reshape(len(targets), -1).astype(np.int64)
        bounds = (np.frombuffer(x) for x in (r.to_parent, r.radius, r.longest))
        pages.append(Page(r.leaf, targets, vectors, *bounds))
    return pages


def _searched(queries: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best of each tree for the queries that visit it."""

    def search_tree(key, block: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        tree = _loaded(rows) if len(block) else []
        for r in block.itertuples():
            if tree:
                best = Best(k, r.floor)
                search(tree, r.query_id, np.asarray(r.query), best)
                found.append(
                    pd.DataFrame({"query_id": r.query_id, "vec_id": best.ids, "score": best.scores})
                )
        return pd.concat(found)

    keys = "tree", "dimensions", "block"
    return (
        queries.groupBy(*keys).cogroup(pages.groupBy(*keys)).applyInPandas(search_tree, SCORES)
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` largest inner products of rows where `is_query` holds.

    `vectors` has the columns vec_id and vector (an array of whole numbers); `is_query`
    depends on vec_id alone. A query is not compared with itself. Ties go to the smaller vec_id.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = checkpointed(
        vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & (squares < 2.0**62))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )
    queries = rows.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "dimensions"
    )
    trees = max(1, -(-rows.count() // TREE_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    tree = F.pmod(F.xxhash64("vec_id"), F.lit(trees))
    pages = checkpointed(
        rows.withColumn("tree", tree).groupBy("tree", "dimensions").applyInPandas(_stored, PAGES)
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int"))

    home = F.pmod(F.xxhash64("query_id"), F.lit(trees))
    found = checkpointed(
        _searched(queries.select("*", home.alias("tree"), F.lit(float("-inf")).alias("floor")), pages, k)
    )
    if trees > 1:
        floors = found.groupBy("query_id").agg(
            F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("floor")
        )
        elsewhere = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long")), F.array(home))
        visits = queries.join(floors, "query_id", "left").select(
            "query_id",
            "query",
            "dimensions",
            "block",
            F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
            F.explode(elsewhere).alias("tree"),
        )
        found = found.union(_searched(visits, pages, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def in_steps(vector: Column, steps: int = 256) -> Column:
    """A vector's components in whole steps, rounded down; NULL if one is NULL, not finite or beyond 2^31."""
    scaled = F.transform(vector, lambda x: x.cast("double") * steps)
    fits = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**31))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x)))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", in_steps(F.col("embedding")).alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 50 == 0)
