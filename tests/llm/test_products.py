"""Exact inner products against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from grantscope.llm import metric_tree
from grantscope.llm.metric_tree import Best, build_pages, search


def best_products(rows, query_id, k=5):
    """Brute force over {id: vector}."""
    query = rows[query_id]
    scored = [(-sum(int(a) * int(b) for a, b in zip(query, v)), i) for i, v in rows.items() if i != query_id]
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return found


@pytest.mark.parametrize("tree_rows", [metric_tree.TREE_ROWS, 60])
def test_embeddings_against_brute_force(spark, odd, monkeypatch, tree_rows):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(metric_tree, "QUERY_ROWS", 4 if tree_rows == 60 else metric_tree.QUERY_ROWS)
    rows = {}
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all():
            rows[r.vec_id] = np.floor(np.array(r.embedding, float) * 256).astype(int)
    expected = {q: best_products(rows, q) for q in rows if q % 50 == 0}
    assert by_query(metric_tree.embedding_products(spark, odd)) == expected


def test_pages_hold_all_vectors_and_spare_comparisons():
    random = np.random.default_rng(5)
    centres = random.integers(-200, 200, (60, 16))
    vectors = np.repeat(centres, 50, axis=0) + random.integers(-3, 4, (3000, 16))
    vectors[2000:] = vectors[2000]  # a third of the vectors are equal
    ids = np.arange(3000)
    pages = build_pages(ids, vectors)
    assert sorted(i for p in pages if p.leaf for i in p.targets) == list(ids)
    assert max(len(p.targets) for p in pages) <= metric_tree.PAGE_ROWS
    rows, computed = dict(zip(ids, vectors)), 0
    for query_id in range(0, 2000, 200):
        best = Best(5)
        computed += search(pages, query_id, vectors[query_id], best)
        assert list(zip(best.ids, best.scores)) == [(i, s) for _, i, s in best_products(rows, query_id)]
    assert computed < 10 * len(ids) / 2


def test_few_equal_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-1.0, 0.001]), (4, [0.0, 0.0])]
    rows += [(5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [1.0, 2.0, 3.0]), (9, [1e300, 0.0])]
    rows += [(None, [1.0, 1.0]), (10, [])]
    table = spark.createDataFrame(rows, "vec_id long, raw array<double>")
    table = table.select("vec_id", metric_tree.in_steps(table.raw).alias("vector"), table.vec_id.alias("tree"))
    found = metric_tree.highest_products(table, table.vec_id == 0)
    assert by_query(found) == {0: [(1, 3, 131072), (2, 1, 65536), (3, 4, 0), (4, 2, -65536)]}
    assert metric_tree.highest_products(table.limit(0), table.vec_id == 0).count() == 0


def test_large_numbers_stay_exact(spark):
    big = 2**30
    rows = [(0, [big, big - 1]), (1, [big, big]), (2, [big, big - 1]), (3, [big - 1, big])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    expected = best_products(dict(rows), 0)
    assert by_query(metric_tree.highest_products(table, table.vec_id == 0)) == {0: expected}
