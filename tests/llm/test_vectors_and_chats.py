"""Nearest neighbours against brute force, and chat snapshots made up for the test."""

from __future__ import annotations

import numpy as np

from grantscope.llm import chat, neighbours


def brute_force(ids, vectors, query):
    score = neighbours.cosines(vectors[ids == query][0], vectors)
    score[ids == query] = -2
    return list(ids[np.lexsort((ids, -score))[:5]])


def test_recall_and_scores(spark, medium, odd):
    for folder in (medium, odd):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").dropna(subset=["vec_id", "embedding"])
        rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect() if None not in r.embedding}
        rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
        ids, vectors = np.array(list(rows)), np.stack(list(rows.values()))
        found: dict[int, list[int]] = {}
        for r in neighbours.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
            exact = neighbours.cosines(rows[r.query_id], rows[r.vec_id][None, :])[0]
            assert abs(r.score - exact) < 1e-12
        queries = [i for i in rows if i % 50 == 0]
        assert sorted(found) == sorted(queries) and all(len(x) == 5 for x in found.values())
        hits = sum(len(set(found[q]) & set(brute_force(ids, vectors, q))) for q in queries)
        assert hits >= 0.9 * 5 * len(queries)


def test_few_equal_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (1, [1.0, 0.0]), (2, [-1.0, 0.0]), (4, [0.0, 0.0])]
    rows += [(5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(table, table.vec_id == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 3, 1.0), (3, 2, -1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table.vec_id == 0).count() == 0


def test_only_maximal_conversations_stay(spark):
    turns = ["hello", "hi, how can I help?", "sort a list", "use sorted"]
    rows = []
    for conv_id, n in ((1, 2), (2, 4), (3, 4), (4, 1)):
        rows += [(conv_id, i, "user" if i % 2 == 0 else "assistant", turns[i]) for i in range(n)]
    rows += [(5, 0, "user", "hello"), (5, 1, "user", None), (None, 0, "user", "lost"), rows[0]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    marked = chat.fingerprinted_turns(table)
    kept = {r.conv_id: (r.n_turns, r.n_copies) for r in chat.maximal_conversations(marked).collect()}
    assert kept == {2: (4, 2), 5: (2, 1)}
    text = {r.conv_id: r.text for r in chat.rendered(marked).collect()}
    assert text[5] == "<|user|>\nhello\n<|end|>\n<|user|>\n\n<|end|>"


def test_conversation_table_against_plain_prefixes(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    logged: dict[int, set] = {}
    for r in table.where("conv_id is not null").collect():
        logged.setdefault(r.conv_id, set()).add((r.turn, r.role, r.text or ""))
    order = lambda t: tuple((x is not None, x) for x in t)
    said = {c: tuple(t[1:] for t in sorted(turns, key=order)) for c, turns in logged.items()}
    inner = {t[:n] for t in said.values() for n in range(len(t))}
    expected = {min(c for c in said if said[c] == t) for t in said.values() if t not in inner}
    assert {r.conv_id for r in chat.training_conversations(spark, odd).collect()} == expected
