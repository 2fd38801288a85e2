"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantscope.llm import spelling


def edits(word, letters):
    """Every text one edit away from `word`."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters}
    found |= {a + c + b for a, b in cuts for c in letters}
    return found - {word}


def grouped(counts):
    """{word: (form, root, n, n_near, form_n)} by plain search."""
    letters = set("".join(counts))
    near = {w: edits(w, letters) & set(counts) for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]])
    return found


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_words_of_documents(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    runs = table.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    counts = Counter()
    for r in table.select("text").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 6)
    expected = {w: n for w, n in counts.items() if n >= 5}
    assert result(spelling.variant_groups(spelling.frequent_words(runs))) == grouped(expected)


@pytest.mark.parametrize("word", ["abcdef", "abcdefg", "aaaaaaa", "abcabcabcabc", "éclairs"])
def test_every_single_edit_is_found(spark, word):
    others = sorted(w for w in edits(word, "abz") if len(w) >= 6)
    words = spark.createDataFrame([(w, 7) for w in [word, *others]], "word string, n long")
    found = {r.near for r in spelling.near_words(words).where(F.col("word") == word).collect()}
    assert found == set(others)


def test_chains_ties_and_odd_rows(spark):
    counts = {"letter": 1000, "leter": 0, "lettre": 3, "lettera": 100, "letterab": 10, "letterabc": 1}
    counts |= {"planes": 50, "planet": 50, "planed": 5, "x" * 5000: 9, "x" * 5001: 45}
    counts = {w: n for w, n in counts.items() if n and len(w) >= 6}
    rows = [(w, n) for w, n in counts.items()]
    found = result(spelling.variant_groups(spark.createDataFrame(rows, "word string, n long")))
    assert found == grouped(counts)
    assert found["letterabc"][1] == "letter" and found["planed"][0] == "planes"
    none = spark.createDataFrame([(None,), ("",), ("short",)], "word string")
    assert spelling.variant_groups(spelling.frequent_words(none)).count() == 0
