"""Divergence of sources against plain arithmetic over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from grantscope.llm import divergence


def plain(documents):
    """The full result for (lang, source, text) rows, with Python's whole numbers."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(terms.keys())
    rows = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= 3]
        groups = {s: c for (at, s), c in counts.items() if at == lang}
        whole = sum(groups.values(), Counter())

        def priced(c):
            words = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (words + len(kept)) for t in kept}

        prices, q = {s: priced(c) for s, c in groups.items()}, priced(whole)
        for s, p in prices.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), i) for i, o in prices.items() if i != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                rows |= {(lang, s, part, i, -v, rank) for rank, (v, i) in enumerate(found, 1)}
    return rows


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("slice_terms, block", [(divergence.SLICE_TERMS, divergence.BLOCK_SOURCES), (300, 3)])
def test_documents_against_plain_sums(spark, odd, monkeypatch, slice_terms, block):
    monkeypatch.setattr(divergence, "SLICE_TERMS", slice_terms)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block)
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "source", "text").collect()
    assert result(divergence.document_divergence(spark, odd)) == plain(rows)


def test_odd_rows(spark):
    rows = [("en", s, t) for s, t in (("a", "One two two"), ("b", "one TWO é"), ("c", "two one " * 20_000), (None, None))]
    rows += [("de", "a", "eins"), ("de", "b", ""), (None, "a", "one one"), ("en", "a", "One two two")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, id int, term string")
    found = result(divergence.source_divergence(table))
    assert found == plain(rows)
    assert ("de", "a", "pair", "b", 0, 1) in found
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_prices_of_very_large_counts():
    counts, words, terms = np.array([0, 10**14, 3 * 10**14]), 4 * 10**14, 7
    expected = [1 + 10**9 * (int(c) + 1) // (words + terms) for c in counts]
    assert divergence.prices(counts, words, terms).tolist() == expected
