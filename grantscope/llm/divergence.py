"""How the vocabulary of each source differs from the other sources of its language.

A term's price in a group of texts is its smoothed share of the group's words in billionths,

    1 + floor(10^9 * (count + 1) / (words + terms)),

and the divergence of a price p from another price q is floor((p - q)^2 / q). Summed over all terms
it compares two sources; term by term it shows what sets a source apart from its language.

Terms get numbers and are dealt out over slices of bounded size, and the sources of a
language over blocks of bounded size, so that no task holds a whole vocabulary. A task
gets the counts of two blocks within a slice. It keeps one sorted array of term numbers and
prices per source and merges two arrays for every unordered pair of sources: the shorter one is
searched for in the longer one to price common terms; terms that one source lacks are priced against
its smallest price, and terms that both lack all count alike. Every merge gives the divergence both ways.

A document is a row, whatever its id, so repeated rows count each time. NULL in text, language or
source reads as empty. All arithmetic is done in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table
from grantscope.operators.lineage import checkpointed, sized_for_broadcast

#: UTF-8 bytes of terms, A-Z lower-cased; all ASCII characters but letters become blanks.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
LEAST_DOCUMENTS = 3
SCALE = 10**9
TOP_TERMS = 200
#: Terms of a slice and sources of a block that one task compares.
SLICE_TERMS = 50_000
BLOCK_SOURCES = 16
#: Terms, over all sources, whose counts a task holds before it passes them on.
HELD_TERMS = 1_000_000


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents per language, source and term, added up within a task as far as they fit."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source), (n, documents) in held.items():
            if n:
                counts = {"term": [t.decode() for t in n], "n": list(n.values())}
                yield pd.DataFrame(
                    {"lang": lang, "source": source, **counts, "documents": [documents[t] for t in n]}
                )
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            found = text.encode().translate(LETTERS).split()
            n, documents = held[lang, source]
            size -= len(n)
            n.update(found)
            documents.update(set(found))
            size += len(n)
            if size >= HELD_TERMS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def kept_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, n, id, sources): terms in enough documents of their language, with counts per source."""
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Dealt out by language and term once, which serves both sums.
    counts = texts.mapInPandas(
        _counted, "lang string, source string, term string, n long, documents long"
    ).repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    terms = (
        by_source.groupBy("lang", "term")
        .agg(
            F.sum("n").alias("n"),
            F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("sources"),
        )
        .where(F.col("documents") >= least_documents)
    )
    return checkpointed(
        terms.select("lang", "term", "n", F.monotonically_increasing_id().alias("id"), "sources")
    )


def source_groups(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per language and source: number, words (in kept terms), and its language's terms and words."""
    groups = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    words = (
        terms.select("lang", F.inline("sources"))
        .groupBy("lang", "source")
        .agg(F.sum("n").alias("words"))
    )
    languages = terms.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_words")
    )
    none = F.lit(0).cast("long")
    return (
        groups.join(words, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select(
            "lang",
            "source",
            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
            *[F.coalesce(c, none).alias(c) for c in ("words", "terms", "lang_words")],
        )
    )


def prices(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (words + terms)), by long division so that nothing overflows."""
    left, whole = counts.astype(np.int64) + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, words + terms)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def merged(one: tuple, other: tuple, terms: int) -> tuple[int, int]:
    """Divergence of `one` from `other` and back, over `terms` terms.

    Each is (sorted term numbers, their prices, price of an absent term).
    """
    (ids, p, p_absent), (other_ids, q, q_absent) = one, other
    if len(ids) > len(other_ids):
        return merged(other, one, terms)[::-1]
    place = np.searchsorted(other_ids, ids)
    common = place < len(other_ids)
    common[common] = other_ids[place[common]] == ids[common]
    place = place[common]
    alone = np.ones(len(other_ids), bool)
    alone[place] = False
    neither = terms - len(ids) - int(alone.sum())
    sums = []
    for price in (divergence, lambda a, b: divergence(b, a)):
        total = price(p[common], q[place]).sum() + price(p[~common], q_absent).sum()
        total += price(p_absent, q[alone]).sum() + neither * price(p_absent, q_absent)
        sums.append(int(total))
    return sums[0], sums[1]


def _compared(key, rows: pd.DataFrame) -> pd.DataFrame:
    """Both divergences of every pair of sources between two blocks, within one slice of terms.

    Rows without a term number stand for the sources themselves.
    """
    lang, _, low, high = key
    heads = rows[rows["id"] < 0].sort_values("number")
    counts = dict(tuple(rows[rows["id"] >= 0].sort_values("id").groupby("number")))
    arrays = {}
    for g in heads.itertuples():
        held = counts.get(g.number, rows[:0])
        absent = prices(np.zeros(1), g.words, g.terms)[0]
        arrays[g.number] = held["id"].to_numpy(), prices(held["n"].to_numpy(), g.words, g.terms), absent
    found = []
    blocks = dict(zip(heads["number"], heads["block"], strict=True))
    for a in arrays:
        for b in arrays:
            if a < b and (blocks[a], blocks[b]) == (low, high):
                there, back = merged(arrays[a], arrays[b], int(heads["n"].iloc[0]))
                found += [(lang, a, b, there), (lang, b, a, back)]
    return pd.DataFrame(found, columns=["lang", "number", "other", "value"])


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, number, other, value): divergence of each source from each other one of its language."""
    slices = F.ceil(F.col("terms") / SLICE_TERMS)
    sizes = groups.where("terms > 0").select("lang", slices.alias("slices")).distinct()
    sliced = terms.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, "lang").withColumn(
        "slice", F.pmod("id", "slices")
    )
    counts = (
        sliced.select("lang", "slice", "id", F.inline("sources"))
        .join(groups.select("lang", "source", "number"), ["lang", "source"])
        .select("lang", "slice", "number", "id", "n", F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("terms"))
    )
    heads = sliced.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("n")).join(groups, "lang").select(
        "lang", "slice", "number", F.lit(-1).cast("long").alias("id"), "n", "words", "terms"
    )
    block = F.floor(F.col("number") / BLOCK_SOURCES).alias("block")
    blocks = groups.groupBy("lang").agg((F.max(block) + 1).alias("blocks"))
    rows = counts.union(heads).select("*", block).join(sized_for_broadcast(blocks), "lang")
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        rows.select("*", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
        .groupBy("lang", "slice", "low", "high")
        .applyInPandas(_compared, "lang string, number int, other int, value long")
        .groupBy("lang", "number", "other")
        .agg(F.sum("value").alias("value"))
    )


def _price(count: str, words: str) -> str:
    return f"1 + (cast({count} + 1 AS DECIMAL(20,0)) * {SCALE}) div ({words} + terms)"


def telling_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, term, value, rank): terms that a source uses more than its language, most telling first."""
    counts = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    priced = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.expr(_price("n", "words")).alias("p"), F.expr(_price("lang_n", "lang_words")).alias("q")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (
        priced.where("p > q")
        .select("lang", "source", "term", F.expr("(p - q) * (p - q) div q").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )


def source_divergence(documents: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for `documents` with the columns lang, source and text.

    Part `pair` ranks the other sources of the language by divergence, part `term` the terms that
    set the source apart, up to `TOP_TERMS`. Languages without kept terms have pairs with the value 0.
    """
    terms = kept_terms(documents)
    groups = sized_for_broadcast(source_groups(documents, terms))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        groups.select("lang", "source", "number")
        .join(others, "lang")
        .where(F.col("number") != F.col("other"))
        .join(source_pairs(terms, groups), ["lang", "number", "other"], "left")
        .select("lang", "source", "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
    )
    columns = "lang", "source", "part", "item", "value", "rank"
    telling = telling_terms(terms, groups).withColumnRenamed("term", "item")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        telling.withColumn("part", F.lit("term")).select(*columns)
    )


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of every source of the documents from the others of its language."""
    return source_divergence(read_table(spark, folder, "documents"))
