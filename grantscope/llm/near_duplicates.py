"""Near-duplicate documents by one-permutation MinHash and confirmed links.

1. Each text becomes a set of hashed word shingles, and the set a signature:
   the hash range is cut into equal bins and each bin keeps its smallest
   hash. Empty bins copy a random filled one (optimal densification).
2. Bands of the signature are buckets. Documents with equal sets are one node.
3. In each bucket every node is compared with one hub only, so the number of
   pairs follows the number of documents. Links are confirmed on the full sets.
4. Where a bucket still holds nodes of different components, about eight more
   hubs are taken. Nodes that are still apart then are compared by their rarest
   shingles, which finds every link that is left. So no link inside a bucket is
   lost. Nodes with too many shingles of their own to be linked at all leave
   beforehand.

Texts are compared after lower-casing A-Z. A text with fewer words than a
shingle is one shingle; a text without words (or NULL) is linked with nothing.
Rows that share a document id count as one document. Rows without an id are
linked with nothing and have no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import packed, read_table
from grantscope.operators.graph import component_labels
from grantscope.operators.lineage import checkpointed, sized_for_broadcast

BANDS = 32
ROWS = 6
BINS = BANDS * ROWS


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit sums evenly (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@cache
def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(n).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + 1


@cache
def _donors() -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_multipliers(size)):
        total += hashes[k : k + n] * factor
    return np.unique(_mixed(total))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band of the densified one-permutation signature."""
    edges = np.arange(1, BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
    starts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
    filled = starts[:-1] < starts[1:]
    signature = hashes[np.minimum(starts[:-1], len(hashes) - 1)]
    if not filled.all():
        donors = _donors()[~filled]
        first = filled[donors].argmax(axis=1)
        signature[~filled] = signature[donors[np.arange(len(donors)), first]]
    bands = (signature.reshape(BANDS, ROWS) * _multipliers(ROWS)).sum(axis=1, dtype=np.uint64)
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_digest, buckets) of each document."""

    @F.pandas_udf("n_shingles long, set_digest binary, buckets array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingles(text, size)
                if len(found):
                    digest = xxhash.xxh3_128_digest(found.tobytes())
                    rows.append((len(found), digest, buckets(found)))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_digest", "buckets"])

    return documents.select("doc_id", signed("text").alias("s")).select("doc_id", "s.*")


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, hashes) with the full shingle set of each document."""

    @F.pandas_udf("array<long>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(text, size).view(np.int64) for text in texts])

    return documents.select("doc_id", hashed("text").alias("hashes"))


def _sizes_allow(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (doc, hub) pairs whose full sets are similar enough."""
    docs = sets.select(F.col("doc_id").alias("doc"), F.col("hashes").alias("a"))
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("hashes").alias("b"))
    sized = (
        pairs.join(docs, "doc")
        .join(hubs, "hub")
        .select(
            "doc",
            "hub",
            F.size(F.array_intersect("a", "b")).alias("common"),
            (F.size("a") + F.size("b")).alias("sizes"),
        )
    )
    return sized.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))[
        ["doc", "hub"]
    ]


def _linkable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`members` without nodes that have too many shingles which no other member has."""
    hashes = sets.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "semi")
    own = (
        hashes.select("doc_id", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.min("doc_id").alias("doc"), F.max("doc_id").alias("other"))
        .where("doc = other")
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    return members.join(own, "doc", "left").where(
        100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= percent * F.col("n")
    )[["bucket", "doc", "n"]]


def _still_mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """`members` of buckets that hold different components, with these and the bucket's size.

    The size is given in bits.
    """
    named = members.join(labels, "doc")
    mixed = (
        named.groupBy("bucket")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("bits"),
        )
        .where("low < high")
    )
    return checkpointed(named.join(mixed.select("bucket", "bits"), "bucket"))


def _hub_links(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """New links between the nodes of mixed buckets and about eight more hubs in each.

    A node is a hub if the low bits of its hash are zero.
    """
    mask = F.expr("shiftleft(1L, greatest(bits - 3, 0)) - 1")
    hubs = mixed.where(F.xxhash64("doc").bitwiseAND(mask) == 0).select(
        "bucket",
        F.col("doc").alias("hub"),
        F.col("n").alias("hub_n"),
        F.col("component").alias("hub_component"),
    )
    pairs = (
        mixed.join(hubs, "bucket")
        .where((F.col("component") != F.col("hub_component")) & _sizes_allow("n", "hub_n", percent))
        .select("doc", "hub")
        .distinct()
    )
    return checkpointed(confirmed(pairs, sets, percent))


def _rare_shingle_links(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between different components among the nodes of mixed buckets.

    Each node's shingles are ordered from the rarest to the most frequent one.
    At the first shingle that two nodes share, both must have enough shingles
    left for the similarity. So only their rarest shingles are compared, and
    nodes that merely share a frequent passage do not meet.
    """
    nodes = mixed.select(F.col("doc").alias("doc_id"), "n", "component").distinct()
    hashes = sets.join(nodes, "doc_id").select(
        F.col("doc_id").alias("doc"), "n", "component", F.explode("hashes").alias("hash")
    )
    shared = checkpointed(
        hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    )
    frequent_first = Window.partitionBy("doc").orderBy(F.desc("holders"), F.desc("hash"))
    rare = checkpointed(
        hashes.join(shared, "hash")
        # Shared shingles from this one on.
        .withColumn("left", F.row_number().over(frequent_first))
        .where(100 * F.col("left") >= percent * F.col("n"))
        .select("hash", "doc", "n", "component", "left")
    )
    # The smaller set of a pair needs more of its shingles in common than the larger one.
    smaller = rare.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).select(
        "hash",
        F.col("doc").alias("hub"),
        F.col("n").alias("hub_n"),
        F.col("component").alias("hub_component"),
        F.col("left").alias("hub_left"),
    )
    pairs = (
        rare.join(smaller, "hash")
        .where(
            (F.col("component") != F.col("hub_component"))
            & (F.struct("hub_n", "hub") < F.struct("n", "doc"))
            & (
                (100 + percent) * F.least("left", "hub_left")
                >= percent * (F.col("n") + F.col("hub_n"))
            )
        )
        .select("doc", "hub")
        .distinct()
    )
    return checkpointed(confirmed(pairs, sets, percent))


def components(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `documents` (doc_id, text)."""
    signed = checkpointed(signatures(documents, size))
    texts = signed.where("doc_id is not null and n_shingles > 0")
    nodes = checkpointed(
        texts.groupBy("set_digest").agg(F.min("doc_id").alias("doc"), F.max("doc_id").alias("last"))
    )
    firsts = texts.join(
        nodes.select("set_digest", F.col("doc").alias("doc_id")), ["set_digest", "doc_id"], "semi"
    )
    placed = firsts.select(
        F.explode("buckets").alias("bucket"), F.col("doc_id").alias("doc"), F.col("n_shingles")
    )
    shared = (
        placed.groupBy("bucket")
        .agg(F.min("doc").alias("hub"), F.max("doc").alias("last"))
        .where("hub < last")
    )
    members = checkpointed(
        placed.groupBy("bucket", "doc")
        .agg(F.max("n_shingles").alias("n"))
        .join(shared.select("bucket", "hub"), "bucket")
    )
    wanted = sized_for_broadcast(members.select(F.col("doc").alias("doc_id")).distinct())
    sets = checkpointed(shingle_sets(documents.join(wanted, "doc_id", "semi"), size))
    pairs = members.where("doc != hub").select("doc", "hub").distinct()
    links = checkpointed(confirmed(pairs, sets, percent))

    ids = checkpointed(texts.select(F.col("doc_id").alias("doc")).distinct())
    # Documents with equal sets share the digest of the set as a key.
    copies = nodes.where("doc < last").select("set_digest", F.col("doc").alias("first"))
    copies = texts.join(copies, "set_digest").select(F.col("doc_id").alias("doc"), "first")
    labels = _labelled(ids, copies.toDF("doc", "hub").union(links))
    members = _linkable(members.select("bucket", "doc", "n"), sets, percent)
    for more_links in (_hub_links, _rare_shingle_links):
        mixed = _still_mixed(members, labels)
        if mixed.isEmpty():
            break
        labels = _merged(labels, more_links(mixed, sets, percent))
        members = mixed.select("bucket", "doc", "n")
    return signed.join(labels.withColumnRenamed("doc", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _labelled(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(doc, component) after joining each doc with its hub."""
    hubs = links.select(F.col("hub").alias("doc"), "hub").distinct()
    return checkpointed(component_labels(ids, links.union(hubs), "doc", "hub"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """`labels` after merging the components that `links` tie."""
    ends = links.join(labels, "doc").select("hub", F.col("component").alias("doc"))
    ends = ends.join(labels.toDF("hub", "to"), "hub").select("doc", F.col("to").alias("hub"))
    ties = ends.union(ends.select(F.col("hub").alias("doc"), "hub")).distinct()
    merged = component_labels(ties.select("doc").distinct(), ties, "doc", "hub")
    return checkpointed(
        labels.join(merged.toDF("component", "to"), "component", "left").select(
            "doc", F.coalesce("to", "component").alias("component")
        )
    )


def first_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `documents` that stay when one document of each group is kept.

    The smallest id of a group stays, with one row if it is repeated. Rows
    without an id all stay.
    """
    found = components(documents.select("doc_id", "text"), size, percent)
    found = checkpointed(found.where("doc_id is not null"))
    dropped = sized_for_broadcast(found.where("doc_id != component_id").select("doc_id").distinct())
    repeated = sized_for_broadcast(found.groupBy("doc_id").count().where("count > 1")[["doc_id"]])
    rows = documents.select(packed(documents).alias("row"), "doc_id")
    rows = rows.join(dropped, "doc_id", "anti")
    once = rows.join(repeated, "doc_id", "anti")
    several = rows.join(repeated, "doc_id", "semi").dropDuplicates(["doc_id"])
    return once.select("row.*").union(several.select("row.*"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document, linked at 85% of common three-word shingles."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = components(documents, size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
