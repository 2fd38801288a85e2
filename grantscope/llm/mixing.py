"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words by its weight. If the target exceeds
what the source holds, every document is taken whole at least once; the rest is
filled by sampling. For that, documents are ranked by their random odds divided
by their inclusion odds, and taken in this order until the target is reached.
Long documents get lower odds, since repeating them buys little variety.

The random odds derive from the document id, so reruns agree. The place where
a source's order is cut is found from sums over fine slices of the order, so no
source is sorted whole in one task.

A NULL text has no words. A NULL source is a source of its own. Rows without an
id, or with the same id, share their place in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import blank_separated_words, packed, read_table
from grantscope.operators.lineage import checkpointed, sized_for_broadcast

WEIGHTS = (3.0, 1.0, 2.0)
MIXED_SHARE = 1.5
MAX_COPIES = 2
#: Slices of each source's order. The cut is exact to a slice.
SLICES = 1 << 18


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIXED_SHARE
) -> DataFrame:
    """(source, source_size, target) with one row per source.

    `sizes` holds source and source_size. Sources in code-point order, NULL
    last, have the weights in turn. Together they get `share` of all words; no
    target exceeds MAX_COPIES times the source, and what is cut off there goes
    to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), turn)
    weighted = sizes.withColumn("weight", weight).withColumn(
        "most", MAX_COPIES * F.col("source_size")
    )
    # Sources fill up in the order of most / weight. With the first k full, each of the others
    # gets `level` per weight. That rises while full sources leave words over, so the highest holds.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(
        onwards
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("level") * F.col("weight"), "most").cast("double").alias("target"),
        )
    )


def order_slice(size: Column) -> Column:
    """Place of a document in the Pareto order, as one of SLICES equal slices.

    Random odds u / (1 - u) over inclusion odds are mapped by x / (1 + x),
    which keeps the order.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(5), F.col("doc_id")), 11) + 0.5) / 2.0**53
    inclusion_odds = 1 / F.sqrt(size + 1.0)
    odds = u / (1 - u) / inclusion_odds
    return F.floor(odds / (1 + odds) * SLICES)


def mixture_plan(documents: DataFrame) -> DataFrame:
    """(source, source_size, target, copies, cut) for documents (doc_id, source, size).

    Every document is taken `copies` times, and once more if its slice of the
    order is below `cut`. The cut comes as near to the target as slices allow.
    """
    slices = checkpointed(
        documents.groupBy("source", order_slice(F.col("size")).alias("slice")).agg(
            F.sum("size").alias("words")
        )
    )
    sizes = checkpointed(slices.groupBy("source").agg(F.sum("words").alias("source_size")))
    whole = F.floor(F.try_divide("target", "source_size"))
    targets = checkpointed(
        source_targets(sizes).withColumn("copies", F.coalesce(whole, F.lit(0)).cast("int"))
    )
    order = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("reached", F.sum("words").over(order)).alias("r")
    missing = F.col("target") - F.col("copies") * F.col("source_size")
    cuts = (
        reached.join(targets.alias("t"), F.expr("r.source <=> t.source"))
        # A slice is taken if that comes nearer to the target than leaving it.
        .where(F.col("reached") - F.col("words") / 2 <= missing)
        .groupBy("r.source")
        .agg((F.max("slice") + 1).alias("cut"))
        .alias("c")
    )
    return targets.alias("t").join(cuts, F.expr("t.source <=> c.source"), "left").select(
        "t.*", F.coalesce("cut", F.lit(0)).alias("cut")
    )


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """`documents` (doc_id, source, size and others) with the plan's columns and `taken_copies`."""
    plan = sized_for_broadcast(plan.withColumnRenamed("source", "planned_source"))
    extra = (order_slice(F.col("size")) < F.col("cut")).cast("int")
    return (
        documents.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
        .drop("planned_source")
        .withColumn("taken_copies", F.least(F.col("copies") + extra, F.lit(MAX_COPIES)))
    )


def word_count(text: str) -> Column:
    return F.size(blank_separated_words(F.col(text))).cast("long")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of `documents`, each as many times as the mixture takes it."""
    slim = documents.select("doc_id", "source", word_count("text").alias("size"))
    rows = documents.select(
        packed(documents).alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    copies = F.array_repeat(F.lit(1), F.col("taken_copies"))
    return (
        with_copies(rows, mixture_plan(slim))
        .select("row", F.explode(copies).alias("copy"))
        .select("row.*")
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture takes of every document, and its source's size and target."""
    documents = read_table(spark, folder, "documents")
    sized = checkpointed(documents.select("doc_id", "source", word_count("text").alias("size")))
    return with_copies(sized, mixture_plan(sized)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("taken_copies") * F.col("size")).alias("taken"),
    )
