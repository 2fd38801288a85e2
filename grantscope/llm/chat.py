"""Collapsing logged chat snapshots and rendering the conversations that remain.

Chat services log a conversation again after every turn, so most logged
conversations are beginnings of longer ones. Only conversations that no other
one continues are worth training on.

Every turn gets the fingerprint of all turns up to it. A conversation whose
last fingerprint is an inner fingerprint of another one is dropped; of equal
conversations the smallest id stays.

Rows without a conversation id are dropped, and repeated rows count once. Turns
that share a number are taken in the order of role and text. A NULL text is an
empty turn; a NULL role is rendered as `unknown`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tables import read_table
from grantscope.operators.lineage import checkpointed


def _fingerprint(seed: int) -> Column:
    """Running 64-bit fingerprint of the turns: position-bound hashes, folded by exclusive or."""
    turns = Window.partitionBy("conv_id").orderBy("position")
    return F.bit_xor(
        F.xxhash64(F.lit(seed), "position", F.col("role").isNull(), "role", "text")
    ).over(turns.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def fingerprinted_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, prefix): turns numbered from 1 with their fingerprints."""
    turn = F.struct("turn", "role", "text")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (
        conversations.where("conv_id is not null")
        .select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("again", F.lag(turn).over(order).eqNullSafe(turn))
        .where(~F.col("again"))
        .withColumn("position", F.row_number().over(order))
        .select(
            "conv_id",
            "position",
            "role",
            "text",
            F.struct(_fingerprint(1).alias("a"), _fingerprint(2).alias("b")).alias("prefix"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no other one continues."""
    marks = checkpointed(turns.select("conv_id", "position", "prefix"))
    ends = marks.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"), F.max_by("prefix", "position").alias("prefix")
    )
    inner = (
        marks.join(ends.select("conv_id", "n_turns"), "conv_id")
        .where("position < n_turns")
        .select("prefix")
        .distinct()
    )
    whole = ends.groupBy("prefix", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")
    )
    return whole.join(inner, "prefix", "left_anti").select("conv_id", "n_turns", "n_copies")


def rendered(turns: DataFrame) -> DataFrame:
    """(conv_id, text): each conversation's turns as one training text."""
    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text", F.lit("\n<|end|>")
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
        .select("conv_id", F.array_join("lines.line", "\n").alias("text"))
    )


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation, rendered, with its turns and how often it was logged whole."""
    turns = fingerprinted_turns(read_table(spark, folder, "conversations"))
    kept = checkpointed(maximal_conversations(turns))
    return rendered(turns.join(kept, "conv_id", "left_semi")).join(kept, "conv_id")
