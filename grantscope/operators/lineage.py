"""Cutting lineage with checkpoints that every executor can read."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure that `checkpoint()` has a folder shared by all executors.

    `spark.checkpoint.dir` names it. Only a session that runs on one machine
    may go without: it gets a temporary folder. On a cluster a missing setting
    is an error, since a machine-local folder would lose rows.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = context.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="grantscope-checkpoints-")
    context.setCheckpointDir(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_for_broadcast(lookup: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """`lookup`, computed once, and marked for broadcast only if it has at most `max_rows` rows.

    Beyond the bound Spark plans an ordinary join, which it can split where a
    key is skewed.
    """
    lookup = checkpointed(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup
