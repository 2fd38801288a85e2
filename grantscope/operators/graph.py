"""Connected components of a node–key link table, by contraction.

Two nodes are connected when they share a key. Every round, each class of
nodes joins the smallest class that it shares a key with, following such steps
through a second one, and the links are rewritten between classes. Keys whose
nodes have all met are dropped, so the links shrink quickly and chains of any
length settle in about the logarithm of their length. Minima are aggregated
map-side, so a key held by very many nodes does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.lineage import checkpointed


def _open_links(links: DataFrame) -> DataFrame:
    """Distinct links of keys that still tie different classes, with the key's smallest class."""
    links = links.distinct()
    keys = (
        links.groupBy("_k")
        .agg(F.min("_c").alias("_least"), F.max("_c").alias("_most"))
        .where(F.col("_least") < F.col("_most"))
    )
    return checkpointed(links.join(keys.select("_k", "_least"), "_k"))


def component_labels(
    nodes: DataFrame, links: DataFrame, node: str = "node", key: str = "key"
) -> DataFrame:
    """(node, component): component is the smallest node of its component.

    `nodes` lists every node once; `links` holds (node, key) pairs. A node
    without links is its own component. Links with a NULL on either side tie
    nothing. Text nodes are ordered by code point.
    """
    labels = checkpointed(nodes.select(F.col(node).alias("_n"), F.col(node).alias("_c")))
    links = _open_links(
        links.select(F.col(node).alias("_c"), F.col(key).alias("_k")).dropna(how="any")
    )
    while not links.isEmpty():
        step = checkpointed(links.groupBy("_c").agg(F.min("_least").alias("_to")))
        onward = step.select(F.col("_c").alias("_to"), F.col("_to").alias("_then"))
        step = checkpointed(
            step.join(onward, "_to", "left").select(
                "_c", F.least("_to", F.coalesce("_then", "_to")).alias("_to")
            )
        )
        moved = F.coalesce("_to", "_c").alias("_c")
        labels = checkpointed(labels.join(step, "_c", "left").select("_n", moved))
        links = _open_links(links.join(step, "_c", "left").select(moved, "_k"))
    return labels.select(F.col("_n").alias(node), F.col("_c").alias("component"))


def connected_components(
    nodes: DataFrame, links: DataFrame, node: str = "node", key: str = "key"
) -> DataFrame:
    """(node, component, size): `component_labels` with the number of nodes of each component."""
    labels = component_labels(nodes, links, node, key)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")
