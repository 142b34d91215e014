"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from adtally.operators.joins import lookup_join
from adtally.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each endpoint of the undirected edges (``a``, ``b``).

    ``component`` is a representative node of the component. Self-loops are ignored.

    Each iteration merges nodes with their neighbours and removes a constant fraction of them, so a
    path of n edges takes O(log n) iterations on a shrinking graph. Neighbours are aggregated to a
    minimum and never collected, so the cost of a high-degree node is only linear in its edges.
    """
    parent_mappings = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        parents = materialize(_choose_parents(edges, seed=len(parent_mappings)))
        parent_mappings.append(parents)
        contracted = _relabel(_relabel(edges, "a", parents), "b", parents)
        edges = materialize(_simplify_edges(contracted))

    # Compose the mappings from last (smallest) to first, so that each is joined only once.
    labels = parent_mappings.pop() if parent_mappings else edges.toDF("node", "parent")
    for parents in reversed(parent_mappings):
        labels = _relabel(parents, "parent", labels)
    return labels.withColumnRenamed("parent", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a parent for each node, using a seeded hash as a random node ordering.

    The parent is the lesser of the node's minimum neighbour and that neighbour's minimum neighbour.
    The second hop reaches the node itself or a lesser one, so a star contracts in one iteration.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    neighbours = edges.select(
        explode(create_map("a", "b", "b", "a")).alias("node", "near")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        min_by("near", hash_node("near")).alias("parent")
    )
    two_hops = _relabel(
        min_neighbours.withColumn("far", col("parent")), "far", min_neighbours
    )
    parent = when(hash_node("far") < hash_node("parent"), col("far")).otherwise(
        col("parent")
    )
    return two_hops.select("node", parent.alias("parent"))


def _relabel(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its parent, if it has one."""
    parent_lookup = parents.select(
        col("node").alias(node_col), col("parent").alias("_parent")
    )
    joined = lookup_join(df, parent_lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_parent", node_col)).drop("_parent")
