"""Connected components, in a number of iterations logarithmic in the longest path.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), using aggregations
and joins so that no node's adjacency list is ever collected.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, when

from milepost.operators.joins import lookup_join
from milepost.scratch import materialize


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node ID in its connected component, which may be its own.

    ``edges`` has two columns of non-null integer or string node IDs and is treated as undirected.
    """
    graph = edges.toDF("high", "low").where(col("high") != col("low"))
    graph = materialize(graph.mapInPandas(_contract_to_local_stars, graph.schema))
    while not _is_forest_of_stars(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    labelled = lookup_join(
        nodes, graph.distinct().toDF(node_col, output_col), [node_col], "left"
    )
    return labelled.withColumn(output_col, coalesce(output_col, node_col))


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of ``range(num_nodes)`` over in-memory edges."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_to_local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each edge batch to stars with the same components, saving distributed iterations."""
    for edges in batches:
        nodes, node_indices = np.unique(edges.to_numpy(), return_inverse=True)
        root = find_local_roots(len(nodes), *node_indices.reshape(-1, 2).T)
        is_leaf = root != np.arange(len(nodes))
        yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating an edge's target as its own root."""
    node_roots = edges.select(explode(array("high", "low")).alias("node"), "low")
    conflicts = node_roots.groupBy("node").agg(
        (F.min("low") != F.max("low")).alias("disputed")
    )
    return conflicts.where("disputed").isEmpty()
