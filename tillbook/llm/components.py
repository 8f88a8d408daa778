"""Compute the connected components of a large graph by sharded edge contraction."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import mix
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import Scratch

EDGES_PER_SHARD = 1_000_000


def _contract_edges(edges: pa.Table, level: int) -> pa.Table:
    """Map each node to its component's root: the node with the lowest hash at this level."""
    endpoints = np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy()))
    priorities = mix(mix(endpoints.view(np.uint64)) + np.uint64(level))
    _, first_indices, node_ranks = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_indices))
    roots = node_ranks.reshape(2, -1)
    while (roots[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots = parent[roots]
    return pa.table(
        {
            "node": endpoints[first_indices],
            "component": endpoints[first_indices[parent]],
        }
    )


def connected_components(
    edges_df: DataFrame,
    scratch: Scratch,
    edges_per_shard: int = EDGES_PER_SHARD,
    level: int = 0,
) -> DataFrame:
    """Label each `node` of the `(a, b)` edges with its `component`, identified by a member node.

    Edges are hash-partitioned on both endpoints into shards of bounded size, so high-degree nodes
    cause no skew. Each shard is contracted locally. Nodes that appear in several shards connect
    the local components into a smaller graph, which is solved recursively.
    """

    def contract_shard(shard: pa.Table) -> pa.Table:
        return _contract_edges(shard, level)

    n_shards = max(ceil(edges_df.count() / edges_per_shard), 1)
    local_components_df = scratch.spill(
        edges_df.withColumn("shard", F.pmod(F.xxhash64("a", "b"), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(contract_shard, "node long, component long")
    )
    if n_shards == 1:
        return local_components_df
    min_labels_df = scratch.spill(
        local_components_df.groupBy("node").agg(F.min("component").alias("a"))
    )
    cross_shard_edges_df = (
        local_components_df.join(min_labels_df, "node")
        .selectExpr("a", "component AS b")
        .filter("a != b")
    )
    merged_df = connected_components(
        scratch.spill(cross_shard_edges_df.distinct()),
        scratch,
        edges_per_shard,
        level + 1,
    )
    resolved_df = lookup(min_labels_df, merged_df.toDF("a", "component"), "a", "node")
    return scratch.spill(
        resolved_df.selectExpr("node", "coalesce(component, a) AS component")
    )
