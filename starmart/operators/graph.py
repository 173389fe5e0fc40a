"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected into one row, and joins on hub nodes are salted. Lineage is truncated by writing
tables to the shared checkpoint directory, which are removed as soon as the result is materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import all_not_null, union_all
from starmart.operators.skew import HotKeys, skew_join
from starmart.scratch import ScratchDirectory, materialize
from starmart.session import max_group_rows
from starmart.shipping import ship_library

# Iterations within one plan reuse the edge shuffle, but planning slows down as the plan grows.
STEPS_PER_PLAN = 5

_POOL = -1
# A million edges at Spark's default batch size, which bounds memory use per task.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of undirected edges (a, b). A component's ID is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): each
    node merges into the node with the lowest hash among those known to be connected to it, which include its
    neighbours. An iteration removes a constant fraction of the nodes in expectation, so even a long chain takes a
    logarithmic number of progressively smaller iterations. Nodes with no edge to another node are excluded.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        mappings = []
        for step in count():
            ordered = edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            )
            edges = stored_edges = scratch.store(
                ordered.where(F.col("a") != F.col("b")).distinct()
            )
            edge_count = stored_edges.count()
            if mappings and not edge_count:
                break
            # Each task contracts everything its own edges connect, so nearly empty partitions only add iterations.
            num_partitions = 1 + edge_count // max_group_rows(stored_edges.sparkSession)
            candidates = _local_representatives(
                stored_edges.coalesce(num_partitions), step
            ).groupBy("node")
            mapping = scratch.store(
                candidates.agg(F.min_by("into", "rank").alias("into"))
            )
            mappings.append(mapping)
            for endpoint in "ab":
                edges = skew_join(
                    edges,
                    mapping.withColumnRenamed("node", endpoint),
                    [endpoint],
                    like=stored_edges,
                )
                edges = edges.drop(endpoint).withColumnRenamed("into", endpoint)

        components = mappings.pop().withColumnRenamed("into", "component")
        for mapping in reversed(mappings):
            joined = skew_join(
                mapping, components.withColumnRenamed("node", "into"), ["into"], "left"
            )
            components = joined.select(
                "node", F.coalesce("component", "into").alias("component")
            )
        return materialize(components)


def _local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, into, rank), mapping each node to the lowest-hash node reachable within a task's chunk of edges."""

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            pdf = pd.concat(chunk)
            codes, nodes = pd.factorize(np.concatenate([pdf["a"], pdf["b"]]))
            ranks = np.empty(len(nodes), np.int64)
            ranks[codes] = np.concatenate([pdf["rank_a"], pdf["rank_b"]])
            by_rank = np.argsort(ranks)
            root = local_roots(np.argsort(by_rank)[codes].reshape(2, -1), len(nodes))
            yield pd.DataFrame(
                {
                    "node": nodes[by_rank],
                    "into": nodes[by_rank[root]],
                    "rank": ranks[by_rank[root]],
                }
            )

    ship_library(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    return ranked.mapInPandas(
        contract_partition, f"node {node_type}, `into` {node_type}, rank bigint"
    )


def local_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node index in each node's component, given the edges as the two rows of ``endpoints``."""
    root = np.arange(node_count)
    # Union-find: attach each edge's higher root to its lower one and compress paths, until each edge has one root.
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def linked_groups(links: DataFrame) -> DataFrame:
    """Return (node, group, size) from (node, link) rows, grouping nodes that share a link directly or transitively.

    A group's ID is its smallest node. Null links connect nothing. Each node is connected to the smallest node of
    its link rather than to all the others, so a link with n nodes produces n edges.
    """
    links = materialize(links.distinct())
    non_null_links = links.where(all_not_null("link"))
    min_nodes = non_null_links.groupBy("link").agg(F.min("node").alias("b"))
    components = connected_components(
        skew_join(non_null_links, min_nodes, ["link"]).select(
            F.col("node").alias("a"), "b"
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    groups = (
        links.select("node")
        .distinct()
        .join(skew_join(components, component_stats, ["component"]), "node", "left")
    )
    return groups.select(
        "node",
        F.coalesce("group", "node").alias("group"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, score) after exactly ``steps`` synchronous iterations of weighted PageRank from uniform scores.

    ``nodes`` holds distinct non-negative bigint ``node`` values and ``edges`` holds (source, target, weight);
    both should be materialized. A dangling node (no outgoing edges) distributes its score evenly to all nodes.

    Mass distributed uniformly, by teleportation or from dangling nodes, is held by a virtual pool node: a score
    is the node's own mass plus 1/n of the pool's. The pool's outgoing edges model one transition from the uniform
    distribution. Each iteration is thus a single join and sum, and no total has to be collected between iterations.
    """
    node_count = nodes.count()
    with ScratchDirectory(nodes.sparkSession) as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
        transitions = skew_join(edges, out_weights, ["source"]).withColumn(
            "share", F.col("weight") / F.col("total")
        )
        dangling_nodes = nodes.select(F.col("node").alias("source")).join(
            out_weights, "source", "left_anti"
        )
        links = union_all(
            [
                transitions,
                dangling_nodes.withColumns(
                    {"target": F.lit(_POOL), "share": F.lit(1.0)}
                ),
            ]
        )
        pool_edges = links.groupBy("target").agg(
            (F.sum("share") / node_count).alias("share")
        )
        links = union_all([links, pool_edges.withColumn("source", F.lit(_POOL))])
        links = scratch.store(links.select("source", "target", "share"))
        hot_keys = HotKeys.of(links, ["source"])

        pool = nodes.sparkSession.range(_POOL, _POOL + 1, numPartitions=1).toDF(
            "source"
        )
        teleport = pool.withColumn("mass", F.lit(1 - damping))
        masses = pool.withColumn("mass", F.lit(1.0))
        for step in range(1, steps + 1):
            contributions = hot_keys.join(links, masses.hint("shuffle_hash")).select(
                F.col("target").alias("source"),
                (F.col("mass") * F.col("share") * damping).alias("mass"),
            )
            masses = (
                contributions.unionByName(teleport)
                .groupBy("source")
                .agg(F.sum("mass").alias("mass"))
            )
            if step % STEPS_PER_PLAN == 0 or step == steps:
                masses = scratch.store(masses)

        base_score = masses.where(F.col("source") == _POOL).first()["mass"] / max(
            node_count, 1
        )
        node_masses = nodes.select("node").join(
            masses.withColumnRenamed("source", "node"), "node", "left"
        )
        return materialize(
            node_masses.select(
                "node", (F.coalesce("mass", F.lit(0.0)) + base_score).alias("score")
            )
        )


def propagate_labels(
    nodes: DataFrame, neighbours: DataFrame, steps: int = 10
) -> DataFrame:
    """Return (node, label) after exactly ``steps`` synchronous iterations of label propagation.

    ``neighbours`` holds directed (node, neighbour) edges, a bounded number per node. Each node starts with its own
    ID as its label, then takes the most frequent label among itself and its neighbours. The smallest label wins ties.
    """
    with ScratchDirectory(nodes.sparkSession) as scratch:
        labels = nodes.select(
            F.col("node").alias("voter"), F.col("node").alias("label")
        )
        self_loops = nodes.select("node", F.col("node").alias("voter"))
        edges = scratch.store(
            neighbours.select("node", F.col("neighbour").alias("voter")).unionByName(
                self_loops
            )
        )
        hot_keys = HotKeys.of(edges, ["voter"])
        for step in range(1, steps + 1):
            votes = hot_keys.join(edges, labels.hint("shuffle_hash"))
            labels = votes.groupBy(F.col("node").alias("voter")).agg(
                F.mode("label", deterministic=True).alias("label")
            )
            if step % STEPS_PER_PLAN == 0 and step < steps:
                labels = scratch.store(labels)
        return materialize(labels.withColumnRenamed("voter", "node"))
