"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Only fingerprints are shuffled, and identical ones only once. They are sharded so that any two within the Hamming radius
share a shard: when split into more blocks than the radius, they must match on at least (blocks - radius) of them
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Executors index each shard in BK-trees
of bounded size. The trees are broadcast to the search tasks if their measured size allows it; otherwise, each is
shuffled only to the tasks that hold fingerprints from its shard. Both strategies find every matching pair.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.arrays import group_into_lists, concat_ranges, split_words
from starmart.llm.bk_tree import BITS, BKTree
from starmart.llm.components import propagate_min_label
from starmart.llm.texts import (
    wrap_rows,
    content_key,
    valid_text_or_empty,
    unwrap_rows,
    join_sparse_results,
)
from starmart.llm.workers import compute_columns, flat_map_slices
from starmart.operators.graph import local_roots
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory, materialize
from starmart.session import shuffle_partitions

HASH_SEED = 42
TREE_NODES = 1024

_MAX_TABLES = 64
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def assign_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id`` for each input row.

    A fingerprint bit is set if it is set in more than half of the text's word shingle hashes, after ASCII lowercasing.
    A text shorter than a shingle counts as one shingle. Null or blank texts have fingerprint zero and are matched like
    any other. Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id
    in the connected component. Duplicate rows are preserved. ``component_id`` is null only if all its ids are null.
    """
    with ScratchDirectory(documents.sparkSession) as scratch:
        groups_df = _with_group_representatives(
            documents, shingle_words, max_distance, tree_nodes, scratch
        )
        return materialize(
            groups_df.select(
                "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``assign_simhash_groups`` group: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    with ScratchDirectory(documents.sparkSession) as scratch:
        groups_df = _with_group_representatives(
            documents, shingle_words, max_distance, tree_nodes, scratch
        )
        key_counts_df = groups_df.groupBy(
            "key", (F.col("key") == F.col("first.key")).alias("stays")
        ).count()
        duplicate_keys_df = materialize(
            key_counts_df.where(~F.col("stays") | (F.col("count") > 1)).drop("count")
        )
        keyed_df = wrap_rows(
            documents, key=content_key("doc_id", valid_text_or_empty())
        )
        deduped_df = (
            join_sparse_results(keyed_df, duplicate_keys_df, like=groups_df)
            .where(F.col("stays").isNull())
            .drop("stays")
        )
        tied_keys_df = duplicate_keys_df.where("stays").drop("stays")
        if not tied_keys_df.isEmpty():
            deduped_df = deduped_df.unionByName(
                skew_join(
                    keyed_df, tied_keys_df, ["key"], "left_semi", groups_df
                ).dropDuplicates(["key"])
            )
    return unwrap_rows(deduped_df)


def fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    """Compute the SimHash of each text. Shingles are sliced from one buffer of all words joined by single spaces."""
    words, row_indices = split_words(pc.ascii_lower(texts))
    all_words = group_into_lists(words.cast(pa.binary()), np.zeros_like(row_indices), 1)
    buffer = pc.binary_join(all_words, pa.scalar(b" "))[0].as_py()
    word_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words).to_numpy() + 1)]
    )

    word_counts = np.bincount(row_indices, minlength=len(texts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    spans = zip(
        memoryview(word_offsets[shingle_starts]),
        memoryview(word_offsets[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    # Building a histogram of byte values and deriving bit counts from it is 8x less work than counting bits directly.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    byte_lanes = hashes.view(np.uint8).reshape(-1, 8).T
    bit_counts = [
        np.bincount(bin_offsets + lane, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_BITS
        for lane in byte_lanes
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }


def build_shard_masks(num_fingerprints: int, radius: int, shard_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    More blocks give wider masks but more of them, so this uses the fewest that keep shards near ``shard_size``.
    """
    for num_blocks in count(radius + 1):
        mask_width = BITS * (num_blocks - radius) // num_blocks
        if (
            num_fingerprints <= shard_size << mask_width
            or math.comb(num_blocks + 1, radius) > _MAX_TABLES
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = (sum(subset) for subset in combinations(block_masks, num_blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_hamming_edges(
    fingerprints_df: DataFrame, radius: int, tree_nodes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return edges (a, b) over the distinct bigints in ``node``, with the same components as all pairs within ``radius``."""
    spark = fingerprints_df.sparkSession
    num_fingerprints = fingerprints_df.count()
    shard_size = max(1, tree_nodes // 4)
    shard_ids = (
        F.pmod(
            F.xxhash64(F.lit(table), F.col("node").bitwiseAND(mask)),
            F.lit(1 + num_fingerprints // shard_size),
        )
        * _MAX_TABLES
        + table
        for table, mask in enumerate(
            build_shard_masks(num_fingerprints, radius, shard_size)
        )
    )
    sharded_df = fingerprints_df.select(
        "node", F.explode(F.array(*shard_ids)).alias("shard")
    )

    # Near-duplicates skew a few shards. Split those into several trees, which are searched against each other.
    skewed_shards_df = (
        sharded_df.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_nodes).alias("trees"))
        .where(F.col("trees") > 1)
    )
    sharded_df = skew_join(
        sharded_df, scratch.store(skewed_shards_df), ["shard"], "left"
    )
    tree_id = F.pmod(F.xxhash64("node"), F.coalesce("trees", F.lit(1))).alias("tree")
    members_df = sharded_df.select("shard", tree_id, "node").repartition(
        shuffle_partitions(spark), "shard", "tree"
    )
    members_df = members_df.groupBy("shard", "tree").agg(
        F.collect_list("node").alias("members")
    )
    tree_columns = compute_columns(
        spark, _build_trees, "nodes array<bigint>, edges array<bigint>", "members"
    )
    trees_df = scratch.store(members_df.withColumns(tree_columns).drop("members"))

    queries_df = trees_df.select(
        "shard", F.col("tree").alias("home"), F.col("nodes").alias("queries")
    )
    replicated_trees_df = trees_df.withColumn(
        "home", F.explode(F.sequence(F.lit(0), "tree"))
    )
    searches_df = skew_join(queries_df, replicated_trees_df, ["shard", "home"])
    return flat_map_slices(
        searches_df.select("queries", "nodes", "edges"),
        partial(_search_trees, radius),
        "a bigint, b bigint",
    )


def _with_group_representatives(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    tree_nodes: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return (doc_id, key, fingerprint, first) per row, where ``first`` holds its group representative's id and key."""
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be below {BITS}"
        )
    simhash_columns = compute_columns(
        documents.sparkSession,
        partial(fingerprints, shingle_words),
        "fingerprint long",
        valid_text_or_empty(),
    )
    hashed_df = documents.select(
        "doc_id",
        content_key("doc_id", valid_text_or_empty()),
        simhash_columns["fingerprint"],
    )
    hashed_df = scratch.store(hashed_df.toDF("doc_id", "key", "node"))
    row_label = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    fingerprints_df = scratch.store(
        hashed_df.groupBy("node").agg(
            F.min(row_label).alias("first"), F.count("*").alias("copies")
        )
    )

    components_df = propagate_min_label(
        fingerprints_df,
        find_hamming_edges(fingerprints_df, radius, tree_nodes, scratch),
        scratch,
    )
    representatives_df = components_df.unionByName(
        fingerprints_df.where(F.col("copies") > 1).drop("copies")
    )
    representatives_df = scratch.store(
        representatives_df.groupBy("node").agg(F.min("first").alias("first"))
    )
    hashed_df = skew_join(hashed_df, representatives_df, ["node"], "left")
    return hashed_df.select(
        "doc_id",
        "key",
        F.col("node").alias("fingerprint"),
        F.coalesce("first", row_label).alias("first"),
    )


def _build_trees(members: pa.ListArray) -> dict:
    trees = [BKTree.of(simhashes.values.to_numpy()) for simhashes in members]
    return {
        "nodes": [tree.nodes for tree in trees],
        "edges": [tree.edges for tree in trees],
    }


def _search_trees(radius: int, *searches: pa.ListArray) -> dict:
    """Search each tree with its queries, reducing the matching pairs locally to one edge per fingerprint."""
    edges = [np.empty((2, 0), np.int64)]
    for row in zip(*searches):
        queries, nodes, tree_edges = (column.values.to_numpy() for column in row)
        query_indices, match_indices = BKTree(nodes, tree_edges).search(queries, radius)
        simhashes = np.concatenate([queries, nodes])
        roots = simhashes[
            local_roots(
                np.stack([query_indices, len(queries) + match_indices]), len(simhashes)
            )
        ]
        edges.append(np.stack([simhashes, roots])[:, simhashes != roots])
    return dict(zip("ab", np.hstack(edges)))
