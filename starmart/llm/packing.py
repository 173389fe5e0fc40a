"""Bin packing of document chunks to minimize training sequences, using large-item matching and best-fit decreasing.

A sequence fits at most two chunks longer than a third of its capacity. These are paired greedily, the largest with the
largest that still fits. Smaller chunks are then placed in descending length order into the smallest gap that fits.

Chunks of equal length are interchangeable, so planning needs only a length histogram, whose size is bounded by the
capacity regardless of corpus size. Executors then rank the chunks within each length and look up their placements.
This produces a single global packing and avoids the wasted space of packing each partition independently.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.texts import wrap_rows, unwrap_rows
from starmart.operators.frames import local_dataframe
from starmart.scratch import materialize
from starmart.session import shuffle_partitions

CAPACITY = 4096

_SHARES_PER_PARTITION = 4


class Placement(NamedTuple):
    """Maps a rank range of equal-length chunks to consecutive sequences, ``each`` per sequence, starting at ``offset``."""

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    each: int
    offset: int


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length, including duplicate
    rows, are placed in a deterministic order for a given input. Raises ``ValueError`` if any length is null, below 1
    or above the capacity. All columns are shuffled once, so drop unused columns first.
    """
    spark = chunks.sparkSession
    materialized = materialize(wrap_rows(chunks, length=F.col("length").cast("bigint")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    # Salt common lengths to avoid skew when ranking. Salts come from stored row positions, so retries are deterministic.
    rows_per_salt = sum(counts.values()) / (
        _SHARES_PER_PARTITION * shuffle_partitions(spark)
    )
    salts_per_length = [
        (length, math.ceil(count / rows_per_salt)) for length, count in counts.items()
    ]
    rows = materialized.select(
        "*",
        "_metadata.row_index",
        F.substring_index("_metadata.file_name", "-", 2).alias("part"),
    )
    rows = rows.withColumn("file", F.substring_index("_metadata.file_name", "-", -1))
    rows = rows.join(
        F.broadcast(
            local_dataframe(spark, salts_per_length, "length bigint, shares bigint")
        ),
        "length",
    )
    rows = rows.withColumn("share", F.pmod(F.xxhash64("part", "row_index"), "shares"))

    salt_window = Window.partitionBy("length").orderBy("share")
    salt_sizes = rows.groupBy("length", "share").count()
    rank_offsets = salt_sizes.select(
        "length",
        "share",
        (F.sum("count").over(salt_window) - F.col("count")).alias("before"),
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("row_index", "part", "file")
    )
    ranked = rows.withColumn("place", local_rank).join(
        F.broadcast(rank_offsets), ["length", "share"]
    )
    ranked = ranked.select(
        "row", "length", (F.col("before") + F.col("place") - 1).alias("rank")
    )

    schema = ", ".join(f"`{name}` bigint" for name in Placement._fields)
    plan = local_dataframe(spark, plan_packing(counts, capacity), schema)
    assigned = ranked.join(F.broadcast(plan), "length").where(
        "first_rank <= rank AND rank < stop_rank"
    )
    output_cols = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div `each`"),
        "offset": F.expr("`offset` + (rank - first_rank) % `each` * length"),
    }
    return unwrap_rows(assigned, output_cols)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Group packed ``tokenize_documents`` output by sequence, returning ``ids``, ``doc_ids`` and start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute chunk placements from a histogram of chunk lengths.

    Sequences with identical layouts are tracked as one range. Each length splits at most two ranges, and filling a gap
    at least halves it, so the plan has O(capacity log capacity) rows regardless of the counts.
    """
    remaining, plan = Counter(counts), []
    gaps: list[tuple[int, int, int]] = []
    next_sequence = 0

    def add_placement(
        length: int,
        per_sequence: int,
        gap: int,
        first_sequence: int,
        num_sequences: int,
    ) -> int:
        rank = counts[length] - remaining[length]
        plan.append(
            Placement(
                length,
                rank,
                rank + per_sequence * num_sequences,
                first_sequence,
                per_sequence,
                capacity - gap,
            )
        )
        remaining[length] -= per_sequence * num_sequences
        return gap - per_sequence * length

    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        num_candidates = bisect_right(
            large_lengths,
            min(capacity - length, length if remaining[length] > 1 else length - 1),
        )
        pair = (
            [length, large_lengths[num_candidates - 1]] if num_candidates else [length]
        )
        num_sequences = min(
            remaining[chunk_length] // pair.count(chunk_length) for chunk_length in pair
        )
        gap = capacity
        for chunk_length in pair:
            gap = add_placement(chunk_length, 1, gap, next_sequence, num_sequences)
            if not remaining[chunk_length]:
                large_lengths.remove(chunk_length)
        insort(gaps, (gap, next_sequence, num_sequences))
        next_sequence += num_sequences

    for length in sorted(+remaining, reverse=True):
        while remaining[length]:
            best_fit_index = bisect_left(gaps, (length,))
            if best_fit_index == len(gaps):
                num_new_sequences = -(-remaining[length] // (capacity // length))
                gaps.append((capacity, next_sequence, num_new_sequences))
                next_sequence += num_new_sequences
            gap, first_sequence, num_available = gaps.pop(best_fit_index)
            # After receiving a chunk, a sequence remains the best fit until no more chunks of this length fit.
            per_sequence = min(gap // length, remaining[length])
            num_sequences = min(num_available, remaining[length] // per_sequence)
            insort(
                gaps,
                (
                    add_placement(
                        length, per_sequence, gap, first_sequence, num_sequences
                    ),
                    first_sequence,
                    num_sequences,
                ),
            )
            if num_sequences < num_available:
                insort(
                    gaps,
                    (
                        gap,
                        first_sequence + num_sequences,
                        num_available - num_sequences,
                    ),
                )
    return plan
