"""Near-duplicate detection for embeddings, using lattice LSH for candidates and cosine similarity to verify them.

Large groups of duplicates would produce a quadratic number of pairs per cell, so vectors are first clustered into
*balls*: a centre, and the vectors in its cell that link with it. Most balls are singletons. A ball probes every cell
that any of its members would probe, so no candidate is lost. For two colliding balls, the triangle inequality usually
shows that all of their members link or that none do. Only the remaining pairs are compared member by member, in tiles
of bounded size, and even those comparisons return counts rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import propagate_min_label
from starmart.llm.e8 import LatticeTables
from starmart.llm.workers import compute_columns
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory, materialize

TILE_VECTORS = 512

_SAMPLES_PER_TILE = 8
# Angles within this many radians of the threshold fall back to the exact comparison.
_ANGLE_MARGIN = 1e-6
# Candidates in a cell are prefiltered on random sign bits (SimHash), each of which differs with probability
# angle / pi. A pair is pruned only if its Hamming distance is this many standard deviations above that expected of a
# link, which loses about one link in a million.
_SIGN_BITS = 128
_SIGN_DEVIATIONS = 5.5
_INT64_MIN = -(1 << 63)


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row. Other columns are dropped.

    Two rows link if their cosine similarity, in double precision, is at least ``min_cosine``. Pairs below the threshold
    are never linked. A pair exactly at it is found with probability ``recall``, and closer pairs with a higher one.
    ``component_id`` is the smallest id in the row's connected component, and a row is ``kept`` if that is its own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never link, and neither do vectors of
    different lengths. Duplicate rows are treated as separate vectors and link with each other. ``component_id`` is
    null only if the component has no non-null id.
    """
    if not 0 < min_cosine < 1 or not 0 < recall < 1:
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    lattice = LatticeTables.sized_for(vectors.count(), min_cosine, recall)
    max_angle = math.acos(min_cosine)

    with ScratchDirectory(embeddings.sparkSession) as scratch:
        members, balls = _assign_to_balls(vectors, lattice, max_angle, scratch)
        candidates = _find_candidate_pairs(
            members, lattice, max_angle, tile_vectors, scratch
        )
        candidates = scratch.store(
            candidates.union(
                balls.where(_is_shared_ball("ball")).select("ball", "ball")
            )
        )
        pairs = scratch.store(_classify_pairs(candidates, balls, max_angle))
        fully_linked = pairs.where("all_link")
        tile_links = scratch.store(
            _compare_members(
                pairs.where(~F.col("all_link")),
                members,
                min_cosine,
                tile_vectors,
                scratch,
            )
        )

        edges = fully_linked.select("a", "b").unionByName(tile_links.select("a", "b"))
        components = propagate_min_label(
            balls.withColumnRenamed("ball", "node"), edges, scratch
        )
        ball_stats = scratch.store(_summarize_balls(fully_linked, balls, components))
        link_counts = (
            tile_links.select(F.inline("counts"))
            .groupBy("point")
            .agg(F.sum("links").alias("own_links"))
        )
        result = members.select("id", "point", "ball").join(
            link_counts, "point", "left"
        )
        result = skew_join(result, ball_stats, ["ball"], "left", like=members).fillna(
            0, ["links", "own_links"]
        )
        component_id = F.coalesce("first", "id")
        return materialize(
            result.select(
                F.col("id").alias(id_column),
                # A multi-vector ball is paired with itself, so subtract each member's self-link.
                (
                    F.col("links")
                    + F.col("own_links")
                    - _is_shared_ball("ball").cast("bigint")
                ).alias("n_links"),
                component_id.alias("component_id"),
                F.col("id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _is_shared_ball(ball_column: str) -> Column:
    """Check if a ball is centred in a shared cell. These have negative ids; other balls use their only point's id."""
    return F.col(ball_column) < 0


def _assign_to_balls(
    vectors: DataFrame,
    lattice: LatticeTables,
    max_angle: float,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, ...]:
    """Return members (id, vector, point, ball, angle, centre's sign bits) and balls with centre, radius and size."""
    spark = vectors.sparkSession
    # One more block than in the LSH tables makes it rare for two unrelated clusters to compete for a centre.
    fine_lattice = replace(
        lattice, tables=1, blocks=lattice.blocks + 1, probes=0, seed=lattice.seed + 1
    )
    with_home_cell = vectors.withColumn(
        "home", F.get(_cells_column(vectors, fine_lattice), 0).bitwiseOR(_INT64_MIN)
    )
    centres = with_home_cell.groupBy("home").agg(
        F.min_by("vector", F.xxhash64("id", "vector")).alias("centre"),
        F.count("home").alias("size"),
    )
    centres = scratch.store(centres.where(F.col("size") > 1).drop("size"))

    angle = compute_columns(spark, _compute_angles, "angle double", "vector", "centre")[
        "angle"
    ]
    with_centre = skew_join(with_home_cell, centres, ["home"], "left").withColumns(
        {"point": F.monotonically_increasing_id(), "angle": angle}
    )
    is_near_centre = F.col("angle") <= max_angle - _ANGLE_MARGIN
    centre = F.when(is_near_centre, F.col("centre")).otherwise(F.col("vector"))
    sign_columns = compute_columns(
        spark,
        partial(_compute_sign_bits, lattice.seed),
        "signs_a bigint, signs_b bigint",
        centre,
    )
    members = with_centre.withColumns(sign_columns).select(
        "id",
        "vector",
        "point",
        F.when(is_near_centre, F.col("home")).otherwise(F.col("point")).alias("ball"),
        F.when(is_near_centre, F.col("angle")).otherwise(0.0).alias("angle"),
        *sign_columns,
    )
    members = scratch.store(members)

    aggregations = (
        F.max("angle").alias("radius"),
        F.count("*").alias("size"),
        F.min("id").alias("first"),
    )
    shared_balls = (
        members.where(_is_shared_ball("ball")).groupBy("ball").agg(*aggregations)
    )
    shared_balls = scratch.store(
        shared_balls.join(centres.withColumnRenamed("home", "ball"), "ball")
    )
    singleton_balls = members.where(~_is_shared_ball("ball")).selectExpr(
        "ball", "angle AS radius", "1L AS size", "id AS first", "vector AS centre"
    )
    return members, shared_balls.unionByName(singleton_balls)


def _find_candidate_pairs(
    members: DataFrame,
    lattice: LatticeTables,
    max_angle: float,
    tile_vectors: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return distinct pairs of balls (a, b) that probe a common cell. Skewed cells are salted into tiles."""

    def explode_probes(df: DataFrame) -> DataFrame:
        with_cells = df.withColumn("cells", _cells_column(df, lattice))
        return with_cells.select(
            F.explode_outer("cells").alias("cell"),
            "ball",
            "signs_a",
            "signs_b",
            "angle",
        )

    shared_probes = explode_probes(members.where(_is_shared_ball("ball")))
    shared_probes = shared_probes.groupBy("cell", "ball", "signs_a", "signs_b").agg(
        F.max("angle").alias("angle")
    )
    singleton_probes = explode_probes(
        members.where(~_is_shared_ball("ball") & F.col("signs_a").isNotNull())
    )
    salted = replicated = shared_probes.unionByName(singleton_probes)

    # Skew detection affects only how work is distributed, so a sample is enough.
    fraction = min(1.0, _SAMPLES_PER_TILE / tile_vectors)
    sample_by_cell = explode_probes(members.sample(fraction, seed=0)).groupBy("cell")
    skewed_cells = sample_by_cell.agg(
        F.floor(F.count_distinct("ball") / fraction / tile_vectors).alias("tiles")
    )
    skewed_cells = scratch.store(
        skewed_cells.where(F.col("cell").isNotNull() & (F.col("tiles") > 1))
    )
    if not skewed_cells.isEmpty():
        probes = skew_join(salted, skewed_cells, ["cell"], "left").fillna(1, "tiles")
        salted = probes.withColumn("tile", F.pmod(F.xxhash64("ball"), "tiles"))
        replicated = probes.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        )
        salted, replicated = (
            side.withColumn("cell", F.xxhash64("cell", "tile"))
            for side in (salted, replicated)
        )

    flip_prob = F.least(
        (max_angle + F.col("a.angle") + F.col("b.angle")) / math.pi, F.lit(1.0)
    )
    max_hamming = _SIGN_BITS * flip_prob + _SIGN_DEVIATIONS * F.sqrt(
        _SIGN_BITS * flip_prob * (1 - flip_prob) + 1
    )
    hamming = F.expr(
        "bit_count(a.signs_a ^ b.signs_a) + bit_count(a.signs_b ^ b.signs_b)"
    )
    join_condition = (
        (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.ball") < F.col("b.ball"))
        & (hamming <= max_hamming)
    )
    candidates = salted.alias("a").join(
        replicated.hint("merge").alias("b"), join_condition
    )
    return candidates.select("a.ball", "b.ball").toDF("a", "b").distinct()


def _classify_pairs(pairs: DataFrame, balls: DataFrame, max_angle: float) -> DataFrame:
    """Return the pairs whose members may link, with both ball sizes and an ``all_link`` flag."""
    enriched = pairs
    for side in "ab":
        ball_columns = (
            F.col(name).alias(f"{name}_{side}") for name in ("centre", "radius", "size")
        )
        enriched = skew_join(
            enriched,
            balls.select(F.col("ball").alias(side), *ball_columns),
            [side],
            like=pairs,
        )
    centre_angle = compute_columns(
        pairs.sparkSession, _compute_angles, "angle double", "centre_a", "centre_b"
    )["angle"]
    slack = F.col("radius_a") + F.col("radius_b") + _ANGLE_MARGIN
    # Drop rows with explode rather than a filter, so that Spark doesn't compute the angle twice.
    all_link_array = F.when(
        centre_angle - slack <= max_angle, F.array(centre_angle + slack <= max_angle)
    )
    return enriched.select(
        "a", "b", "size_a", "size_b", F.explode(all_link_array).alias("all_link")
    )


def _compare_members(
    pairs: DataFrame,
    members: DataFrame,
    min_cosine: float,
    tile_vectors: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compare ball pairs tile by tile. Return (a, b, counts) with per-point link counts for each linked tile pair."""
    for side in "ab":
        pairs = pairs.withColumn(
            f"tiles_{side}", F.ceil(F.col(f"size_{side}") / tile_vectors)
        )
    tile_counts = (
        pairs.select("a", "tiles_a")
        .union(pairs.select("b", "tiles_b"))
        .toDF("ball", "tiles")
        .distinct()
    )
    tiles = (
        skew_join(members.select("ball", "point", "vector"), tile_counts, ["ball"])
        .groupBy("ball", F.pmod(F.xxhash64("point"), "tiles").alias("tile"))
        .agg(F.collect_list(F.struct("point", "vector")).alias("members"))
    )
    tiles = scratch.store(tiles)

    for side in "ab":
        pairs = pairs.withColumn(
            f"tile_{side}", F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        )
        pairs = pairs.join(
            tiles.toDF(side, f"tile_{side}", f"members_{side}").hint("merge"),
            [side, f"tile_{side}"],
        )
    pairs = pairs.where(
        (F.col("a") != F.col("b")) | (F.col("tile_a") <= F.col("tile_b"))
    )
    count_fn = partial(_count_links, min_cosine)
    schema = "counts array<struct<point: bigint, links: bigint>>"
    counts = compute_columns(
        pairs.sparkSession, count_fn, schema, "members_a", "members_b"
    )["counts"]
    return pairs.select(
        "a", "b", F.explode(F.when(F.size(counts) > 0, F.array(counts))).alias("counts")
    )


def _summarize_balls(
    fully_linked: DataFrame, balls: DataFrame, components: DataFrame
) -> DataFrame:
    """Return (ball, links, first): the per-member link count from ``fully_linked`` pairs, and the component id."""
    forward = fully_linked.select("a", "size_b")
    reverse = fully_linked.where(F.col("a") != F.col("b")).select("b", "size_a")
    labels = (
        balls.where(_is_shared_ball("ball"))
        .select("ball", "first")
        .union(components.select("node", "first"))
    )
    combined = (
        forward.union(reverse)
        .toDF("ball", "links")
        .unionByName(labels, allowMissingColumns=True)
    )
    return combined.groupBy("ball").agg(
        F.sum("links").alias("links"), F.min("first").alias("first")
    )


def _cells_column(df: DataFrame, lattice: LatticeTables) -> Column:
    return compute_columns(
        df.sparkSession,
        partial(_compute_probe_cells, lattice),
        "cells array<bigint>",
        "vector",
    )["cells"]


def _iter_valid_vectors(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each vector length, yield the row indices of the finite, non-zero vectors and a float64 matrix of them.

    Each vector is scaled by a power of two, which preserves cosines exactly and keeps its squares within range.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(-1, length)
        )
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        yield indices[is_valid], np.ldexp(
            matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_probe_cells(lattice: LatticeTables, vectors: pa.ListArray) -> dict:
    cells = [None] * len(vectors)
    for indices, matrix in _iter_valid_vectors(vectors):
        for index, probed_cells in zip(indices, lattice.cells(_l2_normalize(matrix))):
            cells[index] = probed_cells
    return {"cells": cells}


def _compute_sign_bits(seed: int, vectors: pa.ListArray) -> dict:
    signatures = np.zeros((len(vectors), 2), np.int64)
    is_invalid = np.ones(len(vectors), bool)
    for indices, matrix in _iter_valid_vectors(vectors):
        planes = np.random.default_rng([seed, _SIGN_BITS]).normal(
            size=(matrix.shape[1], _SIGN_BITS)
        )
        signatures[indices], is_invalid[indices] = (
            np.packbits(matrix @ planes > 0, axis=1).view(np.int64),
            False,
        )
    return {
        "signs_a": pa.array(signatures[:, 0], mask=is_invalid),
        "signs_b": pa.array(signatures[:, 1], mask=is_invalid),
    }


def _compute_angles(left: pa.ListArray, right: pa.ListArray) -> dict:
    """Compute the angle between each row's two vectors, or infinity if either is invalid or their lengths differ."""
    angles = np.full(len(left), np.inf)
    right_by_length = {
        matrix.shape[1]: (indices, matrix)
        for indices, matrix in _iter_valid_vectors(right)
    }
    for indices, matrix in _iter_valid_vectors(left):
        if matrix.shape[1] in right_by_length:
            right_indices, right_matrix = right_by_length[matrix.shape[1]]
            common, left_rows, right_rows = np.intersect1d(
                indices, right_indices, assume_unique=True, return_indices=True
            )
            angles[common] = np.arccos(
                np.clip(
                    (
                        _l2_normalize(matrix[left_rows])
                        * _l2_normalize(right_matrix[right_rows])
                    ).sum(axis=1),
                    -1,
                    1,
                )
            )
    return {"angle": angles}


def _count_links(min_cosine: float, left: pa.ListArray, right: pa.ListArray) -> dict:
    counts = []
    for tile_pair in zip(left, right):
        points = [tile.values.field("point").to_numpy() for tile in tile_pair]
        ((_, left_matrix),), ((_, right_matrix),) = (
            _iter_valid_vectors(tile.values.field("vector")) for tile in tile_pair
        )
        norms = np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
        linked = left_matrix @ right_matrix.T / norms >= min_cosine
        # A tile compared with itself has the same points on both sides; the dict deduplicates them.
        links = dict(
            zip(
                np.concatenate(points).tolist(),
                [*linked.sum(axis=1).tolist(), *linked.sum(axis=0).tolist()],
            )
        )
        counts.append([(point, count) for point, count in links.items() if count])
    return {"counts": counts}
