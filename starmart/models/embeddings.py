"""Song embeddings by iterated random projection (Chen, Sultan, Tian, Chen and Skiena, "FastRP", 2019).

Each song is initialized with a pseudo-random vector. Each iteration sets a session's vector to the normalized sum
of its song vectors, then a song's vector to the normalized sum of its session vectors, so co-occurring songs
converge. The model stays in a DataFrame: the vocabulary is never collected, and no song pairs are generated.

Sessions are hash-partitioned into blocks once. Each iteration shuffles one vector and one partial sum per
(song, block), regardless of how many of the block's sessions contain the song.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.blocks import block_count, pack_blocks, unpack_block
from starmart.operators.frames import all_not_null
from starmart.operators.groups import Groups
from starmart.operators.sizing import repartition_by_keys
from starmart.operators.skew import HotKeys, skew_join
from starmart.scratch import ScratchDirectory, materialize
from starmart.star.log import SESSION_KEY

BLOCK_ROWS = 3_000_000

_SUMS_SCHEMA = "song bigint, vector array<double>"


def train_song_embeddings(
    songplays: DataFrame,
    dimensions: int = 32,
    min_sessions: int = 5,
    steps: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (song_id, sessions, embedding) with a unit vector for each song in at least ``min_sessions`` sessions.

    ``block_rows`` limits memory per task and affects only the summation order.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    with ScratchDirectory(songplays.sparkSession) as scratch:
        plays = scratch.store_bulk(
            songplays.where(all_not_null(*SESSION_KEY)).select(*SESSION_KEY, "song_id")
        )
        hot_sessions = HotKeys.of(plays, SESSION_KEY)
        session_songs = scratch.store_bulk(
            Groups.around(plays, hot_sessions).distinct().rows()
        )
        counts = (
            session_songs.groupBy("song_id")
            .agg(F.count("*").alias("size"))
            .where(F.col("size") >= min_sessions)
        )
        # Training uses numeric song IDs. They are nondeterministic, so materialize them to keep them stable.
        vocab = scratch.store(
            counts.withColumn("song", F.monotonically_increasing_id())
        )
        cold_df, hot_df = hot_sessions.split(
            skew_join(session_songs, vocab.drop("size"), ["song_id"]).select(
                *SESSION_KEY, "song"
            )
        )
        hot_df = scratch.store(hot_df) if hot_sessions else None
        num_blocks = block_count(
            session_songs.sparkSession, session_songs.count(), block_rows
        )
        cold_df = cold_df.withColumn(
            "block", F.pmod(F.hash(*SESSION_KEY), F.lit(num_blocks))
        )
        blocks = scratch.store(pack_blocks(cold_df, num_blocks, _build_session_arrays))
        song_blocks = blocks.mapInArrow(
            _extract_block_songs, "song bigint, block int"
        ).groupBy("song")
        song_blocks = scratch.store(
            vocab.join(
                song_blocks.agg(F.collect_list("block").alias("blocks")), "song", "left"
            )
        )

        songs = _normalize_to_columns(
            song_blocks, _deterministic_noise(dimensions), dim_cols
        )
        for step in range(1, steps + 1):
            # Down-weight popular songs, which carry little information about any one session.
            weighted = F.array(
                [F.expr(f"float({col} / pow(size, 0.25))") for col in dim_cols]
            ).alias("vector")
            replicated = songs.select("song", weighted, "blocks").select(
                F.explode("blocks").alias("block"), "song", "vector"
            )
            grouped = [
                df.repartitionById(num_blocks, "block").groupBy("block")
                for df in (blocks, replicated)
            ]
            sums = (
                grouped[0]
                .cogroup(grouped[1])
                .applyInArrow(_compute_block_sums, _SUMS_SCHEMA)
            )
            if hot_sessions:
                sums = sums.union(
                    _hot_session_vectors(
                        hot_df, songs.select("song", weighted), dim_cols
                    )
                )
            sums = _expand_vector(
                repartition_by_keys(sums, hot_sessions.table_rows, "song"), dim_cols
            )
            songs = (
                _sum_and_normalize(sums, ["song"], dim_cols)
                .drop("size")
                .join(song_blocks.hint("shuffle_hash"), "song")
            )
            songs = _mean_center(
                materialize(songs) if step == steps else scratch.store(songs), dim_cols
            )
        songs = songs if steps else materialize(songs)
    return songs.select(
        "song_id", F.col("size").alias("sessions"), F.array(dim_cols).alias("embedding")
    )


def _build_session_arrays(
    user: np.ndarray, session: np.ndarray, song: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a block's distinct songs, its session lengths, and each session's songs as indices into the first."""
    order = np.lexsort((song, session, user))
    user, session = user[order], session[order]
    boundaries = (
        np.flatnonzero((user[1:] != user[:-1]) | (session[1:] != session[:-1])) + 1
    )
    songs, song_idx = np.unique(song[order], return_inverse=True)
    return (
        songs,
        np.diff(boundaries, prepend=0, append=len(order)).astype(np.int32),
        song_idx.astype(np.int32),
    )


def _extract_block_songs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed in zip(*batch.columns):
            songs = unpack_block(packed)[0]
            yield pa.record_batch(
                {"song": songs, "block": pa.repeat(block, len(songs))}
            )


def _compute_block_sums(block: pa.Table, sent: pa.Table) -> pa.Table:
    """For each song in a block, sum the unit vectors of the block's sessions that contain it."""
    songs, lengths, song_idx = unpack_block(block["packed"][0])
    session_idx, song_idx = np.repeat(
        np.arange(len(lengths)), lengths
    ), song_idx.astype(np.intp)
    vectors = (
        sent["vector"].combine_chunks().flatten().to_numpy().reshape(len(songs), -1)
    )
    order = np.argsort(sent["song"].to_numpy())
    session_sums = [
        np.bincount(session_idx, component[order][song_idx]) for component in vectors.T
    ]
    norm = np.sqrt(sum(component * component for component in session_sums)) + 1e-300
    sums = np.empty(vectors.shape)
    for dim, component in enumerate(session_sums):
        sums[:, dim] = np.bincount(
            song_idx, (component / norm).astype(np.float32)[session_idx]
        )
    offsets = np.arange(0, sums.size + 1, sums.shape[1], np.int32)
    return pa.table(
        {"song": songs, "vector": pa.ListArray.from_arrays(offsets, sums.ravel())}
    )


def _hot_session_vectors(
    hot_df: DataFrame, songs: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Pair each song in a hot session (one too large for a block) with that session's unit vector."""
    sessions = _sum_and_normalize(
        _expand_vector(hot_df.join(songs.hint("merge"), "song"), dim_cols),
        SESSION_KEY,
        dim_cols,
    )
    # Safe to broadcast: there are fewer hot sessions than shuffle partitions, with one vector each.
    return hot_df.join(F.broadcast(sessions), list(SESSION_KEY)).select(
        "song", F.array(dim_cols).alias("vector")
    )


def _expand_vector(df: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Replace ``vector`` with one column per dimension, which Spark can aggregate in place."""
    return df.selectExpr(
        "*", *(f"vector[{dim}] AS {col}" for dim, col in enumerate(dim_cols))
    ).drop("vector")


def _deterministic_noise(dimensions: int) -> Column:
    """Return an array of pseudo-random values between -1 and 1, seeded by ``song_id``."""
    return F.transform(
        F.lit(list(range(dimensions))), lambda dim: F.xxhash64(dim, "song_id") / 2.0**63
    )


def _sum_and_normalize(
    df: DataFrame, keys: Sequence[str], dim_cols: list[str]
) -> DataFrame:
    """Return the vector count and the L2-normalized vector sum for each key."""
    sums = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        *(F.expr(f"sum({col}) AS {col}") for col in dim_cols),
    )
    with_norm = sums.selectExpr(
        "*",
        f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)}) + 1e-300 AS norm",
    )
    return with_norm.selectExpr(
        *keys, "size", *(f"float({col} / norm) AS {col}" for col in dim_cols)
    )


def _mean_center(songs: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Subtract the mean vector and renormalize. A small jitter avoids a zero vector when a song equals the mean."""
    means = songs.selectExpr(*(f"coalesce(avg({col}), 0)" for col in dim_cols)).first()
    center = F.zip_with(
        F.lit(list(means)),
        _deterministic_noise(len(dim_cols)),
        lambda mean, noise: mean - 1e-4 * noise,
    )
    return _normalize_to_columns(
        songs, F.zip_with(F.array(dim_cols), center, lambda x, mean: x - mean), dim_cols
    )


def _normalize_to_columns(
    songs: DataFrame, vector: Column, dim_cols: list[str]
) -> DataFrame:
    """L2-normalize ``vector`` for each song and expand it into one column per dimension."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norm = songs.withColumn("vector", vector).withColumn("norm", norm)
    normalized = with_norm.withColumn(
        "vector", F.transform("vector", lambda x: (x / F.col("norm")).cast("float"))
    )
    return _expand_vector(normalized.drop("norm", *dim_cols), dim_cols)
