"""Artist recommendations by item-to-item collaborative filtering.

Two artists are related if listeners transition between them more often than popularity alone would explain.
Transitions are consecutive plays, so their number is linear in the plays, and every play of every account is used.

A user's score for an artist sums over its affinities with all artists the user has played. A popular artist is
related to nearly all others, so materializing every score would take users times artists rows. Instead, strong
affinities generate candidates, which are then scored exactly. If weak affinities could still move a non-candidate
into a user's top k, that user is rescored with a lower threshold (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2001). The results therefore match exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.scoring import BLOCK_ROWS, score_candidates
from starmart.operators.frames import union_all
from starmart.operators.groups import Groups, following, scan_table, sum_before
from starmart.operators.ranking import top_per_group
from starmart.operators.skew import HotKeys, skew_join
from starmart.scratch import ScratchDirectory, materialize

# Subtract only half of the transitions expected by chance: popularity is a weaker signal, but still useful.
_CHANCE_DISCOUNT = 0.5
# Pseudocount added to an artist's transition total, so rarely played artists don't produce high affinities.
_SHRINKAGE = 20
_RANKS_PER_ROW = 1000
# An artist's affinities sum to under 1, so fewer than 1 / threshold are strong. Thresholds don't affect results.
AFFINITY_THRESHOLDS = (1 / 500, 1 / 20_000, 1 / 1_000_000)


def build_recommendations(
    songplays: DataFrame,
    places: int = 10,
    floors: Sequence[float] = AFFINITY_THRESHOLDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each user's top ``places`` unplayed artists as (user_id, place, artist_id, score).

    Positive scores come from the user's play history. Short lists are padded with the artists that have the most
    listeners, scored by negated popularity rank. ``block_rows`` limits memory per task and doesn't affect results.
    """
    with ScratchDirectory(songplays.sparkSession) as scratch:
        raw_plays = scratch.store(
            songplays.select("user_id", "start_time", F.col("artist_id").alias("name"))
        )
        # Assign integer indices in artist ID order, so ties break the same way as on the original IDs.
        artist_index = scan_table(
            raw_plays.select("name").distinct(),
            ["name"],
            {"number": sum_before(F.lit(1))},
        )
        artist_index = scratch.store(
            artist_index.select("name", F.col("number").cast("int").alias("artist_id"))
        )
        plays = skew_join(raw_plays, artist_index, ["name"]).drop("name")
        user_plays = Groups.of(plays, ["user_id"], like=raw_plays).distinct()
        affinities = scratch.store(compute_artist_affinities(user_plays))
        preferences = scratch.store(
            user_plays.aggregate(
                ["artist_id"], F.log1p(F.count("*")).alias("liking")
            ).rows()
        )

        top_k = scratch.store(
            _best(
                score_candidates(
                    preferences, affinities, places, floors, block_rows, scratch
                ),
                places,
            )
        )
        padded = skew_join(
            _fill_with_popular(top_k, preferences.drop("liking"), places),
            artist_index,
            ["artist_id"],
        )
        return materialize(
            padded.select("user_id", "place", F.col("name").alias("artist_id"), "score")
        )


def compute_artist_affinities(user_plays: Groups) -> DataFrame:
    """Compute (artist_id, other, affinity) for all pairs of related artists from plays grouped by user.

    Each artist also gets a self-pair with null affinity, so one join both scores artists and flags those played.
    """
    with_next = user_plays.scan(
        ["start_time", "artist_id"], {"next": following("artist_id")}
    ).rows()
    src = F.col("artist_id")
    dst = F.col("next.artist_id")
    symmetric_pairs = [
        F.struct(a.alias("artist_id"), b.alias("other"))
        for a, b in ((src, dst), (dst, src))
    ]
    transitions = with_next.where(src != dst).select(F.inline(F.array(symmetric_pairs)))
    transitions = materialize(transitions.groupBy("artist_id", "other").count())

    totals = transitions.groupBy("artist_id").agg(F.sum("count").alias("traffic"))
    with_totals = skew_join(transitions, totals, ["artist_id"])
    with_totals = skew_join(
        with_totals, totals.toDF("other", "other_traffic"), ["other"], like=transitions
    )
    expected_count = (
        F.col("traffic")
        / transitions.agg(F.sum("count")).scalar()
        * F.col("other_traffic")
    )
    affinity = (F.col("count") - _CHANCE_DISCOUNT * expected_count) / (
        F.col("traffic") + _SHRINKAGE
    )
    affinities = with_totals.select(
        "artist_id", "other", affinity.alias("affinity")
    ).where(F.col("affinity") > 0)
    return union_all(
        [affinities, totals.select("artist_id", F.col("artist_id").alias("other"))]
    )


def _best(scored: DataFrame, places: int) -> DataFrame:
    top_k = top_per_group(scored, ["user_id"], [F.desc("score"), "artist_id"], places)
    return top_k.select("user_id", "place", "artist_id", "score")


def _fill_with_popular(top_k: DataFrame, played: DataFrame, places: int) -> DataFrame:
    """Pad short recommendation lists with the most popular artists that the user hasn't played."""
    by_user = union_all([played, top_k]).groupBy("user_id")
    counts = by_user.agg(
        F.count("place").alias("found"),
        (F.count("*") - F.count("place") + places).alias("depth"),
    )
    users_to_pad = materialize(counts.where(F.col("found") < places))
    if users_to_pad.isEmpty():
        return top_k
    excluded = union_all([played, top_k.select(played.columns)])
    fallbacks = _most_popular(users_to_pad, played).join(
        excluded.hint("merge"), played.columns, "left_anti"
    )
    return _best(union_all([top_k.drop("place"), fallbacks]), places)


def _most_popular(users: DataFrame, played: DataFrame) -> DataFrame:
    """Return the top ``depth`` artists by listener count for each user. Long rank ranges are exploded in chunks."""
    popularity = played.groupBy("artist_id").agg((-F.count("*")).alias("obscurity"))
    ranking = scan_table(
        popularity, ["obscurity", "artist_id"], {"rank": sum_before(F.lit(1))}
    )
    max_rank = F.col("depth") - 1
    chunks = users.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(max_rank, F.col("first") + _RANKS_PER_ROW - 1))
    user_ranks = chunks.repartition("user_id", "first").select(
        "user_id", F.explode(ranks).alias("rank")
    )
    return skew_join(user_ranks, ranking, ["rank"]).select(
        "user_id", "artist_id", (-1.0 - F.col("rank")).alias("score")
    )
