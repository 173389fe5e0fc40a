"""Artist identity resolution, similarity, community detection and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import graph
from starmart.operators.cooccurrence import jaccard_neighbours
from starmart.operators.frames import all_not_null
from starmart.operators.sizing import with_sized_partitions
from starmart.operators.skew import skew_join
from starmart.reports.sequences import with_next_play
from starmart.scratch import ScratchDirectory, materialize
from starmart.star.log import SESSION_KEY

MAX_NEIGHBOURS = 10


def build_identity_groups(catalog: DataFrame) -> DataFrame:
    """Link artist IDs by shared names and label each with its connected component's minimum ID and size."""
    name_col = F.nullif("artist_name", F.lit("")).alias("link")
    groups = graph.linked_groups(
        catalog.where(all_not_null("artist_id")).select(
            F.col("artist_id").alias("node"), name_col
        )
    )
    return groups.toDF("artist_id", "group_id", "group_size")


def _get_session_artists(songplays: DataFrame) -> DataFrame:
    session_artists = songplays.where(all_not_null("session_id")).select(
        *SESSION_KEY, F.col("artist_id").alias("item")
    )
    return materialize(session_artists.distinct())


def neighbours(songplays: DataFrame) -> DataFrame:
    """Return each artist's top ten neighbours by session Jaccard similarity, requiring at least two shared sessions."""
    similar_artists = jaccard_neighbours(
        _get_session_artists(songplays), SESSION_KEY, MAX_NEIGHBOURS
    )
    return similar_artists.toDF(
        "artist_id", "place", "similar_artist_id", "shared_sessions", "jaccard"
    )


def detect_communities(songplays: DataFrame, steps: int = 10) -> DataFrame:
    """Detect artist communities using label propagation on the nearest-neighbour graph."""
    session_artists = _get_session_artists(songplays)
    edges = (
        jaccard_neighbours(session_artists, SESSION_KEY, MAX_NEIGHBOURS)
        .select("item", "other")
        .toDF("node", "neighbour")
    )
    labels = graph.propagate_labels(
        session_artists.select(F.col("item").alias("node")).distinct(), edges, steps
    )
    labels_with_counts = skew_join(labels, labels.groupBy("label").count(), ["label"])
    return labels_with_counts.select("node", "label", "count").toDF(
        "artist_id", "community", "community_size"
    )


def compute_pagerank(events: DataFrame, steps: int = 20) -> DataFrame:
    """Compute PageRank for logged artist names over the graph of artist transitions within sessions."""
    result_dir = ScratchDirectory(events.sparkSession)
    events = with_sized_partitions(events, events.count())
    next_artist = F.nullif(F.col("next.artist"), F.col("artist")).alias("next_artist")
    transitions = (
        with_next_play(events, ["artist"])
        .groupBy("artist", next_artist)
        .agg(F.count("*").alias("weight"))
    )
    transitions = materialize(transitions)

    # Names can be many kilobytes long, so iterate on numeric IDs. Materialize the IDs to keep them stable.
    artists = materialize(
        transitions.select("artist")
        .distinct()
        .select(F.monotonically_increasing_id().alias("node"), "*")
    )
    edges = named_edges = transitions.where(all_not_null("next_artist"))
    for id_col, name_col in (("source", "artist"), ("target", "next_artist")):
        edges = skew_join(
            edges, artists.toDF(id_col, name_col), [name_col], like=named_edges
        )
    scores = graph.pagerank(
        artists, materialize(edges.select("source", "target", "weight")), steps
    )
    return result_dir.store(artists.join(scores, "node").select("artist", "score"))
