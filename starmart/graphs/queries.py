"""Named queries on the artist graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.graphs import artists
from starmart.sources.dataset import Dataset


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs connected by shared names, since the log identifies artists only by name."""
    return artists.build_identity_groups(Dataset(spark, data_dir).catalog)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten most similar artists by session co-occurrence."""
    return artists.neighbours(Dataset(spark, data_dir).songplays)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into communities by session co-occurrence, since the catalogue has no genres."""
    return artists.detect_communities(Dataset(spark, data_dir).songplays)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over artist-to-artist transitions within sessions."""
    return artists.compute_pagerank(Dataset(spark, data_dir).events)
