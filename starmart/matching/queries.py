"""Named queries that match the event log to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.matching import exact, inexact, recordings
from starmart.sources.dataset import Dataset


def match_events_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach catalogue ids to every event, keeping the events that have no match."""
    dataset = Dataset(spark, data_dir)
    return exact.with_catalog_ids(dataset.events, dataset.catalog)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plays that the fact table drops because their title and artist are not in the catalogue."""
    dataset = Dataset(spark, data_dir)
    return exact.find_unmatched_plays(dataset.events, dataset.catalog)


def best_match_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each play to a single song with the same title and artist name, choosing the closest duration."""
    dataset = Dataset(spark, data_dir)
    return exact.match_plays_to_closest_song(dataset.events, dataset.catalog)


def normalized_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unmatched tracks that differ from the catalogue only in case, whitespace or Unicode form."""
    dataset = Dataset(spark, data_dir)
    return inexact.find_normalized_matches(dataset.events, dataset.catalog)


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the catalogue song for unmatched tracks whose title has a typo."""
    dataset = Dataset(spark, data_dir)
    return inexact.find_fuzzy_matches(dataset.events, dataset.catalog)


def resolve_song_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign recording ids to catalogue rows and logged titles across reissues, guest credits, renames and typos."""
    dataset = Dataset(spark, data_dir)
    return recordings.resolve_recordings(dataset.events, dataset.catalog)
