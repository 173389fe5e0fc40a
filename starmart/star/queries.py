"""Named queries that build and read the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec
from starmart.scratch import materialize
from starmart.sources.dataset import Dataset
from starmart.star import dimensions, fact, history, view
from starmart.warehouse import Warehouse


def _stored(spec: TableSpec, df: DataFrame) -> DataFrame:
    table = Warehouse.temporary(df.sparkSession).table(spec)
    table.append(df)
    return table.read()


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: distinct plays matched to the catalogue, with surrogate keys starting at 0."""
    dataset = Dataset(spark, data_dir)
    return _stored(SONGPLAYS, fact.songplay_rows(dataset.events, dataset.catalog))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension: every combination of name, gender and level logged for each user."""
    return _stored(USERS, dimensions.user_rows(Dataset(spark, data_dir).events))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension: every delivered version of each song."""
    return _stored(SONGS, dimensions.song_rows(Dataset(spark, data_dir).catalog))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists dimension: every name and location recorded for each artist."""
    return _stored(ARTISTS, dimensions.artist_rows(Dataset(spark, data_dir).catalog))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension: every second with an event, split into calendar units."""
    return _stored(TIME, dimensions.time_rows(Dataset(spark, data_dir).events))


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their latest name and level, so that user_id is a unique key."""
    return dimensions.current_users(Dataset(spark, data_dir).events)


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, resolving conflicting catalogue records by majority vote."""
    return dimensions.resolve_artists_by_majority(Dataset(spark, data_dir).catalog)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the fact table and all four dimensions into a wide table with one row per songplay."""
    dataset = Dataset(spark, data_dir)
    return view.denormalize_songplays(
        dataset.songplays, dataset.events, dataset.catalog
    )


def songplay_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each songplay with its free or paid period, using a point-in-time join to the level history."""
    dataset = Dataset(spark, data_dir)
    observations = history.level_sightings(dataset.events)
    return history.with_level_period(
        dataset.songplays,
        materialize(history.build_level_periods(observations)),
        like=observations,
    )
