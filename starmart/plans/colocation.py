"""Event and catalog tables co-bucketed by artist name, so that they can be joined without a shuffle.

Bucketing by name alone would put a hot artist, and all rows with a null artist, into a single bucket. Both
tables are therefore bucketed by name and ``shard``, which is 0 for every non-hot artist. A hot artist's rows are
sharded by title. The events of a hot title are salted across additional shards, and its catalog rows are
replicated to each of them; ``replica`` is 0 for the originals. Hot artists and titles are detected when the tables
are first loaded or overwritten, and persisted with them, so that later loads are colocated with earlier ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import files
from starmart.operators.frames import all_not_null, local_dataframe, union_all
from starmart.operators.skew import HotKeys, piece_of
from starmart.plans.facts import StagedFeeds
from starmart.schema import (
    INT,
    SONGPLAY_COLUMNS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STRING,
    Field,
    TableSpec,
)
from starmart.scratch import materialize
from starmart.session import run_concurrently, overridden
from starmart.star import fact
from starmart.star.log import TRACK_KEY, sort_by_client, is_play
from starmart.warehouse import Table, Warehouse

_SHARD = Field("shard", INT)
_TITLE_SHARDS = 1 << 20
_TRACK_ALIASES = {"artist_name": "artist", "title": "song"}
_MATCH_KEYS = ["artist", "shard", "song"]
# Spark needs this setting to join on a superset of the bucket columns without a shuffle.
_COLOCATED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class _ShardLayout:
    """The hot artists and tracks whose rows are distributed across multiple shards."""

    artists: HotKeys
    tracks: HotKeys

    @classmethod
    def of(cls, events: DataFrame, catalog: DataFrame) -> _ShardLayout:
        hot_artists = HotKeys.of(
            events.select("artist").union(catalog.select("artist_name")), ["artist"]
        )
        return cls(
            hot_artists,
            HotKeys.of(events, TRACK_KEY) if hot_artists else HotKeys(TRACK_KEY, {}),
        )

    @classmethod
    def from_json(cls, text: str) -> _ShardLayout:
        return cls(
            *(
                HotKeys(tuple(keys), dict(salt_counts))
                for keys, salt_counts in json.loads(text)
            )
        )

    def to_json(self) -> str:
        return json.dumps(
            [
                (hot_keys.keys, list(hot_keys.pieces.items()))
                for hot_keys in (self.artists, self.tracks)
            ]
        )

    def dealt(self, events: DataFrame) -> DataFrame:
        return sort_by_client(self._sharded(events, partial(piece_of, events)))

    def copied(self, catalog: DataFrame) -> DataFrame:
        def explode_replicas(num_salts: Column) -> Column:
            return F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(all_not_null(*TRACK_KEY), num_salts - 1).otherwise(0),
                )
            )

        sharded = self._sharded(
            catalog.withColumnsRenamed(_TRACK_ALIASES), explode_replicas
        )
        return sharded.withColumnsRenamed(
            {new: old for old, new in _TRACK_ALIASES.items()}
        )

    def _sharded(
        self, rows: DataFrame, assign_replica: Callable[[Column], Column]
    ) -> DataFrame:
        rows = self.tracks.with_pieces(
            self.artists.with_pieces(rows, "artist_pieces"), "track_pieces"
        )
        title_shard = F.when(
            all_not_null("artist_pieces"), F.pmod(F.hash("song"), F.lit(_TITLE_SHARDS))
        ).otherwise(0)
        rows = rows.withColumn(
            "replica", assign_replica(F.coalesce("track_pieces", F.lit(1)))
        )
        return rows.withColumn("shard", title_shard + F.col("replica"))


class _ShardedTable(Table):
    """A bucketed staging table. Landed files can't be renamed into it, so their rows are sharded and appended."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        assign_shards: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(warehouse, spec)
        self._shard = assign_shards
        self.ensure()

    def move_in(self, folder: str, values: Collection[date]) -> None:
        if self.notes.get("landing") != folder and files.exists(self.spark, folder):
            landed = self.spark.read.parquet(folder).where(
                F.col("delivery_date").isin(list(values))
            )
            self.append(self._shard(landed), landing=folder)


class ColocatedStaging:
    """A warehouse's two co-bucketed staging tables. Their names include the bucket count to prevent a mismatch."""

    def __init__(self, warehouse: Warehouse, buckets: int):
        events_spec = STAGING_EVENTS.variant(f"events_in_{buckets}_buckets", _SHARD)
        songs_spec = STAGING_SONGS.variant(
            f"songs_in_{buckets}_buckets", _SHARD, Field("replica", INT)
        )
        self.spark = warehouse.spark
        self.events = _ShardedTable(
            warehouse,
            replace(events_spec, bucket_by=(buckets, "artist", "shard")),
            self._dealt,
        )
        songs_spec = replace(songs_spec, bucket_by=(buckets, "artist_name", "shard"))
        self.catalog = _ShardedTable(warehouse, songs_spec, self._copied)
        self._stored_layout = warehouse.table(
            TableSpec(f"layout_of_{buckets}_buckets", (Field("hot_keys", STRING),))
        )

    def rows(self) -> StagedFeeds:
        """Return the staged rows of both feeds, without replicas or sharding columns."""
        originals = self.catalog.read().where(F.col("replica") == 0)
        return StagedFeeds(
            self.events.read().drop("shard"), originals.drop("shard", "replica")
        )

    def store(self, events: DataFrame, catalog: DataFrame) -> None:
        """Overwrite both tables using a shard layout computed from these rows. Rows with a null artist are kept too.

        An interrupted call must be rerun, as it may leave the two tables with different layouts.
        """
        layout = self._settle(_ShardLayout.of(events, catalog))
        run_concurrently(
            self.spark,
            partial(self.events.replace, layout.dealt(events)),
            partial(self.catalog.replace, layout.copied(catalog)),
        )

    @contextmanager
    def songplay_rows(self) -> Iterator[DataFrame]:
        """Yield the distinct fact rows. The join is shuffle-free if they are evaluated inside the ``with`` block."""
        plays = fact.select_matchable_plays(self.events.read(), "shard")
        tracks = fact.select_tracks_with_ids(self.catalog.read(), "shard").distinct()
        with overridden(self.spark, _COLOCATED_JOIN_SETTINGS):
            yield plays.join(tracks.hint("merge"), _MATCH_KEYS).select(
                SONGPLAY_COLUMNS
            ).distinct()

    def _dealt(self, events: DataFrame) -> DataFrame:
        return self._layout(events, self.catalog.read()).dealt(events)

    def _copied(self, catalog: DataFrame) -> DataFrame:
        return self._layout(self.events.read(), catalog).copied(catalog)

    def _layout(self, events: DataFrame, catalog: DataFrame) -> _ShardLayout:
        """Return the stored layout, or compute one from these rows and persist it if none exists."""
        if self._stored_layout.is_empty():
            return self._settle(_ShardLayout.of(events, catalog))
        return _ShardLayout.from_json(self._stored_layout.read().first().hot_keys)

    def _settle(self, layout: _ShardLayout) -> _ShardLayout:
        table = self._stored_layout
        rows = [(layout.to_json(),)]
        if table.is_empty():
            table.append_values(rows)
        else:
            table.replace(local_dataframe(self.spark, rows, table.spec.schema))
        return layout

    @contextmanager
    def matched(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the matched plays, each with its catalog row count in ``listings``, and the matched catalog rows.

        Both use bucketed joins and avoid fanning out a play to each of its catalog rows. They must be evaluated
        inside the ``with`` block.
        """
        plays = self.events.read().where(is_play())
        tracks = self.catalog.read().withColumnsRenamed(_TRACK_ALIASES)
        catalog_counts = tracks.groupBy(_MATCH_KEYS).agg(F.count("*").alias("listings"))
        played_keys = plays.select(_MATCH_KEYS).distinct()
        with overridden(self.spark, _COLOCATED_JOIN_SETTINGS):
            yield plays.join(catalog_counts.hint("merge"), _MATCH_KEYS), tracks.join(
                played_keys.hint("merge"), _MATCH_KEYS
            )

    def totals_per_artist(self) -> DataFrame:
        """Count each artist's matched (play, catalog row) pairs, and their distinct songs and listeners."""
        with self.matched() as (plays, tracks):
            combined = union_all(
                [
                    plays.select("artist", "user_id", "listings"),
                    tracks.select("artist", "song_id"),
                ]
            )
            preaggregated = combined.groupBy("artist", "user_id", "song_id").agg(
                F.sum("listings").alias("pairs")
            )
            totals = preaggregated.groupBy("artist").agg(
                F.sum("pairs"), F.count("song_id"), F.count("user_id")
            )
            return materialize(totals.toDF("artist", "pairs", "song_ids", "listeners"))
