"""Entity resolution that groups catalogue rows and logged titles into recordings.

1. Strip guest credits from artist names and reissue annotations from titles. Live and remix annotations are kept.
2. Map each name to its most frequent artist id (``act``), which handles artist renames. A shared name never merges
   artist ids, since "Various Artists" would merge them all.
3. Cluster rows with the same artist id and title (a ``work``) into a ``take`` if their durations are within 30 seconds
   of each other, which separates a radio edit from the album version. Rows with different artist ids share a take only
   if their first credited artist and title match and their durations are nearly equal.
4. Link rows that share a take or song id. Each connected component is a recording, identified by its smallest song id.
5. Match each logged track to the recording with the same artist id and title and the closest duration, allowing for an
   additional artist credit, or for a typo in either the title or the artist name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import (
    extract_base_title,
    extract_first_artist,
    extract_lead_artist,
)
from starmart.matching.exact import match_nearest_duration, with_length_key
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.graph import linked_groups
from starmart.operators.groups import Groups, following, max_before, min_after, previous
from starmart.operators.ranking import least_row
from starmart.operators.sizing import cluster_within_partitions
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory, materialize
from starmart.star.log import TRACK_KEY, select_with_request_key, filter_play_events

# Reissues of the same take differ only in fades and silence; different takes differ by a minute or more.
TAKE_TOLERANCE_SECONDS = 30
DURATION_TOLERANCE_SECONDS = 10
CHARACTERS_PER_EDIT = 4

_WORK_KEYS = ["act", "base"]
_NAME_KEYS = ["lead", "base"]
_OUTPUT_COLUMNS = [
    "source",
    "song_id",
    "artist",
    "title",
    "seconds",
    "plays",
    "recording_id",
    "evidence",
]


def resolve_recordings(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per distinct catalogue version and per distinct logged track and length, with ``recording_id``.

    ``source`` is 'catalog' or 'log', and ``plays`` is a logged track's play count. ``evidence`` is the match type:
    'catalog', 'same_name', 'joint_credit', 'title_typo' or 'artist_typo'. For unresolved rows, both ``recording_id``
    and ``evidence`` are null.
    """
    with ScratchDirectory(events.sparkSession) as scratch:
        versions = catalog.select(
            "song_id",
            "artist_id",
            "artist_name",
            "title",
            _duration_seconds("duration"),
        ).distinct()
        versions = scratch.store(
            _normalize_names(versions.withColumnRenamed("artist_name", "artist"))
        )
        artist_lookup = scratch.store(_map_names_to_artist_ids(versions))
        versions = skew_join(
            versions,
            artist_lookup.withColumnRenamed("act", "named_act"),
            ["lead"],
            "left",
        )
        versions = versions.withColumn("act", F.coalesce("artist_id", "named_act"))
        versions = scratch.store(_with_recording_ids(versions, scratch))

        plays = select_with_request_key(
            filter_play_events(events).where(all_not_null(*TRACK_KEY)),
            *TRACK_KEY,
            "length",
        )
        plays = (
            cluster_within_partitions(plays, *TRACK_KEY)
            .distinct()
            .withColumnRenamed("song", "title")
        )
        tracks = plays.groupBy("artist", "title", _duration_seconds("length")).agg(
            F.count("*").alias("plays")
        )
        log_rows = _match_tracks_to_recordings(
            scratch.store(_normalize_names(tracks)), versions, artist_lookup, scratch
        )
        match_type = F.when(all_not_null("recording_id"), "catalog")
        catalog_rows = versions.select(
            "song_id", "artist", "title", "seconds", "recording_id"
        ).distinct()
        catalog_rows = catalog_rows.withColumns(
            {"source": F.lit("catalog"), "evidence": match_type}
        )
        return materialize(
            union_all(
                [catalog_rows, log_rows.withColumn("source", F.lit("log"))]
            ).select(_OUTPUT_COLUMNS)
        )


def _duration_seconds(column: str) -> Column:
    return F.when(F.col(column) > 0, F.col(column).cast("bigint")).alias("seconds")


def _normalize_names(rows: DataFrame) -> DataFrame:
    normalized = rows.withColumns(
        {
            "lead": extract_lead_artist(F.col("artist")),
            "base": extract_base_title(F.col("title")),
        }
    )
    return normalized.withColumns(
        {name: F.nullif(name, F.lit("")) for name in _NAME_KEYS}
    )


def _map_names_to_artist_ids(versions: DataFrame) -> DataFrame:
    """Map each artist name (``lead``) to its most frequent artist id (``act``), or to a synthetic id if it has none."""
    id_counts = (
        versions.where(all_not_null("lead"))
        .groupBy("lead", "artist_id")
        .agg((-F.count("artist_id")).alias("rarity"))
    )
    most_frequent = least_row(id_counts, ["lead"], ["rarity", "artist_id"])
    return most_frequent.select(
        "lead", F.coalesce("artist_id", F.concat(F.lit("~"), "lead")).alias("act")
    )


def _with_recording_ids(versions: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add ``recording_id``. A version with no duration is assigned to the shortest take of its artist id and title."""

    def build_blocking_key(
        artist: Column, tolerance: int, *required_columns: str
    ) -> Column:
        work_hash = F.unhex(
            F.md5(
                F.to_json(
                    F.struct(
                        artist.alias("who"), "base", F.lit(tolerance).alias("tolerance")
                    )
                )
            )
        )
        return F.when(
            all_not_null("base", *required_columns),
            F.struct(work_hash.alias("work"), F.lit(tolerance).alias("tolerance")),
        )

    id_key = build_blocking_key(F.col("act"), TAKE_TOLERANCE_SECONDS, "act")
    name_key = build_blocking_key(
        extract_first_artist(F.col("lead")),
        DURATION_TOLERANCE_SECONDS,
        "lead",
        "seconds",
    )
    # A version without a song id gets a synthetic id that sorts after real ids.
    synthetic_id = F.concat(
        F.lit("~"),
        F.lower(F.hex(id_key["work"])),
        F.lit(":"),
        F.coalesce("seconds", F.lit(0)),
    )
    versions = scratch.store(
        versions.withColumn("node", F.coalesce("song_id", synthetic_id))
    )
    keyed_nodes = versions.select(
        "node", "seconds", F.inline(F.array_compact(F.array(id_key, name_key)))
    )

    # Gaps and islands: group sorted durations into runs, then split each run into takes spanning at most the tolerance.
    continues_run = F.coalesce(
        F.col("seconds") - F.col("before.seconds") <= F.col("tolerance"), F.lit(False)
    )
    run_start = F.when(~continues_run, F.col("seconds"))
    neighbours = {
        "before": previous("seconds"),
        "after": following("seconds"),
        "shortest": min_after(F.col("seconds")),
    }
    works = Groups.of(keyed_nodes, ["work"]).distinct()
    scanned = works.scan(
        ["seconds", "node"], neighbours, {"opened": max_before(run_start)}
    ).rows()
    # Most works have a single version and add no edges, so drop those before computing connected components.
    scanned = scanned.where(all_not_null("before") | all_not_null("after"))
    take_start = F.col("seconds") - (
        F.col("seconds") - F.greatest(run_start, "opened")
    ) % (F.col("tolerance") + 1)
    links = scanned.select(
        "node",
        F.struct("work", F.coalesce(take_start, "shortest").alias("take")).alias(
            "link"
        ),
    )
    recordings = scratch.store(
        linked_groups(links).select("node", F.col("group").alias("recording_id"))
    )
    joined = skew_join(versions, recordings, ["node"], "left")
    return joined.withColumn("recording_id", F.coalesce("recording_id", "node"))


def _match_tracks_to_recordings(
    tracks: DataFrame,
    versions: DataFrame,
    artist_lookup: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Add the matching ``recording_id`` and the match type (``evidence``) to each logged track.

    The log identifies artists only by name, so a version is a candidate under both its own artist id and the one its
    name maps to.
    """
    artist_ids = F.explode(
        F.array_distinct(F.array_compact(F.array("act", "named_act")))
    ).alias("act")
    candidates = versions.where(all_not_null("base")).select(
        artist_ids, "base", "lead", "seconds", "recording_id"
    )
    work_matches = _find_candidate_works(
        tracks.where(all_not_null(*_NAME_KEYS)).select(_NAME_KEYS).distinct(),
        candidates,
        artist_lookup,
        scratch,
    )
    tracks = skew_join(tracks, scratch.store(work_matches), _NAME_KEYS, "left")
    tracks = with_length_key(tracks.withColumn("base", F.col("listed_base")))

    best_matches = match_nearest_duration(
        tracks.where(all_not_null(*_WORK_KEYS)),
        candidates,
        _WORK_KEYS,
        ["recording_id"],
    )
    best_matches = with_length_key(best_matches).drop("seconds")
    joined = skew_join(tracks, best_matches, [*_WORK_KEYS, "length_key"], "left")
    # Reject an inexact name match if the duration gap is known and exceeds the tolerance.
    is_rejected = (F.col("evidence") != "same_name") & (
        F.col("gap") > DURATION_TOLERANCE_SECONDS
    )
    validated_columns = {
        name: F.when(is_rejected, None).otherwise(F.col(name))
        for name in ("recording_id", "evidence")
    }
    return joined.withColumns(validated_columns)


def _find_candidate_works(
    track_names: DataFrame,
    candidates: DataFrame,
    artist_lookup: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return ``act``, ``listed_base`` and ``evidence`` for each logged (lead, base) that matches a catalogue work."""
    works = candidates.select(_WORK_KEYS).distinct()
    track_names = skew_join(track_names, artist_lookup, ["lead"], "left")
    track_names = scratch.store(
        track_names.join(works.withColumn("listed", F.lit(True)), _WORK_KEYS, "left")
    )

    def label_matches(rows: DataFrame, title_column: str, match_type: str) -> DataFrame:
        match_columns = {
            "listed_base": F.col(title_column),
            "evidence": F.lit(match_type),
        }
        return rows.withColumns(match_columns).select(
            *_NAME_KEYS, "act", *match_columns
        )

    unmatched_titles = track_names.where(all_not_null("act") & ~all_not_null("listed"))
    title_typos = unmatched_titles.join(
        _find_typo_corrections(unmatched_titles, works, "act", "base"), _WORK_KEYS
    )
    unmatched_artists = track_names.where(~all_not_null("act")).select(_NAME_KEYS)
    artist_typos = skew_join(
        _find_typo_corrections(unmatched_artists, candidates, "base", "lead"),
        artist_lookup.toDF("correction", "act"),
        ["correction"],
    )
    first_artists = unmatched_artists.withColumn(
        "first", extract_first_artist(F.col("lead"))
    )
    joint_credits = skew_join(
        first_artists, artist_lookup.toDF("first", "act"), ["first"]
    )
    fallback_matches = [
        label_matches(joint_credits.join(works, _WORK_KEYS), "base", "joint_credit"),
        label_matches(artist_typos, "base", "artist_typo"),
    ]
    return union_all(
        [
            label_matches(
                track_names.where(all_not_null("listed")), "base", "same_name"
            ),
            label_matches(title_typos, "correction", "title_typo"),
            least_row(
                union_all(fallback_matches),
                _NAME_KEYS,
                ["evidence", "act", "listed_base"],
            ),
        ]
    )


def _find_typo_corrections(
    unknown: DataFrame, known: DataFrame, block: str, text: str
) -> DataFrame:
    """Return (``block``, ``text``, correction) for likely typos, using the nearest known text in the same block.

    Very short texts are excluded, and digits must match exactly: "No. 2" is not a misspelling of "No. 3".
    """
    digits = F.regexp_replace(text, r"\D++", "").alias("digits")
    join_columns = [F.struct(block, digits), text]
    probes = unknown.select(block, text).distinct()
    texts = known.select(block, text).distinct()
    candidates = edit_distance_join(
        probes.select(join_columns).toDF("block", "probe"),
        texts.select(join_columns).toDF("block", "text"),
    )
    typos = candidates.where(
        F.col("distance") * CHARACTERS_PER_EDIT <= F.length("text")
    )
    nearest = least_row(typos, ["block", "probe"], ["distance", "text"])
    return nearest.select(
        f"block.{block}", F.col("probe").alias(text), F.col("text").alias("correction")
    )
