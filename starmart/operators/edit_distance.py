"""Exact similarity join for texts within Levenshtein distance 2, without comparing all pairs in a block.

Candidates come from the pigeonhole principle (Li, Deng, Wang and Feng, "Pass-Join", 2011): two edits leave at
least one of a text's three segments intact, at almost the same position. Texts that follow a pattern, such as
"Track 0001", produce a few hot segment keys. Those are matched by deletion neighbourhoods instead (Bocek, Hunt and
Stiller, "Fast Similarity Search in Large Dictionaries", 2007), which needs more keys per text but only pairs
texts that are nearly equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.session import shuffle_partitions

MAX_DISTANCE = 2
MAX_SEGMENT_TEXTS = 200

_SEGMENTS = MAX_DISTANCE + 1
_USUAL_LENGTH = 40

# (probe length minus text length, segment, shift of its start). The first intact segment can shift by at most the
# number of edits before it, and the edits after it must account for the rest of the length difference.
_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(shift - length_diff) <= MAX_DISTANCE - segment
]


def edit_distance_join(
    probes: DataFrame, texts: DataFrame, max_segment_texts: int = MAX_SEGMENT_TEXTS
) -> DataFrame:
    """Return all (block, probe, text, distance) matches with a distance of at most 2, counted in code points.

    ``probes`` holds distinct (block, probe) and ``texts`` distinct (block, text), all non-null. Only values in
    the same block are compared. Both inputs are read more than once, so they should be cheap to read.
    """
    index = _segment_keys(texts)
    lookups = _segment_lookups(probes)
    # The number of deletion keys is quadratic in text length, so longer texts get a higher hot-key threshold.
    threshold = (
        F.greatest(F.lit(1), F.pow(F.max(F.length("text")) / _USUAL_LENGTH, 2))
        * max_segment_texts
    )
    flagged_keys = index.groupBy("key").agg(
        (F.count("*") > threshold).alias("is_crowded")
    )
    hot_keys = materialize(flagged_keys.where("is_crowded").select("key"))
    if hot_keys.isEmpty():
        return _verify_candidates(lookups, index).distinct()

    def rekey_hot_rows(keyed_df: DataFrame, column: str, salts: Column) -> DataFrame:
        hot_values = (
            skew_join(keyed_df, hot_keys, ["key"], "left_semi")
            .select("block", column)
            .distinct()
        )
        return _deletion_keys(hot_values, column, salts)

    # All texts of up to two characters share the empty key. Salt it: probes get one salt and texts are replicated to all.
    num_salts = shuffle_partitions(texts.sparkSession)
    probe_salt = F.array(F.pmod(F.hash("probe"), F.lit(num_salts)))
    all_salts = F.sequence(F.lit(0), F.lit(num_salts - 1))
    deletion_matches = _verify_candidates(
        rekey_hot_rows(lookups, "probe", probe_salt),
        rekey_hot_rows(index, "text", all_salts),
    )
    segment_matches = _verify_candidates(
        *(skew_join(df, hot_keys, ["key"], "left_anti") for df in (lookups, index))
    )
    return segment_matches.unionByName(deletion_matches).distinct()


def _verify_candidates(lookups: DataFrame, index: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner can't estimate the explode fan-out and must not treat either side as small.
    candidates = lookups.join(index.hint("merge"), ["key", "block"])
    distance = F.levenshtein("probe", "text", MAX_DISTANCE).alias("distance")
    return candidates.select("block", "probe", "text", distance).where(
        F.col("distance") >= 0
    )


def _segment_key(value: Column, text_length: Column, shift: Column | int) -> Column:
    """Build a join key from the substring of ``value`` at the row's segment of a text of that length, plus ``shift``."""
    segment = F.col("segment")
    start, end = (
        F.floor(text_length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    return F.xxhash64(
        "block", text_length, segment, F.substr(value, start + shift + 1, end - start)
    )


def _segment_keys(texts: DataFrame) -> DataFrame:
    segmented = texts.withColumn("segment", F.explode(F.lit(list(range(_SEGMENTS)))))
    return segmented.select(
        "block", "text", _segment_key(F.col("text"), F.length("text"), 0).alias("key")
    )


def _segment_lookups(probes: DataFrame) -> DataFrame:
    alignments = F.expr(
        f"inline(array({', '.join(f'struct{alignment}' for alignment in _ALIGNMENTS)}))"
    )
    aligned = probes.select(
        "block", "probe", alignments.alias("longer", "segment", "shift")
    )
    key = _segment_key(
        F.col("probe"), F.length("probe") - F.col("longer"), F.col("shift")
    )
    return aligned.select("block", "probe", key.alias("key"))


def _deletion_keys(df: DataFrame, column: str, salts: Column) -> DataFrame:
    """Generate a join key per variant with up to two code points deleted. The empty variant gets one key per salt."""

    def delete_char(value: Column, position: Column) -> Column:
        return F.when(position == 0, value).otherwise(
            F.overlay(value, F.lit(""), position, F.lit(1))
        )

    first_positions = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.length(column)))
    )
    first_deleted = first_positions.withColumn(
        "once", delete_char(F.col(column), F.col("first"))
    )
    second_positions = first_deleted.withColumn(
        "second",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("first") - 1, F.lit(0)))),
    )
    variants = second_positions.withColumn(
        "rest", delete_char(F.col("once"), F.col("second"))
    )
    salted = variants.withColumn(
        "tile",
        F.explode(F.when(F.col("rest") == "", salts).otherwise(F.array(F.lit(0)))),
    )
    return salted.select(
        "block", column, F.xxhash64("block", "rest", "tile").alias("key")
    ).distinct()
