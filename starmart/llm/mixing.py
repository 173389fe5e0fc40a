"""Weighted source mixing using deterministic hash sampling, with thresholds computed from histograms.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled by selecting documents
whose hash is below a per-source threshold. To find the threshold, sizes are summed by hash prefix, and only the bucket
that exhausts the budget is refined, until it contains one document. Documents are never sorted or shuffled, regardless
of source size. Hashes are deterministic, so a larger budget always selects a superset of a smaller budget's sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.texts import wrap_rows, valid_text_or_empty, unwrap_rows, word_count
from starmart.operators.frames import local_dataframe
from starmart.scratch import ScratchDirectory

Source = str | None
# A source-to-weight mapping, or a callable that builds one from the sorted sources.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Targets are computed on the driver, which collects one row per source.
MAX_SOURCES = 100_000

_DRAW_BITS = 60
_BUCKET_BITS = 12


@dataclass
class _Quota:
    """Allocation for one source and budget: ``epochs`` full copies, plus one copy of rows hashing below ``threshold``."""

    source: Source
    budget: float
    source_size: int
    target: float
    epochs: int
    threshold: int
    remainder: float


def repeating_weights(*pattern: float) -> Weights:
    """Return a callable that assigns these weights round-robin to sources ordered by code point, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def with_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``draw`` (a seeded sampling hash of the ID and text)."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", valid_text_or_empty()), 64 - _DRAW_BITS
    )
    return documents.withColumns(
        {"size": word_count(valid_text_or_empty()), "draw": sample_hash}
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2,
) -> DataFrame:
    """Return each ``with_sizes`` row once per ``budget``, with ``source_size``, ``target``, ``copies`` and ``taken``.

    A budget is a multiple of the total corpus size, allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed. ``taken`` is the number of words a row contributes;
    each source's total is within half a document of its target.

    Null is a valid source. Sources with no weight or no words contribute nothing. Rows with the same ``draw``, such as
    duplicates, all count toward the target and are selected or excluded together.
    """
    spark = documents.sparkSession
    source = F.col("source").cast("string")
    with ScratchDirectory(spark) as scratch:
        projected = scratch.store(documents.select(source, "size", "draw"))
        sizes = dict(
            projected.groupBy("source")
            .agg(F.coalesce(F.sum("size"), F.lit(0)))
            .take(MAX_SOURCES + 1)
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(f"more than {MAX_SOURCES} sources")
        if callable(weights):
            weights = weights(sorted(sizes, key=lambda name: (name is None, name)))
        quotas = []
        for budget in budgets:
            for name, target in compute_source_targets(
                sizes, weights, budget, max_epochs
            ).items():
                epochs, remainder = divmod(target, sizes[name] or 1)
                quotas.append(
                    _Quota(
                        name,
                        float(budget),
                        sizes[name],
                        float(target),
                        epochs,
                        0,
                        float(remainder),
                    )
                )
        _find_thresholds(projected.where(F.col("size") > 0), quotas)

    schema = "name string, budget double, source_size long, target double, epochs long, threshold long, rest double"
    plan = F.broadcast(local_dataframe(spark, map(astuple, quotas), schema))
    rows = wrap_rows(documents, source=source).join(
        plan, F.col("source").eqNullSafe(F.col("name"))
    )
    copies = F.col("epochs") + (F.col("row.draw") < F.col("threshold")).cast("bigint")
    output_cols = {name: F.col(name) for name in ("budget", "source_size", "target")}
    return unwrap_rows(
        rows, {**output_cols, "copies": copies, "taken": copies * F.col("row.size")}
    )


def replicate_rows(mixed: DataFrame) -> DataFrame:
    """Repeat each ``mix_sources`` row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed.withColumn("epoch", F.explode(epochs))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate the budget by water-filling, processing sources in the order they reach their caps."""
    if min([budget, max_epochs, *weights.values()]) < 0:
        raise ValueError("weights, budgets and epochs can't be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            remaining_words * active_weights[name] / remaining_weight,
            Fraction(max_epochs) * sizes[name],
        )
        remaining_words = remaining_words - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def _find_thresholds(rows: DataFrame, quotas: Sequence[_Quota]) -> None:
    """Refine each threshold in place, ``_BUCKET_BITS`` bits per pass, so the sampled size best matches the remainder."""
    pending_quotas = {
        quota_id: quota for quota_id, quota in enumerate(quotas) if quota.remainder
    }
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if not pending_quotas:
            break
        boundaries = {
            boundary.number: boundary
            for boundary in _find_boundary_buckets(
                rows, pending_quotas, shift
            ).collect()
        }
        for quota_id, quota in list(pending_quotas.items()):
            boundary = boundaries[quota_id]
            quota.threshold, quota.remainder = (
                boundary.bucket << shift,
                quota.remainder - boundary.before,
            )
            if boundary.lowest == boundary.highest:
                quota.threshold = boundary.lowest + (
                    2 * quota.remainder >= boundary.words
                )
                del pending_quotas[quota_id]


def _find_boundary_buckets(
    rows: DataFrame, pending_quotas: Mapping[int, _Quota], shift: int
) -> DataFrame:
    """Split each quota's current bucket and return the sub-bucket where the cumulative size crosses its remainder."""
    states = [
        (quota_id, quota.source, quota.threshold, quota.remainder)
        for quota_id, quota in pending_quotas.items()
    ]
    states = local_dataframe(
        rows.sparkSession,
        states,
        "number int, name string, threshold bigint, remainder double",
    )
    in_bucket = (F.col("draw") - F.col("threshold")).between(
        0, (1 << (shift + _BUCKET_BITS)) - 1
    )
    histogram = (
        rows.join(
            F.broadcast(states), F.col("source").eqNullSafe(F.col("name")) & in_bucket
        )
        .groupBy("number", "remainder", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("number").orderBy("bucket")
    ) - F.col("words")
    candidates = histogram.withColumn("before", preceding_words).where(
        F.col("before") <= F.col("remainder")
    )
    last_bucket = F.max(
        F.struct("bucket", "before", "words", "lowest", "highest")
    ).alias("last")
    return candidates.groupBy("number").agg(last_bucket).select("number", "last.*")
