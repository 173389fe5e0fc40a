"""Exact top-k nearest neighbours of each item by Jaccard similarity of its group memberships.

Pairs are enumerated only within small groups, which bounds the number of pairs per membership. Overlap in large
groups is counted without enumerating pairs. Items that belong to the same large groups share a *profile*, and the
number of large groups that two items share depends only on their profiles. Among the items of one profile that
co-occur with a given item only in large groups, those with the fewest groups are the most similar to it. The top
few items of each profile are therefore the only additional candidates, and no neighbour is missed.

An item needs these candidates only if its fraction of large groups, an upper bound on their similarity, reaches
the similarity of its k-th neighbour from small groups. One representative item per profile and size is joined to
the candidates, and the same join counts their overlap. The largest groups are encoded in a bitmask, so their
overlap is a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import all_not_null, local_dataframe, union_all
from starmart.operators.ranking import top_per_group
from starmart.operators.skew import is_broadcastable, skew_join
from starmart.scratch import ScratchDirectory, materialize
from starmart.session import shuffle_partitions

# Up to this group size, enumerating pairs (about half a million at most) is cheaper than the joins that avoid it.
MAX_PAIRED_GROUP = 1024

_MASK_BITS = 63
_PROFILE = ["profile_a", "profile_b"]
_ITEM_COLUMNS = ["item", "size"]
_OUTPUT = ["item", "place", "other", "shared", "jaccard"]
_OTHER_ALIASES = {
    "item": "other",
    **{name: f"other_{name}" for name in ("size", "mask", "unmasked")},
}


def jaccard_neighbours(
    memberships: DataFrame,
    group_cols: Sequence[str],
    top_k: int,
    min_shared: int = 2,
    max_paired_group: int = MAX_PAIRED_GROUP,
    mask_bits: int = _MASK_BITS,
) -> DataFrame:
    """Return each item's ``top_k`` neighbours as (item, place, other, shared, jaccard).

    Neighbours share at least ``min_shared`` groups, and ties are broken by the smallest item. ``memberships`` must
    hold distinct non-null (``group_cols``, item) rows. It is read several times and should be materialized.
    """
    group_cols = list(group_cols)
    item_sizes = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_shared)
    )
    members = skew_join(memberships, item_sizes, ["item"])
    large_groups = (
        memberships.groupBy(*group_cols)
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > max_paired_group)
    )
    if (
        largest_keys := large_groups.orderBy(F.desc("crowd"), *group_cols)
        .select(group_cols)
        .take(mask_bits + 1)
    ):
        with ScratchDirectory(memberships.sparkSession) as scratch:
            schema = large_groups.select(
                *group_cols, F.lit(0).cast("bigint").alias("bit")
            ).schema
            bits = [
                (*key, 1 << position)
                for position, key in enumerate(largest_keys[:mask_bits])
            ]
            large_groups = large_groups.join(
                F.broadcast(local_dataframe(large_groups.sparkSession, bits, schema)),
                group_cols,
                "left",
            )
            large_groups = scratch.store(
                large_groups.select(
                    *group_cols, F.coalesce("bit", F.lit(0)).alias("bit")
                )
            )
            members = scratch.store(
                skew_join(members, large_groups, group_cols, "left", like=memberships)
            )
            all_masked = len(largest_keys) <= mask_bits
            pairs = _pairs_with_large_groups(
                members, group_cols, top_k, min_shared, all_masked, scratch
            )
            return materialize(_top_neighbours(pairs, top_k).select(_OUTPUT))
    pairs = _count_small_group_pairs(members, group_cols, _ITEM_COLUMNS).where(
        F.col("shared") >= min_shared
    )
    return _top_neighbours(_symmetrize(pairs), top_k).select(_OUTPUT)


def _top_neighbours(pairs: DataFrame, top_k: int) -> DataFrame:
    jaccard = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return top_per_group(
        pairs.withColumn("jaccard", jaccard),
        ["item"],
        [F.desc("jaccard"), "other"],
        top_k,
    )


def _count_small_group_pairs(
    members: DataFrame, group_cols: list[str], columns: list[str]
) -> DataFrame:
    """Count the small groups shared by each item pair, with the smaller item first and ``columns`` for both sides."""
    # Fix the partition count: the shuffled input is small and only expands here, when pairs are generated.
    repartitioned = members.repartition(
        shuffle_partitions(members.sparkSession), *group_cols
    )
    member_lists = repartitioned.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(columns))).alias("members")
    )
    exploded = member_lists.select(
        "members", F.posexplode("members").alias("index", "first")
    )
    later_members = F.slice("members", F.col("index") + 2, F.size("members"))
    pairs = exploded.select(
        "first.*", F.inline(later_members).alias(*map(_OTHER_ALIASES.get, columns))
    )
    return pairs.groupBy(pairs.columns).agg(F.count("*").alias("shared"))


def _symmetrize(pairs: DataFrame) -> DataFrame:
    pair_cols = ["item", "size", "other", "other_size"]
    swapped_cols = [
        F.col(source).alias(name)
        for name, source in zip(pair_cols, pair_cols[2:] + pair_cols[:2])
    ]
    return pairs.select(
        F.inline(F.array(F.struct(pair_cols), F.struct(swapped_cols))), "shared"
    )


def _pairs_with_large_groups(
    members: DataFrame,
    group_cols: list[str],
    top_k: int,
    min_shared: int,
    all_masked: bool,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return directed pairs with their total shared group count, including every pair that can rank in the top k.

    ``bit`` is null for memberships of small groups, and 0 for those of large groups that do not fit in the mask.
    """
    large_members = members.where(all_not_null("bit"))
    profile_hashes = (
        F.bit_xor(F.xxhash64(F.lit(name), *group_cols)).alias(name) for name in _PROFILE
    )
    mask_aggs = (
        F.bit_or("bit").alias("mask"),
        F.count_if(F.col("bit") == 0).alias("unmasked"),
    )
    items = scratch.store(
        large_members.groupBy(_ITEM_COLUMNS).agg(*mask_aggs, *profile_hashes)
    )

    small_members = skew_join(
        members.where(~all_not_null("bit")),
        items.select("item", "mask", "unmasked"),
        ["item"],
        "left",
    )
    small_group_pairs = _count_small_group_pairs(
        small_members, group_cols, [*_ITEM_COLUMNS, "mask", "unmasked"]
    )
    small_group_pairs = small_group_pairs.withColumn(
        "shared", F.col("shared") + _shared_bits()
    )
    if not all_masked:
        small_group_pairs = _add_unmasked_overlap(
            scratch.store(small_group_pairs),
            large_members.where(F.col("bit") == 0).select("item", *group_cols),
        )
    small_group_pairs = _symmetrize(
        scratch.store(small_group_pairs.where(F.col("shared") >= min_shared))
    )

    thresholds = (
        _top_neighbours(small_group_pairs, top_k)
        .where(F.col("place") == top_k)
        .select("item", "jaccard")
    )
    large_count = F.bit_count("mask") + F.col("unmasked")
    can_improve = (large_count >= min_shared) & (
        large_count / F.col("size") >= F.coalesce("jaccard", F.lit(0.0))
    )
    probes = scratch.store(items.join(thresholds, "item", "left").where(can_improve))
    representatives = probes.groupBy(*_PROFILE, "size", "mask").agg(
        F.min("item").alias("item")
    )
    candidates = top_per_group(items, _PROFILE, ["size", "item"], top_k + 1)
    tagged_items = union_all(
        [representatives.withColumn("asks", F.lit(True)), candidates]
    ).select("item", "mask", "asks")
    matches = _prefix_filter_candidates(
        skew_join(large_members, tagged_items, ["item"]),
        group_cols,
        min_shared,
        scratch,
    )
    top_matches = (
        _top_neighbours(matches, top_k + 1)
        .join(representatives, _ITEM_COLUMNS)
        .select(*_PROFILE, "size", "other", "other_size", "shared")
    )
    large_group_pairs = skew_join(
        probes, scratch.store(top_matches), [*_PROFILE, "size"]
    ).where(F.col("item") != F.col("other"))

    # A pair that also shares small groups is undercounted in large_group_pairs, but small_group_pairs has its full count.
    return (
        union_all([small_group_pairs, large_group_pairs])
        .groupBy(*_ITEM_COLUMNS, "other", "other_size")
        .agg(F.max("shared").alias("shared"))
    )


def _shared_bits() -> Column:
    return F.coalesce(
        F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))), F.lit(0)
    )


def _prefix_filter_candidates(
    memberships: DataFrame,
    group_cols: list[str],
    min_shared: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Pair each probe item (flagged by ``asks``) with the candidates sharing at least ``min_shared`` large groups.

    Such a pair must also co-occur outside each side's ``min_shared - 1`` largest groups, so those are excluded
    from the join if the mask covers them. When the candidates can be broadcast, a probe's pairs are generated,
    aggregated and ranked in one task.
    """
    larger_group_count = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
    prefixes = scratch.store(
        memberships.where((F.col("bit") == 0) | (larger_group_count >= min_shared - 1))
    )
    candidates = (
        prefixes.where(~all_not_null("asks"))
        .select(*group_cols, *_ITEM_COLUMNS, "mask")
        .withColumnsRenamed(_OTHER_ALIASES)
    )
    probes = prefixes.where("asks")
    num_partitions = shuffle_partitions(prefixes.sparkSession)
    if is_broadcastable(candidates):
        matches = probes.repartition(num_partitions, "item").join(
            F.broadcast(candidates), group_cols
        )
    else:
        salted_probes = probes.withColumn(
            "tile", F.pmod(F.hash("item"), F.lit(num_partitions))
        )
        replicated_candidates = skew_join(
            candidates, salted_probes.select(*group_cols, "tile").distinct(), group_cols
        )
        matches = salted_probes.join(
            replicated_candidates.hint("merge"), [*group_cols, "tile"]
        )
    shared = (F.count_if(F.col("bit") == 0) + F.max(_shared_bits())).alias("shared")
    return (
        matches.groupBy(*_ITEM_COLUMNS, "other", "other_size")
        .agg(shared)
        .where(F.col("shared") >= min_shared)
    )


def _add_unmasked_overlap(pairs: DataFrame, unmasked_members: DataFrame) -> DataFrame:
    """Add shared large groups outside the mask to each pair's count, probing from the side with fewer of them."""
    pair_cols = [*_ITEM_COLUMNS, "other", "other_size"]
    in_order = F.when(
        F.col("unmasked") <= F.col("other_unmasked"), F.array("item", "other")
    )
    sides = in_order.otherwise(F.array("other", "item"))
    probe_pairs = pairs.where((F.col("unmasked") > 0) & (F.col("other_unmasked") > 0))
    probe_pairs = probe_pairs.select(
        *pair_cols, sides[0].alias("fewer"), sides[1].alias("more")
    )
    probe_groups = skew_join(
        probe_pairs, unmasked_members.withColumnRenamed("item", "fewer"), ["fewer"]
    )
    other_groups = unmasked_members.withColumnRenamed("item", "more")
    overlap = skew_join(
        probe_groups, other_groups, other_groups.columns, "left_semi"
    ).select(*pair_cols, F.lit(1))
    return (
        pairs.select(*pair_cols, "shared")
        .union(overlap)
        .groupBy(pair_cols)
        .agg(F.sum("shared").alias("shared"))
    )
