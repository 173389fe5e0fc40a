"""Bloom filters to prefilter a large table before a shuffle join with a selective lookup too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words. Gives a false positive rate of about 1% with ten million keys.
WORDS = 1 << 21
# Offsets of the six-bit hash slices that select which bits a key sets.
_HASH_SHIFTS = (46, 52, 58)


def filter_by_bloom(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int = WORDS
) -> DataFrame:
    """Return all rows whose keys are in ``lookup``, plus a few false positives. Key types must match on both sides."""
    return split_by_bloom(df, lookup, keys, num_words)[0]


def split_by_bloom(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int = WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup`` and rows whose keys definitely aren't.

    The lookup is aggregated into a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets three bits
    in one word. The broadcast has at most ``num_words`` rows of two integers, regardless of the number of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(key_hash, F.lit(num_words))
    positions = (
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in _HASH_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = lookup.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return df.join(F.broadcast(bloom_df), is_set, "left_semi"), df.join(
        F.broadcast(bloom_df), is_set, "left_anti"
    )
