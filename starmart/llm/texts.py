"""Column expressions for text, and helpers for joining per-document results back to their documents."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.bloom import split_by_bloom
from starmart.operators.skew import HotKeys

WHITESPACE = " \t\n\x0b\x0c\r"
CONTENT_KEY_TYPE = "struct<high: bigint, low: bigint>"


def valid_text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only equivalent for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("bigint")


def content_key(*values: Column | str) -> Column:
    """Return a non-null 128-bit hash to use in place of long values as a shuffle or join key."""
    return F.struct(
        F.xxhash64(F.lit(1), *values).alias("high"),
        F.xxhash64(F.lit(2), *values).alias("low"),
    )


def wrap_rows(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct, so the added helper columns cannot collide with input column names."""
    return documents.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unwrap_rows(
    wrapped_df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append ``result_columns``, replacing any with the same name."""
    result_columns = result_columns or {}
    input_names = (
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    )
    # With a single select, Spark could resolve a helper column in a result to the input column of the same name.
    projected_df = wrapped_df.select(
        "row", *(column.alias(name) for name, column in result_columns.items())
    )
    return projected_df.select(
        *(projected_df["row"][name].alias(name) for name in input_names),
        *result_columns,
    )


def join_sparse_results(
    wrapped_df: DataFrame, results_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Left-join ``wrap_rows`` output on ``key`` to a materialized ``results_df`` that matches a minority of rows.

    Small results are broadcast. Otherwise, a Bloom filter lets unmatched rows bypass the shuffle, and hot keys from
    large duplicate groups are salted. ``like`` is an optional narrow table with the same hot keys, used to detect skew.
    """
    candidates_df, unmatched_df = split_by_bloom(wrapped_df, results_df, ["key"])
    hot_keys = HotKeys.for_join(
        candidates_df if like is None else like, results_df, ["key"]
    )
    if hot_keys.strategy == "broadcast":
        return hot_keys.join(wrapped_df, results_df, "left")
    return hot_keys.join(candidates_df, results_df, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
