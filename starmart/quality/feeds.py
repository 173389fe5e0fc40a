"""Pre-load validation and schema drift detection for the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import strict_json
from starmart.operators.frames import all_not_null, repartition_if_underparallelized
from starmart.schema import CATALOG_COLUMNS, LOG_FIELDS
from starmart.sources.feeds import Feeds
from starmart.sources.path_map import JsonPath
from starmart.sources.records import is_bad, is_blank, is_valid, parse_records


def validate_deliveries(lines: DataFrame, paths: Sequence[JsonPath]) -> DataFrame:
    """Return valid and invalid line counts, the valid lines' time range and acceptance status per log delivery."""
    valid_ts = F.when(is_valid(), F.col("ts"))
    delivery_stats = (
        parse_records(repartition_if_underparallelized(lines), LOG_FIELDS, paths)
        .groupBy("delivery_date")
        .agg(
            F.count_if(is_valid()).alias("good_lines"),
            F.count_if(is_bad() & ~is_blank()).alias("bad_lines"),
            F.min(valid_ts).alias("min_ts"),
            F.max(valid_ts).alias("max_ts"),
        )
    )
    return delivery_stats.withColumn("accepted", F.col("bad_lines") == 0)


def key_drift(feeds: Feeds) -> DataFrame:
    """Return each feed's top-level keys and JSON types, when they were seen and whether the load reads them."""
    log_usage = _key_usage(
        feeds.log_lines, "log", [path.key for path in feeds.log_paths]
    )
    return log_usage.unionByName(_key_usage(feeds.song_files, "song", CATALOG_COLUMNS))


def _key_usage(raw: DataFrame, feed_name: str, declared_keys: list[str]) -> DataFrame:
    parsed = repartition_if_underparallelized(raw).withColumn(
        "entries", F.explode(F.array(strict_json.parse_tagged_entries(F.col("body"))))
    )
    entries = F.col("entries")
    keys = F.col("entries.key")
    first_occurrences = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    deduplicated_entries = F.when(
        F.size(F.array_distinct(keys)) == F.size(entries), entries
    ).otherwise(first_occurrences)
    json_type = strict_json.infer_json_type(F.substring("value", 1, 1))
    usage = (
        parsed.select("delivery_date", deduplicated_entries.alias("entries"))
        .select("delivery_date", F.inline_outer("entries"))
        .where(all_not_null("key"))
        .groupBy(
            strict_json.strip_tag(F.col("key")).alias("json_key"),
            json_type.alias("json_type"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    return usage.select(
        F.lit(feed_name).alias("feed"),
        "*",
        F.col("json_key").isin(declared_keys).alias("declared"),
    )
