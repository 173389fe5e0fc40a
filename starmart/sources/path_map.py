"""Path maps: ordered lists of JSONPath expressions that map record values to columns by position."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart import files

PATH_TABLE_SCHEMA = "column_no bigint, json_path string"

_BRACKET_PATH_PATTERN = re.compile(r"\$\['([^']+)'\]((?:\['[^']+'\]|\[\d+\])*)")


@dataclass(frozen=True)
class JsonPath:
    """A top-level key and, for nested values, the rest of the path in bracket notation."""

    key: str
    below: str = ""

    @classmethod
    def of(cls, path: str) -> JsonPath:
        """Parse ``$.key`` (everything after the dot is a single top-level key) or ``$['key']['nested'][0]``."""
        if path.startswith("$.") and len(path) > 2:
            return cls(path[2:])
        if bracket_match := _BRACKET_PATH_PATTERN.fullmatch(path):
            return cls(*bracket_match.groups())
        raise ValueError(f"not a JSON path: {path!r}")


def path_map_from_table(df: DataFrame) -> list[JsonPath]:
    """Build a path map from a (column_no, json_path) table with one row per target column."""
    return [
        JsonPath.of(path)
        for _, path in sorted(df.select("column_no", "json_path").collect())
    ]


def read_path_map(spark: SparkSession, location: str) -> list[JsonPath]:
    """Read a path map from a ``.json`` file of the form ``{"jsonpaths": [...]}``, or else from a Parquet table."""
    if not location.endswith(".json"):
        return path_map_from_table(
            spark.read.schema(PATH_TABLE_SCHEMA).parquet(location)
        )
    content = files.read_text(spark, location)
    if content is None:
        raise FileNotFoundError(location)
    return [JsonPath.of(path) for path in json.loads(content)["jsonpaths"]]
