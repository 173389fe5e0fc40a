"""Parse and validate raw JSON records against a declared schema. Values are never truncated or silently nulled."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.functions import strict_json
from starmart.operators.frames import repartition_if_underparallelized
from starmart.schema import CATALOG_FIELDS, LOG_FIELDS, STRING, Field
from starmart.sources.path_map import JsonPath

MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"


def is_valid() -> Column:
    return F.col("reason").isNull()


def is_bad() -> Column:
    return F.col("reason").isNotNull()


def is_blank() -> Column:
    return F.ltrim("body") == ""


def parse_log(
    lines: DataFrame,
    paths: Sequence[JsonPath],
    further: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse log lines into typed columns using a path map, skipping lines that are empty or contain only spaces.

    ``further`` maps the names of additional string columns to their JSON paths. These have no length limit.
    """
    further = {
        Field(name, STRING): JsonPath.of(path) for name, path in (further or {}).items()
    }
    return parse_records(
        repartition_if_underparallelized(lines).where(~is_blank()),
        [*LOG_FIELDS, *further],
        [*paths, *further.values()],
    )


def parse_catalog(
    song_files: DataFrame, fields: Sequence[Field] = CATALOG_FIELDS
) -> DataFrame:
    """Parse catalog files into typed columns, matching each column to the top-level key with exactly the same name."""
    return parse_records(
        repartition_if_underparallelized(song_files),
        fields,
        [JsonPath(field.name) for field in fields],
    )


def parse_records(
    raw_df: DataFrame, fields: Sequence[Field], paths: Sequence[JsonPath]
) -> DataFrame:
    """Parse the JSON ``body``, adding one typed column per field and the validation result.

    ``reason`` is null for a valid record. Otherwise it is 'malformed' (not exactly one JSON object),
    'bad_number' or 'too_long'. For the last two, ``column_name`` is the first column that failed validation.
    """
    if len(paths) != len(fields):
        raise ValueError(
            f"the path map has {len(paths)} paths for {len(fields)} columns"
        )
    extracted_df = _with_field_texts(raw_df, fields, paths)
    typed_df = extracted_df.withColumns(
        {field.name: _cast_field(field) for field in fields}
    )
    return typed_df.select(
        *raw_df.columns,
        *(field.name for field in fields),
        F.inline(F.array(_first_validation_error(fields))),
    )


def _with_field_texts(
    raw_df: DataFrame, fields: Sequence[Field], paths: Sequence[JsonPath]
) -> DataFrame:
    keys = list(dict.fromkeys(path.key for path in paths))

    def extract_text(struct_name: str, field: Field, path: JsonPath) -> Column:
        value = F.col(f"{struct_name}.`{keys.index(path.key)}`")
        if path.below:
            # Query the full body; querying the extracted value would also match inside JSON-encoded strings.
            value = F.when(
                value.isNotNull(),
                F.get_json_object("body", f"$['{path.key}']{path.below}"),
            )
        return (
            value if field.data_type == STRING else strict_json.trim_number_text(value)
        )

    # The generator blocks predicate pushdown, so each body is parsed only once regardless of downstream filters.
    parsed_df = raw_df.withColumn(
        "_values",
        F.explode(F.array(strict_json.extract_object_values(F.col("body"), keys))),
    )

    decimal_paths = {
        field: path
        for field, path in zip(fields, paths)
        if isinstance(field.data_type, DecimalType)
    }
    ambiguity_checks = (
        strict_json.is_rounding_ambiguous(
            extract_text("_values", field, path), field.data_type.scale
        )
        for field, path in decimal_paths.items()
    )
    full_precision = strict_json.extract_object_values(
        strict_json.quote_numbers(F.col("body")), keys
    )
    exact = F.when(
        reduce(operator.or_, ambiguity_checks, F.lit(False)), full_precision
    ).otherwise(F.col("_values"))
    return parsed_df.withColumn("_exact", exact).withColumns(
        {
            f"_text_{field.name}": extract_text(
                "_exact" if field in decimal_paths else "_values", field, path
            )
            for field, path in zip(fields, paths)
        }
    )


def _cast_field(field: Field) -> Column:
    raw_value = F.col(f"_text_{field.name}")
    return (
        raw_value
        if field.data_type == STRING
        else strict_json.to_number(raw_value, field.data_type)
    )


def _first_validation_error(fields: Sequence[Field]) -> Column:
    """Return a (reason, column_name) struct for a record's first failed check, or null if all checks pass."""
    checks = [("_values IS NULL", MALFORMED, "NULL")]
    for field in fields:
        if field.data_type != STRING:
            cast_failed = f"`_text_{field.name}` IS NOT NULL AND `{field.name}` IS NULL"
            checks.append((cast_failed, BAD_NUMBER, repr(field.name)))
        elif field.max_bytes is not None:
            checks.append(
                (
                    f"octet_length(`{field.name}`) > {field.max_bytes}",
                    TOO_LONG,
                    repr(field.name),
                )
            )
    when_clauses = (
        f"WHEN {condition} THEN named_struct('reason', '{reason}', 'column_name', string({column}))"
        for condition, reason, column in checks
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")
