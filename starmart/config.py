"""Job configuration for input and warehouse locations."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field, fields
from datetime import date
from pathlib import Path

from starmart.sources.feeds import FeedLocations


class ConfigError(Exception):
    """Raised when a setting is missing, unknown or invalid."""


def _config_field(help_text: str) -> str | None:
    return field(default=None, metadata={"meaning": help_text})


@dataclass(frozen=True)
class JobConfig:
    """Job settings. Paths can use any file system accessible to Spark. Set credentials in the Spark configuration."""

    warehouse: str | None = _config_field("folder of the warehouse")
    database: str | None = _config_field(
        "name under which SQL finds the warehouse's tables"
    )
    log: str | None = _config_field(
        "raw event log: a folder of JSON lines, or a .parquet table of lines"
    )
    path_map: str | None = _config_field(
        "the log's path map: a .json file or a .parquet table"
    )
    catalog: str | None = _config_field(
        "raw catalogue: a folder of JSON files, or a .parquet table of files"
    )
    catalog_framing: str | None = _config_field(
        "what holds one catalogue record: a 'file' (default) or a 'line'"
    )
    undated: str | None = _config_field(
        "delivery date of raw files that have none in their path"
    )
    staging: str | None = _config_field(
        "typed input: a folder of exported tables or a warehouse (default: the warehouse)"
    )

    @classmethod
    def load(cls, config_path: str | None, **overrides: str | None) -> JobConfig:
        """Load settings from an optional TOML file, then apply any ``overrides`` that are not None."""
        settings = (
            tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
            if config_path
            else {}
        )
        if unknown_keys := set(settings) - {setting.name for setting in fields(cls)}:
            raise ConfigError(
                f"unknown settings in {config_path}: {', '.join(sorted(unknown_keys))}"
            )
        settings.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        return cls(**{name: str(value) for name, value in settings.items()})

    def required(self, name: str) -> str:
        if (value := getattr(self, name)) is None:
            raise ConfigError(f"this job needs the setting {name}")
        return value

    @property
    def staged_input(self) -> str:
        return self.staging or self.required("warehouse")

    @property
    def undated_delivery(self) -> date | None:
        return date.fromisoformat(self.undated) if self.undated else None

    @property
    def feeds(self) -> FeedLocations:
        if self.catalog_framing not in (None, "file", "line"):
            raise ConfigError("catalog_framing must be 'file' or 'line'")
        locations = map(self.required, ("log", "path_map", "catalog"))
        return FeedLocations(
            *locations, self.undated_delivery, self.catalog_framing == "line"
        )
