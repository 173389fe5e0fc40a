"""Schema definitions for the two staging tables and the five star schema tables.

Each definition is the single source of truth for a table's Spark schema, the type and length constraints that a
strict load enforces, and the not-null and key constraints that ``starmart.quality`` checks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
WHOLE_DECIMAL = DecimalType(18, 0)
STRING = StringType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

TEXT_BYTES = 256
LONG_TEXT_BYTES = 65535


@dataclass(frozen=True)
class Field:
    """A column definition: data type, maximum length in UTF-8 bytes (strings only), and not-null constraint."""

    name: str
    data_type: DataType
    max_bytes: int | None = None
    required: bool = False


def text(name: str, max_bytes: int = TEXT_BYTES, required: bool = False) -> Field:
    return Field(name, STRING, max_bytes, required)


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns, key column, and storage layout.

    The partition column, if any, is declared last to match Spark's column order. ``bucket_by`` is the bucket
    count followed by the bucketing columns. Alternatively, a table can be partitioned by the week of the time
    column ``week_of``. The week and the ``provenance`` fields are stored with each row but are not included in
    ``columns``. If ``is_generated`` is set, the key is a surrogate key assigned on write.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    partition_by: str | None = None
    bucket_by: tuple[int, *tuple[str, ...]] | None = None
    week_of: str | None = None
    provenance: tuple[Field, ...] = ()
    is_generated: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def partition(self) -> Field | None:
        """The partition column, or None if the table is unpartitioned."""
        return (
            WEEK_START
            if self.week_of
            else self.fields[-1] if self.partition_by else None
        )

    def variant(
        self, name: str, *extra_fields: Field, partition_by: str | None = None
    ) -> TableSpec:
        """Derive a new table spec with ``extra_fields`` appended to this table's fields."""
        week_of = None if partition_by else self.week_of
        return replace(
            self,
            name=name,
            fields=(*self.fields, *extra_fields),
            partition_by=partition_by,
            week_of=week_of,
        )


def with_decimal_places(fields: tuple[Field, ...], scale: int) -> tuple[Field, ...]:
    """Return the fields with every decimal type set to the given ``scale``."""
    return tuple(
        (
            replace(field, data_type=DecimalType(field.data_type.precision, scale))
            if isinstance(field.data_type, DecimalType)
            else field
        )
        for field in fields
    )


DELIVERY_DATE = Field("delivery_date", DATE)
WEEK_START = Field("week_start", DATE)
FILE_PATH = Field("file_path", STRING)
LINE_NO = Field("line_no", BIGINT)
BODY = Field("body", STRING)
VERDICT_FIELDS = (Field("reason", STRING), Field("column_name", STRING))

LOG_FIELDS = (
    text("artist", LONG_TEXT_BYTES),
    text("auth"),
    text("first_name"),
    text("gender", 1),
    Field("item_in_session", INT),
    text("last_name"),
    Field("length", WHOLE_DECIMAL),
    text("level", 4),
    text("location"),
    text("method", 3),
    text("page"),
    Field("registration", DOUBLE),
    Field("session_id", BIGINT),
    text("song"),
    Field("status", INT),
    Field("ts", BIGINT),
    text("user_agent"),
    Field("user_id", BIGINT),
)

CATALOG_FIELDS = (
    Field("num_songs", INT),
    text("artist_id"),
    Field("artist_latitude", WHOLE_DECIMAL),
    Field("artist_longitude", WHOLE_DECIMAL),
    text("artist_location"),
    text("artist_name", LONG_TEXT_BYTES),
    text("song_id"),
    text("title"),
    Field("duration", WHOLE_DECIMAL),
    Field("year", INT),
)

LOG_COLUMNS = [field.name for field in LOG_FIELDS]
CATALOG_COLUMNS = [field.name for field in CATALOG_FIELDS]

STAGING_EVENTS = TableSpec(
    "staging_events",
    (*LOG_FIELDS, DELIVERY_DATE),
    "user_id",
    "delivery_date",
    provenance=(FILE_PATH, LINE_NO),
)
STAGING_SONGS = TableSpec(
    "staging_songs",
    (*CATALOG_FIELDS, DELIVERY_DATE),
    "song_id",
    "delivery_date",
    provenance=(FILE_PATH,),
)

SONGPLAY_FIELDS = (
    Field("start_time", BIGINT, required=True),
    Field("user_id", BIGINT, required=True),
    text("level", 4),
    text("song_id", required=True),
    text("artist_id", required=True),
    Field("session_id", BIGINT),
    text("location"),
    text("user_agent"),
)
SONGPLAY_COLUMNS = [field.name for field in SONGPLAY_FIELDS]

SONGPLAYS = TableSpec(
    "songplays",
    (Field("songplay_id", BIGINT), *SONGPLAY_FIELDS),
    key="songplay_id",
    week_of="start_time",
    is_generated=True,
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", BIGINT, required=True),
        text("first_name"),
        text("last_name"),
        text("gender", 1),
        text("level", 4),
    ),
    key="user_id",
)

SONGS = TableSpec(
    "songs",
    (
        text("song_id", required=True),
        text("title"),
        text("artist_id", required=True),
        Field("year", INT),
        Field("duration", WHOLE_DECIMAL),
    ),
    key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        text("artist_id", required=True),
        text("name", LONG_TEXT_BYTES),
        text("location"),
        Field("latitude", WHOLE_DECIMAL),
        Field("longitude", WHOLE_DECIMAL),
    ),
    key="artist_id",
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", TIMESTAMP, required=True),
        Field("hour", INT),
        Field("day", INT),
        Field("week", INT),
        text("month"),
        Field("year", INT),
        text("weekday"),
    ),
    key="start_time",
    week_of="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSIONS)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)
