"""Declared schemas and table specifications.

Every read declares its schema (no inference), and every write binds columns by
name. One specification per stored table drives creation, validation and loading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, L, I, H, B = T.StringType(), T.LongType(), T.IntegerType(), T.ShortType(), T.BooleanType()
D, TS, NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def array_of(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(struct(*fields))


URLS = struct(("spotify", S))

# The nested page as it lands: one delivery of a listener's recent plays.
# Integers are read wide (bigint) and narrowed by validation, so an overflow is
# reported as a type violation rather than as a broken record.
ALBUM_TYPE = struct(
    ("id", S), ("name", S), ("release_date", S), ("total_tracks", L), ("uri", S),
    ("external_urls", URLS), ("artists", array_of(("id", S))), ("images", array_of(("url", S))),
)
TRACK_TYPE = struct(
    ("id", S), ("name", S), ("duration_ms", L), ("popularity", L), ("explicit", B),
    ("external_urls", URLS), ("album", ALBUM_TYPE),
    ("artists", array_of(("id", S), ("name", S), ("uri", S), ("external_urls", URLS))),
)
ITEMS_TYPE = array_of(("played_at", S), ("track", TRACK_TYPE))
PAGE_SCHEMA = struct(("listener_id", S), ("page_id", L), ("fetched_at", TS), ("items", ITEMS_TYPE))

# A landed JSON document carries no fetched_at; the corrupt-record column keeps
# the raw text of lines the parser could not fit to the declared types.
CORRUPT_COLUMN = "_corrupt_record"
LANDED_JSON_SCHEMA = T.StructType(
    [PAGE_SCHEMA["listener_id"], PAGE_SCHEMA["page_id"], PAGE_SCHEMA["items"],
     T.StructField(CORRUPT_COLUMN, T.StringType())]
)

LANDED_LINES_SCHEMA = struct(("file_name", S), ("line_no", L), ("line", S))


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns, key, declared string lengths and partitioning."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    max_lengths: dict
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


PLAYS = TableSpec(
    "plays",
    struct(
        ("listener_id", S), ("song_id", S), ("song_name", S), ("song_duration", I),
        ("song_popularity", H), ("song_explicit", B), ("song_url", S), ("played_at", S),
        ("date", D), ("album_id", S), ("date_time_inserted", NTZ),
    ),
    ("listener_id", "played_at"),
    {"song_id": 30, "played_at": 25, "album_id": 30},
    ("date",),
)

ALBUMS = TableSpec(
    "albums",
    struct(
        ("album_id", S), ("album_name", S), ("album_release_date", D), ("album_total_tracks", H),
        ("album_uri", S), ("album_url", S), ("album_cover_url", S), ("artist_id", S),
        ("date_time_inserted", NTZ),
    ),
    ("album_id",),
    {"album_id": 30, "artist_id": 30},
)

ARTISTS = TableSpec(
    "artists",
    struct(("artist_id", S), ("artist_name", S), ("artist_uri", S), ("artist_url", S),
           ("date_time_inserted", NTZ)),
    ("artist_id",),
    {"artist_id": 30},
)

SONG_ARTISTS = TableSpec(
    "song_artists",
    struct(("song_id", S), ("artist_id", S), ("unique_id", S), ("index", L)),
    ("unique_id",),
    {"song_id": 30, "artist_id": 30, "unique_id": 60},
)

CURSORS = TableSpec(
    "cursors", struct(("listener_id", S), ("played_at", S)), ("listener_id",), {}
)

LOAD_AUDIT = TableSpec(
    "load_audit",
    struct(("batch_id", S), ("table_name", S), ("rows_in", L), ("rows_duplicate", L),
           ("rows_existing", L), ("rows_inserted", L), ("logged_at", S)),
    ("batch_id", "table_name"),
    {},
)

REJECTS = TableSpec(
    "rejects",
    struct(("batch_id", S), ("page_id", L), ("item_pos", I), ("file_name", S), ("line_no", L),
           ("rule", S), ("raw", S)),
    (),
    {},
)

# Pages that a stream has loaded; a page that lands again later counts once.
LOADED_PAGES = TableSpec("loaded_pages", struct(("page_id", L)), ("page_id",), {})

# The four data tables in the order a load appends them: parents before children.
DATA_TABLES: tuple[TableSpec, ...] = (ARTISTS, ALBUMS, PLAYS, SONG_ARTISTS)
ALL_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (PLAYS, ALBUMS, ARTISTS, SONG_ARTISTS, CURSORS, LOAD_AUDIT, REJECTS, LOADED_PAGES)
}

# Declared integer ranges of the stored types.
INT_RANGE = (-(2**31), 2**31 - 1)
SMALLINT_RANGE = (-(2**15), 2**15 - 1)
