"""Constraint checks as queries that return the offending rows.

Parquet tables have no keys and do not enforce NOT NULL or varchar lengths, so
the declared constraints of the stored tables are checked by these queries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.instants import play_date
from playledger.operators.dedup import keep_first
from playledger.schemas import ALBUMS, ARTISTS, PLAYS, SONG_ARTISTS, TableSpec

KEYED_TABLES: tuple[TableSpec, ...] = (PLAYS, ALBUMS, ARTISTS, SONG_ARTISTS)


def _key_array(spec: TableSpec):
    return F.array(*[F.col(k).cast("string") for k in spec.key])


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by two or more rows of one table, with their row count."""
    return (
        df.groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(spec.name).alias("table_name"), _key_array(spec).alias("key"), "rows")
    )


def stored_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [key_violations(tables[s.name], s) for s in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def type_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per stored row and failing column: over-long strings, and for
    plays a ``date`` that disagrees with the date written in ``played_at``."""
    checks = [
        F.when(F.length(F.col(c)) > F.lit(n), F.lit(c)) for c, n in sorted(spec.max_lengths.items())
    ]
    if spec.name == PLAYS.name:
        derived = play_date(F.col("played_at"))
        bad_date = F.col("date").isNotNull() & F.col("played_at").isNotNull() & ~derived.eqNullSafe(F.col("date"))
        checks.append(F.when(bad_date, F.lit("date")))
    return df.select(
        F.lit(spec.name).alias("table_name"),
        _key_array(spec).alias("key"),
        F.explode(F.array_compact(F.array(*checks))).alias("column"),
    )


def null_violations_of(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows missing a required value: every column but ``date_time_inserted``.

    One row per offending row, listing the null columns in table order (one pass).
    """
    required = [c for c in spec.columns if c != "date_time_inserted"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (
        df.select(F.lit(spec.name).alias("table_name"), _key_array(spec).alias("key"), missing.alias("columns"))
        .where(F.size("columns") > 0)
    )


def stored_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_violations_of(tables[s.name], s) for s in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def stored_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [type_violations_of(tables[s.name], s) for s in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    The parent keys are reduced to distinct values first (map-side), since a
    parent like the plays table repeats each song id many times.
    """
    keys = parent.select(on).distinct()
    return child.where(F.col(on).isNotNull()).join(keys, on, "left_anti").select(*child.columns)


def orphan_album_plays(plays: DataFrame, albums: DataFrame) -> DataFrame:
    return orphans(plays.select("listener_id", "played_at", "album_id"), albums, "album_id").distinct()


def _first_pairs(pairs: DataFrame) -> DataFrame:
    """One bridge row per unique_id: the one with the smallest serial."""
    return keep_first(pairs.select("unique_id", "song_id", "artist_id", "index"), ["unique_id"], ["index"])


def orphan_bridge_songs(pairs: DataFrame, plays: DataFrame) -> DataFrame:
    first = _first_pairs(pairs)
    return orphans(first, plays.select("song_id"), "song_id").select("unique_id", "song_id", "artist_id")


def orphan_bridge_artists(pairs: DataFrame, artists: DataFrame) -> DataFrame:
    first = _first_pairs(pairs)
    return orphans(first, artists.select("artist_id"), "artist_id").select("unique_id", "song_id", "artist_id")


def orphan_album_artists(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Albums whose first album artist is not a stored track artist (reported only)."""
    return orphans(albums.select("album_id", "artist_id"), artists, "artist_id").distinct()
