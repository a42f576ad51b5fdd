"""Keep-first deduplication in payload order.

Payload order is (page_id, item_pos, artist_pos) ascending. The first row per key
is chosen with ``min_by`` in an aggregation rather than ``row_number`` over a
window: the aggregation combines map-side, so a hit album or artist that a third
of all plays reference is reduced in every input task before the shuffle instead
of arriving whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_KEY = ("listener_id", "played_at")
ALBUM_KEY = ("album_id",)
ARTIST_KEY = ("artist_id",)
PAIR_KEY = ("unique_id",)

ITEM_ORDER = ("page_id", "item_pos")
CREDIT_ORDER = ("page_id", "item_pos", "artist_pos")


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    """The whole row with the smallest ``order`` per ``keys``; copies collapse."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_first")).select(*keys, "_first.*").select(*df.columns)


def dedup_plays(plays: DataFrame) -> DataFrame:
    return keep_first(plays, PLAY_KEY, ITEM_ORDER)


def dedup_albums(albums: DataFrame) -> DataFrame:
    return keep_first(albums, ALBUM_KEY, ITEM_ORDER)


def dedup_artists(artists: DataFrame) -> DataFrame:
    return keep_first(artists, ARTIST_KEY, CREDIT_ORDER)


def dedup_song_artists(pairs: DataFrame) -> DataFrame:
    return keep_first(pairs, PAIR_KEY, CREDIT_ORDER)


def first_credits(credits: DataFrame) -> DataFrame:
    """The first credit of each song and artist. Among them are the first one of each artist and of each combined key."""
    return keep_first(credits, ("song_id", "artist_id"), CREDIT_ORDER)


def batch_ordinals(plays: DataFrame, albums: DataFrame, artists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Backup ordinals of deduplicated rows: the winner's position before dedup.

    Plays and albums use the item position; artists and bridge rows use the
    credit's position among all credits of valid items of its page.
    """

    def one(df: DataFrame, name: str, keys, ordinal: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            F.array(*[F.col(k) for k in keys]).alias("key"),
            "page_id",
            F.col(ordinal).cast("long").alias("ordinal"),
        )

    return (
        one(plays, "plays", PLAY_KEY, "item_pos")
        .unionByName(one(albums, "albums", ALBUM_KEY, "item_pos"))
        .unionByName(one(artists, "artists", ARTIST_KEY, "credit_ordinal"))
        .unionByName(one(pairs, "song_artists", PAIR_KEY, "credit_ordinal"))
    )
