"""Unnesting pages into items and validating every item.

Validation is row-local: each page row already holds all of its items, so the
null, type and in-page key rules are computed with higher-order functions on the
items array and need no shuffle. Redelivered pages are identical copies; they are
not removed here (that would shuffle whole pages) but collapse later, either in a
keyed dedup that has to shuffle anyway or in :func:`distinct_items`, which
shuffles only the narrow projected columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import parse_instant, play_date, release_date
from playledger.functions.keys import pair_key
from playledger.schemas import INT_RANGE, SMALLINT_RANGE

def null_fields(x: Column) -> Column:
    """Names of the required fields an item lacks, ascending."""
    t = x.getField("track")
    al = t.getField("album")
    arts = t.getField("artists")
    has_track = t.isNotNull()

    def miss(name: str, c: Column) -> Column:
        return F.when(has_track & c.isNull(), F.lit(name))

    def credit_miss(name: str, getter) -> Column:
        return F.when(has_track & F.exists(arts, lambda a: getter(a).isNull()), F.lit(name))

    fields = [
        F.when(x.getField("played_at").isNull(), F.lit("played_at")),
        F.when(~has_track, F.lit("track")),
        miss("track.id", t.getField("id")),
        miss("track.name", t.getField("name")),
        miss("track.duration_ms", t.getField("duration_ms")),
        miss("track.popularity", t.getField("popularity")),
        miss("track.explicit", t.getField("explicit")),
        miss("track.external_urls.spotify", t.getField("external_urls").getField("spotify")),
        miss("track.album.id", al.getField("id")),
        miss("track.album.name", al.getField("name")),
        miss("track.album.release_date", al.getField("release_date")),
        miss("track.album.total_tracks", al.getField("total_tracks")),
        miss("track.album.uri", al.getField("uri")),
        miss("track.album.external_urls.spotify", al.getField("external_urls").getField("spotify")),
        miss("track.album.artists[0].id", F.get(al.getField("artists"), 0).getField("id")),
        miss("track.album.images[0].url", F.get(al.getField("images"), 0).getField("url")),
        credit_miss("track.artists[].id", lambda a: a.getField("id")),
        credit_miss("track.artists[].name", lambda a: a.getField("name")),
        credit_miss("track.artists[].uri", lambda a: a.getField("uri")),
        credit_miss(
            "track.artists[].external_urls.spotify",
            lambda a: a.getField("external_urls").getField("spotify"),
        ),
    ]
    return F.array_sort(F.array_compact(F.array(*fields)))


def type_fields(x: Column) -> Column:
    """Names of the fields whose values do not fit the declared types, ascending.

    Null values are never type violations (they are null violations).
    """
    t = x.getField("track")
    al = t.getField("album")
    arts = t.getField("artists")
    song_id = t.getField("id")
    played_at = x.getField("played_at")

    def longer(c: Column, n: int) -> Column:
        return F.length(c) > F.lit(n)

    def outside(c: Column, bounds: tuple[int, int]) -> Column:
        return (c < F.lit(bounds[0])) | (c > F.lit(bounds[1]))

    rd = al.getField("release_date")
    fields = [
        F.when(longer(song_id, 30), F.lit("track.id")),
        F.when(longer(al.getField("id"), 30), F.lit("track.album.id")),
        F.when(
            longer(F.get(al.getField("artists"), 0).getField("id"), 30),
            F.lit("track.album.artists[0].id"),
        ),
        F.when(F.exists(arts, lambda a: longer(a.getField("id"), 30)), F.lit("track.artists[].id")),
        F.when(
            F.exists(arts, lambda a: F.length(song_id) + F.lit(1) + F.length(a.getField("id")) > 60),
            F.lit("unique_id"),
        ),
        F.when(
            played_at.isNotNull() & (longer(played_at, 25) | parse_instant(played_at).isNull()),
            F.lit("played_at"),
        ),
        F.when(outside(t.getField("duration_ms"), INT_RANGE), F.lit("track.duration_ms")),
        F.when(outside(t.getField("popularity"), SMALLINT_RANGE), F.lit("track.popularity")),
        F.when(outside(al.getField("total_tracks"), SMALLINT_RANGE), F.lit("track.album.total_tracks")),
        F.when(rd.isNotNull() & release_date(rd).isNull(), F.lit("track.album.release_date")),
    ]
    return F.array_sort(F.array_compact(F.array(*fields)))


def _kept(x: Column, bound: Column) -> Column:
    """Whether an item passes the cursor filter: a valid instant after the bound."""
    ms = F.unix_millis(parse_instant(x.getField("played_at")))
    return ms.isNotNull() & (bound.isNull() | (ms > bound))


def checked_items(pages: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """One row per item of every page row, with its validation outcome.

    The in-page key rule needs the other items of the page, so before exploding,
    each item is paired with the first position in its page holding the same
    played_at text (within the row, no shuffle). After exploding, the null and
    type rules are ordinary column expressions on flat rows.

    ``bounds`` (listener_id, bound_ms) turns on cursor filtering: only items whose
    played_at is a valid instant later than the listener's bound take part, and
    the key rule compares kept items only: items of a page with the same played_at
    are all kept or all left out, so the first position is the same either way.
    Listeners without a bound keep every item with a valid instant. Page copies give
    copies of their items.
    """
    stamps = F.col("items").getField("played_at")
    if bounds is not None:
        pages = pages.join(bounds.select("listener_id", "bound_ms"), "listener_id", "left")

    def entry(x: Column) -> Column:
        pa = x.getField("played_at")
        first = F.when(pa.isNotNull(), (F.array_position(stamps, pa) - F.lit(1)).cast("int"))
        return F.struct(x.alias("item"), first.alias("first_pos"))

    exploded = pages.select(
        "page_id", "listener_id", *([] if bounds is None else ["bound_ms"]),
        F.posexplode(F.transform("items", entry)).alias("item_pos", "e"),
    )
    if bounds is not None:
        exploded = exploded.where(_kept(F.col("e.item"), F.col("bound_ms")))
    annotated = exploded.select(
        "page_id", "listener_id", F.col("item_pos").cast("int").alias("item_pos"),
        F.col("e.item").alias("item"),
        null_fields(F.col("e.item")).alias("null_fields"),
        type_fields(F.col("e.item")).alias("type_fields"),
        F.col("e.first_pos").alias("first_pos"),
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("first_pos") < F.col("item_pos"), F.lit("key")),
            F.when(F.size("null_fields") > 0, F.lit("null")),
            F.when(F.size("type_fields") > 0, F.lit("type")),
        )
    )
    return annotated.withColumn("rules", rules).withColumn("valid", F.size("rules") == 0)


def distinct_items(df: DataFrame, keys=("page_id", "item_pos")) -> DataFrame:
    """Drop the copies that redelivered pages leave, keyed by item position."""
    return df.dropDuplicates(list(keys))


def valid_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("valid"))


def explode_items(items: DataFrame) -> DataFrame:
    """Page, position, listener, played_at and song id of every item (no validation)."""
    return items.select(
        "page_id",
        "item_pos",
        "listener_id",
        F.col("item.played_at").alias("played_at"),
        F.col("item.track.id").alias("song_id"),
    )


def project_plays(items: DataFrame) -> DataFrame:
    """The play fact row of each item, before any deduplication."""
    t = F.col("item.track")
    pa = F.col("item.played_at")
    return items.select(
        "page_id",
        "item_pos",
        "listener_id",
        t.getField("id").alias("song_id"),
        t.getField("name").alias("song_name"),
        t.getField("duration_ms").try_cast("int").alias("song_duration"),
        t.getField("popularity").try_cast("smallint").alias("song_popularity"),
        t.getField("explicit").alias("song_explicit"),
        t.getField("external_urls").getField("spotify").alias("song_url"),
        pa.alias("played_at"),
        play_date(pa).alias("date"),
        t.getField("album").getField("id").alias("album_id"),
    )


def project_albums(items: DataFrame, *more: Column) -> DataFrame:
    """The album row of each item, with its first album artist and first cover, and ``more`` columns of the item."""
    al = F.col("item.track.album")
    return items.select(
        "page_id",
        "item_pos",
        al.getField("id").alias("album_id"),
        al.getField("name").alias("album_name"),
        release_date(al.getField("release_date")).alias("album_release_date"),
        al.getField("total_tracks").try_cast("smallint").alias("album_total_tracks"),
        al.getField("uri").alias("album_uri"),
        al.getField("external_urls").getField("spotify").alias("album_url"),
        F.get(al.getField("images"), 0).getField("url").alias("album_cover_url"),
        F.get(al.getField("artists"), 0).getField("id").alias("artist_id"),
        *more,
    )


def explode_credits(items: DataFrame) -> DataFrame:
    """One row per track artist of each item; an empty artist list gives no rows."""
    credits = items.select(
        "page_id", "item_pos", F.col("item.track.id").alias("song_id"),
        F.posexplode("item.track.artists").alias("artist_pos", "a"),
    )
    return credits.select(
        "page_id",
        "item_pos",
        F.col("artist_pos").cast("int").alias("artist_pos"),
        "song_id",
        F.col("a.id").alias("artist_id"),
        F.col("a.name").alias("artist_name"),
        F.col("a.uri").alias("artist_uri"),
        F.col("a.external_urls.spotify").alias("artist_url"),
    )


def with_credit_ordinals(credits: DataFrame) -> DataFrame:
    """Add each credit's 0-based position among the credits of its page.

    Copies from redelivered pages share their position. A page holds at most a few hundred credits, so no partition
    grows with a hot listener.
    """
    w = Window.partitionBy("page_id").orderBy("item_pos", "artist_pos")
    return credits.withColumn("credit_ordinal", (F.dense_rank().over(w) - F.lit(1)).cast("long"))


def project_artists(credits: DataFrame) -> DataFrame:
    return credits.select(
        "page_id", "item_pos", "artist_pos", "artist_id", "artist_name", "artist_uri", "artist_url",
        *(["credit_ordinal"] if "credit_ordinal" in credits.columns else []),
    )


def project_song_artists(credits: DataFrame) -> DataFrame:
    """The song-artist bridge row of each credit, keyed ``song_id-artist_id``."""
    return credits.select(
        "page_id", "item_pos", "artist_pos", "song_id", "artist_id",
        pair_key("song_id", "artist_id").alias("unique_id"),
        *(["credit_ordinal"] if "credit_ordinal" in credits.columns else []),
    )


def validate_items(items: DataFrame) -> DataFrame:
    """Validity and broken rules of every item of distinct pages."""
    return distinct_items(
        items.select(
            "page_id", "item_pos", "listener_id",
            F.col("item.played_at").alias("played_at"), "valid", "rules",
        )
    )


def null_violations(items: DataFrame) -> DataFrame:
    return distinct_items(
        items.where(F.size("null_fields") > 0).select(
            "page_id", F.col("item_pos").cast("int").alias("item_pos"), F.col("null_fields").alias("fields")
        )
    )


def type_violations(items: DataFrame) -> DataFrame:
    return distinct_items(
        items.where(F.size("type_fields") > 0).select(
            "page_id", F.col("item_pos").cast("int").alias("item_pos"), F.col("type_fields").alias("fields")
        )
    )


def item_key_violations(items: DataFrame) -> DataFrame:
    """Items repeating a played_at already used earlier in the same page."""
    return distinct_items(
        items.where(F.array_contains("rules", "key")).select(
            "page_id",
            F.col("item_pos").cast("int").alias("item_pos"),
            "listener_id",
            F.col("item.played_at").alias("played_at"),
            F.col("first_pos").cast("int").alias("first_pos"),
        )
    )


def quarantine_rejects(items: DataFrame) -> DataFrame:
    """One row per invalid item and broken rule, carrying the whole item as JSON."""
    return distinct_items(
        items.where(~F.col("valid")).select(
            "page_id",
            F.col("item_pos").cast("int").alias("item_pos"),
            F.explode("rules").alias("rule"),
            F.to_json("item").alias("raw"),
        ),
        keys=("page_id", "item_pos", "rule"),
    )


def reject_counts(items: DataFrame) -> DataFrame:
    """Items breaking each rule, plus ``any`` for items breaking at least one."""
    v = validate_items(items).where(~F.col("valid"))
    per_rule = v.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("items"))
    any_rule = v.agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > 0).select(
        F.lit("any").alias("rule"), "items"
    )
    return per_rule.unionByName(any_rule)
