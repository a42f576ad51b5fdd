"""Reports on stored listening history: activity, sessions, monthly recaps, wide play rows and store growth.

One shared account or hit song can hold a large part of all rows. Everything is therefore counted per key and day,
month or song first, and only those counts meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import parse_instant

SESSION_PAUSE_MINUTES = 30
#: Loads whose numbers fall into the same block are summed up before blocks are.
LOADS_PER_BLOCK = 100_000


def listener_activity(plays: DataFrame) -> DataFrame:
    """Plays per listener and day, their share of that day's plays, and the listener's share of all plays."""
    days = plays.groupBy("listener_id", "date").agg(
        F.count("*").alias("stored_rows"), F.countDistinct("played_at").alias("plays")
    )
    per_date = days.groupBy("date").agg(F.sum("plays").alias("on_date"))
    per_listener = days.groupBy("listener_id").agg(F.sum("plays").alias("of_listener"))
    total = days.agg(F.sum("plays")).scalar()
    return days.join(per_date, "date").join(per_listener, "listener_id").select(
        "listener_id", "date", "stored_rows", "plays",
        (F.col("plays") / F.col("on_date")).alias("day_share"), (F.col("of_listener") / total).alias("total_share"),
    )


def listening_sessions(plays: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """Runs of a listener's plays without a pause of more than ``pause_minutes`` between two of them.

    Sessions are found within each UTC day first; then each day's first session is joined to the one before it if the
    pause allows, so no task holds more than one day of plays of a listener.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros(parse_instant("played_at"))
    instants = plays.select("listener_id", "played_at").distinct().select("listener_id", at.alias("at")).where("at is not null")
    instants = instants.withColumn("day", F.floor(F.col("at") / 86_400_000_000))

    in_day = Window.partitionBy("listener_id", "day").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_day) > pause, F.lit(True))
    parts = instants.withColumn("opens", opens.cast("int")).withColumn("nth", F.sum("opens").over(in_day))
    parts = parts.groupBy("listener_id", "day", "nth").agg(F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n"))

    by_day = Window.partitionBy("listener_id").orderBy("day")
    days = parts.groupBy("listener_id", "day").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.max("end").alias("end"), F.max("nth").alias("sessions")
    )
    days = days.withColumn("goes_on", F.coalesce(F.col("first") - F.lag("end").over(by_day) <= pause, F.lit(False)))
    # where the day's last session began; unknown if that was on an earlier day
    days = days.withColumn("began", F.when(~F.col("goes_on") | (F.col("sessions") > 1), F.col("last")))
    before = F.last("began", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    earlier = days.withColumn("before", before).where("goes_on").select("listener_id", "day", F.lit(1).cast("long").alias("nth"), "before")

    whole = parts.join(earlier, ["listener_id", "day", "nth"], "left").groupBy("listener_id", F.coalesce("before", "start").alias("start"))
    return whole.agg(F.max("end").alias("end"), F.sum("n").alias("plays")).select(
        "listener_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "plays"
    )


def monthly_recap(plays: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Per listener and month: plays, listening time, songs, artists, artists heard for the first time, and the top artist.

    Rows that repeat a play count once. A play counts once for each of its artists.
    """
    once = plays.select("listener_id", "played_at", "song_id", "song_duration", "date").distinct()
    month = F.trunc("date", "month").alias("month")
    songs = once.groupBy("listener_id", month, "song_id").agg(F.count("*").alias("n"), F.sum("song_duration").alias("ms"))
    totals = songs.groupBy("listener_id", "month").agg(
        F.sum("n").alias("plays"), F.sum("ms").alias("duration_ms"), F.count("*").alias("songs")
    )
    credits = song_artists.select("song_id", "artist_id").distinct()
    heard = songs.join(credits, "song_id").groupBy("listener_id", "month", "artist_id").agg(F.sum("n").alias("n"))
    artists = heard.groupBy("listener_id", "month").agg(
        F.count("*").alias("artists"),
        F.min_by("artist_id", F.struct(-F.col("n"), "artist_id")).alias("top_artist_id"),
        F.max("n").alias("top_artist_plays"),
    )
    first = heard.groupBy("listener_id", "artist_id").agg(F.min("month").alias("month"))
    new = first.groupBy("listener_id", "month").agg(F.count("*").alias("new_artists"))
    key = ["listener_id", "month"]
    return totals.join(artists, key, "left").join(new, key, "left").select(
        *key, "plays", "duration_ms", "songs", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("artists", "new_artists")],
        "top_artist_id", "top_artist_plays",
    )


def play_details(plays: DataFrame, albums: DataFrame, artists: DataFrame, song_artists: DataFrame) -> DataFrame:
    """Every stored play with its album and its artists in the order of their bridge rows.

    Albums and artists that aren't stored are null. Of those stored more than once, each column takes its least value.
    """
    album = albums.groupBy("album_id").agg(*[F.min(c).alias(c) for c in ("album_name", "album_release_date")])
    name = artists.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    credits = song_artists.groupBy("song_id", "artist_id").agg(F.min("index").alias("index")).join(name, "artist_id", "left")
    credited = F.sort_array(F.collect_list(F.struct("index", "artist_id", "artist_name")))
    songs = credits.groupBy("song_id").agg(credited.alias("credits"))
    none = F.array().cast("array<string>")
    return plays.join(album, "album_id", "left").join(songs, "song_id", "left").select(
        "listener_id", "played_at", "date", "song_id", "song_name", "song_duration", "song_popularity", "song_explicit",
        "album_id", "album_name", "album_release_date",
        F.coalesce("credits.artist_id", none).alias("artist_ids"), F.coalesce("credits.artist_name", none).alias("artist_names"),
    )


def store_growth(audit: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What each load and each day added to each table, how much of it was new, and the table's size after the load.

    Sizes are counted back from the present ``tables``: rows that later loads inserted are taken off.
    """
    loads = audit.distinct().withColumns({
        "log_date": F.to_date(F.substring("logged_at", 1, 10), "dd-MM-yyyy"),
        "block": F.floor(F.col("batch_id") / LOADS_PER_BLOCK),
    })
    days = loads.groupBy("table_name", "log_date").agg(F.sum("rows_inserted").alias("day_inserted"))

    def later(*keys: str, order: str):
        return Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)

    blocks = loads.groupBy("table_name", "block").agg(F.sum("rows_inserted").alias("n"))
    blocks = blocks.select("table_name", "block", F.sum("n").over(later("table_name", order="block")).alias("in_later_blocks"))
    in_block = F.sum("rows_inserted").over(later("table_name", "block", order="batch_id"))
    sizes = None
    for name, rows in tables.items():
        size = rows.agg(F.count("*").alias("size")).select(F.lit(name).alias("table_name"), "size")
        sizes = size if sizes is None else sizes.union(size)
    zero = F.lit(0)
    after = F.col("size") - F.coalesce("in_later_blocks", zero) - F.coalesce("later_in_block", zero)
    grown = loads.withColumn("later_in_block", in_block).join(blocks, ["table_name", "block"])
    return grown.join(days, ["table_name", "log_date"]).join(sizes, "table_name").select(
        "log_date", "batch_id", "table_name", "rows_in", "rows_inserted",
        F.when(F.col("rows_in") != 0, F.col("rows_inserted") / F.col("rows_in")).alias("inserted_share"),
        "day_inserted", after.alias("rows_after"),
    )
