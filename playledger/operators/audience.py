"""Who listens, when and to what: how many come back, how many listen at once, and how many a song, album or artist reaches.

A shared account or a hit can have a large part of all plays. Rows are therefore summed up per listener, song or minute
first, and only these sums meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import parse_instant

DAY, MINUTE = 86_400_000_000, 60_000_000
#: Logarithm of a sketch's size. Its standard error is 0.65 %, so no row is likely to be off by 5 %.
SKETCH_SIZE = 14


def listener_retention(plays: DataFrame) -> DataFrame:
    """For the listeners who started in each month, how many listened in every month since.

    A month in which nobody of them listened has a row too; one in which nobody started has no listeners to follow.
    """
    month = F.trunc("date", "month").alias("month")
    active = plays.where("listener_id is not null and date is not null").groupBy("listener_id", month).agg(F.count("*").alias("plays"))
    months = active.groupBy("listener_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))  # one each
    counted = months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("listeners"))
    started = counted.where("month = cohort").select("cohort", F.col("listeners").alias("cohort_size"))
    last = counted.agg(F.max("month").alias("last"))
    every = started.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month"))
    found = every.join(counted, ["cohort", "month"], "left").withColumn("listeners", F.coalesce("listeners", F.lit(0).cast("long")))
    after = F.round(F.months_between("month", "cohort")).cast("int").alias("months_after")
    return found.select("cohort", "month", after, "cohort_size", "listeners", (F.col("listeners") / F.col("cohort_size")).alias("retained_share"))


def peak_listeners(plays: DataFrame) -> DataFrame:
    """For each UTC date the greatest number of people who listened at the same moment, and the first such moment.

    A play lasts from ``played_at`` for the song's duration, its end excluded. A listener whose plays overlap counts once.
    """
    start = F.unix_micros(parse_instant("played_at"))
    spans = plays.select("listener_id", start.alias("start"), (start + F.col("song_duration").cast("long") * 1000).alias("end")).where("end > start")
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    spans = spans.select("listener_id", "start", "end", F.explode(days).alias("day"))
    spans = spans.select("listener_id", "day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end"))

    own = Window.partitionBy("listener_id", "day").orderBy("start", "end")
    heard = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))  # up to here the listener is counted already
    fresh = spans.withColumn("start", F.greatest("start", heard)).where("end > start")

    # Who starts less who stops at each instant; summed up per minute, and from there to the instants of each minute.
    change = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = fresh.select("day", change).where(F.col("at") < (F.col("day") + 1) * DAY).groupBy("day", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("minute", F.floor(F.col("at") / MINUTE))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("change")).select("day", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    listening = changes.withColumn("so_far", so_far).join(minutes, ["day", "minute"]).withColumn("n", F.col("before") + F.col("so_far"))
    peak = listening.groupBy("day").agg(F.max(F.struct("n", (-F.col("at")).alias("at"))).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("peak.n").alias("peak"), F.timestamp_micros(-F.col("peak.at")).alias("peak_at"))


def reach_sketches(plays: DataFrame, song_artists: DataFrame) -> DataFrame:
    """A sketch of the different listeners of each song, album and artist, and of all, by month and for the whole time.

    Returns level, id (null for all), month (null for the whole time) and sketch. Sketches of further plays can be put
    to them with :func:`merged_reach`, without reading the earlier plays again.
    """
    month = F.trunc("date", "month").alias("month")
    heard = plays.where("listener_id is not null and date is not null").groupBy("song_id", "album_id", month)
    heard = heard.agg(F.hll_sketch_agg("listener_id", F.lit(SKETCH_SIZE)).alias("sketch"))
    level = lambda name, key: F.struct(F.lit(name).alias("level"), F.col(key).cast("string").alias("id"))
    songs = heard.withColumn("nothing", F.lit(None)).select("month", "sketch", F.inline(F.array(level("song", "song_id"), level("album", "album_id"), level("all", "nothing"))))
    credits = song_artists.select("song_id", "artist_id").distinct()
    by_song = heard.groupBy("song_id", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    artists = by_song.join(credits, "song_id").select("month", "sketch", F.lit("artist").alias("level"), F.col("artist_id").alias("id"))
    months = merged_reach(songs.unionByName(artists).where("id is not null or level = 'all'"))
    return months.unionByName(merged_reach(months.withColumn("month", F.lit(None).cast("date"))))


def merged_reach(sketches: DataFrame) -> DataFrame:
    """One sketch for each level, id and month, of all that the rows hold for it."""
    return sketches.groupBy("level", "id", "month").agg(F.hll_union_agg("sketch").alias("sketch"))


def reach_by_level(sketches: DataFrame) -> DataFrame:
    """About how many different listeners each of the sketches stands for."""
    return sketches.select("level", "id", "month", F.hll_sketch_estimate("sketch").alias("listeners"))
