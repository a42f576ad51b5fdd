"""How listening moves on: weekly charts, what artists listeners turn to next, and when their habits change.

One shared account can hold a large part of all plays, so plays are ordered within a day of a listener first, and days
are joined by their first and last plays only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import parse_instant
from playledger.operators.listening import SESSION_PAUSE_MINUTES

CHART_SIZE = 50
#: How much of an artist's rank moves on to the artists listened to next; the rest is spread over all.
DAMPING = 0.85
#: What another stretch of steady activity has to gain in log-likelihood.
SHIFT_COST = 10.0


def weekly_charts(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most played songs of every week from Monday to Sunday, with their place a week before.

    Songs with equally many plays stand in the order of their ids. ``weeks_on_chart`` counts the charts with the song
    up to this one.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    # counted per listener first, so a song that everybody plays is summed up from small groups
    of_listener = plays.groupBy(week, "song_id", "listener_id").agg(
        F.countDistinct("played_at", "date").alias("plays"), F.min("song_name").alias("song_name")
    )
    songs = of_listener.groupBy("week", "song_id").agg(
        F.min("song_name").alias("song_name"), F.sum("plays").alias("plays"), F.count("*").alias("listeners")
    )
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "song_id"))
    charts = songs.withColumn("position", place).where(F.col("position") <= size)
    earlier = Window.partitionBy("song_id").orderBy("week")
    before = F.lag(F.struct("week", "position")).over(earlier)
    return charts.select(
        "week", "position", "song_id", "song_name", "plays", "listeners",
        F.when(before["week"] == F.date_sub("week", 7), before["position"]).alias("previous_position"),
        F.row_number().over(earlier).alias("weeks_on_chart"),
    )


def next_songs(plays: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """How often a play of one song is followed by one of another (or the same) without a longer pause.

    Plays of one listener are in the order of their instants, then of played_at and song_id.
    """
    at = F.unix_micros(parse_instant("played_at"))
    distinct = plays.select("listener_id", "played_at", "song_id", at.alias("at")).where("at IS NOT NULL").distinct()
    play = F.struct("at", "played_at", "song_id")
    distinct = distinct.select("listener_id", F.floor(F.col("at") / 86_400_000_000).alias("day"), play.alias("play"))
    within = distinct.select(
        F.col("play").alias("a"), F.lead("play").over(Window.partitionBy("listener_id", "day").orderBy("play")).alias("b")
    ).where("b IS NOT NULL")
    days = distinct.groupBy("listener_id", "day").agg(F.min("play").alias("first"), F.max("play").alias("last"))
    between = days.select(
        F.col("last").alias("a"), F.lead("first").over(Window.partitionBy("listener_id").orderBy("day")).alias("b")
    ).where("b IS NOT NULL")
    near = F.col("b.at") - F.col("a.at") <= pause_minutes * 60_000_000
    steps = within.unionByName(between).where(near)
    return steps.groupBy(F.col("a.song_id").alias("song_id"), F.col("b.song_id").alias("next_song_id")).agg(F.count("*").alias("times"))


def artist_moves(plays: DataFrame, song_artists: DataFrame, pause_minutes: int = SESSION_PAUSE_MINUTES) -> DataFrame:
    """How often listening moves from each artist of a play to each different artist of the next one."""
    credits = song_artists.select("song_id", "artist_id").distinct()
    following = credits.select(F.col("song_id").alias("next_song_id"), F.col("artist_id").alias("next_artist_id"))
    return (
        next_songs(plays, pause_minutes).join(credits, "song_id").join(following, "next_song_id")
        .where("artist_id != next_artist_id")
        .groupBy("artist_id", "next_artist_id").agg(F.sum("times").alias("moves"))
    )


def artist_rank(plays: DataFrame, song_artists: DataFrame, damping: float = DAMPING, error: float = 1e-9) -> DataFrame:
    """Each played artist's share of listening if listeners kept moving on as they do now, now and then starting anew.

    An artist passes ``damping`` of their rank on to the artists that listeners turn to next, in proportion to the
    moves; without any, to all artists alike. Ranks are refined until their summed error is at most ``error``, each time
    written to the checkpoint folder. They sum to 1.
    """
    at = parse_instant("played_at")
    played = plays.where(at.isNotNull()).select("song_id").distinct()
    artists = song_artists.join(played, "song_id", "left_semi").select("artist_id").where("artist_id IS NOT NULL").distinct()
    moves = artist_moves(plays, song_artists)
    leaving = moves.groupBy("artist_id").agg(F.sum("moves").alias("leaving"))
    shares = moves.join(leaving, "artist_id").select("artist_id", "next_artist_id", (F.col("moves") / F.col("leaving")).alias("share"))
    shares = shares.checkpoint()
    ranks = artists.join(leaving, "artist_id", "left").select("artist_id", F.col("leaving").isNull().alias("stays")).checkpoint()
    many = ranks.count()
    ranks = ranks.withColumn("rank", F.lit(1.0 / max(many, 1)))
    # each step shrinks the summed error, at most 2 at first, by the damping
    for _ in range(math.ceil(math.log(error / 2) / math.log(damping)) if many else 0):
        kept = ranks.where("stays").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        received = shares.join(ranks, "artist_id").groupBy(F.col("next_artist_id").alias("artist_id")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("received")
        )
        rank = (1 - damping) / many + damping * (F.coalesce("received", F.lit(0.0)) + kept / many)
        new = ranks.join(received, "artist_id", "left").select("artist_id", "stays", rank.alias("rank"), F.col("rank").alias("old")).checkpoint()
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.drop("old")
        if change * damping / (1 - damping) <= error:
            break
    return ranks.select("artist_id", "rank")


def steady_stretches(plays: np.ndarray, cost: float = SHIFT_COST) -> list[int]:
    """Where each stretch of days with steady activity starts, so that all stretches fit the daily ``plays`` best.

    A start is dropped for good once it can't become the best one any more, which keeps long histories quick.
    """
    total = np.append(0, np.cumsum(plays)).astype(float)
    best, start_of = np.zeros(len(total)), np.zeros(len(total), int)
    open_starts = np.array([0])
    for end in range(1, len(total)):
        s, n = total[end] - total[open_starts], end - open_starts
        costs = best[open_starts] - s * np.log(np.maximum(s, 1) / n)
        k = int(np.argmin(costs))
        best[end], start_of[end] = costs[k] + cost, open_starts[k]
        open_starts = np.append(open_starts[costs <= best[end] + 1e-9], end)
    starts, end = [], len(plays)
    while end > 0:
        end = int(start_of[end])
        starts.append(end)
    return starts[::-1]


def activity_shifts(plays: DataFrame, cost: float = SHIFT_COST) -> DataFrame:
    """Each listener's history as stretches of days with steady activity; every start but the first marks a change.

    Another stretch begins only if that explains the plays per day better by ``cost``. Plays are counted per day before
    a listener's days meet, so a task holds one number for each day of a listener.
    """
    days = plays.groupBy("listener_id", "date").agg(F.countDistinct("played_at").alias("plays"))

    def stretches(rows: pd.DataFrame) -> pd.DataFrame:
        day = pd.to_datetime(rows["date"]).to_numpy().astype("datetime64[D]")
        daily = np.zeros(int((day.max() - day.min()).astype(int)) + 1, np.int64)
        daily[(day - day.min()).astype(int)] = rows["plays"]
        starts = np.array(steady_stretches(daily, cost))
        lengths, sums = np.diff(starts, append=len(daily)), np.add.reduceat(daily, starts)
        first = day.min() + starts
        return pd.DataFrame({
            "listener_id": rows["listener_id"].iloc[0], "from_date": first.astype(object), "to_date": (first + lengths - 1).astype(object),
            "plays": sums, "plays_per_day": sums / lengths,
        })

    return days.where("date IS NOT NULL").groupBy("listener_id").applyInPandas(
        stretches, "listener_id string, from_date date, to_date date, plays long, plays_per_day double"
    )
