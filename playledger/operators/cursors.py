"""Cursors: per-listener high-water marks of fetched plays, and their use.

A cursor is the played_at text of a listener's newest fetched play. The cursor
log is append-only; the effective cursor is the greatest instant in the log, so
a late, older row never moves a cursor back. All per-listener maxima are
aggregations with map-side combining, so one very active shared account does not
overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import cursor_bound, parse_instant

RECENT_LIMIT = 50


def newest_play(df: DataFrame) -> DataFrame:
    """Per listener, the played_at with the greatest instant (greatest text among equals).

    Rows whose played_at is not a valid instant are ignored.
    """
    ts = parse_instant(F.col("played_at"))
    return (
        df.select("listener_id", "played_at", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .groupBy("listener_id")
        .agg(F.max_by("played_at", F.struct("_ts", "played_at")).alias("played_at"))
    )


def latest_play(valid: DataFrame) -> DataFrame:
    """High-water mark of a batch: the newest valid play per listener."""
    return newest_play(valid.select("listener_id", F.col("item.played_at").alias("played_at")))


def current_cursors(cursor_log: DataFrame) -> DataFrame:
    """Each listener's effective cursor from the appended log."""
    return newest_play(cursor_log.select("listener_id", "played_at"))


def advance_cursors(cursor_log: DataFrame, valid: DataFrame) -> DataFrame:
    """The cursor after a load: newest of the log and the batch's valid plays."""
    batch = valid.select("listener_id", F.col("item.played_at").alias("played_at"))
    return newest_play(cursor_log.select("listener_id", "played_at").unionByName(batch))


def cursor_bounds(cursors: DataFrame, offset_ms: int = 0, whole_seconds: bool = False) -> DataFrame:
    """Lower fetch bound per listener: exact, and as the old single-host rule computed it."""
    c = F.col("played_at")
    return cursors.select(
        "listener_id",
        c.alias("cursor"),
        cursor_bound(c, offset_ms, whole_seconds).alias("bound_ms"),
        cursor_bound(c, 60_000, True).alias("reference_bound_ms"),
    )


def after_cursor(items: DataFrame, bounds: DataFrame) -> DataFrame:
    """Items later than their listener's bound; listeners without a bound keep all.

    Only items whose played_at is a valid instant take part. The bounds table has
    one row per listener; the join lets adaptive execution broadcast it when its
    measured size allows.
    """
    ms = F.unix_millis(parse_instant(F.col("played_at")))
    return (
        items.select("page_id", "item_pos", "listener_id", F.col("item.played_at").alias("played_at"))
        .where(parse_instant(F.col("played_at")).isNotNull())
        .join(bounds.select("listener_id", "bound_ms"), "listener_id", "left")
        .where(F.col("bound_ms").isNull() | (ms > F.col("bound_ms")))
        .select("page_id", F.col("item_pos").cast("int").alias("item_pos"), "listener_id", "played_at")
    )


def plays_behind_cursor(new_plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Unstored plays at or before their listener's cursor: a cursor-filtered fetch loses them."""
    cur = cursors.select("listener_id", F.col("played_at").alias("cursor"))
    return (
        new_plays.join(cur, "listener_id")
        .where(parse_instant(F.col("played_at")) <= parse_instant(F.col("cursor")))
        .select("page_id", F.col("item_pos").cast("int").alias("item_pos"), "listener_id", "played_at",
                "song_id", "cursor")
    )


def recent_plays(play_keys: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """Each listener's ``n`` most recent distinct plays, newest first.

    ``dense_rank`` gives repeated keys one rank, so no distinct is needed before
    the window; Spark applies the rank limit inside each input task before the
    shuffle, and the final distinct reuses the listener partitioning.
    """
    ts = parse_instant(F.col("played_at"))
    w = Window.partitionBy("listener_id").orderBy(F.col("_ts").desc(), F.col("played_at").desc())
    return (
        play_keys.select("listener_id", "played_at", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= n)
        .select("listener_id", "played_at", F.col("rank").cast("int").alias("rank"))
        .dropDuplicates(["listener_id", "played_at"])
    )
