"""Returning listeners, people listening at once, and reach, with rows worked out by hand. All plays are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from playledger import jobs
from playledger.operators import audience


def _plays(spark, *some):
    rows = [(who, at, song, album, ms, dt.date.fromisoformat(at[:10])) for who, at, song, album, ms in some]
    return spark.createDataFrame(rows, "listener_id string, played_at string, song_id string, album_id string, song_duration int, date date")


def test_listeners_who_come_back(spark):
    days = {"a": ["2025-01-05", "2025-01-09", "2025-04-01"], "b": ["2025-01-31", "2025-02-01"], "c": ["2025-04-30"]}
    df = _plays(spark, *[(who, f"{day}T00:00:00Z", "s", "b", 1) for who, some in days.items() for day in some])
    found = audience.listener_retention(df).orderBy("cohort", "month").collect()
    month = lambda k: dt.date(2025, k, 1)
    assert [tuple(x) for x in found] == [
        (month(1), month(1), 0, 2, 2, 1.0), (month(1), month(2), 1, 2, 1, 0.5), (month(1), month(3), 2, 2, 0, 0.0), (month(1), month(4), 3, 2, 1, 0.5),
        (month(4), month(4), 0, 1, 1, 1.0)]


def test_most_listeners_at_once(spark):
    minute = 60_000
    df = _plays(
        spark, ("a", "2025-03-01T10:00:00Z", "s", "b", 10 * minute), ("a", "2025-03-01T10:05:00Z", "s", "b", minute), ("a", "2025-03-01T10:05:00Z", "s", "b", minute),
        ("b", "2025-03-01T10:10:00Z", "s", "b", minute),  # begins when a ends
        ("c", "2025-03-01T10:10:30Z", "s", "b", 5 * minute), ("d", "2025-03-01T10:10:30.001Z", "s", "b", 0),
        ("a", "2025-03-02T23:59:00Z", "s", "b", 2 * minute), ("b", "2025-03-02T23:59:59.999Z", "s", "b", minute), ("c", "2025-03-03T00:00:59Z", "s", "b", minute))
    found = audience.peak_listeners(df).selectExpr("string(date)", "peak", "string(peak_at)").orderBy("date").collect()
    assert [tuple(x) for x in found] == [
        ("2025-03-01", 2, "2025-03-01 10:10:30"), ("2025-03-02", 2, "2025-03-02 23:59:59.999"), ("2025-03-03", 3, "2025-03-03 00:00:59")]


def test_midnight_counts_for_those_who_listen_through_it(spark):
    df = _plays(spark, ("a", "2025-03-02T23:59:00Z", "s", "b", 200_000), ("b", "2025-03-02T23:00:00Z", "s", "b", 2_000_000_000))
    found = audience.peak_listeners(df).selectExpr("string(date)", "peak", "string(peak_at)").orderBy("date").collect()
    assert [tuple(x) for x in found][:2] == [("2025-03-02", 2, "2025-03-02 23:59:00"), ("2025-03-03", 2, "2025-03-03 00:00:00")]
    assert len(found) == 25 and {x.peak for x in found[2:]} == {1}


def test_reach_stays_close_when_plays_are_added_later(spark, small_dir):
    plays, credits = jobs.stored(spark, small_dir, "plays"), jobs.stored(spark, small_dir, "song_artists")
    artists, exact = defaultdict(set), defaultdict(set)
    for x in credits.collect():
        artists[x.song_id].add(x.artist_id)
    for x in plays.collect():
        for key in [("song", x.song_id), ("album", x.album_id), ("all", None), *(("artist", y) for y in artists[x.song_id])]:
            exact[*key, x.date.replace(day=1)].add(x.listener_id)
            exact[*key, None].add(x.listener_id)
    halves = [audience.reach_sketches(plays.where(x), credits) for x in ("hash(played_at) % 2 = 0", "hash(played_at) % 2 <> 0")]
    for sketches in (audience.reach_sketches(plays, credits), audience.merged_reach(halves[0].union(halves[1]))):
        found = {(x.level, x.id, x.month): x.listeners for x in audience.reach_by_level(sketches).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(n - len(exact[k])) <= max(1, 0.05 * len(exact[k])) for k, n in found.items())
