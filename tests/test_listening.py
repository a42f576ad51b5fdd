"""Reports on stored history, with expected rows worked out by hand (all listeners, songs and loads are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from playledger import jobs
from playledger.operators import listening

DAY = dt.date(2025, 3, 1)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def plays(spark, *some):
    fields = "listener_id string, played_at string, song_id string, song_duration int, date date"
    return spark.createDataFrame([(who, at, song, 1000, dt.date.fromisoformat(at[:10])) for who, at, song in some], fields)


def test_activity_counts_repeated_rows_once(spark):
    df = plays(spark, ("a", "2025-03-01T10:00:00Z", "s"), ("a", "2025-03-01T10:00:00Z", "s"), ("a", "2025-03-02T10:00:00Z", "s"),
               ("b", "2025-03-01T10:00:00Z", "s"), ("b", "2025-03-01T11:00:00Z", "s"), ("b", "2025-03-01T12:00:00Z", "s"))
    assert rows(listening.listener_activity(df)) == [
        ("a", DAY, 2, 1, 0.25, 0.4), ("a", dt.date(2025, 3, 2), 1, 1, 1.0, 0.4), ("b", DAY, 3, 3, 0.75, 0.6)]


def test_sessions_end_after_a_pause_and_cross_midnight(spark):
    df = plays(spark, ("a", "2025-03-01T10:00:00Z", "s"), ("a", "2025-03-01T10:30:00Z", "s"), ("a", "2025-03-01T11:00:00.001Z", "s"),
               ("a", "2025-03-01T23:50:00Z", "s"), ("a", "2025-03-02T00:10:00Z", "s"), ("b", "2025-03-02T00:10:00Z", "s"))
    found = listening.listening_sessions(df).selectExpr("listener_id", "string(started_at)", "string(ended_at)", "plays")
    assert rows(found) == [
        ("a", "2025-03-01 10:00:00", "2025-03-01 10:30:00", 2), ("a", "2025-03-01 11:00:00.001", "2025-03-01 11:00:00.001", 1),
        ("a", "2025-03-01 23:50:00", "2025-03-02 00:10:00", 2), ("b", "2025-03-02 00:10:00", "2025-03-02 00:10:00", 1)]


def test_a_session_may_last_for_days(spark):
    start = dt.datetime(2025, 3, 1, 23, 0)
    times = [(start + dt.timedelta(minutes=25 * k)).isoformat() + "Z" for k in range(120)]
    found = listening.listening_sessions(plays(spark, *[("a", at, "s") for at in times])).collect()
    assert [r.plays for r in found] == [120]


def test_recap_counts_new_artists_and_breaks_ties_by_id(spark):
    df = plays(spark, ("a", "2025-03-01T10:00:00Z", "s1"), ("a", "2025-03-01T10:00:00Z", "s1"), ("a", "2025-03-05T10:00:00Z", "s2"),
               ("a", "2025-04-01T10:00:00Z", "s2"), ("a", "2025-05-01T10:00:00Z", "unknown"))
    credits = spark.createDataFrame([("s1", "r2"), ("s1", "r2"), ("s1", "r1"), ("s2", "r3")], "song_id string, artist_id string")
    assert rows(listening.monthly_recap(df, credits)) == [
        ("a", dt.date(2025, 3, 1), 2, 2000, 2, 3, 3, "r1", 1), ("a", dt.date(2025, 4, 1), 1, 1000, 1, 1, 0, "r3", 1),
        ("a", dt.date(2025, 5, 1), 1, 1000, 1, 0, 0, None, None)]


def test_growth_is_counted_back_from_the_present_size(spark):
    fields = "batch_id long, table_name string, rows_in long, rows_inserted long, logged_at string"
    log = [(1, "plays", 10, 5, "01-03-2025 10:00:00:000000"), (2, "plays", 0, 0, "01-03-2025 23:00:00:000000"),
           (300_000, "plays", 4, 4, "02-03-2025 10:00:00:000000"), (300_000, "plays", 4, 4, "02-03-2025 10:00:00:000000")]
    found = listening.store_growth(spark.createDataFrame(log, fields), {"plays": spark.range(20)})
    assert rows(found) == [
        (DAY, 1, "plays", 10, 5, 0.5, 5, 16), (DAY, 2, "plays", 0, 0, None, 5, 16), (dt.date(2025, 3, 2), 300_000, "plays", 4, 4, 1.0, 4, 20)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_details_keep_every_stored_play(spark, request, folder):
    folder = request.getfixturevalue(folder)
    wide, stored = jobs.play_details(spark, folder), jobs.stored(spark, folder, "plays")
    same = [c for c in wide.columns if c in stored.columns]
    assert wide.select(same).exceptAll(stored.select(same)).isEmpty() and wide.count() == stored.count()
    assert wide.where("size(artist_ids) <> size(artist_names) or artist_ids is null").isEmpty()


@pytest.mark.parametrize("name", ["listener_activity", "listening_sessions", "monthly_recap", "store_growth"])
def test_laws_hold_on_whole_tables(spark, small_dir, name):
    found = getattr(jobs, name)(spark, small_dir)
    keys = jobs.stored(spark, small_dir, "plays").select("listener_id", "played_at").distinct().count()
    if name == "store_growth":
        last = found.groupBy("table_name").agg({"batch_id": "max"}).toDF("table_name", "batch_id")
        sizes = {r.table_name: r.rows_after for r in found.join(last, ["table_name", "batch_id"]).collect()}
        assert sizes == {t: jobs.stored(spark, small_dir, t).count() for t in sizes} and len(sizes) == 4
    elif name != "monthly_recap":
        assert found.agg({"plays": "sum"}).first()[0] == keys
    else:
        assert found.agg({"plays": "sum"}).first()[0] >= keys
