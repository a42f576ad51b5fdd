"""End-to-end loads of two small overlapping deliveries into an empty store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger.operators import constraints as con
from playledger.operators import cursors as cur
from playledger.operators.incremental import new_plays
from playledger.plans.batch import Batch
from playledger.plans.load import load_batch
from playledger.sources.backup import read_backup
from playledger.sources.store import Store, scratch_dir
from tests.pages import PAGE_1, PAGE_2, pages_df

RUN_TS = dt.datetime(2022, 4, 9, 3, 0, tzinfo=dt.timezone.utc)


def keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def store(spark):
    return Store(spark, scratch_dir(spark, "golden"))


def test_page_one_then_page_two(spark, store):
    audit1 = {r.table_name: r for r in load_batch(pages_df(spark, [PAGE_1]), store, "p1", run_ts=RUN_TS).collect()}
    assert audit1["plays"].rows_inserted == 4
    assert keys(store.read("albums"), "album_id") == [("b1",), ("b2",)]
    assert keys(store.read("artists"), "artist_id") == [("r1",), ("r2",), ("r3",)]
    assert keys(store.read("song_artists"), "unique_id", "index") == [
        ("s1-r1", 1), ("s1-r2", 2), ("s2-r2", 3), ("s3-r3", 4)]
    albums = {r.album_id: r for r in store.read("albums").collect()}
    assert albums["b1"].album_name == "First (Deluxe)"
    assert albums["b2"].album_release_date == dt.date(1999, 1, 1)
    assert keys(cur.current_cursors(store.read("cursors")), "listener_id", "played_at") == [
        ("u1", "2022-04-09T01:00:00.000Z")]

    audit2 = {r.table_name: r for r in load_batch(pages_df(spark, [PAGE_2]), store, "p2", run_ts=RUN_TS).collect()}
    assert audit2["plays"].rows_inserted == 2
    assert audit2["albums"].rows_inserted == 1 and audit2["artists"].rows_inserted == 1
    assert keys(store.read("song_artists", with_batch=True).where("batch_id = 'p2'"), "unique_id", "index") == [
        ("s4-r2", 5), ("s4-r4", 6)]
    albums = {r.album_id: r for r in store.read("albums").collect()}
    assert albums["b1"].album_name == "First (Deluxe)"
    assert albums["b3"].album_release_date == dt.date(2021, 7, 1)
    plays = {r.played_at: r for r in store.read("plays").collect()}
    assert plays["2022-04-09T01:00:00.000Z"].date == dt.date(2022, 4, 9)

    for again in ("p3", "p4"):
        audit = load_batch(pages_df(spark, [PAGE_1, PAGE_2]), store, again, run_ts=RUN_TS).collect()
        assert all(r.rows_inserted == 0 for r in audit)
        assert all(r.rows_in == r.rows_duplicate + r.rows_existing + r.rows_inserted for r in audit)

    orphans = con.orphan_album_artists(store.read("albums"), store.read("artists"))
    assert keys(orphans, "album_id", "artist_id") == [("b2", "r9")]


def test_one_batch_equals_two_loads(spark, store):
    load_batch(pages_df(spark, [PAGE_2, PAGE_1]), store, "both", run_ts=RUN_TS)
    albums = {r.album_id: r.album_name for r in store.read("albums").collect()}
    assert albums["b1"] == "First (Deluxe)"
    assert keys(store.read("song_artists"), "unique_id", "index") == [
        ("s1-r1", 1), ("s1-r2", 2), ("s2-r2", 3), ("s3-r3", 4), ("s4-r2", 5), ("s4-r4", 6)]
    assert store.read("plays").count() == 6


def test_backup_ordinals_and_round_trip(spark, store):
    root = scratch_dir(spark, "golden-backup")
    load_batch(pages_df(spark, [PAGE_1]), store, "p1", run_ts=RUN_TS, backup_root=root)
    assert keys(read_backup(spark, root, "p1", RUN_TS, "albums"), "ordinal") == [(0,), (2,)]
    assert keys(read_backup(spark, root, "p1", RUN_TS, "artists"), "ordinal") == [(0,), (1,), (3,)]
    assert keys(read_backup(spark, root, "p1", RUN_TS, "song_artists"), "ordinal") == [(0,), (1,), (2,), (3,)]
    assert read_backup(spark, root, "p1", RUN_TS, "plays").count() == 4


def test_cursor_filter_with_one_minute_skip_loses_a_play(spark, store):
    load_batch(pages_df(spark, [PAGE_1]), store, "p1", run_ts=RUN_TS)
    audit = load_batch(pages_df(spark, [PAGE_2]), store, "p2", run_ts=RUN_TS, use_cursor=True,
                       offset_ms=60_000, whole_seconds=True).collect()
    assert {r.table_name: r.rows_inserted for r in audit}["plays"] == 1


def test_cursor_bounds_of_a_known_instant(spark):
    df = spark.createDataFrame([("u1", "2022-04-08T09:59:08.446Z")], "listener_id string, played_at string")
    exact = cur.cursor_bounds(df).first()
    assert exact.bound_ms == 1649411948446
    assert exact.reference_bound_ms == 1649412008000
    utc_host = cur.cursor_bounds(df, offset_ms=-10_740_000, whole_seconds=True).first()
    assert utc_host.bound_ms == 1649401208000


def test_empty_batch_loads_nothing(spark, store):
    empty = pages_df(spark, [{"listener_id": "u1", "page_id": 9, "fetched_at": None, "items": []}])
    audit = load_batch(empty, store, "empty", run_ts=RUN_TS, backup_root=scratch_dir(spark, "no-backup")).collect()
    assert all(r.rows_in == 0 for r in audit)
    assert store.read("plays").count() == 0 and store.read("cursors").count() == 0


def test_batch_stages_items_once(spark):
    batch = Batch(pages_df(spark, [PAGE_1, PAGE_1]), scratch_dir(spark, "stage-once"))
    assert batch.input_counts["plays"] == 4
    assert batch.table("plays").count() == 4
    assert batch.items.where(F.col("valid")).count() == 8


def test_a_committed_batch_changes_nothing_when_it_runs_again(spark, store):
    load_batch(pages_df(spark, [PAGE_1]), store, "p1", run_ts=RUN_TS)
    load_batch(pages_df(spark, [PAGE_2]), store, "p2", run_ts=RUN_TS)
    tables = ("plays", "albums", "artists", "song_artists", "cursors", "load_audit")
    before = {t: keys(store.read(t), *store.read(t).columns) for t in tables}
    again = load_batch(pages_df(spark, [PAGE_1]), store, "p1", run_ts=RUN_TS).collect()
    assert {r.table_name: (r.rows_in, r.rows_existing, r.rows_inserted) for r in again}["plays"] == (4, 4, 0)
    assert all(r.rows_inserted == 0 for r in again)
    assert {t: keys(store.read(t), *store.read(t).columns) for t in tables} == before


def test_new_rows_are_the_same_whether_keys_are_broadcast_or_not(spark):
    batch = spark.createDataFrame([("a", "2025-01-02"), ("a", "2025-01-03"), ("b", "2025-01-02")], "listener_id string, played_at string")
    stored = spark.createDataFrame([("a", "2025-01-02"), ("a", "2025-01-02"), ("a", "2024-01-01")], batch.schema)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for threshold in (limit, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            assert keys(new_plays(batch, stored), "listener_id", "played_at") == [("a", "2025-01-03"), ("b", "2025-01-02")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
