"""Compaction keeps every key once and lets loads go on as before."""

from __future__ import annotations

import pytest

from playledger import jobs
from playledger.plans.compact import compact_store, open_compacted
from playledger.plans.load import load_batch
from playledger.sources.store import Store, scratch_dir
from tests.pages import PAGE_1, PAGE_2, pages_df

TABLES = ("plays", "albums", "artists", "song_artists", "cursors", "load_audit")


def rows(store, table):
    return sorted(map(str, store.read(table).collect()))


def test_loads_go_on_in_the_compacted_store(spark):
    store = Store(spark, scratch_dir(spark, "small-loads"))
    load_batch(pages_df(spark, [PAGE_1]), store, "p1")
    compacted = compact_store(store, scratch_dir(spark, "compacted"))
    assert all(rows(compacted, table) == rows(store, table) for table in TABLES)

    again = load_batch(pages_df(spark, [PAGE_1]), compacted, "p1").collect()
    assert len(again) == 4 and all(x.rows_inserted == 0 for x in again)
    for each in (store, compacted):
        load_batch(pages_df(spark, [PAGE_2]), each, "p2")
    assert all(rows(compacted, table) == rows(store, table) for table in TABLES if table != "load_audit")

    twice = compact_store(compacted, scratch_dir(spark, "compacted"))
    assert all(rows(twice, table) == rows(compacted, table) for table in TABLES)
    assert twice.is_committed("p1") and twice.is_committed("p2") and not twice.is_committed("p3")


def test_every_stored_key_stays_once_with_a_whole_row(spark, odd_dir):
    before, after = jobs.stored(spark, odd_dir, "plays"), jobs.compact_store(spark, odd_dir)
    keys = ["listener_id", "played_at"]
    assert after.count() == after.select(*keys).distinct().count() == before.select(*keys).distinct().count()
    assert after.select(*before.columns).subtract(before).isEmpty()


def test_an_unfinished_compaction_cannot_be_opened(spark):
    with pytest.raises(ValueError):
        open_compacted(Store(spark, scratch_dir(spark, "old")), scratch_dir(spark, "unfinished"))
