"""Physical plans keep the properties the loads rely on at scale."""

from __future__ import annotations

import pytest

from playledger import jobs
from playledger.operators import items
from playledger.plans.batch import Batch
from playledger.sources.store import scratch_dir
from tests.pages import PAGE_1, PAGE_2, item, page, pages_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["validate_items", "new_plays", "dedup_albums", "recent_plays", "latest_play"])
def test_no_python_in_the_plan(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_new_plays_does_not_shuffle_the_history(spark, small_dir):
    text = plan(jobs.new_plays(spark, small_dir))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text and "LeftSemi" in text
    assert "SortMergeJoin" not in text


def test_recent_plays_limits_before_the_shuffle(spark, small_dir):
    text = plan(jobs.recent_plays(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_keep_first_combines_map_side(spark, small_dir):
    text = plan(jobs.dedup_albums(spark, small_dir))
    assert "partial_min_by" in text


def test_unordered_pages_parses_each_timestamp_once_for_each_use(spark, small_dir):
    text = jobs.unordered_pages(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("aggregate(") == 2  # to pick the pages, and for their columns
    assert text.count("gettimestamp(") == 2


def test_cursor_filtering_parses_timestamps_after_unnesting(spark, small_dir):
    bounds = spark.createDataFrame([("u1", 0)], "listener_id string, bound_ms long")
    checked = items.checked_items(jobs.pages(spark, small_dir), bounds)
    unnested = [x for x in checked._jdf.queryExecution().analyzed().toString().splitlines() if "Generate posexplode" in x]
    assert unnested and not any("try_to_timestamp" in x for x in unnested)


def test_a_restarted_load_is_compared_without_its_history(spark, small_dir, monkeypatch):
    compared = []
    except_all = type(spark.range(1)).exceptAll
    monkeypatch.setattr(type(spark.range(1)), "exceptAll", lambda a, b: compared.extend([plan(a), plan(b)]) or except_all(a, b))
    assert all(x.identical for x in jobs.restart_load(spark, small_dir).collect())
    assert len(compared) == 10 and not any("stored_" in x or "listener_cursors" in x for x in compared)


def test_credits_are_numbered_once_for_both_of_their_tables(spark):
    batch = Batch(pages_df(spark, [PAGE_1]), scratch_dir(spark, "numbered-once"), credit_ordinals=True)
    for table in ("artists", "song_artists"):
        text = plan(batch.build(table))
        assert "min_by" in text and "Window" not in text and "Generate" not in text


def test_ordinals_count_the_credits_of_valid_items_before(spark):
    """Made-up pages: one landed twice, one has no page id, and one has an item without credits and an invalid one."""
    odd = page("u2", 3, [
        item("2022-05-01T03:00:00Z", "s7", [], "b1", "First", "r1", "2020"),
        item("yesterday", "s7", ["r7"], "b1", "First", "r1", "2020"),
        item("2022-05-01T01:00:00Z", "s-7", ["r7", "r1", "r7"], "b1", "First", "r1", "2020"),
    ])
    lost = page("u3", None, [item("2022-05-02T01:00:00Z", "s8", ["r1", "r8"], "b1", "First", "r1", "2020")])
    batch = Batch(pages_df(spark, [PAGE_2, PAGE_1, odd, lost, PAGE_1]), scratch_dir(spark, "ordinals"), credit_ordinals=True)
    found = {x.artist_id: (x.page_id, x.credit_ordinal) for x in batch.artists.collect()}
    assert found == {"r1": (None, 0), "r2": (1, 1), "r3": (1, 3), "r4": (2, 1), "r7": (3, 0), "r8": (None, 1)}
    pairs = {x.unique_id: (x.page_id, x.credit_ordinal) for x in batch.song_artists.collect()}
    assert pairs == {
        "s1-r1": (1, 0), "s1-r2": (1, 1), "s2-r2": (1, 2), "s3-r3": (1, 3), "s4-r2": (2, 0), "s4-r4": (2, 1),
        "s-7-r7": (3, 0), "s-7-r1": (3, 1), "s8-r1": (None, 0), "s8-r8": (None, 1)}
    assert batch.artists.count() == 6 and batch.song_artists.count() == 10
