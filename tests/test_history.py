"""Versions of album attributes, and plays with what held at their time. All albums and plays are made up."""

from __future__ import annotations

import random

import pytest

from playledger.operators import history
from playledger.operators.items import checked_items, valid_items
from tests.pages import item, page, pages_df

HOURS = ["10:00:00.000", "10:00:00.001", "10:30:00", "11:00:00", "12:00:00", "23:59:59.999"]


def _item(at: str, name: str, album: str = "b1") -> dict:
    return item(f"2025-03-{at}Z", "s1", ["r1"], album, name, "r1", "2020")


def _versions(spark, pages: list, **how) -> list[tuple]:
    found = history.album_history(valid_items(checked_items(pages_df(spark, pages))), **how)
    return sorted(tuple(x) for x in found.selectExpr("album_id", "string(valid_from)", "coalesce(string(valid_to), '')", "album_name").collect())


def test_late_pages_split_versions(spark):
    early = page("u1", 1, [_item("05T10:00:00", "New"), _item("01T10:00:00", "Old")])
    late = page("u2", 2, [_item("04T10:00:00", "Old"), _item("03T10:00:00", "Other"), _item("01T10:00:00", "Ignored")])
    day = "2025-03-0{} 10:00:00".format
    expected = [("b1", day(1), day(3), "Old"), ("b1", day(3), day(4), "Other"), ("b1", day(4), day(5), "Old"), ("b1", day(5), "", "New")]
    assert _versions(spark, [early, late]) == _versions(spark, [late, early, late]) == expected
    assert _versions(spark, [early]) == [("b1", day(1), day(5), "Old"), ("b1", day(5), "", "New")]


@pytest.mark.parametrize("minutes", [1, 60, 100_000])
def test_blocks_of_any_length_give_the_same(spark, minutes):
    draw = random.Random(6)
    times = [f"{day:02d}T{at}" for day in range(1, 9) for at in HOURS]
    pages = [page("u1", k, [_item(at, draw.choice("AAB"), album)]) for k, (at, album) in enumerate((at, album) for album in ("b1", "b2") for at in draw.sample(times, 30))]
    seen: dict[str, list] = {"b1": [], "b2": []}
    for p in sorted(pages, key=lambda p: (p["items"][0]["played_at"].replace("Z", ".000")[:23])):
        album = p["items"][0]["track"]["album"]
        if not seen[album["id"]] or seen[album["id"]][-1] != album["name"]:
            seen[album["id"]].append(album["name"])
    found = _versions(spark, pages, block_minutes=minutes)
    assert {k: [x[3] for x in found if x[0] == k] for k in seen} == seen
    assert all(a[2] == (b[1] if a[0] == b[0] else "") for a, b in zip(found, [*found[1:], ("", "")]))


def test_versions_are_found_in_one_pass_over_the_items(spark):
    items = valid_items(checked_items(pages_df(spark, [page("u1", 1, [_item("01T10:00:00", "Old")])])))
    plan = history.album_history(items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate posexplode") == 1 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_items_without_album_or_instant_and_repeated_ones_are_no_observations(spark):
    whole = [_item("01T10:00:00", "Old"), _item("01T10:20:00", "New"), _item("01T10:40:00", "Old"), _item("02T10:00:00", "Old")]
    odd = [_item("01T10:10:00", "Lost", album=None), _item("01T10:10:00 or so", "Lost"), item(None, "s1", ["r1"], "b1", "Lost", "r1", "2020")]
    same_instant = page("u2", 2, [_item("01T10:20:00.000", "Ignored"), _item("01T10:20:00", "Ignored too")])
    pages = [page("u1", 1, whole + odd), same_instant, page("u1", 1, whole + odd)]
    found = history.album_history(checked_items(pages_df(spark, pages)), block_minutes=60)
    day = "2025-03-01 10:{}:00".format
    assert sorted(tuple(x) for x in found.selectExpr("string(valid_from)", "string(valid_to)", "album_name").collect()) == [
        (day("00"), day("20"), "Old"), (day("20"), day("40"), "New"), (day("40"), None, "Old")]
    assert _versions(spark, []) == []


@pytest.mark.parametrize("minutes", [1, 60, 100_000])
def test_plays_get_what_held_at_their_time(spark, minutes):
    rows = [("2025-03-01T10:00:00Z", None, "Old"), ("2025-03-03T10:00:00Z", None, "New"), ("2025-03-03T10:20:00Z", None, "Newer")]
    versions = spark.createDataFrame(rows, "at string, c string, album_name string").selectExpr(
        "'b1' as album_id", "timestamp(at) as valid_from", "album_name", "date(null) as album_release_date", "c as album_cover_url")
    plays = {
        "2025-03-01T09:59:59.999Z": None, "2025-03-01T10:00:00Z": "Old", "2025-03-03T09:59:59Z": "Old", "2025-03-03T10:00:00.000Z": "New",
        "2025-03-03T10:20:00Z": "Newer", "2025-05-01T00:00:00Z": "Newer", "yesterday": None,
    }
    some = [("u", at, "s", album) for at in plays for album in ("b1", "b1", "unknown", None)]
    found = history.plays_as_of(spark.createDataFrame(some, "listener_id string, played_at string, song_id string, album_id string"), versions, minutes)
    assert sorted((x.played_at, x.album_id or "", x.album_name or "") for x in found.collect()) == sorted(
        (at, album or "", (plays[at] if album == "b1" else None) or "") for _, at, _, album in some)


def test_blocks_with_plays_are_found_without_sorting_the_plays(spark):
    plays = spark.createDataFrame([("u", "2025-03-01T10:00:00Z", "s", "b1")], "listener_id string, played_at string, song_id string, album_id string")
    versions = spark.createDataFrame([], "album_id string, valid_from timestamp, album_name string, album_release_date date, album_cover_url string")
    assert "HashAggregate" in history.plays_as_of(plays, versions)._jdf.queryExecution().executedPlan().toString()
