"""Load properties on seeded random pages (all values made up)."""

from __future__ import annotations

import datetime as dt
import random

from playledger.operators import constraints as con
from playledger.operators import reports as rep
from playledger.plans.load import load_batch
from playledger.plans.sequential import sequential_loads
from playledger.schemas import ALBUMS, ARTISTS, PLAYS, SONG_ARTISTS
from playledger.sources.store import Store, scratch_dir
from tests.pages import item, page, pages_df

RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def random_pages(seed: int = 11):
    rng = random.Random(seed)
    pages, page_id = [], 100
    for listener in ("ua", "ub"):
        for k in range(3):
            items = []
            for _ in range(rng.randint(1, 6)):
                sec = rng.randint(0, 20)
                song = rng.randint(0, 5)
                album = f"b{song % 3}"
                name = "Album " + album + rng.choice(["", " (Deluxe)"])
                stamp = f"2025-01-0{k + 1}T00:00:{sec:02d}" + rng.choice([".000Z", "Z", ".5Z"])
                items.append(item(stamp, f"s{song}", [f"r{song % 4}", f"r{(song + 1) % 4}"][: 1 + song % 2],
                                  album, name, f"r{song % 4}", "2020"))
            page_id += rng.randint(1, 5)
            pages.append(page(listener, page_id, items))
    pages.append(dict(pages[1]))  # a redelivered copy
    return pages


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_batch_equals_page_by_page_and_replay_adds_nothing(spark):
    pages = random_pages()
    whole = Store(spark, scratch_dir(spark, "prop-whole"))
    load_batch(pages_df(spark, pages), whole, "all", run_ts=RUN_TS)
    stepwise = Store(spark, scratch_dir(spark, "prop-steps"))
    sequential_loads(pages_df(spark, pages), stepwise, run_ts=RUN_TS)
    for table in ("plays", "albums", "artists", "song_artists"):
        assert rows(whole.read(table)) == rows(stepwise.read(table)), table

    audit = load_batch(pages_df(spark, list(reversed(pages))), whole, "again", run_ts=RUN_TS).collect()
    assert all(r.rows_inserted == 0 for r in audit)
    tables = {s.name: whole.read(s.name) for s in (PLAYS, ALBUMS, ARTISTS, SONG_ARTISTS)}
    assert con.stored_key_violations(tables).count() == 0


def test_hyphenated_ids_collide_on_the_pair_key(spark):
    pairs = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("x", "y")], "song_id string, artist_id string")
    none = spark.createDataFrame([], "song_id string, artist_id string")
    assert rows(rep.pair_key_collisions(pairs, none)) == [("a-b-c", 2)]


def test_play_keys_are_per_listener_and_first_page_wins(spark):
    stamp = "2025-01-01T00:00:00.000Z"
    first = item(stamp, "s1", ["r1"], "b1", "B", "r1", "2020", track={"popularity": 10})
    later = item(stamp, "s1", ["r1"], "b1", "B", "r1", "2020", track={"popularity": 12})
    pages = [page("ua", 2, [later]), page("ua", 1, [first]), page("ub", 3, [later])]
    store = Store(spark, scratch_dir(spark, "prop-keys"))
    load_batch(pages_df(spark, pages), store, "b", run_ts=RUN_TS)
    got = {(r.listener_id, r.played_at): r.song_popularity for r in store.read("plays").collect()}
    assert got == {("ua", stamp): 10, ("ub", stamp): 12}
