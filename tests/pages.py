"""Builders for small page rows used by the tests (all values made up)."""

from __future__ import annotations

from playledger.schemas import PAGE_SCHEMA

URL = "https://example.org"


def artist(aid, name=None):
    return {"id": aid, "name": name if name is not None else f"Artist {aid}", "uri": f"music:artist:{aid}",
            "external_urls": {"spotify": f"{URL}/artist/{aid}"}}


def item(played_at, song, artists, album, album_name, album_artist, release, **over):
    track = {
        "id": song, "name": f"Song {song}", "duration_ms": 200000, "popularity": 71, "explicit": False,
        "external_urls": {"spotify": f"{URL}/track/{song}"},
        "album": {
            "id": album, "name": album_name, "release_date": release, "total_tracks": 12,
            "uri": f"music:album:{album}", "external_urls": {"spotify": f"{URL}/album/{album}"},
            "artists": [{"id": album_artist}],
            "images": [{"url": f"{URL}/cover/{album}/640"}, {"url": f"{URL}/cover/{album}/64"}],
        },
        "artists": [artist(a) for a in artists],
    }
    track.update(over.pop("track", {}))
    out = {"played_at": played_at, "track": track}
    out.update(over)
    return out


def page(listener, page_id, items, fetched_at=None):
    return {"listener_id": listener, "page_id": page_id, "fetched_at": fetched_at, "items": items}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


# Two overlapping deliveries of one listener: album b1 changes its name between
# plays, b2 has a year-only release date and an album artist (r9) that is never
# credited on a track, and b3 a year-month date.
PAGE_1 = page("u1", 1, [
    item("2022-04-09T01:00:00.000Z", "s1", ["r1", "r2"], "b1", "First (Deluxe)", "r1", "2020-05-17"),
    item("2022-04-08T12:00:00.500Z", "s2", ["r2"], "b1", "First", "r1", "2020-05-17"),
    item("2022-04-08T11:00:00.250Z", "s3", ["r3"], "b2", "Mix", "r9", "1999"),
    item("2022-04-08T10:30:00.125Z", "s1", ["r1", "r2"], "b1", "First", "r1", "2020-05-17"),
])
PAGE_2 = page("u1", 2, [
    item("2022-04-09T02:00:00.000Z", "s4", ["r2", "r4"], "b3", "Third", "r2", "2021-07"),
    item("2022-04-09T01:00:30.000Z", "s2", ["r2"], "b1", "First (Remaster)", "r1", "2020-05-17"),
    item("2022-04-09T01:00:00.000Z", "s1", ["r1", "r2"], "b1", "First (Remaster)", "r1", "2020-05-17"),
])
