"""Item validation rules and raw landed-line parsing on small made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from playledger.functions import instants
from playledger.operators import items as it
from playledger.sources import pages as src
from tests.pages import item, page, pages_df


def rules_by_pos(spark, items):
    df = it.validate_items(it.checked_items(pages_df(spark, [page("u1", 1, items)])))
    return {r.item_pos: r.rules for r in df.collect()}


def test_each_rule_alone_and_together(spark):
    ok = item("2025-01-01T00:00:00.000Z", "s1", ["r1"], "b1", "B", "r1", "2020")
    long_id = item("2025-01-01T00:00:01Z", "x" * 31, ["r1"], "b1", "B", "r1", "2020")
    popular = item("2025-01-01T00:00:02.5Z", "s2", ["r1"], "b1", "B", "r1", "2020-02", track={"popularity": 40000})
    no_year = item("2025-01-01T00:00:03Z", "s3", ["r1"], "b1", "B", "r1", "0000")
    bad_day = item("2025-01-01T00:00:04Z", "s4", ["r1"], "b1", "B", "r1", "1999-02-30")
    repeat = item("2025-01-01T00:00:00.000Z", "s5", ["r1"], "b1", "B", "r1", "2020")
    no_track = {"played_at": "2025-01-01T00:00:05Z", "track": None}
    everything = item("2025-01-01T00:00:00.000Z", None, ["r1"], "b1", "B", "r1", "99", track={"id": None})
    got = rules_by_pos(spark, [ok, long_id, popular, no_year, bad_day, repeat, no_track, everything])
    assert got[0] == []
    assert got[1] == ["type"]
    assert got[2] == ["type"]
    assert got[3] == ["type"] and got[4] == ["type"]
    assert got[5] == ["key"]
    assert got[6] == ["null"]
    assert got[7] == ["key", "null", "type"]


def test_null_field_names(spark):
    local_file = item("2025-01-01T00:00:00Z", None, [], None, "B", None, "2020")
    local_file["track"]["album"]["images"] = []
    local_file["track"]["album"]["artists"] = []
    local_file["track"]["artists"] = [{"id": None, "name": "Local", "uri": "music:local:x", "external_urls": None}]
    df = it.null_violations(it.checked_items(pages_df(spark, [page("u1", 1, [local_file])])))
    assert df.first().fields == [
        "track.album.artists[0].id", "track.album.id", "track.album.images[0].url",
        "track.artists[].external_urls.spotify", "track.artists[].id", "track.id",
    ]


def test_empty_track_artists_is_valid_and_gives_no_credits(spark):
    solo = item("2025-01-01T00:00:00Z", "s1", [], "b1", "B", "r1", "2020")
    items = it.checked_items(pages_df(spark, [page("u1", 1, [solo])]))
    assert items.first().valid
    assert it.explode_credits(it.valid_items(items)).count() == 0


def test_instants_and_dates_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [("2025-03-01T01:00:00.000Z",), ("2025-03-01T01:00:00Z",), ("2025-02-30T01:00:00Z",), ("x",)], "s string"
        )
        rows = df.select(instants.epoch_ms("s").alias("ms"), instants.play_date("s").alias("d")).collect()
        assert [r.ms for r in rows] == [1740790800000, 1740790800000, None, None]
        assert str(rows[0].d) == "2025-03-01" and rows[2].d is None
        ts = spark.createDataFrame([(1740790800123,)], "ms long").select(F.timestamp_millis("ms").alias("t"))
        out = ts.select(instants.zoned_stamp("t").alias("a"), instants.backup_label("t").alias("b")).first()
        assert out.a == "28-02-2025 22:00:00:123000" and out.b == "01-03-2025_01-00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_release_date_precisions(spark):
    df = spark.createDataFrame([("1999",), ("1999-07",), ("1999-07-04",), ("0000",), ("1999-02-30",), (" 1999",)],
                               "r string")
    got = [(r.d and str(r.d), r.p) for r in
           df.select(instants.release_date("r").alias("d"), instants.release_precision("r").alias("p")).collect()]
    assert got == [("1999-01-01", "year"), ("1999-07-01", "month"), ("1999-07-04", "day"),
                   (None, None), (None, None), (None, None)]


def test_landed_line_status(spark):
    good = json.dumps({"listener_id": "u1", "page_id": 7, "items": [], "limit": 50, "next": None})
    # Made-up broken deliveries: a truncated line, an error envelope and a mistyped field.
    lines = [
        ("f", 1, good),
        ("f", 2, good[:20]),
        ("f", 3, '{"error": {"status": 429}}'),
        ("f", 4, '{"listener_id": "u1", "page_id": 8, "items": [{"played_at": "x", "track": {"popularity": "7"}}]}'),
        ("f", 5, "   "),
        ("f", 6, '{"listener_id": "u\\u00e9", "page_id": 9, "items": []}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: (r.status, r.page_id, r.listener_id, r.item_count)
           for r in src.read_landed_pages(src.parse_landed_lines(df)).collect()}
    assert got == {
        1: ("page", 7, "u1", 0),
        2: ("corrupt", None, None, None),
        3: ("not_a_page", None, None, None),
        4: ("corrupt", None, None, None),
        6: ("page", 9, "ué", 0),
    }


def test_quarantined_items_round_trip_through_raw(spark, odd_dir):
    from playledger import jobs
    from playledger.schemas import ITEMS_TYPE

    items = jobs.items(spark, odd_dir)
    rejects = it.quarantine_rejects(items)
    parsed = rejects.select(
        "page_id", "item_pos", F.to_json(F.from_json("raw", ITEMS_TYPE.elementType)).alias("back")
    ).dropDuplicates(["page_id", "item_pos"])
    original = it.distinct_items(
        items.where(~F.col("valid")).select("page_id", "item_pos", F.to_json("item").alias("before"))
    )
    joined = parsed.join(original, ["page_id", "item_pos"])
    assert joined.count() == original.count() > 0
    assert joined.where(F.col("back") != F.col("before")).count() == 0
    rules = {r.rule for r in rejects.select("rule").distinct().collect()}
    assert rules <= {"key", "null", "type"}
