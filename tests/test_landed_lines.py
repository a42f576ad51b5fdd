"""Landed lines and stored texts that are easily lost or misread. All lines are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from playledger.functions import instants
from playledger.sources.pages import parse_landed_lines

PAGE = '{"listener_id": "a", "page_id": 1, "items": []}'


def test_only_whole_lines_count_as_pages(spark):
    lines = {
        PAGE: "page",
        PAGE + PAGE: "corrupt",
        PAGE + "," + PAGE: "corrupt",
        PAGE + " xyz": "corrupt",
        PAGE.replace('"', "'"): "corrupt",
        PAGE.replace("[]", "NaN"): "corrupt",
        PAGE.replace('"a"', "5"): "corrupt",
        '{"error": "none"}': "not_a_page",
        "\t": None,
        " \r": None,
    }
    rows = [("f", k, line) for k, line in enumerate(lines)]
    parsed = parse_landed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    found = {x.line: x.status for x in parsed.select("line", "status").collect()}
    assert found == {line: status for line, status in lines.items() if status}


def _page(item: str) -> str:
    return PAGE.replace("[]", f"[{item}]")


WHOLE_ITEM = (
    '{"played_at": "t", "track": {"id": "i", "name": "n", "external_urls": {"spotify": "u"}, '
    '"artists": [{"id": "a", "name": "b", "uri": "c", "external_urls": {"spotify": "d"}}], "album": {"id": "e", "name": "f", '
    '"release_date": "g", "uri": "h", "external_urls": {"spotify": "j"}, "artists": [{"id": "k"}], "images": [{"url": "l"}]}}}'
)


def test_every_declared_text_must_be_a_string(spark):
    texts = ["t", "i", "n", "u", "a", "b", "c", "d", "e", "f", "g", "h", "j", "k", "l"]
    lines = {_page(WHOLE_ITEM): "page"} | {_page(WHOLE_ITEM.replace(f'"{x}"', "null")): "page" for x in texts}
    for value in ("5", "true", "{}", '["x"]', "1.5"):
        lines |= {_page(WHOLE_ITEM.replace(f'"{x}"', value)): "corrupt" for x in texts}
    lines |= {
        _page('{"played_at": "t", "context": {"id": 5, "name": true}}'): "page",  # an unknown field may hold anything
        PAGE.replace("{", '{"limit": 1, "limit": 2, "next": {"a": 1, "a": 2}, ', 1): "page",
        PAGE.replace("{", '{"listener_id": "b", ', 1): "page",
        PAGE + '], "x": [' + PAGE: "corrupt",
        PAGE.replace("{", '{"limit": 01, ', 1): "corrupt",
        "5": "not_a_page", "[1, 2]": "not_a_page", '"text"': "not_a_page", "null": "not_a_page", "nul": "corrupt", "[1, 2": "corrupt",
    }
    rows = [("f", k, line) for k, line in enumerate(lines)]
    parsed = parse_landed_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    found = {x.line: x for x in parsed.collect()}
    assert {line: x.status for line, x in found.items()} == lines
    item = found[_page(WHOLE_ITEM)]["items"][0]
    assert (item.played_at, item.track.id, item.track.album.images[0].url, item.track.artists[0].external_urls.spotify) == ("t", "i", "l", "d")
    assert found[_page(WHOLE_ITEM.replace('"n"', "null"))]["items"][0].track.name is None


def test_release_date_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("1999",), ("1999\n",)], "text string")
    assert [x[0] for x in df.select(F.col("text").rlike(instants.RELEASE_PATTERN)).collect()] == [True, False]
