"""Archives that were cut somewhere are noticed, wherever the cut lies."""

from __future__ import annotations

import pytest

from playledger.llm import warc


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    pages = spark.createDataFrame([(k, f"http://a.example/{k}", f"<p>page {k} " + "word " * (k % 50)) for k in range(300)], "page_id long, url string, html string")
    return warc.write_archives(pages.repartition(1), f"file://{tmp_path_factory.mktemp('archives')}")


def test_cut_archives_are_noticed(spark, written):
    row = written.orderBy("n_records", ascending=False).first()
    path = row.path.removeprefix("file://")
    whole = open(path, "rb").read()
    dictionary = warc._skipped(whole, 0)
    first = warc.frame_end(memoryview(whole), dictionary)
    assert sum(x.n_records for x in written.collect()) == 300 == warc.read_archives(written).count()
    for cut in (2, 6, 100, dictionary - 1, dictionary + 2, first - 1, len(whole) - 1):  # inside a frame
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(whole[:cut]))
    for cut in (0, dictionary, first):  # between frames, which only the number of records tells
        open(path, "wb").write(whole[:cut])
        with pytest.raises(Exception, match="DamagedArchive"):
            warc.read_archives(written).collect()
    open(path, "wb").write(whole)
    assert warc.read_archives(written.select("path")).count() == 300
