"""Round trips through the JDBC store and the CSV backups keep every value."""

from __future__ import annotations

from pyspark.sql import functions as F

from playledger import jobs
from playledger.operators import items


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jdbc_load_inserts_exactly_the_new_plays(spark, odd_dir):
    got = jobs.load_jdbc(spark, odd_dir).drop("date_time_inserted")
    expected = jobs.new_plays(spark, odd_dir).drop("page_id", "item_pos").select(*got.columns)
    assert got.count() > 0 and same(got, expected)
    awkward = got.where(F.col("song_name").contains("\n") | F.col("song_name").startswith(" "))
    assert awkward.count() > 0


def test_csv_backup_reads_back_the_deduplicated_plays(spark, odd_dir):
    back = jobs.backup_csv(spark, odd_dir)
    expected = (
        jobs.dedup_plays(spark, odd_dir)
        .withColumn("ordinal", F.col("item_pos").cast("long"))
        .drop("item_pos")
        .select(*back.columns)
    )
    assert back.count() > 0 and same(back, expected)


def test_rejects_read_back_from_a_load_are_all_invalid_items(spark, odd_dir):
    got = jobs.quarantine_rejects(spark, odd_dir)
    expected = items.quarantine_rejects(jobs.items(spark, odd_dir)).select(*got.columns)
    rows = sorted(map(tuple, got.collect()))
    assert rows and rows == sorted(map(tuple, expected.collect()))
