"""Micro-batches: a page that lands twice counts once, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import json

from playledger.schemas import LANDED_LINES_SCHEMA
from playledger.sources.store import Store, scratch_dir
from playledger.streaming.stream_load import load_micro_batch
from tests.pages import PAGE_1, PAGE_2


def lines(spark, name, *pages):
    text = [json.dumps({k: page[k] for k in ("listener_id", "page_id", "items")}) for page in pages]
    return spark.createDataFrame([(name, k + 1, line) for k, line in enumerate(text)], LANDED_LINES_SCHEMA)


def test_a_page_in_two_files_counts_once(spark):
    store = Store(spark, scratch_dir(spark, "stream"))
    store.create_tables()
    second = lines(spark, "b", PAGE_1, PAGE_2)
    load_micro_batch(lines(spark, "a", PAGE_1), 0, store)
    load_micro_batch(second, 1, store)
    load_micro_batch(second, 1, store)
    audit = store.read("load_audit").where("table_name = 'plays'").orderBy("batch_id").collect()
    assert [(x.rows_in, x.rows_duplicate, x.rows_existing, x.rows_inserted) for x in audit] == [(4, 0, 0, 4), (3, 0, 1, 2)]
    assert store.read("plays").count() == 6 and store.read("loaded_pages").count() == 2
