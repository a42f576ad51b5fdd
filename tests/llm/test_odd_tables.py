"""Tables without rows, and extra columns that have the names of an operator's own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playledger.llm import decontaminate, exact_dedup, language, language_model, licenses, near_copies, packing, token_files, url_filter, warc
from playledger.llm.shared import new_folder
from playledger.llm.tokenize import tokenizer_file

CLASHING = ["lang_pred", "score", "has_letter", "id", "key", "n", "run", "digest", "keep_id", "kept", "component_id", "component", "part"]
LONG = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG, "en"), (2, LONG.upper(), "en"), (3, None, None), (4, "12 34", "en"), (5, "uno dos tres", "es")]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return plain.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


def test_filters_keep_columns_of_any_name(spark, docs):
    items = spark.createDataFrame([(1, "uno dos tres")], "item_id long, text string")
    kept = {
        "language": (language.with_language(docs, docs), {1, 2, 5}),
        "copies": (exact_dedup.without_copies(docs), {2, 3, 4, 5}),
        "near copies": (near_copies.without_near_copies(docs), {1, 3, 4, 5}),
        "leaks": (decontaminate.without_leaks(docs, items), {1, 2, 3, 4}),
    }
    before = {x.doc_id: x for x in docs.collect()}
    for name, (found, ids) in kept.items():
        rows = found.collect()
        assert {x.doc_id for x in rows} == ids and len(rows) == len(ids), name
        assert found.columns == docs.columns and all(x == before[x.doc_id] for x in rows), name


def test_texts_stay_where_no_language_is_known(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {x.doc_id for x in language.with_language(unlabelled, unlabelled).collect()} == {1, 2, 5}


def test_reports_on_columns_of_any_name(docs):
    assert near_copies.near_copy_groups(docs).count() == exact_dedup.equal_texts(docs).count() == licenses.scan_licenses(docs).count() == 5
    assert language.predict_languages(docs, language.learn_languages(docs)).where("lang_pred = 'und'").count() == 2


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = token_files.write_token_files(none, tokenizer_file("byte_bpe_50k.json"), 2, new_folder(spark, "tokens"))
    results = [
        language.with_language(none, none),
        exact_dedup.equal_texts(none),
        exact_dedup.without_copies(none),
        near_copies.near_copy_groups(none),
        near_copies.without_near_copies(none),
        decontaminate.leaked_items(docs, items),
        decontaminate.without_leaks(none, items),
        packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")),
        token_files.read_token_files(files),
        licenses.scan_licenses(none),
        language_model.score_documents(none, language_model.train_model(none)),
        warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))),
        url_filter.judge_urls(pages, url_filter.train(spark)),
    ]
    assert [x.count() for x in results] == [0] * len(results)
