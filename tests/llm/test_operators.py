"""Operators on small tables that the tests make up, against plain versions of the same results."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from playledger.llm import decontaminate, exact_dedup, language, language_model, licenses, near_copies, packing, token_files, url_filter, warc
from playledger.llm.shared import new_folder
from playledger.llm.tokenize import tokenizer_file

WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "le") for b in ("n", "rt", "lm", "st", "x", "ve")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = _text(1, 400)
    texts = [None, "", "   ", "one", "One", "a b c d e f", long, long.upper(), long + " more", long.replace("ban", "xyz", 1), _text(2, 60), _text(3, 3000), "é à\n\n ß  x", "x" * 5000]
    rows = [(k, text, "extra") for k, text in enumerate(texts)] + [(None, "no id", None), (5, "a b c d e f", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_match_all_pairs(spark, docs):
    rows = [x for x in docs.collect() if x.doc_id is not None]
    group = {x.doc_id: x.doc_id for x in rows}
    for _ in rows:
        for x in rows:
            for y in rows:
                a, b = _shingles(x.text), _shingles(y.text)
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[x.doc_id] = group[y.doc_id] = min(group[x.doc_id], group[y.doc_id])
    found = near_copies.near_copy_groups(docs).where("doc_id is not null").collect()
    assert {x.doc_id: x.component_id for x in found} == group
    assert {x.doc_id: x.n_shingles for x in found} == {x.doc_id: len(_shingles(x.text)) for x in rows}


def test_near_copies_link_beside_the_texts_they_are_made_of(spark):
    rows = []
    for k in range(0, 60, 10):
        parts = [_text(100 + k, 150), _text(101 + k, 150)]
        whole = " ".join(parts)
        rows += enumerate([*parts, whole, whole.rsplit(" ", 1)[0] + " changed"], k)
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == {k: k - (k % 10 == 3) for k, _ in rows}


def test_exact_copies(docs):
    found = {x.doc_id: x for x in exact_dedup.equal_texts(docs).collect()}
    assert (found[0].keep_id, found[0].group_size, found[3].keep_id, found[6].keep_id) == (1, 2, 4, 7)
    assert exact_dedup.without_copies(docs).count() == len({(x.text or "").lower() for x in docs.collect()})


def test_one_row_stays_of_those_with_one_id_and_equal_texts(spark):
    rows = [(1, "Same", "x"), (1, "same", "x"), (1, "SAME", "y"), (0, "same", "x"), (2, None, "x"), (2, "", "x"), (None, "other", "x")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string, digest string")).collect()
    assert sorted((x.doc_id or -1, (x.text or "").lower()) for x in kept) == [(-1, "other"), (1, "same"), (2, "")]


def test_token_files_and_packing_keep_every_id(spark, docs):
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2, new_folder(spark, "tokens"))
    rows = token_files.read_token_files(files).orderBy("start").collect()
    assert len(rows) == docs.count() and all(x.ids[-1] == 2 and len(x.ids) == x.n_tokens for x in rows)
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    assert pieces.groupby("sequence_id").length.sum().map(lambda n: n == 2048 or n & (n - 1) == 0).all()
    whole = pieces[pieces.doc_id == 11]
    assert whole.length.sum() == whole.doc_tokens.iloc[0]


def test_windows_are_filled_as_full_as_they_can_be():
    draw = random.Random(7)
    for _ in range(200):
        lengths = [draw.randint(1, 30) for _ in range(draw.randint(0, 10))]
        room = draw.randint(0, 60)
        best = max(x for x in (sum(y for k, y in enumerate(lengths) if bits >> k & 1) for bits in range(1 << len(lengths))) if x <= room)
        taken = packing.best_fill(Counter(lengths), room)
        assert sum(x * n for x, n in taken.items()) == best and all(n <= lengths.count(x) for x, n in taken.items())


@pytest.mark.parametrize("length", [700, 1025, 2047])
def test_packing_holds_few_documents_of_equal_length(length):
    packer, most = packing.Packer(0), 0
    for k in range(20_000):
        packer.add(k, np.arange(length, dtype=np.uint16))
        most = max(most, packer.waiting)
    packer.finish()
    assert most <= packing.POOL and sum(x[2] for x in packer.rows) == 20_000 * length
    pieces = sorted((x[0], x[1], x[2]) for x in packer.rows)
    assert all(start == (before[1] + before[2] if before[0] == doc else 0) for before, (doc, start, _) in zip([(-1, 0, 0), *pieces], pieces))


def test_numbers_of_any_size_survive():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    control, data = token_files.encode_ranks(numbers)
    assert (token_files.decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), 7) == numbers).all()


def test_archives_round_trip_and_reject_damage(spark):
    rows = [(1, "http://a.example/\n", "<p>x"), (2, None, "<p>x"), (3, "u", None), (None, "u", "<p>y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {x.page_id: x for x in warc.read_archives(warc.write_archives(pages, new_folder(spark, "warc"))).collect()}
    assert (found[1].record_type, found[2].record_type, found[2].refers_to, found[2].payload_bytes) == ("response", "revisit", 1, 4)
    assert bytes(found[1].payload) == b"<p>x" and found[3].payload_bytes == 0
    archive = b"".join(warc.archive_frames([b"WARC/1.1\r\n" * 9] * 3))
    assert len(list(warc.read_records(archive))) == 3
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(archive[:-3]))


def test_leaks_are_found_and_clean_documents_stay(spark):
    item = _text(9, 30)
    docs = spark.createDataFrame([(1, _text(4, 500) + " " + item.upper() + " " + _text(5, 50)), (2, _text(6, 900)), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [(x.doc_id, x.item_id) for x in decontaminate.leaked_items(docs, items).collect()] == [(1, 7)]
    assert {x.doc_id for x in decontaminate.without_leaks(docs, items).collect()} == {2, 3}


def test_licences(spark):
    text = "Some text.\nReleased under the MIT License.\nAll rights reserved."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "mit\nlicense"), (4, "a license")], "doc_id long, text string")
    found = {x.doc_id: x for x in licenses.scan_licenses(rows).collect()}
    assert (found[1].labels, found[1].base_labels, found[1].first_word) == ("all-rights-reserved,mit", "mit", 5)
    assert (found[2].n_words, found[2].first_word, found[3].base_labels, found[4].labels) == (0, None, "mit", "")


def test_licence_notices_that_wrap(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "Redistribution\nand use in\nsource and\nbinary forms,\nwith or\nwithout\nmodification,\nare permitted",
        "All of them came.\nThe rights of way were shut,\nand the seats reserved.",
        "Redistribution and use in source and binary",
        "forms, with or without modification, are permitted",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x.doc_id: (x.labels, x.score) for x in found} == {0: ("bsd", 1.0), 1: ("bsd", 1.0), 2: ("", 0.0), 3: ("", 0.0), 4: ("", 0.0)}


def test_model_probabilities_sum_to_one(spark, docs):
    scores = {x.doc_id: x for x in language_model.score_documents(docs, language_model.train_model(docs)).collect()}
    assert scores[0].n_tokens == 1 and scores[6].score > scores[6].base_score
    empty = language_model.score_documents(docs, language_model.train_model(docs.limit(0)))
    assert all(x.n_known == 0 and x.score <= 0 for x in empty.collect())


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    held_out = docs.where("doc_id % 4 = 0")
    found = language.predict_languages(held_out, language.learn_languages(docs.where("doc_id % 4 > 0"))).collect()
    assert sum(x.lang == x.lang_pred for x in found) >= 0.95 * len(found)


def test_urls(spark):
    urls = ["http://A.example.net/en/1", "http://a.net/x", "http://b.example.org/fr/2?q", "https://spam-farm.example.org/en/1", None, "no host"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x.page_id: x for x in url_filter.judge_urls(pages, url_filter.train(spark)).collect()}
    assert [found[k].rule for k in range(6)] == ["example.net/en/", "net/", "org/fr/", None, None, None]
    assert (found[0].host, found[3].verdict, found[4].host, found[5].path) == ("a.example.net", "block", "", "")
