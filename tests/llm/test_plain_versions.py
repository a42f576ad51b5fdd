"""Operators on whole tables, against plain Python versions of the same results."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playledger.llm import exact_dedup, language_model, licenses, near_copies, packing, token_files, url_filter, warc
from playledger.llm.tokenize import PieceEncoder, tokenizer_file

# Made-up pieces of text where tokenizers are most likely to cut in another place.
PIECES = [
    "a", "B", "the", "don't", "'s", "'LL", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x00", "\x0b", "\x1c", "\x85", "\u00a0", "\u1680",
    "\u2009", "\u3000", "\u200b", "\u00e9", "e\u0301", "\u0338", "\u0345", "\u00df", "\u0130", "\u03a3", "\u4e2d\u6587", "\u1100",
    "\u1161", "\U0001f600", "1", "23", "\u00bd", "_", "-", "...", "<|", "<|endoftext|>", "<|EndOfText|>", "x</w>", "\u0120",
]
CAPITALS = {k: k + 32 for k in range(65, 91)}


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str | None]:
    return {x.doc_id: x.text for x in documents.collect()}


@pytest.mark.parametrize("plain_marks", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_have_the_ids_of_whole_texts(name, plain_marks):
    plain, encoder, draw = _tokenizer(name), PieceEncoder.of(tokenizer_file(name), plain_marks), random.Random(5)
    plain.encode_special_tokens = plain_marks
    for _ in range(40):
        some = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(50)]
        ids, at = encoder.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [plain.encode(x, add_special_tokens=False).ids for x in some]


def test_groups_of_near_copies(documents, texts):
    sets = {}
    for doc, text in texts.items():
        words = _words(text)
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders, group = defaultdict(list), {doc: doc for doc in texts}
    for doc, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc)
    both = Counter((a, b) for docs in holders.values() for a in docs for b in docs if a < b)
    links = [(a, b) for (a, b), n in both.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = near_copies.near_copy_groups(documents).collect()
    assert links and {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {doc: (len(sets[doc]), group[doc]) for doc in texts}


def test_equal_texts(documents, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[(text or "").translate(CAPITALS)].append(doc)
    expected = {
        doc: (max(docs), len(docs), doc == max(docs), hashlib.sha256(text.encode()).hexdigest()) for text, docs in groups.items() for doc in docs
    }
    found = exact_dedup.equal_texts(documents).collect()
    assert len(found) == len(texts) and {x.doc_id: (x.keep_id, x.group_size, x.kept, x.text_sha256) for x in found} == expected


def test_places_of_licence_names(documents, texts):
    phrases = [(name.split(), label) for name, label in licenses.PHRASES]
    for row in licenses.scan_licenses(documents).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(CAPITALS))
        places = [(k, label) for name, label in phrases for k in range(len(words)) if words[k : k + len(name)] == name]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))


def test_scores_by_single_words(documents, texts):
    training = documents.where("doc_id % 3 > 0")
    end = object()
    tokens = {doc: [*_words(text), end] for doc, text in texts.items()}
    counts = Counter(x for doc, own in tokens.items() if doc % 3 for x in own)
    total = sum(counts.values())
    for row in language_model.score_documents(documents, language_model.train_model(training)).collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in counts for x in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_what_follows_a_word_has_a_total_probability_of_one(spark):
    rows = ["a b a c a b", "b a b d", "c a", "e", "a a a b c d e f g a b", None]
    model = language_model.train_model(spark.createDataFrame([(x,) for x in rows], "text string"))
    vocabulary = [*"abcdefg", "unseen"]
    for before in vocabulary:
        hashes, at = language_model._tokens(pa.array([before, *(f"{before} {x}" for x in vocabulary)]))
        _, score = model.token_scores(hashes, at)
        assert np.sum(10 ** score[at[:-1] + 1]) == pytest.approx(1, abs=1e-5)


def test_packed_and_stored_ids(documents, texts, spark, tmp_path):
    plain = _tokenizer("word_bpe_49k.json")
    ids = {doc: np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for doc, text in texts.items()}
    pieces = packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json")).toPandas()
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length]) and row.doc_tokens == len(ids[row.doc_id])
    assert pieces.length.sum() == sum(map(len, ids.values()))
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()

    plain, start = _tokenizer("byte_bpe_50k.json"), 0
    files = token_files.write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), 2, f"file://{tmp_path}/tokens")
    for row in token_files.read_token_files(files).orderBy("doc_id").collect():
        own = np.array([*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(own), zlib.crc32(own), own.tolist())
        start += len(own)


def test_archived_and_judged_pages(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    rows, first = pages.collect(), {}
    for row in rows:
        first[row.html or ""] = min(row.page_id, first.get(row.html or "", row.page_id))
    found = {x.page_id: x for x in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/warc")).collect()}
    verdicts = {x.page_id: x for x in url_filter.judge_urls(pages, url_filter.train(spark)).collect()}
    assert len(found) == len(verdicts) == len(rows)
    for row in rows:
        payload, own, verdict = (row.html or "").encode(), found[row.page_id], verdicts[row.page_id]
        response = first[row.html or ""]
        assert (own.payload_bytes, own.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (own.record_type, own.refers_to) == (("response", None) if response == row.page_id else ("revisit", response))

        host, path = "", ""
        if "://" in (row.url or ""):
            rest = re.split(r"[?#]", row.url.split("://", 1)[1])[0]
            host, slash, path = rest.partition("/")
            host, path = host.translate(CAPITALS), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (verdict.host, verdict.path, verdict.rule) == (host, path, max(fits)[1] if fits else None)
        assert not fits or verdict.verdict == max(fits)[2]
