"""Token alignment against a plain version that encodes whole texts and compares every boundary."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playledger.llm.alignment import align_documents, aligned_documents, byte_level_bytes, count_pairs, link_strength, sentencepiece_bytes
from playledger.llm.tokenize import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
# Made-up pieces of text where the two tokenizers are most likely to disagree.
PIECES = ["a", "B", "the", "don't", " ", "  ", "\n", "\n\n", "\t", "\r", "\x00", " ", "é", "é", "▁", "ﬁ", "中文", "\U0001f600", "123", "...", "<s>", "<|endoftext|>", "<0x41>", "token", "ization"]


def _groups(text: str | None, first: Tokenizer, second: SentencePieceProcessor, names: tuple) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, found by walking along both token sequences."""
    whole = f" {text}".encode()
    a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
    if not text or any(b"".join(name[k] for k in ids) != whole for name, ids in zip(names, (a, b))):
        return []
    groups, end_a, end_b, b = [([], [])], 0, 0, list(b)
    for k in a:
        groups[-1][0].append(k)
        end_a += len(names[0][k])
        while b and end_b + len(names[1][b[0]]) <= end_a:
            end_b += len(names[1][b[0]])
            groups[-1][1].append(b.pop(0))
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1]


def _plain(texts: dict) -> dict:
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    names = byte_level_bytes(first), sentencepiece_bytes(second)
    groups = {k: _groups(x, first, second, names) for k, x in texts.items()}
    counts = Counter((a[-1], b[-1]) for x in groups.values() for a, b in x)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    out = {}
    for k, x in groups.items():
        links = [(a[-1], b[-1]) for a, b in x]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in x)
        digest = hashlib.sha256(text.encode()).hexdigest() if x else ""
        n_a, n_b = (sum(len(g[side]) for g in x) for side in (0, 1))
        out[k] = (n_a, n_b, len(x), sum(counts[y] == top[y[1]] for y in links), sum(counts[y] for y in links), digest)
    return out


def _rows(df) -> dict:
    return {x.doc_id: (x.n_a, x.n_b, x.n_groups, x.n_best, x.count_sum, x.groups_sha256) for x in df.collect()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return {0: None, 1: "", 2: " ", 3: "a ", 4: "x" * 3000} | {k: "".join(draw.choices(PIECES, k=draw.randint(1, 30))) for k in range(5, 300)}


@pytest.mark.parametrize("common", [1 << 19, 40, 0])
def test_alignment_of_made_up_texts(spark, texts, common):
    docs = spark.createDataFrame([(k, x, "own", 1) for k, x in texts.items()], "doc_id long, text string, pairs string, row int")
    aligned = align_documents(docs, *FILES)
    assert _rows(link_strength(aligned, count_pairs(aligned, *FILES), common)) == _plain(texts)


def test_alignment_of_whole_table(spark, small_dir):
    found = aligned_documents(spark, small_dir)
    texts = {x.doc_id: x.text for x in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert _rows(found) == _plain(texts) and found.where("n_links > 0").count() > 0.9 * len(texts)


def test_alignment_of_nothing(spark):
    aligned = align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert link_strength(aligned, count_pairs(aligned, *FILES)).count() == 0
