"""Retrieval and verification of test items against plain BM25 over every passage and item."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from playledger.llm import decontaminate as dec

WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "le", "mi") for b in ("n", "rt", "lm", "st", "x", "ve", "s", "p")]


def _sequences(some: list[str], size: int) -> list[tuple]:
    return [tuple(some[k : k + size]) for k in range(len(some) - size + 1)]


def _plain(docs: dict, items: dict) -> set[tuple[int, int]]:
    own = {k: x.lower().split() for k, x in items.items() if x and x.split()}
    among, mean = Counter(w for x in own.values() for w in set(x)), sum(map(len, own.values())) / len(own)
    longest = max(map(len, own.values()))
    weight = {w: math.log1p((len(own) - n + 0.5) / (n + 0.5)) for w, n in among.items()}
    impact = {
        k: {w: weight[w] * n * (dec.K1 + 1) / (n + dec.K1 * (1 - dec.B + dec.B * len(x) / mean)) for w, n in Counter(x).items()} for k, x in own.items()
    }
    found = set()
    for doc, text in docs.items():
        some = (text or "").lower().split()
        for start in range(0, max(1, len(some) - longest), longest):
            passage = some[start : start + 2 * longest]
            for k, x in own.items():
                if sum(v for w, v in impact[k].items() if w in passage) < dec.MIN_SCORE * sum(impact[k].values()):
                    continue
                size = min(dec.SEQUENCE, len(x))
                shared = [s in set(_sequences(passage, size)) for s in _sequences(x, size)]
                cut = max(0, len(dec._question(items[k]).split()) - size + 1)
                parts = (shared[:cut], dec.MIN_QUESTION), (shared[cut:], dec.MIN_ANSWER)
                if all(not part or sum(part) / len(part) >= least for part, least in parts):
                    found.add((doc, k))
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(12)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    items = {k: f"{text(draw.randint(1, 25))}. {text(draw.randint(1, 8))}" for k in range(60)} | {100: "", 101: None, 102: "one", 103: text(12)}
    docs = {0: None, 1: "", 2: "one"}
    for k in range(3, 200):  # whole items, halves of them, and items with changed words among other words
        x = (items[draw.randrange(60)]).split()
        x = draw.choice([x, [], x[: len(x) // 2], x[len(x) // 3 :], [w if draw.random() > 0.05 else "new" for w in x]])
        docs[k] = f"{text(draw.randint(0, 90))} {' '.join(x).upper()} {text(draw.randint(0, 90))}"
    return docs, items


@pytest.mark.parametrize("index_bytes", [dec.INDEX_BYTES, 2000])
def test_leaks_equal_plain_search(spark, tables, index_bytes):
    docs, items = tables
    expected = _plain(docs, items)
    docs, items = spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = dec.leaked_items(docs, items.union(items), index_bytes).collect()
    assert len(found) == len(expected) > 50 and {(x.doc_id, x.item_id) for x in found} == expected
    assert {x.doc_id for x in dec.without_leaks(docs, items).collect()} == {x.doc_id for x in docs.collect()} - {k for k, _ in expected}
