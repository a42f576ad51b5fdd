"""The language model against a plain version of interpolated modified Kneser-Ney."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from playledger.llm import language_model

START, END = "<start>", "<end>"


def _sequences(text: str, order: int) -> list[tuple[str, ...]]:
    words = [START] * (order - 1) + text.split() + [END]
    return [tuple(words[k : k + order]) for k in range(len(words) - order + 1)]


class Plain:
    """Dictionaries of counts, by length of the sequence."""

    def __init__(self, texts: list[str], order: int):
        self.order, self.counts = order, {order: Counter(x for text in texts for x in _sequences(text, order))}
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(x[1:] for x in self.counts[n + 1])
        self.taken = {n: language_model.discounts([sum(c == k for c in own.values()) for k in (1, 2, 3, 4)]) for n, own in self.counts.items()}
        self.following = defaultdict(list)
        for own in self.counts.values():
            for x, c in own.items():
                self.following[x[:-1]].append((len(x), c))

    def probability(self, x: tuple[str, ...]) -> float:
        if not x:
            return 1 / (len(self.counts[1]) + 1)
        following = [c for n, c in self.following[x[:-1]] if n == len(x)]
        shorter = self.probability(x[1:])
        if not following:
            return shorter
        taken, count = self.taken[len(x)], self.counts[len(x)][x]
        spare = sum(taken[min(c, 3)] for c in following)
        return (max(count - taken[min(count, 3)], 0) + spare * shorter) / sum(following)


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_scores_equal_the_plain_version(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)  # small ones give a model of many files
    draw = random.Random(order)
    texts = [" ".join(draw.choices("abcdefghij", range(10, 0, -1), k=draw.randint(0, 12))) for _ in range(200)]
    texts += ["a a a a a a a a a a a a a a a a", "a b", "a b", ""]
    new = ["unseen", "a unseen b a", "j j j j", "a b c d e f g h i j"]
    model = language_model.train_model(spark.createDataFrame([(x,) for x in texts], "text string"), order)
    rows = spark.createDataFrame(list(enumerate(texts + new)), "doc_id long, text string")
    plain = Plain(texts, order)
    scores = {x.doc_id: x.score for x in language_model.score_documents(rows, model).collect()}
    for k, text in enumerate(texts + new):
        assert scores[k] == pytest.approx(sum(math.log10(plain.probability(x)) for x in _sequences(text, order)), rel=1e-5), text


def test_counts_take_no_more_space_than_the_texts(spark):
    draw = random.Random(1)  # made-up words, few of them frequent
    texts = [(" ".join(f"word{int(draw.paretovariate(0.4)) % 50_000}" for _ in range(400)),) for _ in range(500)]
    model = language_model.train_model(spark.createDataFrame(texts, "text string"))
    files = [x for x in Path(model.folder.removeprefix("file:")).rglob("*") if x.is_file()]
    assert 0 < sum(x.stat().st_size for x in files) < sum(len(x) for x, in texts)
