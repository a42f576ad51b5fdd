"""Finding licence statements in documents.

Two methods look at every text. Names of licences are found as phrases. Their texts and headers are found by an exact
set-similarity join: a block of text matches a notice if it contains most of the notice's words. Words are ordered by how
often they occur in all documents, rarest first. A block without any of a notice's rarest words needs no comparison (prefix
filter), nor does one in which too few words follow the first of them in this order (positional filter). Blocks are as long
as a match can be (length filter).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.license_texts import NAMES, NOTICES, PHRASES
from playledger.llm.textbatch import ALPHANUMERIC, slices, span_hashes, text_bytes, word_spans, words

#: Share of a notice's distinct words that a block must contain.
MIN_CONTAINED = 0.8


def _hashes(text: str) -> np.ndarray:
    return words(pa.array([text]), ALPHANUMERIC)[0]


@dataclass
class Scanner:
    """Finds phrases and notices; ``counts`` says how often each word of a notice occurs in all documents."""

    phrases: list[tuple[np.ndarray, str]]
    names: list[tuple[np.ndarray, str]]
    notices: list[tuple[np.ndarray, str, int]]  # distinct words, label, number of words
    terms: np.ndarray
    counts: np.ndarray
    min_contained: float = MIN_CONTAINED

    @classmethod
    def of(cls, phrases=PHRASES, names=NAMES, notices=NOTICES, min_contained: float = MIN_CONTAINED) -> "Scanner":
        sets = [(np.unique(_hashes(text)), label, len(_hashes(text))) for text, label in notices]
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(x for x, _, _ in sets)]))
        phrases, names = ([(_hashes(text), label) for text, label in x] for x in (phrases, names))
        return cls(phrases, names, sets, terms, np.zeros(len(terms), np.int64), min_contained)

    @staticmethod
    def places(phrases: list[tuple[np.ndarray, str]], hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """(text, first word, label) wherever the words of a phrase stand consecutively in a text."""
        for phrase, label in phrases:
            found = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
            for k, word in enumerate(phrase):
                found = found[hashes[found + k] == word]
            for start in found.tolist():
                text = int(np.searchsorted(at, start, "right")) - 1
                if start + len(phrase) <= at[text + 1]:
                    yield text, start - int(at[text]), label

    def _term(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word that some notice has, else -1."""
        term = np.searchsorted(self.terms, hashes)
        term[term == len(self.terms)] = 0
        return np.where(self.terms[term] == hashes, term, -1) if len(self.terms) else np.full(len(hashes), -1)

    def count(self, hashes: np.ndarray) -> np.ndarray:
        term = self._term(hashes)
        return np.bincount(term[term >= 0], minlength=len(self.terms))

    @staticmethod
    def _starts(word: np.ndarray, place: np.ndarray, last: int, need: int, block: int) -> np.ndarray:
        """The words that can be the rarest one of a match: one of the first places, with enough later ones in reach."""
        found = [word[:0]]
        for k in np.unique(place[place <= last]):
            here, later = word[place == k], word[place > k]
            reach = np.searchsorted(later, here + block) - np.searchsorted(later, here - block, "right")
            found.append(here[reach >= need - 1])
        return np.sort(np.concatenate(found))

    def contained(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """(text, label, share of the notice's words) of all blocks that contain enough of a notice."""
        term = self._term(hashes)
        known = np.flatnonzero(term >= 0)
        for notice, label, n_words in self.notices:
            need = math.ceil(self.min_contained * len(notice) - 1e-9)
            block = math.ceil(n_words / self.min_contained)
            order = np.full(len(self.terms), len(notice))  # place of each word in the notice, rarest first
            own = np.searchsorted(self.terms, notice)
            order[own[np.argsort(self.counts[own], kind="stable")]] = np.arange(len(notice))
            place = order[term[known]]
            word, place = known[place < len(notice)], place[place < len(notice)]
            rare = self._starts(word, place, len(notice) - need, need, block)
            if not len(rare):
                continue
            after = np.append(rare, len(hashes) + block)[np.searchsorted(rare, word)]
            before = np.append(-block, rare)[np.searchsorted(rare, word, "right")]
            near = (after - word < block) | (word - before < block)
            word, place = word[near], place[near]
            # a word counts in the blocks that end from it on, until they leave it behind, it occurs again or the text ends
            again, by_place = np.full(len(word), len(hashes)), np.argsort(place, kind="stable")
            same = np.flatnonzero(place[by_place][1:] == place[by_place][:-1])
            again[by_place[same]] = word[by_place[same + 1]]
            text = np.searchsorted(at, word, "right") - 1
            gone = np.sort(np.minimum(np.minimum(word + block, again), at[text + 1]))
            shared = np.arange(1, len(word) + 1) - np.searchsorted(gone, word, "right")
            for k in np.flatnonzero(shared >= need).tolist():
                yield int(text[k]), label, float(shared[k] / len(notice))


def count_notice_words(docs: DataFrame, scanner: Scanner) -> np.ndarray:
    """How often each word of the notices occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(scanner.terms), np.int64)
        for batch in batches:
            for some in slices(batch):
                total += scanner.count(words(some["text"], ALPHANUMERIC)[0])
        yield pa.RecordBatch.from_pydict({"term": pa.array(range(len(total)), pa.int64()), "n": total})

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect()
    out = np.zeros(len(scanner.terms), np.int64)
    for term, n in rows:
        out[term] = n
    return out


_FIELDS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def scan_licenses(docs: DataFrame, phrases=PHRASES, names=NAMES, notices=NOTICES, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Licence statements in every whole text.

    Returns per row doc_id, n_words, n_base (places of phrases), first_word and last_word (the first and last of
    them, words from 0; null without any), base_labels (of the phrases), labels (also of the names and notices), both distinct,
    sorted and joined by commas, and score: 1 for a phrase or name, else the best share of a notice's words, else 0.
    Words are runs of ASCII letters, digits and anything outside ASCII. Blocks are all runs of words a little longer than
    the notice, also across lines, as notices wrap. Null counts as empty; rows that repeat are scanned each for itself.
    """
    scanner = Scanner.of(phrases, names, notices, min_contained)
    scanner.counts = count_notice_words(docs, scanner)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                yield _scan(scanner, some)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(scan, _FIELDS)


def _scan(scanner: Scanner, rows: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(rows["text"])
    starts, ends, at = word_spans(data, offsets, ALPHANUMERIC)
    hashes = span_hashes(data, starts, ends)
    places: list[list[int]] = [[] for _ in range(rows.num_rows)]
    base: list[set[str]] = [set() for _ in places]
    for text, start, label in scanner.places(scanner.phrases, hashes, at):
        places[text].append(start)
        base[text].add(label)
    every = [set(x) for x in base]
    for text, _, label in scanner.places(scanner.names, hashes, at):
        every[text].add(label)
    score = [float(bool(x)) for x in every]
    for text, label, share in scanner.contained(hashes, at):
        every[text].add(label)
        score[text] = max(score[text], share)
    columns = [
        rows["doc_id"], pa.array(np.diff(at)), pa.array([len(x) for x in places], pa.int64()),
        pa.array([min(x, default=None) for x in places], pa.int64()), pa.array([max(x, default=None) for x in places], pa.int64()),
        pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in every]), pa.array(score, pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _FIELDS.split(", ")])


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences each document states."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
