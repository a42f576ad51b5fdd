"""Finding documents that contain test items, so that no model is trained on what it will be tested with.

The test items form a BM25 index of inverted lists. Every passage of every document is a query, which retrieves all items
above a threshold. As in block-max WAND, upper bounds decide what needs no scoring: a passage without any telling word is
skipped, then each block of items for which the greatest possible score is too low. Retrieved items are verified by the word
sequences of their question and of their answer that the passage contains.

Words are weighted by all items, however many there are. Many items make several indexes of bounded size, which tasks build
and keep in the shared folder; each document is held against all of them.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import new_folder, open_store, staged, write_file
from playledger.llm.textbatch import sequence_hashes, slices, windows, words

#: Share of its own BM25 score that an item must reach to be retrieved.
MIN_SCORE = 0.4
#: Shares of the word sequences of an item's question and of its answer that a passage must contain.
MIN_QUESTION, MIN_ANSWER = 0.6, 0.5
SEQUENCE = 5
#: Items whose greatest impacts are kept together.
BLOCK = 4
#: What an item's common words may add to its score; without more from telling words no item is scored.
COMMON_SHARE = 0.15
#: Text of the items of one index, about.
INDEX_BYTES = 4 << 20
#: Bounds that are computed at once.
BOUNDS = 1 << 22
K1, B = 1.2, 0.75


def _item_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return words(pc.utf8_lower(texts))  # copies in capitals count too


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start up to its end, and which range each belongs to."""
    size = end - start
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size), which


@dataclass
class ItemIndex:
    """Inverted lists of test items: BM25 impacts as shares of each item's own score, and the items' words."""

    ids: list[int | None]
    terms: np.ndarray
    entries: np.ndarray  # term and block of items as one number, for every block with the term
    entry_max: np.ndarray
    entry_start: np.ndarray  # where each entry's postings start and the last end
    items: np.ndarray  # postings
    impacts: np.ndarray
    telling: np.ndarray
    common_max: np.ndarray  # by block, what an item gets from the words that aren't telling
    longest: int  # words of the longest of all items, also of other indexes
    words: list[np.ndarray]
    question_words: list[int]

    @classmethod
    def of(cls, items: list[tuple[int | None, str]], terms: np.ndarray, weights: np.ndarray, mean_words: float, longest: int) -> "ItemIndex":
        """Index items of (id, text) that all have words; ``weights`` has the weight of each of the sorted ``terms``."""
        hashes, at = _item_words(pa.array([text for _, text in items], pa.string()))
        own = [(item, text, hashes[a:b]) for (item, text), a, b in zip(items, at[:-1], at[1:])]
        own.sort(key=lambda x: len(x[2]))  # items of similar length have similar impacts, which makes bounds tight
        counted = [np.unique(np.searchsorted(terms, h), return_counts=True) for _, _, h in own]
        item, term, n = np.repeat(np.arange(len(own)), [len(x) for x, _ in counted]), *(np.concatenate(x) for x in zip(*counted))
        size = np.array([len(h) for _, _, h in own])
        impact = weights[term] * n * (K1 + 1) / (n + K1 * (1 - B + B * size[item] / mean_words))
        impact = impact / np.maximum(np.bincount(item, impact), 1e-9)[item]

        order = np.lexsort((item, term))
        item, term, impact = item[order], term[order], impact[order]
        blocks = -(-len(own) // BLOCK)
        entries, start = np.unique(term * blocks + item // BLOCK, return_index=True)
        bounds = np.searchsorted(term, np.arange(len(terms) + 1))
        telling, sums = np.ones(len(terms), bool), np.zeros(blocks * BLOCK)
        for k in np.argsort(bounds[:-1] - bounds[1:], kind="stable"):  # the common words, while no item gets much from them
            who, adds = item[bounds[k] : bounds[k + 1]], impact[bounds[k] : bounds[k + 1]]
            if (sums[who] + adds).max(initial=0) < COMMON_SHARE:
                sums[who] += adds
                telling[k] = False
        questions = _item_words(pa.array([_question(text) for _, text, _ in own], pa.string()))[1]
        return cls(
            [x for x, _, _ in own], terms, entries, np.maximum.reduceat(impact, start), np.append(start, len(item)), item, impact, telling,
            sums.reshape(-1, BLOCK).max(axis=1), longest, [h for _, _, h in own], np.diff(questions).tolist(),
        )

    def search(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word, item, score) of all passages of the texts that reach the threshold for an item."""
        text, start, end = windows(at, self.longest)
        term = np.searchsorted(self.terms, hashes)
        term[self.terms[np.minimum(term, len(self.terms) - 1)] != hashes] = -1
        known = np.flatnonzero(term >= 0)
        telling = known[self.telling[term[known]]]
        some = np.flatnonzero(np.searchsorted(telling, end) > np.searchsorted(telling, start))
        blocks = len(self.common_max)
        many = max(1, BOUNDS // blocks)
        for k in range(0, len(some), many):
            chunk = some[k : k + many]
            passage, word = self._terms(telling, term, start[chunk], end[chunk])
            first, last = np.searchsorted(self.entries, word * blocks), np.searchsorted(self.entries, (word + 1) * blocks)
            entry, which = _ranges(first, last)
            bound = np.bincount(passage[which] * blocks + self.entries[entry] % blocks, self.entry_max[entry], len(chunk) * blocks).reshape(-1, blocks)
            hopeful, block = np.nonzero(bound + self.common_max >= MIN_SCORE - 1e-9)
            for p in range(0, len(hopeful), many):
                for passage, item, score in zip(*self._scores(chunk[hopeful[p : p + many]], block[p : p + many], known, term, start, end)):
                    yield int(text[passage]), int(start[passage] - at[text[passage]]), int(item), float(score)

    def _terms(self, places: np.ndarray, term: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct terms of each passage, of the words at these places."""
        at, which = _ranges(np.searchsorted(places, start), np.searchsorted(places, end))
        return np.divmod(np.unique(which * len(self.terms) + term[places[at]]), len(self.terms))

    def _scores(self, passage, block, known, term, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, item, score) of the items of some blocks that reach the threshold, each for one passage."""
        which, word = self._terms(known, term, start[passage], end[passage])
        wanted = word * len(self.common_max) + block[which]
        entry = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        has = self.entries[entry] == wanted
        posting, of = _ranges(self.entry_start[entry[has]], self.entry_start[entry[has] + 1])
        score = np.bincount(which[has][of] * BLOCK + self.items[posting] % BLOCK, self.impacts[posting], len(passage) * BLOCK)
        found = np.flatnonzero(score >= MIN_SCORE)
        return passage[found // BLOCK], block[found // BLOCK] * BLOCK + found % BLOCK, score[found]

    def leaks(self, texts: pa.Array) -> list[tuple[int, int | None, int, float, float | None, float | None]]:
        """(text, item id, first word of the passage, score, question and answer overlap) of the verified items."""
        hashes, at = _item_words(texts)
        found: dict[tuple[int, int], tuple] = {}
        for text, start, item, score in self.search(hashes, at):
            if (text, item) not in found:
                passage = hashes[at[text] + start : min(at[text] + start + 2 * self.longest, at[text + 1])]
                parts = overlaps(self.words[item], self.question_words[item], passage)
                if all(x is None or x >= least for x, least in zip(parts, (MIN_QUESTION, MIN_ANSWER))):
                    found[text, item] = (text, self.ids[item], start, score, *parts)
        return list(found.values())


def overlaps(item: np.ndarray, question_words: int, passage: np.ndarray) -> list[float | None]:
    """Shares of the word sequences of an item's question and of its answer in a passage; null for a part without any.

    The sequences that reach into the answer are the answer's.
    """
    size = min(SEQUENCE, len(item))
    shared = np.isin(sequence_hashes(item, size), sequence_hashes(passage, size))
    cut = max(0, question_words - size + 1)
    return [float(x.mean()) if len(x) else None for x in (shared[:cut], shared[cut:])]


def _question(text: str) -> str:
    """The text before its last sentence, which is the answer; a single sentence is all question."""
    ends = [m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]
    return text[: ends[-1]] if ends else text


@lru_cache(maxsize=4)
def _opened(path: str) -> ItemIndex:
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        return pickle.loads(file.read())


def index_items(items: DataFrame, index_bytes: int = INDEX_BYTES) -> list[str]:
    """Write indexes of all ``items`` (item_id, text), each of about ``index_bytes`` of text, and return their paths.

    Null and empty texts match nothing. Rows that repeat are indexed once.
    """
    folder = new_folder(items.sparkSession, "items")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at = _item_words(batch["text"])
            terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(at)), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "text", "n_words", "terms"])

    items = staged(items.where("text is not null").distinct().mapInArrow(count, "item_id long, text string, n_words long, terms array<long>").where("n_words > 0"))
    n_items, size, mean_words, longest = items.agg(F.count("*"), F.sum(F.octet_length("text")), F.avg("n_words"), F.max("n_words")).first()
    if not n_items:
        return []
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(-(-size // index_bytes))))
    terms = items.select("part", F.explode("terms").alias("term")).groupBy("part", "term").count()
    weighted = terms.join(terms.groupBy("term").agg(F.sum("count").alias("among")), "term").select(F.col("part").alias("index"), "term", "among")

    def build(own: pa.Table, terms: pa.Table) -> pa.Table:
        among, term = terms["among"].to_numpy(), terms["term"].to_numpy().view(np.uint64)
        order = np.argsort(term)
        weights = np.log1p((n_items - among[order] + 0.5) / (among[order] + 0.5))
        texts = sorted(zip(own["item_id"].to_pylist(), own["text"].to_pylist()), key=str)
        path = f"{folder}/part-{own['part'][0].as_py()}"
        write_file(path, [pickle.dumps(ItemIndex.of(texts, term[order], weights, mean_words, longest))])
        return pa.table({"path": [path]})

    parts = items.select("part", "item_id", "text").groupBy("part").cogroup(weighted.groupBy("index"))
    return sorted(x.path for x in parts.applyInArrow(build, "path string").collect())


def leaked_items(docs: DataFrame, items: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Which test items the texts of ``docs`` contain.

    Returns one row per document row and item: doc_id, item_id, first_word of the passage (from 0), score (share of
    the item's own BM25 score), question_overlap and answer_overlap (shares of the word sequences; null where the
    item has no such part). Null and empty texts contain nothing; documents without a leak have no row.
    """
    fields = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"
    names, paths = [x.split()[0] for x in fields.split(", ")], index_items(items, index_bytes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in paths:
                for some in slices(batch):
                    if rows := _opened(path).leaks(some["text"]):
                        text, item, *rest = zip(*rows)
                        columns = [some["doc_id"].take(pa.array(text)), pa.array(item, pa.int64()), pa.array(rest[0], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns + [pa.array(x, pa.float64()) for x in rest[1:]], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(find, fields)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a test item; the columns stay as they were.

    Rows with a null or empty text stay, and so do all where no item has words.
    """
    paths = index_items(items)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in paths:
                kept = []
                for some in slices(batch):
                    leaking = np.zeros(some.num_rows, bool)
                    leaking[[x[0] for x in _opened(path).leaks(some["text"])]] = True
                    kept.append(some.filter(pa.array(~leaking)))
                batch = pa.Table.from_batches(kept, batch.schema).combine_chunks().to_batches()[0] if sum(map(len, kept)) else batch.slice(0, 0)
            yield batch

    return docs.mapInArrow(clean, docs.schema)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain which items of the benchmark."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
