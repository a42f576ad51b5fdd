"""Recognizing the language of documents with a small recurrent network over bytes.

A gated recurrent unit reads each word's bytes forwards, another backwards, and both together label every byte with a
probability for each language. A document's probabilities are the mean over all its bytes. The network starts anew at
each word, so a word always gives the same labels and a task runs the network once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.textbatch import LOWER, slices, span_hashes, text_bytes, word_spans

#: Labelled documents that the network learns from, about so many for each language.
TRAINING_DOCS = 200
HIDDEN = 16
#: Longer words are read in parts of so many bytes.
WORD_BYTES = 32
STEPS, BATCH, RATE = 400, 256, 0.02
CACHED_WORDS = 1_000_000
UNKNOWN = "und"

#: Words are runs of ASCII letters and of anything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word or part of a long word, and the number of them before each text and in all."""
    starts, ends, _ = word_spans(data, offsets, LETTERS)
    parts = -(-(ends - starts) // WORD_BYTES)
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * WORD_BYTES, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + WORD_BYTES)
    return starts, ends, np.searchsorted(starts, offsets)


def _bytes_of(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words as rows of equal length, read forwards and backwards; what follows a word is any byte."""
    steps = np.arange(lengths.max())
    last = (starts + lengths - 1)[:, None]
    return LOWER[data[np.minimum(starts[:, None] + steps, last)]], LOWER[data[np.maximum(last - steps, starts[:, None])]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The bidirectional network; ``weights`` holds, per direction, input table, recurrent matrix, and the output layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        scale = 1 / np.sqrt(HIDDEN)
        shapes = [(256, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN)] * 2 + [(2 * HIDDEN, len(languages)), (1, len(languages))]
        self.weights = [rng.uniform(-scale, scale, shape).astype(np.float32) for shape in shapes]

    @staticmethod
    def _run(table: np.ndarray, matrix: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states after each byte, and what training needs of each step."""
        h = np.zeros((len(rows), HIDDEN), np.float32)
        states, steps = np.empty((*rows.shape, HIDDEN), np.float32), []
        for t in range(rows.shape[1]):
            x, u = table[rows[:, t]], h @ matrix
            gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
            steps.append((h, keep, reset, new, u[:, 2 * HIDDEN :]))
            h = new + keep * (h - new)
            states[:, t] = h
        return states, steps

    @staticmethod
    def _back(matrix: np.ndarray, rows: np.ndarray, steps: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of input table and recurrent matrix from those of the hidden states, back through time."""
        table_grad, matrix_grad = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(matrix)
        after = np.zeros((len(rows), HIDDEN), np.float32)
        for t in reversed(range(rows.shape[1])):
            h, keep, reset, new, u = steps[t]
            d = grad[:, t] + after
            d_new = d * (1 - keep) * (1 - new * new)
            d_keep = d * (h - new) * keep * (1 - keep)
            d_reset = d_new * u * reset * (1 - reset)
            np.add.at(table_grad, rows[:, t], np.hstack([d_keep, d_reset, d_new]))
            d_u = np.hstack([d_keep, d_reset, d_new * reset])
            matrix_grad += h.T @ d_u
            after = d * keep + d_u @ matrix.T
        return table_grad, matrix_grad

    def _label(self, forwards, backwards, lengths):
        """Probabilities for each byte of each word, hidden states, and the training state."""
        ahead, a = self._run(*self.weights[0:2], forwards)
        behind, b = self._run(*self.weights[2:4], backwards)
        mirror = np.maximum(lengths[:, None] - 1 - np.arange(forwards.shape[1]), 0)[:, :, None]
        both = np.concatenate([ahead, np.take_along_axis(behind, mirror, axis=1)], axis=2)
        raw = both @ self.weights[4] + self.weights[5]
        odds = np.exp(raw - raw.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), both, (a, b, mirror)

    def word_sums(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each word, the sum of its bytes' probabilities."""
        out = np.empty((len(starts), len(self.languages)), np.float32)
        order = np.argsort(lengths, kind="stable")  # words of similar length together need little padding
        for k in range(0, len(order), 4096):
            some = order[k : k + 4096]
            labels, _, _ = self._label(*_bytes_of(data, starts[some], lengths[some]), lengths[some])
            labels *= (np.arange(labels.shape[1]) < lengths[some][:, None])[:, :, None]
            out[some] = labels.sum(axis=1)
        return out

    def train(self, texts: list[str], languages: list[str], seed: int = 1) -> None:
        """Learn from words drawn at random from labelled texts, each language as often, with Adam."""
        rng = np.random.default_rng(seed)
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        starts, ends, at = word_parts(data, offsets)
        label = np.repeat([self.languages.index(x) for x in languages], np.diff(at))
        of_language = [x for x in (np.flatnonzero(label == k) for k in range(len(self.languages))) if len(x)]
        if not of_language:
            return
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1):
            some = np.concatenate([rng.choice(x, -(-BATCH // len(of_language))) for x in of_language])
            rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, m, v in zip(self.weights, self._gradients(data, starts[some], (ends - starts)[some], label[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)

    def _gradients(self, data, starts, lengths, label) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes of the words."""
        forwards, backwards = _bytes_of(data, starts, lengths)
        grad, both, (a, b, mirror) = self._label(forwards, backwards, lengths)
        grad[np.arange(len(label)), :, label] -= 1
        real = (np.arange(grad.shape[1]) < lengths[:, None])[:, :, None]
        grad *= real / lengths.sum()
        hidden = grad @ self.weights[4].T
        behind = np.take_along_axis(hidden[:, :, HIDDEN:], mirror, axis=1) * real
        ahead = self._back(self.weights[1], forwards, a, hidden[:, :, :HIDDEN])
        flat = both.reshape(-1, 2 * HIDDEN).T @ grad.reshape(-1, grad.shape[2])
        return [*ahead, *self._back(self.weights[3], backwards, b, behind), flat, grad.sum(axis=(0, 1))[None]]


class Recognizer:
    """Applies a network to text columns and remembers the words it met."""

    def __init__(self, network: Network):
        self.network = network
        self.known, self.sums = np.empty(0, np.uint64), np.empty((0, len(network.languages)), np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text, zeros where it has nothing to read."""
        data, offsets = text_bytes(texts)
        starts, ends, at = word_parts(data, offsets)
        unique, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known, self.sums = self.known[:0], self.sums[:0]
        place = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != unique
        if new.any():
            some = first[new]
            sums = self.network.word_sums(data, starts[some], (ends - starts)[some])
            self.known, self.sums = np.insert(self.known, place[new], unique[new]), np.insert(self.sums, place[new], sums, axis=0)
            place = np.searchsorted(self.known, unique)
        total, size = np.zeros((len(at), len(self.network.languages))), np.append(0, np.cumsum(ends - starts))[at]
        for k in range(total.shape[1]):
            total[:, k] = np.append(0, np.cumsum(self.sums[place, k][which], dtype=np.float64))[at]
        return np.diff(total, axis=0) / np.maximum(np.diff(size), 1)[:, None]


def learn_languages(labelled: DataFrame) -> Network:
    """Train on ``labelled`` (text, lang): about ``TRAINING_DOCS`` documents of each language, drawn at random.

    Rows without text or language are left out. Without any row, the network knows no language.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    rows = labelled.sampleBy("lang", {k: min(1.0, TRAINING_DOCS / n) for k, n in counts.items()}, seed=1).collect() if counts else []
    network = Network(sorted({x.lang for x in rows}))
    if rows:
        network.train([x.text for x in rows], [x.lang for x in rows])
    return network


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language.

    lang_pred is ``und`` and score 0 where a text is null or has no letter. All rows of ``docs`` stay, and all
    columns but those that are named lang_pred, score or has_letter, which give way to the new ones.
    """
    docs = docs.drop("lang_pred", "score", "has_letter")
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights
    languages = pa.array([*network.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognizer = Recognizer(shared.value)
        for batch in batches:
            for some in slices(batch):
                readable = some["has_letter"].to_numpy(zero_copy_only=False) & bool(network_size)
                share = recognizer.probabilities(some["text"]) if network_size else np.zeros((some.num_rows, 1))
                best = np.where(readable, share.argmax(axis=1), network_size)
                columns = [some[name] for name in some.schema.names if name != "has_letter"]
                score = pa.array(np.where(readable, np.minimum(share.max(axis=1), 1.0), 0.0))
                yield pa.RecordBatch.from_arrays([*columns, languages.take(pa.array(best)), score], names)

    names, network_size = [*docs.columns, "lang_pred", "score"], len(network.languages)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.withColumn("has_letter", _has_letter()).mapInArrow(predict, schema)


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told; the columns stay as they were.

    Where no row of ``labelled`` has a language, only the rows without letters go.
    """
    network = learn_languages(labelled)
    if not network.languages:
        return docs.where(_has_letter())
    numbered = {name: "text" if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)}  # can't clash
    known = predict_languages(docs.withColumnsRenamed(numbered), network).where(F.col("lang_pred") != UNKNOWN)
    return known.select(*[F.col(new).alias(name) for name, new in numbered.items()])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; held_out marks the others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return predict_languages(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
