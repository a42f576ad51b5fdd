"""Which tokens of two tokenizers stand for the same stretches of text, over whole collections.

Where tokens of both tokenizers end at the same byte, the text is cut into groups, and the last tokens of a group are
linked. Most groups are one token of either side with the same bytes. An array from the first tokenizer's ids to the
other's tells them at once, and they are counted in vectors as long as the vocabulary. Only the pairs of all other
groups are shuffled. To bring the counts back to the documents, the most frequent pairs are broadcast (a fixed number),
and the rare ones are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import written
from playledger.llm.textbatch import slices, text_bytes
from playledger.llm.tokenize import PieceEncoder, tokenizer_file

#: Pairs whose counts every worker gets; 12 bytes each.
COMMON_PAIRS = 1 << 19
#: Different pairs that a task gathers before it passes their counts on.
GATHERED_PAIRS = 1 << 20
_NONE = np.iinfo(np.uint16).max


class SentencePieces(PieceEncoder):
    """Encodes text columns that start with a space with a SentencePiece model that adds this space itself.

    No piece of such a model has a space after another character, so texts are cut before the spaces that follow one.
    A stretch whose pieces don't spell its bytes gets the single id ``UNFIT``.
    """

    UNFIT = _NONE

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = sentencepiece_bytes(self.model)
        if len(self.bytes) >= self.UNFIT or any(b" " in x.lstrip(b" ") for x in self.bytes):
            raise ValueError("the model's pieces don't allow cutting texts at spaces")
        self.kind, self.marks = np.uint16, []
        self._forget()

    @staticmethod
    def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        first[1:-1] |= (data[1:] == 0x20) & (data[:-1] != 0x20)
        return np.flatnonzero(first[:-1])

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        alone = self.model.piece_to_id("▁")
        ids = [x or [alone] for x in self.model.encode([x[1:] for x in pieces], num_threads=1)]
        ids = [x if b"".join([self.bytes[k] for k in x]) == text.encode() else [self.UNFIT] for x, text in zip(ids, pieces)]
        self._remember(hashes, self._flat(ids), np.fromiter(map(len, ids), np.int64, len(ids)))


def sentencepiece_bytes(model) -> list[bytes]:
    """What each id of a SentencePiece model stands for; control tokens stand for nothing."""
    return [
        bytes([int(model.id_to_piece(k)[1:-1], 16)]) if model.is_byte(k)
        else b"" if model.is_control(k) or model.is_unknown(k)
        else model.id_to_piece(k).replace("▁", " ").encode()
        for k in range(model.vocab_size())
    ]


def byte_level_bytes(tokenizer) -> list[bytes]:
    """What each id of a byte-level tokenizer stands for.

    Such vocabularies write visible Latin-1 characters as themselves, and the other bytes, in order, as the characters
    from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [k for k in range(256) if k not in visible]
    byte = {chr(k): k for k in visible} | {chr(0x100 + k): x for k, x in enumerate(hidden)}
    names = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in name) for name in names]


def same_bytes(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """For each id of the first vocabulary the id of the second with the same bytes, or ``_NONE``.

    Where several have them, the last is taken: single bytes come before written pieces.
    """
    by_bytes = {x: k for k, x in enumerate(second) if x}
    return np.array([by_bytes.get(x, _NONE) for x in first], np.int64)


def _labels(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal digits with room for a separator, and its number of digits."""
    digits = np.array([str(k).encode() for k in range(size)])
    width = digits.dtype.itemsize
    table = np.zeros((size, width + 1), np.uint8)
    table[:, :width] = digits.view(np.uint8).reshape(size, width)
    return table, np.char.str_len(digits)


class Aligner:
    """Aligns text columns; one for each worker process."""

    _open: dict[tuple, "Aligner"] = {}

    def __init__(self, byte_level: str, pieces: str):
        self.first, self.second = PieceEncoder.of(byte_level, True), SentencePieces.of(pieces)
        names = byte_level_bytes(self.first.tokenizer)
        self.length_a = np.array([len(x) for x in names])
        self.length_b = np.array([len(x) for x in self.second.bytes])
        self.same = same_bytes(names, self.second.bytes)
        self.labels, self.digits = _labels(max(len(self.length_a), len(self.length_b)))

    @classmethod
    def of(cls, *files: str) -> "Aligner":
        if files not in cls._open:
            cls._open[files] = cls(*files)
        return cls._open[files]

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """For each text: n_a, n_b, n_groups, digest; and for all of them in order: a and b of each link."""
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        a, at_a = self.first.encode(texts)
        b, at_b = self.second.encode(texts)
        unfit = np.unique(np.searchsorted(at_b, np.flatnonzero(b == SentencePieces.UNFIT), "right") - 1)
        if len(unfit):
            fits = np.ones(len(texts), bool)
            fits[unfit] = False
            (a, at_a), (b, at_b) = _without(a, at_a, fits), _without(b, at_b, fits)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        if end_a[-1:].tolist() != end_b[-1:].tolist():
            raise ValueError("the tokenizers disagree on the length of a text that both can spell")
        last_b = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[last_b] == end_a) if len(a) else np.empty(0, np.int64)
        last_b = last_b[last_a]
        groups = np.searchsorted(last_a, at_a)
        return {
            "n_a": np.diff(at_a), "n_b": np.diff(at_b), "at": groups, "a": a[last_a].astype(np.int64), "b": b[last_b].astype(np.int64),
            "digest": self._digests(a, b, last_a, last_b, at_a + at_b),
        }

    def _digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, at: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups as ``a,a|b;a|b,b``: all ids in that order, each with the separator behind it."""
        ids, separators = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        b_before = np.concatenate([[0], last_b + 1])  # by group
        place_a = np.arange(len(a)) + b_before[np.searchsorted(last_a, np.arange(len(a)))]
        place_b = np.arange(len(b)) + (last_a + 1)[np.searchsorted(last_b, np.arange(len(b)))]
        ids[place_a], ids[place_b] = a, b
        separators[place_a[last_a]], separators[place_b[last_b]] = ord("|"), ord(";")
        rows, digits = self.labels[ids], self.digits[ids]
        rows[np.arange(len(ids)), digits] = separators
        text = memoryview(rows[np.arange(rows.shape[1]) <= digits[:, None]])
        ends = np.concatenate([[0], np.cumsum(digits + 1)])[at].tolist()
        return [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends[:-1], ends[1:])]


def _without(ids: np.ndarray, at: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts that fit; the others have none."""
    n = np.diff(at)
    return ids[np.repeat(fits, n)], np.concatenate([[0], np.cumsum(n * fits)])


_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align every whole text of ``docs`` by a byte-level tokenizer file and a SentencePiece model.

    Returns row (a number of its own), doc_id, n_a, n_b, n_groups, groups_sha256, and the text's different linked
    pairs (the first id times 2^32, and the second) with how often each occurs. Texts that are null or empty, or that
    the second model can't spell, have no tokens. Rows that share a doc_id are aligned each for itself.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(byte_level, pieces)
        for batch in batches:
            for rows in slices(batch):
                x = aligner.align(rows["text"])
                text = np.repeat(np.arange(rows.num_rows), np.diff(x["at"]))
                pair = x["a"] << 32 | x["b"]
                order = np.lexsort((pair, text))
                pair, text = pair[order], text[order]
                new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[: len(pair)])
                times = np.diff(np.append(new, len(pair))).astype(np.int32)
                at = pa.array(np.searchsorted(text[new], np.arange(rows.num_rows + 1)), pa.int32())
                columns = [rows["row"], rows["doc_id"], *(pa.array(x[k], pa.int64()) for k in ("n_a", "n_b")), pa.array(np.diff(x["at"]), pa.int64())]
                columns += [pa.array(x["digest"], pa.string()), pa.ListArray.from_arrays(at, pair[new]), pa.ListArray.from_arrays(at, times)]
                yield pa.RecordBatch.from_arrays(columns, [k.split()[0] for k in _ALIGNED.split(", ")])

    plain = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(align, _ALIGNED)


def count_pairs(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How many links of all documents hold each pair: pair, n.

    Pairs with the same bytes are counted in one vector per task; the others are added up within each task, and then
    by pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = Aligner.of(byte_level, pieces).same
        regular, held, size = np.zeros(len(same), np.int64), [], 0

        def rows(pair: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

        for batch in batches:
            pair, n = (batch[k].flatten().to_numpy().astype(np.int64) for k in ("pairs", "times"))
            a = pair >> 32
            alike = same[a] == pair & 0xFFFFFFFF
            np.add.at(regular, a[alike], n[alike])
            held.append(_summed(pair[~alike], n[~alike]))
            size += len(held[-1][0])
            if size >= GATHERED_PAIRS:
                held = [_summed(*(np.concatenate(x) for x in zip(*held)))]
                size = len(held[0][0])
                if size >= GATHERED_PAIRS // 2:
                    yield rows(*held.pop())
                    size = 0
        if held:
            yield rows(*_summed(*(np.concatenate(x) for x in zip(*held))))
        found = np.flatnonzero(regular)
        yield rows(found << 32 | same[found], regular[found])

    return aligned.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _summed(pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pair, kind="stable")
    pair, n = pair[order], n[order]
    new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    return pair[new], np.add.reduceat(n, new) if len(new) else n


def link_strength(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """For each aligned document, how well its links agree with those of all documents.

    Returns the columns of ``aligned`` but for its pairs, and n_best (links whose count is the highest of their second
    id, ties included) and count_sum (over its links). Counts of at most ``common_pairs`` pairs are broadcast.
    """
    spark = aligned.sparkSession
    best = counts.groupBy((F.col("pair") % (1 << 32)).alias("b")).agg(F.max("n").alias("n")).toArrow().to_pandas()  # a row for each id at most
    highest = np.zeros(int(best.b.max()) + 1 if len(best) else 1, np.int64)
    highest[best.b] = best.n
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().toPandas().sort_values("power", ascending=False)
    fits = sizes.power[sizes["count"].cumsum() <= common_pairs]
    least = 1 << int(fits.min()) if len(fits) else 1 << 62
    common = counts.where(F.col("n") >= least).toArrow().to_pandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((common.pair.to_numpy(np.int64), common.n.to_numpy(np.int64), highest))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, top = shared.value
        for batch in batches:
            pair, times = (batch[k].flatten().to_numpy().astype(np.int64) for k in ("pairs", "times"))
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["pairs"]).to_numpy())
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            n = np.where(known, counted[at] if len(pairs) else 0, 0)
            totals = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(totals[0], row, times * (known & (n == top[pair & 0xFFFFFFFF])))
            np.add.at(totals[1], row, times * n)
            rest = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in names), *map(pa.array, totals), *(pa.ListArray.from_arrays(rest, x[~known]) for x in (pair, times, top[pair & 0xFFFFFFFF]))],
                [*names, "n_best", "count_sum", "pairs", "times", "tops"],
            )

    names = [k for k in aligned.columns if k not in ("pairs", "times")]
    schema = aligned.select(names).schema.simpleString()[7:-1].replace(":", " ") + ", n_best long, count_sum long, pairs array<long>, times array<long>, tops array<long>"
    found = aligned.mapInArrow(add_up, schema)
    if least == 1:
        return found.drop("pairs", "times", "tops")
    found = written(found, "links")
    rare = found.select("row", F.inline(F.arrays_zip("pairs", "times", "tops"))).toDF("row", "pair", "times", "top")
    rare = rare.join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
    )
    added = {k: F.col(k) + F.coalesce(more, F.lit(0)) for k, more in (("n_best", "more_best"), ("count_sum", "more_sum"))}
    return found.join(rare, "row", "left").select(*names, *(x.alias(k) for k, x in added.items()))


def aligned_documents(spark: SparkSession, sf_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its links are in the collection.

    By default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    files = byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model")
    aligned = written(align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files), "aligned")
    found = link_strength(aligned, written(count_pairs(aligned, *files), "pairs"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
