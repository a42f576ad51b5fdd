"""Scoring documents with an interpolated modified Kneser-Ney model of the collection itself, of two or three words.

A word's number is its place among all distinct words, frequent ones first, so most numbers are small and take little
space. Only the words themselves are looked up in files that workers map into memory.

Longer sequences are counted and scored where they are shuffled to, in ranges of their middle word and then their first
one. All that a probability needs of pairs and triples lies in the same range, so a task reads one file and no more. A
very frequent middle word fills several ranges; what follows it is then added up in a file of its own.

Every text starts with unseen marks, so its first words have a context too. Only the longest sequences are counted as
they occur; for a shorter one counts, as Kneser and Ney have it, how many different words precede it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.shared import mapped, new_folder, open_store, write_file
from playledger.llm.textbatch import slices, words

#: Words that a probability depends on, its own included.
ORDER = 3
#: Text that makes one file of counts, about.
SHARD_BYTES = 16 << 20
#: Numbers that a task gathers before it counts them and passes them on.
HELD = 4 << 20
#: Files that a task keeps mapped at once.
MAPPED = 4096
#: Words whose numbers of predecessors share a file.
BLOCK = 1 << 20
#: What ends every text, counted as a word. No text holds it, as it isn't a hash of any word that occurs.
END = np.uint64(0x5EED0FE4DD0C0001)

# Counts of numbers. Kind -1 has how many triples and how many pairs have a count of 1, 2, 3 and 4. Kind 0 has how many words
# precede a word, by block of words, and kind 1 what follows a frequent word, whose number is the shard.
_PART = "kind long, shard long, numbers binary, counts binary"
_KINDS = pa.schema([("kind", pa.int64()), ("shard", pa.int64()), ("numbers", pa.binary()), ("counts", pa.binary())])

# Sequences of words, and of each its count or its document among those that the task ``source`` holds at once.
_SEQUENCES = "source long, shard long, seconds binary, firsts binary, thirds binary, others binary"
_COLUMNS = pa.schema([("source", pa.int64()), ("shard", pa.int64()), *((x, pa.binary()) for x in ("seconds", "firsts", "thirds", "others"))])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text's tokens start and the last end."""
    hashes, at = words(texts)
    return np.insert(hashes, at[1:], END), at + np.arange(len(at))


def _before(values: np.ndarray, at: np.ndarray, start) -> np.ndarray:
    """What stands before each token in its text, ``start`` for the first one."""
    out = np.append(values[:1], values[:-1])
    out[at[:-1]] = start
    return out


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on, compressed. The high ones are mostly zeros."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), 1)


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _joined(rows: pa.Table, name: str, kind: str, rising: bool = False) -> np.ndarray:
    """The numbers that the rows hold in planes of bytes; rising ones are stored as differences."""
    found = (_numbers(data, kind) for data in rows[name].to_pylist())
    return np.concatenate([np.empty(0, kind), *(np.cumsum(x, dtype=kind) if rising else x for x in found)])


def _differences(numbers: np.ndarray) -> np.ndarray:
    return np.diff(numbers.astype("<u8"), prepend=np.uint64(0))


def _summed(numbers: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, and the sum of the counts of each."""
    if counts is None:
        return np.unique(numbers, return_counts=True)
    order = np.argsort(numbers)
    numbers, counts = numbers[order], counts[order]
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])) if len(numbers) else np.empty(0, np.int64)
    return numbers[first], np.add.reduceat(counts, first) if len(first) else counts


def _runs(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard and where its numbers lie; shards rise."""
    ids, first = np.unique(shard, return_index=True)
    yield from zip(ids.tolist(), map(slice, first, np.append(first[1:], len(shard))))


def _parts(numbers: np.ndarray, counts: np.ndarray, shard: np.ndarray, kind: int = 0) -> pa.RecordBatch:
    """A row per shard; ``numbers`` are distinct and rise, and so does ``shard``."""
    rows = [(kind, k, _planes(_differences(numbers[run])), _planes(counts[run].astype("<u8"))) for k, run in _runs(shard)]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [()] * 4, _KINDS.types)], schema=_KINDS)


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _summed(_joined(rows, "numbers", "<u8", rising=True), _joined(rows, "counts", "<u8").astype(np.int64))


def _gathered(numbers: Iterator[np.ndarray], shard_of) -> Iterator[pa.RecordBatch]:
    """Count numbers as they come and pass them on by shard."""
    held: list[np.ndarray] = []
    for some in numbers:
        held.append(some)
        if sum(map(len, held)) >= HELD:
            distinct, n = _summed(np.concatenate(held))
            held = []
            yield _parts(distinct, n, shard_of(distinct))
    if held:
        distinct, n = _summed(np.concatenate(held))
        yield _parts(distinct, n, shard_of(distinct))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slices(batch)


def discounts(n: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, from how many counts are 1, 2, 3 and 4."""
    out = np.array([0, 0.5, 1.0, 1.5])
    if min(n) > 0:
        y = n[0] / (n[0] + 2 * n[1])
        out[1:] = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.clip(out, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _mixed(p: np.ndarray, counts: np.ndarray, total: np.ndarray, spare: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Discounted counts of sequences, with what the discounts spare shared out by ``p``; ``p`` itself where the context is new."""
    own = np.maximum(counts - taken[np.minimum(counts, 3).astype(np.int64)], 0)
    return np.where(total > 0, (own + spare * p) / np.maximum(total, 1), p)


def _level(counts: np.ndarray) -> np.ndarray:
    """0 to 63, lower for larger counts; counts of one level differ by less than a factor of two."""
    return 64 - np.frexp(counts.astype(np.float64))[1]


def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted number among the sorted known ones, and their length for those that aren't there."""
    at = np.searchsorted(known, wanted)
    return np.where(np.append(known, ~np.uint64(0))[at] == wanted, at, len(known)).astype(np.uint64)


def _row(source: int, shard: int, *columns: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((source, shard, *columns), _COLUMNS.types)], schema=_COLUMNS)


def _packed(pairs: np.ndarray, width: np.uint64) -> tuple[bytes, bytes]:
    """Sorted pairs as steps from one to the next: of their higher part, and of the lower one as long as the higher stays."""
    high = pairs // width
    low = (pairs - high * width).astype("<u4")
    steps = np.diff(high, prepend=np.uint64(0)).astype("<u4")
    return _planes(steps), _planes(np.where(steps > 0, low, np.diff(low, prepend=low.dtype.type(0))))


def _unpacked(high: bytes, low: bytes, width: np.uint64) -> np.ndarray:
    steps, lows = _numbers(high, "<u4"), _numbers(low, "<u4").astype(np.uint64)
    sums, new = np.cumsum(lows), steps > 0
    new[:1] = True
    first = np.flatnonzero(new)
    lows = sums - np.repeat((sums - lows)[first], np.diff(first, append=len(steps)))
    return np.cumsum(steps, dtype=np.uint64) * width + lows


def _write_arrow(uri: str, rows: pa.RecordBatch) -> None:
    write_file(uri, [_arrow(rows)])


def _arrow(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _read_row(uri: str) -> dict:
    store, path = open_store(uri)
    with store.open_input_stream(path) as source:
        return pa.ipc.open_stream(source).read_all().to_pylist()[0]


@dataclass
class Model:
    """Where the counts lie, and the few numbers that all scores need. Arrays are mapped when first used."""

    folder: str
    shards: int
    order: int = ORDER
    texts: int = 0
    sizes: np.ndarray | None = None  # distinct words by level of their count and shard
    totals: np.ndarray | None = None  # tokens by level
    cuts: np.ndarray | None = None  # the first pair of each range but the first
    files: frozenset[int] = frozenset()  # ranges that hold triples
    joined: frozenset[int] = frozenset()  # split words that others follow; none follows the end of a text
    n_pairs: int = 0  # distinct pairs of neighbouring words
    triple_discounts: np.ndarray | None = None
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    rest: float = 1.0  # what discounted words leave to unknown ones
    _open: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if self.sizes is None:
            self.sizes, self.totals = np.zeros((64, self.shards), np.int64), np.zeros(64, np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def number_words(self) -> None:
        """Fix the words' numbers, and the ranges of pairs, once ``sizes`` and ``totals`` are known."""
        ends = np.cumsum(self.sizes).reshape(self.sizes.shape)
        self.starts, self.n_words = ends - self.sizes, int(self.sizes.sum())
        self.many = self.n_words - int(self.sizes[63].sum())  # words that occur more than once
        self.start, self.unknown, self.width = self.n_words, self.n_words + 1, np.uint64(self.n_words + 2)
        self.cuts = np.empty(0, np.uint64)
        if self.texts:
            used = self.totals > 0
            number = np.cumsum([0, *self.sizes.sum(axis=1)[used], 1]).astype(np.float64)
            tokens = np.cumsum([0, *self.totals[used], self.texts]).astype(np.float64)
            share = tokens[-1] / self.shards
            at = np.interp(np.arange(1, self.shards) * share, tokens, number)
            second = np.floor(at)
            common = np.interp(second + 1, number, tokens) - np.interp(second, number, tokens) > share / 2
            first = np.where(common, np.interp((at - second) * tokens[-1], tokens, number), 0)
            self.cuts = np.unique(second.astype(np.uint64) * self.width + first.astype(np.uint64))

    def array(self, name: str, kind: str, n: int) -> np.ndarray:
        if name not in self._open:
            if len(self._open) >= MAPPED:
                self._open.pop(next(iter(self._open)))
            self._open[name] = mapped(f"{self.folder}/{name}", kind, n)
        return self._open[name]

    def hash_shard(self, hashes: np.ndarray) -> np.ndarray:
        """Shards are equal ranges of hashes, so together they are one sorted array."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def pair_shard(self, pairs: np.ndarray) -> np.ndarray:
        """Ranges of pairs with about equally many tokens."""
        return np.searchsorted(self.cuts, pairs, "right")

    def split_words(self, shard: int) -> np.ndarray:
        """The words whose pairs lie in this range and in others too."""
        borders = self.cuts[max(shard - 1, 0) : shard + 1]
        return np.unique(borders[borders % self.width > 0] // self.width)

    def word_numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the count of each word."""
        distinct, which = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(distinct), self.unknown, np.uint64), np.zeros(len(distinct), np.int64)
        for k, run in _runs(self.hash_shard(distinct)):
            if n := int(self.sizes[:, k].sum()):
                known = self.array(f"words-{k}", "<u8", n)
                at = np.minimum(np.searchsorted(known, distinct[run]), n - 1)
                here = np.flatnonzero(known[at] == distinct[run])
                at, here = at[here], here + run.start
                counts[here] = self.array(f"word_counts-{k}", "<u8", n)[at]
                numbers[here] = self.starts[_level(counts[here]), k] + self.array(f"places-{k}", "<u4", n)[at]
        return numbers[which], counts[which]

    def sequences(self, numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token the two words before it, as one number with the nearer word first, and the token itself.

        In a model of pairs the token stands for the farther word too, which spreads what follows a frequent word.
        """
        second = _before(numbers, at, self.start)
        return second * self.width + (_before(second, at, self.start) if self.order == 3 else numbers), numbers

    def alone(self, numbers: np.ndarray) -> np.ndarray:
        """The probability of each word where nothing is known of those before it."""
        distinct, which = np.unique(numbers, return_inverse=True)
        ways = (distinct < self.n_words).astype(np.int64)  # one word precedes a word that occurs once
        for k, run in _runs(distinct[: np.searchsorted(distinct, self.many)] // np.uint64(BLOCK)):
            ways[run] = self.array(f"ways-{k}", "<u4", min(BLOCK, self.many - k * BLOCK))[distinct[run] - np.uint64(k * BLOCK)]
        p = self.rest / (self.n_words + 1) + np.maximum(ways - self.word_discounts[np.minimum(ways, 3)], 0) / max(self.n_pairs, 1)
        return p[which]

    def token_scores(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The training count and the log10 probability of every token after those before it, for a few texts."""
        numbers, counts = self.word_numbers(hashes)
        pairs, thirds = self.sequences(numbers, at)
        p, shard = np.empty(len(pairs)), self.pair_shard(pairs)
        for k in np.unique(shard).tolist():
            p[shard == k] = Range(self, k).probabilities(pairs[shard == k], thirds[shard == k])
        return counts, np.log10(p)


def _following(model: Model, pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a middle and a last word, and how many words precede each, or in a model of pairs its count."""
    seconds, which = np.unique(pairs // model.width, return_inverse=True)
    keys, n = _summed(which.astype(np.uint64) * model.width + thirds, counts if model.order == 2 else None)
    return seconds[keys // model.width], keys % model.width, n


class Range:
    """The triples of one range, ready to look up probabilities."""

    def __init__(self, model: Model, shard: int):
        self.model = model
        pairs = thirds = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        if shard in model.files:
            row = _read_row(f"{model.folder}/triples-{shard}")
            pairs, thirds = _unpacked(row["seconds"], row["firsts"], model.width), _numbers(row["thirds"], "<u4").astype(np.uint64)
            counts = _numbers(row["others"], "<u8").astype(np.int64)
        seconds, ends, n = _following(model, pairs, thirds, counts)
        if len(split := model.split_words(shard)):
            own = ~np.isin(seconds, split)
            found = [(seconds[own], ends[own], n[own])]
            for second in model.joined.intersection(split.tolist()):
                row = _read_row(f"{model.folder}/after-{second}")
                ends = np.cumsum(_numbers(row["thirds"], "<u8"))
                found.append((np.full(len(ends), second, np.uint64), ends, _numbers(row["others"], "<u8").astype(np.int64)))
            seconds, ends, n = map(np.concatenate, zip(*found))
        self.after_word = self._counts(seconds, ends, n, model.pair_discounts)
        if model.order == 3:
            self.after_pair = self._counts(pairs, thirds, counts, model.triple_discounts)

    def _counts(self, contexts: np.ndarray, ends: np.ndarray, n: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, ...]:
        """Contexts, the sum of their counts and what the discounts spare of it; sequences and their counts. Zeros stand for new ones."""
        contexts, which = np.unique(contexts, return_inverse=True)
        total, spare = np.bincount(which, n), np.bincount(which, taken[np.minimum(n, 3)])
        keys = which.astype(np.uint64) * self.model.width + ends
        order = np.argsort(keys)
        return contexts, np.append(total, 0), np.append(spare, 0), keys[order], np.append(n[order], 0)

    def _after(self, known: tuple[np.ndarray, ...], contexts: np.ndarray, ends: np.ndarray, p: np.ndarray, taken: np.ndarray) -> np.ndarray:
        own, total, spare, keys, n = known
        at = _find(own, contexts)
        return _mixed(p, n[_find(keys, at * self.model.width + ends)], total[at], spare[at], taken)

    def probabilities(self, pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
        """The probability of each third word after the pair before it."""
        model = self.model
        p = self._after(self.after_word, pairs // model.width, thirds, model.alone(thirds), model.pair_discounts)
        return self._after(self.after_pair, pairs, thirds, p, model.triple_discounts) if model.order == 3 else p


def count_words(texts: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the distinct words of all ``texts`` into files in ``folder``."""
    size, many = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    model = Model(folder, -(-(size or 0) // SHARD_BYTES) or 1, order, texts=many)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _gathered((_tokens(x["text"])[0] for x in _texts(batches)), model.hash_shard)

    def store(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        hashes, counts = _merged(rows)
        level = _level(counts)
        sizes, order = np.bincount(level, minlength=64), np.argsort(level, kind="stable")
        places = np.empty(len(level), "<u4")
        places[order] = np.arange(len(level)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        for name, column in (("words", hashes.astype("<u8")), ("word_counts", counts.astype("<u8")), ("places", places)):
            write_file(f"{folder}/{name}-{shard}", [column.tobytes()])
        totals = np.zeros(64, np.int64)
        np.add.at(totals, level, counts)
        return pa.table({"shard": [shard], "n": [sizes.tolist()], "total": [totals.tolist()]})

    for x in texts.mapInArrow(count, _PART).groupBy("shard").applyInArrow(store, "shard long, n array<long>, total array<long>").collect():
        model.sizes[:, x.shard] = x.n
        model.totals += np.array(x.total)
    model.number_words()
    return model


def _counts_of_counts(shard: int, triples: np.ndarray, pairs: np.ndarray) -> pa.Table:
    n = np.array([(x == k).sum() for x in (triples, pairs) for k in (1, 2, 3, 4)], np.int64)
    return pa.table({"kind": [-1], "shard": [shard], "numbers": [n.tobytes()], "counts": [b""]}, _KINDS)


def _preceded(model: Model, ends: np.ndarray) -> pa.Table:
    """How often each word that occurs more than once is among ``ends``."""
    numbers, n = _summed(ends[ends < model.many])
    return pa.Table.from_batches([_parts(numbers, n, (numbers // np.uint64(BLOCK)).astype(np.int64))])


def count_sequences(texts: DataFrame, model: Model) -> None:
    """Count every three neighbouring words, or two in a model of pairs, into a file for each range."""
    folder, width = model.folder, model.width

    def counted(pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distinct, which = np.unique(pairs, return_inverse=True)
        keys, counts = _summed(which.astype(np.uint64) * width + thirds, counts)
        return distinct[keys // width], keys % width, counts

    def packed(shard: int, pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return _row(0, shard, *_packed(pairs, width), _planes(thirds.astype("<u4")), _planes(counts.astype("<u8")))

    def passed_on(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, thirds, counts = counted(*map(np.concatenate, zip(*held)))
        for k, run in _runs(model.pair_shard(pairs)):
            yield packed(k, pairs[run], thirds[run], counts[run])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for rows in _texts(batches):
            hashes, at = _tokens(rows["text"])
            held.append(model.sequences(model.word_numbers(hashes)[0], at))
            if sum(len(x) for _, x in held) >= HELD:
                yield from passed_on(held)
                held = []
        if held:
            yield from passed_on(held)

    def store(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        pairs = np.concatenate([_unpacked(x.as_py(), y.as_py(), width) for x, y in zip(rows["seconds"], rows["firsts"])])
        pairs, thirds, counts = counted(pairs, _joined(rows, "thirds", "<u4").astype(np.uint64), _joined(rows, "others", "<u8").astype(np.int64))
        _write_arrow(f"{folder}/triples-{shard}", packed(shard, pairs, thirds, counts))
        seconds, ends, n = _following(model, pairs, thirds, counts)
        split = model.split_words(shard)
        whole = ~np.isin(seconds, split)
        out = [_counts_of_counts(shard, counts, n[whole]), _preceded(model, ends[whole])]
        for second in split.tolist():
            own = seconds == second
            out.append(pa.Table.from_batches([_parts(ends[own], n[own], seconds[own].astype(np.int64), 1)]))
        return pa.concat_tables(out)

    def join(rows: pa.Table) -> pa.Table:
        second = rows["shard"][0].as_py()
        ends, n = _merged(rows)
        _write_arrow(f"{folder}/after-{second}", _row(0, second, b"", b"", _planes(_differences(ends)), _planes(n.astype("<u8"))))
        return pa.concat_tables([_counts_of_counts(second, n[:0], n), _preceded(model, ends)])

    def store_ways(rows: pa.Table) -> pa.Table:
        block = rows["shard"][0].as_py()
        numbers, n = _merged(rows)
        ways = np.zeros(min(BLOCK, model.many - block * BLOCK), "<u4")
        ways[numbers - np.uint64(block * BLOCK)] = n
        write_file(f"{folder}/ways-{block}", [ways.tobytes()])
        return pa.table({"n": [[*(int((ways == k).sum()) for k in (1, 2, 3, 4)), int((ways > 2).sum()), int(ways.sum(dtype=np.int64))]]})

    def written(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return found.sparkSession.read.schema(_PART).parquet(f"{folder}/{name}")

    found = written(texts.mapInArrow(count, _SEQUENCES).groupBy("shard").applyInArrow(store, _PART), "found")
    joined = written(found.where("kind = 1").groupBy("shard").applyInArrow(join, _PART), "joined")
    files, others = (x.where("kind = -1").select("shard", "numbers").collect() for x in (found, joined))
    model.files, model.joined = (frozenset(x.shard for x in y) for y in (files, others))
    n = np.sum([np.zeros(8, np.int64), *(np.frombuffer(x.numbers, np.int64) for x in files + others)], axis=0).tolist()
    model.triple_discounts, model.pair_discounts = discounts(n[:4]), discounts(n[4:])

    ways = found.unionByName(joined).where("kind = 0").groupBy("shard").applyInArrow(store_ways, "n array<long>").collect()
    once = model.n_words - model.many
    n = np.sum([[once, 0, 0, 0, 0, once], *(x.n for x in ways)], axis=0)
    model.word_discounts, model.n_pairs = discounts(n[:4].tolist()), int(n[5])
    if model.n_pairs:
        model.rest = float(model.word_discounts[1:] @ n[[0, 1, 4]]) / model.n_pairs


def train_model(docs: DataFrame, order: int = ORDER) -> Model:
    """Count all texts of ``docs``; null counts as empty, and every text has an end.

    ``order`` is 3 for probabilities that depend on the two words before, 2 for one word.
    """
    if order not in (2, 3):
        raise ValueError("a model counts pairs (2) or triples (3) of words")
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    model = count_words(texts, new_folder(docs.sparkSession, "model"), order)
    count_sequences(texts, model)
    return model


_SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and scores of every whole text of ``docs``.

    n_tokens counts words and the end, n_known those that the training texts have, train_tokens all of theirs.
    base_score is the log10 probability by single words with half a count added to each, score that of the model.
    A null or empty text is its end alone; rows that repeat are scored each for itself.

    Every task sends the words of its texts to the ranges that know them, and gets back a sum for each text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # names and sizes of files, no counts
    tokens = int(model.totals.sum())

    def asked(source: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        texts, pairs, thirds, sizes = zip(*held)
        pairs, thirds = np.concatenate(pairs), np.concatenate(thirds)
        text = np.repeat(np.arange(sum(map(len, sizes)), dtype="<u4"), np.concatenate(sizes))
        new = pairs // model.width == model.unknown  # nothing follows an unknown word, so no range is needed
        own = np.bincount(text[new], np.log10(model.alone(thirds[new])), sum(map(len, sizes)))
        texts = pa.Table.from_batches(texts).append_column("score", pa.array(own.astype(np.float64))).combine_chunks()
        yield _row(source, -1 - source, b"", b"", b"", _arrow(texts.to_batches()[0]))
        pairs, thirds, text = pairs[~new], thirds[~new].astype("<u4"), text[~new]
        order = np.argsort(pairs)
        pairs, thirds, text = pairs[order], thirds[order], text[order]
        for k, run in _runs(model.pair_shard(pairs)):
            yield _row(source, k, *_packed(pairs[run], model.width), _planes(thirds[run]), _planes(text[run]))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, source, held = shared.value, TaskContext.get().partitionId() << 32, []
        for rows in _texts(batches):
            hashes, at = _tokens(rows["text"])
            numbers, counts = model.word_numbers(hashes)
            base = np.log10((counts + 0.5) / (tokens + 0.5 * (model.n_words + 1)))
            known, base = (np.add.reduceat(x, at[:-1]) for x in ((counts > 0).astype(np.int64), base))
            texts = pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, (np.diff(at), known, base))], ["doc_id", "n_tokens", "n_known", "base_score"])
            held.append((texts, *model.sequences(numbers, at), np.diff(at)))
            if sum(len(x[1]) for x in held) >= HELD:
                yield from asked(source, held)
                source, held = source + 1, []
        if held:
            yield from asked(source, held)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["shard"] < 0:
                    yield batch.slice(k, 1)
                    continue
                known = known or Range(model, row["shard"])
                pairs, thirds, text = _unpacked(row["seconds"], row["firsts"], model.width), _numbers(row["thirds"], "<u4"), _numbers(row["others"], "<u4")
                sums = np.bincount(text, np.log10(known.probabilities(pairs, thirds.astype(np.uint64))))
                own = np.flatnonzero(sums)
                yield _row(row["source"], row["shard"], b"", b"", _planes(np.diff(own, prepend=0).astype("<u4")), _planes(sums[own].astype("<f8")))

    def add(rows: pa.Table) -> pa.Table:
        first, *answers = np.argsort(rows["shard"].to_numpy()).tolist()
        texts = pa.ipc.open_stream(rows["others"][first].as_py()).read_all()
        score = texts["score"].to_numpy().copy()
        for k in answers:
            score[np.cumsum(_numbers(rows["thirds"][k].as_py(), "<u4"))] += _numbers(rows["others"][k].as_py(), "<f8")
        columns = [texts["doc_id"], texts["n_tokens"], texts["n_known"], pa.array(np.full(len(score), tokens)), texts["base_score"], pa.array(score)]
        return pa.table(columns, names)

    names = ["doc_id", *(x.split()[0] for x in _SCORES.split(", "))]
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    answers = plain.mapInArrow(ask, _SEQUENCES).groupBy("shard").applyInArrow(answer, _SEQUENCES)
    return answers.groupBy("source").applyInArrow(add, "doc_id long, " + _SCORES)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; held_out marks the others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_documents(docs, train_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *(x.split()[0] for x in _SCORES.split(", ")))
