"""Packing documents into fixed-length training sequences with next to no padding.

Every document is cut into full windows and one rest. Rests are packed by minimum bin slack: the longest one opens a
window, and a subset-sum over the lengths that remain finds those that fill it closest to capacity. The sums that can
be reached are the bits of one integer, so adding a length is a shift and an or.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.textbatch import slices
from playledger.llm.tokenize import PieceEncoder, tokenizer_file

CAPACITY = 2048
#: Rests that a task gathers before it packs them. Those that fill no window wait for the next ones, half as many at most.
POOL = 4096


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to ``room`` as it can be, and not above.

    ``counts`` says how many there are of each length. Longer lengths are tried first, and the search ends
    once ``room`` is filled.
    """
    limit = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not reached >> room & 1:  # 1, 2, 4, ... copies at a time make every count
            many = min(many, left)
            steps.append((reached, length, many))
            reached |= reached << length * many & limit
            left -= many
            many *= 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for before, length, many in reversed(steps):
        if not before >> total & 1:
            taken[length] += many
            total -= length * many
    return dict(taken)


class Packer:
    """Packs the documents of one partition; ``rows`` are the pieces whose place is settled."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY):
        self.capacity, self.sequence = capacity, first_sequence
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0
        self.rows: list[tuple] = []

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._keep((doc_id, whole, ids[whole:].copy(), len(ids)))
            if self.waiting >= POOL:
                self._fill(POOL // 2)

    def _fill(self, most: float = float("inf")) -> None:
        """Fill windows to the last id; where none can be, cut a rest for the closest fill while more than ``most`` wait."""
        while self.waiting:
            longest = max(self.rests)
            counts = {length: len(x) for length, x in self.rests.items()}
            counts[longest] -= 1
            taken = best_fill(counts, self.capacity - longest)
            taken[longest] = taken.get(longest, 0) + 1
            gap = self.capacity - sum(length * n for length, n in taken.items())
            if gap and self.waiting <= max(most, sum(taken.values())):
                return
            pieces = [self._take(length) for length, n in taken.items() for _ in range(n)]
            if gap:  # every rest that is left is longer, or it would have been taken
                doc_id, start, ids, total = self._take(max(self.rests))
                pieces.append((doc_id, start, ids[:gap], total))
                self._keep((doc_id, start + gap, ids[gap:], total))
            self._place(pieces)

    def _keep(self, rest: tuple) -> None:
        self.rests[len(rest[2])].append(rest)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        rest = self.rests[length].pop()
        if not self.rests[length]:
            del self.rests[length]
        self.waiting -= 1
        return rest

    def finish(self) -> None:
        """Pack what waits: cut it at full windows, and the last one at powers of two, which need no padding."""
        self._fill()
        left = [x for length in sorted(self.rests, reverse=True) for x in self.rests[length]]
        total = sum(len(x[2]) for x in left)
        while left:
            room = min(self.capacity, 1 << (total.bit_length() - 1))
            total -= room
            pieces = []
            while room:
                doc_id, start, ids, n = left.pop()
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], n))
                pieces.append((doc_id, start, ids[:room], n))
                room -= len(pieces[-1][2])
            self._place(pieces)
        self.rests.clear()
        self.waiting = 0


_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Pack every whole text of ``docs`` into sequences of at most ``capacity`` (a power of two) ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids_crc32, doc_tokens
    (with the end id), sequence_id and offset there. Each task packs its own partition, so nothing is shuffled
    and memory stays bounded. A null or empty text is its end id alone; rows that share a doc_id, or have none,
    are packed each for itself; an empty table gives no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = PieceEncoder.of(tokenizer), Packer(TaskContext.get().partitionId() << 40, capacity)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [[]] * 7
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], [x.split()[0] for x in _PIECES.split(", ")])

        for batch in batches:
            for some in slices(batch):
                ids, at = encoder.encode(some["text"])
                for k, doc_id in enumerate(some["doc_id"].to_pylist()):
                    packer.add(doc_id, np.append(ids[at[k] : at[k + 1]], ids.dtype.type(end_id)))
                yield rows()
        packer.finish()
        yield rows()

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(pack, _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids; by default with ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, tokenizer or tokenizer_file("word_bpe_49k.json"))
