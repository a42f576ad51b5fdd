"""Token files: the ids of whole documents, in ascending document order, a few bits over one byte each.

A file holds ids as ranks: its most frequent id is 0, the next 1, and so on. A rank takes one to four bytes,
little-endian; two control bits say how many. Four ranks share a control byte, and control bytes stand apart from
the data, so a table lookup gives the lengths of four ranks at once and numpy decodes whole files without loops.

Layout, all numbers little-endian: ``IDS1``; counts of documents, ids and distinct ids as int64; document ids
(int64, smallest int64 for null); ids per document (int64); the id of each rank (uint32); control bytes; data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.shared import new_folder, open_store, staged, write_file
from playledger.llm.textbatch import slices
from playledger.llm.tokenize import PieceEncoder

MAGIC = b"IDS1"
FILE_IDS = 4 << 20
FILES_PER_TASK = 4
NO_ID = np.iinfo(np.int64).min

#: Bytes of each of the four ranks of a control byte.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers; the last control byte is filled up with zeros."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.tobytes(), data.tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of :func:`encode_ranks`."""
    size = LENGTHS[control].reshape(-1)[:n]
    at = np.cumsum(size, dtype=np.int64) - size
    out = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        out[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def pack_file(doc_ids: np.ndarray, n_tokens: np.ndarray, ids: np.ndarray) -> Iterator[bytes]:
    """The bytes of one file."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    yield MAGIC + np.array([len(doc_ids), len(ids), len(by_rank)], "<i8").tobytes()
    yield doc_ids.astype("<i8").tobytes() + n_tokens.astype("<i8").tobytes() + by_rank.astype("<u4").tobytes()
    yield from encode_ranks(rank[ids])


def unpack_file(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, ids per document and all ids of one file; a damaged file raises ValueError."""
    if raw[:4] != MAGIC or len(raw) < 28:
        raise ValueError("not a token file")
    n_docs, n_ids, n_ranks = np.frombuffer(raw, "<i8", 3, 4).tolist()
    parts, at = [], 28
    for kind, n in (("<i8", n_docs), ("<i8", n_docs), ("<u4", n_ranks), ("u1", -(-n_ids // 4))):
        parts.append(np.frombuffer(raw, kind, n, at))
        at += parts[-1].nbytes
    doc_ids, n_tokens, by_rank, control = parts
    data = np.frombuffer(raw, np.uint8, offset=at)
    if int(LENGTHS[control].sum()) - (-n_ids % 4) != len(data) or int(n_tokens.sum()) != n_ids:
        raise ValueError("token file is cut short or damaged")
    return doc_ids, n_tokens, by_rank[decode_ranks(control, data, n_ids)]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and write token files in ascending ``doc_id`` order.

    Returns one row per file: part, piece (their order is that of the documents), path, n_ids. A null text is
    empty, so its document has the end id alone; null doc_ids come first; rows that share a doc_id all stay.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder.of(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        piece = 0

        def flush() -> pa.RecordBatch:
            doc_ids, n_tokens, ids = (np.concatenate(x) for x in zip(*held))
            path = f"{folder}/part-{part:06d}-{piece:04d}.ids"
            write_file(path, pack_file(doc_ids, n_tokens, ids))
            held.clear()
            return pa.RecordBatch.from_pydict({"part": [part], "piece": [piece], "path": [path], "n_ids": [len(ids)]}, _FILES)

        for batch in batches:
            for rows in slices(batch):
                ids, at = encoder.encode(rows["text"])
                held.append((rows["doc_id"].fill_null(NO_ID).to_numpy(), np.diff(at) + 1, np.insert(ids, at[1:], end_id)))
                if sum(len(x[2]) for x in held) >= FILE_IDS:
                    yield flush()
                    piece += 1
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(write, "part long, piece long, path string, n_ids long"))


_FILES = pa.schema([("part", pa.int64()), ("piece", pa.int64()), ("path", pa.string()), ("n_ids", pa.int64())])


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of the files that :func:`write_token_files` listed.

    Returns doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers) and, if asked for, ids. No files give no rows.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    doc_ids, n_tokens, ids = unpack_file(file.read())
                at = np.concatenate([[0], np.cumsum(n_tokens)])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
                columns = [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(before + at[:-1]), pa.array(n_tokens), pa.array(crc, pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    # one row per file, so a single window is small whatever the size of the texts
    before = F.sum("n_ids").over(Window.orderBy("part", "piece")) - F.col("n_ids")
    tasks = -(-files.count() // FILES_PER_TASK) or 1
    return files.select("path", before.alias("before")).repartition(tasks, "path").mapInArrow(read, schema)


def token_positions(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each document's tokens lie in the token files of all documents, as read back from the files.

    ``tokenizer`` is a file of the tokenizers library; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    from playledger.llm.tokenize import tokenizer_file

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = write_token_files(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, new_folder(spark, "tokens"))
    return read_token_files(files, with_ids=False)
