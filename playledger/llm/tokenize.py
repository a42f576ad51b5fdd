"""Token ids of whole text columns: every distinct piece of text is encoded once by the tokenizers library.

Byte-pair encoders first cut a text with a fixed pattern and never merge across those cuts. Texts are cut here
only where that pattern always cuts, so the ids of the pieces, joined, are the ids of the text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from playledger.llm.textbatch import SPACED, span_hashes, text_bytes

CACHED_PIECES = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SPACE = ~SPACED
#: Lead bytes of the multi-byte characters among which are Unicode's other spaces.
_SPACE_LEAD = np.zeros(256, bool)
_SPACE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces may start: at texts, after words, and after a single line break."""
    n = len(data)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if n > 1:
        letter, space, ascii_ = _LETTER[data], _SPACE[data], data < 0x80
        odd = np.zeros(n, bool)
        odd[1:] |= _SPACE_LEAD[data[:-1]]
        odd[2:] |= _SPACE_LEAD[data[:-2]]
        solid = ~space & ~(odd & ~ascii_)
        cut[1:n] |= letter[:-1] & ~letter[1:] & ascii_[1:]
        cut[1:n] |= solid[:-1] & space[1:]
        cut[2:n] |= solid[:-2] & (data[1:-1] == 0x0A) & letter[2:]
    return np.flatnonzero(cut[:n])


class PieceEncoder:
    """Encodes text columns with one tokenizer file and remembers the ids of the pieces it met.

    The name of a special token inside a text becomes that token's id, as the tokenizers library does it; with
    ``plain_marks`` it is text like any other.
    """

    _open: dict[tuple, "PieceEncoder"] = {}
    cut = staticmethod(piece_starts)

    def __init__(self, path: str, plain_marks: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_marks
        self.marks = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32
        names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        self.opens = np.array([x.startswith("\u0120") for x in names])  # begins with a space
        self.closes = np.array([x.endswith("</w>") for x in names])  # ends a word
        self._forget()

    @classmethod
    def of(cls, *how) -> "PieceEncoder":
        """The encoder that this worker process already has for the file and options, or a new one."""
        if (cls, how) not in cls._open:
            cls._open[cls, how] = cls(*how)
        return cls._open[cls, how]

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int32)
        self.pool = np.empty(0, self.kind)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of pieces that are a space and a word, encoded many at a time."""
        ids = self._flat(self._plain(["".join(words[k : k + 256]) for k in range(0, len(words), 256)]))
        first = np.flatnonzero(np.append(True, self.closes[ids[:-1]]) if self.closes.any() else self.opens[ids])
        if len(first) == len(words):
            return ids, np.diff(np.append(first, len(ids)))
        return self._single(words)

    def _single(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._plain(pieces)
        return self._flat(ids), np.fromiter(map(len, ids), np.int64, len(ids))

    def _flat(self, ids: list[list[int]]) -> np.ndarray:
        return np.concatenate([np.empty(0, self.kind), *(np.array(x, self.kind) for x in ids)])

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        word = np.array([x[:1] == " " and x[1:].isalpha() for x in pieces])
        for kind, encode in ((word, self._joined), (~word, self._single)):
            if kind.any():
                ids, length = encode([pieces[k] for k in np.flatnonzero(kind)])
                self._remember(hashes[kind], ids, length)

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        order = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, order, hashes)
        self.start = np.insert(self.start, order, len(self.pool) + np.cumsum(length) - length)
        self.length = np.insert(self.length, order, length)
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids start and the last end; null counts as empty."""
        data, offsets = text_bytes(texts)
        starts = self.cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends, lower=False)
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), bool)
        if len(self.known):
            new = self.known[np.minimum(at, len(self.known) - 1)] != unique
        if new.any():
            raw = data.tobytes()
            self._learn(unique[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]], ends[first[new]])])
            at = np.searchsorted(self.known, unique)
        length = self.length[at][which]
        before = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        ids = self.pool[np.repeat(self.start[at][which] - before[:-1], length) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, offsets)]
        special = _with_marks(texts, self.marks)
        return _replaced(ids, bounds, special, self._plain([texts[k].as_py() for k in special])) if special else (ids, bounds)


def _with_marks(texts: pa.Array, marks: list[str]) -> list[int]:
    """Rows whose text holds the name of a special token, in capitals or not; it may lie across pieces, so they are encoded whole."""
    import pyarrow.compute as pc

    found = np.zeros(len(texts), bool)
    for mark in marks:
        found |= pc.fill_null(pc.match_substring(texts, mark, ignore_case=True), False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(found).tolist()


def _replaced(ids: np.ndarray, bounds: np.ndarray, rows: list[int], own: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    for row, x in zip(rows, own):
        parts[row] = np.array(x, ids.dtype)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names; the folder must be there on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
