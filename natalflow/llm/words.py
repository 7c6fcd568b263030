"""Words of whole texts and hashes of word sequences, computed with numpy on Arrow buffers.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  These separators are single bytes in UTF-8, so texts are cut without
being decoded.  Equal words have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can serve as a key."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(seed: int, n: int) -> np.ndarray:
    """`n` fixed pseudorandom odd 64-bit numbers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE)
    return mix(steps + np.uint64((seed * 0xD1B54A32D192ED03) & _MASK)) | np.uint64(1)


@dataclass
class Words:
    """Words of a run of texts: byte ranges in `data`, hashes, and each text's first word.

    The words of text i are those from rows[i] up to rows[i + 1].
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


class WordReader:
    """Cuts texts into words; `fold_case` hashes A-Z as a-z.

    With `alphanumeric`, every ASCII character but letters and digits separates words too.
    With `ideographs`, each character from U+3000 to U+9FFF is a word, as Chinese and Japanese have no spaces.
    """

    def __init__(self, fold_case: bool = False, alphanumeric: bool = False, ideographs: bool = False):
        self.fold_case, self.alphanumeric, self.ideographs = fold_case, alphanumeric, ideographs
        self._grow(BLOCK_BYTES)

    def _grow(self, n: int) -> None:
        inverse = pow(_BASE, -1, 1 << 64)
        factors = np.array([[_BASE], [inverse]], np.uint64).repeat(n + 1, axis=1)
        factors[:, 0] = 1
        self.power, self.unpower = np.multiply.accumulate(factors, axis=1)
        self.products, self.total = np.zeros((2, n + 2), np.uint64)  # reused, as fresh memory is slow

    def is_separator(self, data: np.ndarray) -> np.ndarray:
        between = lambda first, last: (data - np.uint8(ord(first))) <= np.uint8(ord(last) - ord(first))
        if not self.alphanumeric:
            return between("\t", "\r") | (data == 32)
        return (data < 128) & ~(between("0", "9") | between("A", "Z") | between("a", "z"))

    def _segments(self, data: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Byte ranges of about BLOCK_BYTES that cut no word."""
        at, n = 0, len(data)
        while at < n:
            to = at + BLOCK_BYTES
            if to >= n:
                to = n
            else:
                while to < n and not self.is_separator(data[to : to + 1])[0]:
                    ahead = np.flatnonzero(self.is_separator(data[to : to + 4096]))
                    to = min(n, to + (int(ahead[0]) if len(ahead) else 4096))
                inside = firsts[np.searchsorted(firsts, at, side="right") :]
                if to - at > 2 * BLOCK_BYTES and len(inside) and inside[0] < to:
                    to = int(inside[0])
            yield at, to
            at = to

    def read(self, texts: pa.Array, most_bytes: int | None = None) -> Words:
        """Words of every text; null and empty texts have none.

        With `most_bytes`, a longer word is hashed as its first so many bytes.
        """
        data, offsets = text_buffers(texts)
        firsts = np.unique(offsets[:-1])
        starts, ends, hashes = [], [], []
        for a, b in self._segments(data, firsts):
            part = data[a:b]
            if b - a >= len(self.power):
                self._grow(2 * (b - a))
            word = ~self.is_separator(part)
            first = np.zeros(b - a + 1, bool)
            first[firsts[np.searchsorted(firsts, a) : np.searchsorted(firsts, b)] - a] = True
            first[0] = first[b - a] = True
            if self.ideographs:
                lead = np.flatnonzero((part >= 0xE3) & (part <= 0xE9))  # of three bytes in UTF-8
                first[lead] = first[lead + 3] = True
            before = np.concatenate([[False], word[:-1]])
            after = np.concatenate([word[1:], [False]])
            start = np.flatnonzero(word & (~before | first[:-1]))
            end = np.flatnonzero(word & (~after | first[1:])) + 1
            values = part + ((part - np.uint8(65)) <= 25) * np.uint8(32) if self.fold_case else part
            products, total = self.products[: b - a], self.total[: b - a + 1]
            np.multiply(values, self.power[: b - a], out=products)
            np.cumsum(products, out=total[1:])
            until = end if most_bytes is None else np.minimum(end, start + most_bytes)
            size = (until - start).astype(np.uint64) * np.uint64(_BASE)
            hashes.append(mix((total[until] - total[start]) * self.unpower[start] ^ size))
            starts.append(start + a)
            ends.append(end + a)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False)
        start = join(starts, np.int64)
        return Words(data, start, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(start, offsets))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def sequences(words: Words, size: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words of one text, and the run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(seed, size)):
        total += words.hash[k : k + n] * factor
    left = words.rows[1:][words.row_of_word()[:n]] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def batches_of(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` text bytes at most; a longer text comes alone."""
    for batch in batches:
        offsets = text_buffers(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, size = words.start[keep], (words.end - words.start)[keep] + 1
    rows = words.row_of_word()[keep]
    count = np.bincount(rows, minlength=len(words.rows) - 1)
    size[np.cumsum(count)[count > 0] - 1] -= 1  # no space after the last word of a text
    to = np.concatenate([[0], np.cumsum(size)])
    out = np.full(to[-1], 32, np.uint8)
    for a in range(0, len(size), BLOCK_BYTES >> 3):
        part = slice(a, a + (BLOCK_BYTES >> 3))
        at = np.arange(to[a], to[min(len(size), part.stop)])
        source = at + np.repeat(start[part] - to[:-1][part], size[part])
        inside = source < np.repeat(words.end[keep][part], size[part])
        out[at[inside]] = words.data[source[inside]]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, size, len(count)))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(count), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())
