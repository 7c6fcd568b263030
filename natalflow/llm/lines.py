"""Removal of lines that occurred before, exactly or with one word changed, added or left out.

In a short line a word is much of the content, so there the edit is one character.  What follows
holds for characters as for words.

Two lines are one word apart if leaving out at most one word of each, at the same place, makes
them equal.  So each line has a variant for every word left out, and the line itself; equal
variants meet by their hash, and their places verify the distance: two variants with words left
out at different places are two edits apart.  The earliest line stays.

Only few lines need variants.  A line that equals an earlier one is settled by one hash.  Of two
lines that are one word apart, the first half or the last half of the shorter is unchanged, so a
line whose halves no other line has is unlike all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.llm.shared_keys import EARLIER, Exchange, Keys, in_chunks, seen
from natalflow.llm.words import WordReader, Words, mix, text_buffers

_BASE = 0xC2B2AE3D27D4EB4F
_UNBASE = pow(_BASE, -1, 1 << 64)


def units(words: Words, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what one edit changes, and where each line's begin.

    In the lines `short` these are characters, A-Z as a-z, with a space after each word; in the
    others they are words.
    """
    cut = short[words.row_of_word()]
    count = np.ones(len(cut), np.int64)
    chars = np.zeros(0, np.uint64)
    if cut.any():
        size = (words.end - words.start)[cut] + 1
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(words.start[cut] - ends + size, size)
        data = words.data[np.minimum(at, len(words.data) - 1)]
        data[ends - 1] = 32
        data += ((data - np.uint8(65)) <= 25) * np.uint8(32)
        begins = (data & 0xC0) != 0x80
        first = np.flatnonzero(begins)
        place = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))
        chars = mix(np.add.reduceat(data.astype(np.uint64) << (8 * place).astype(np.uint64), first))
        count[cut] = np.add.reduceat(begins, ends - size, dtype=np.int64)
    hashes, of_cut = np.empty(count.sum(), np.uint64), np.repeat(cut, count)
    hashes[of_cut], hashes[~of_cut] = chars, words.hash[~cut]
    return hashes, np.concatenate([[0], np.cumsum(count)])[words.rows]


class Lines:
    """The lines of a chunk's texts in order of `key`, and hashes of them, their halves and variants."""

    def __init__(self, rows: pa.StructArray, key: str, text: str, short_words: int, near_words: int):
        keys = rows.field(key).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        self.data, self.texts = text_buffers(rows.field(text))
        breaks = np.flatnonzero(self.data == 10)
        doc = np.concatenate([np.arange(len(keys)), np.searchsorted(self.texts, breaks, side="right") - 1])
        start = np.concatenate([self.texts[:-1], breaks + 1])
        by = np.lexsort((start, doc))
        self.doc, self.start = doc[by], np.append(start[by], len(self.data))
        lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.doc), [None, pa.py_buffer(self.start.astype(np.int64)), pa.py_buffer(self.data)])
        words = WordReader(fold_case=True).read(lines)
        n_words = np.diff(words.rows)
        hashes, rows = units(words, (n_words >= short_words) & (n_words < near_words))
        self.first, self.size = rows[:-1], np.diff(rows)
        self.order = np.empty(len(self.doc), np.int64)
        self.order[np.lexsort((self.start[:-1], self.doc, keys[self.doc]))] = np.arange(len(self.doc))
        longest = int(self.size.max(initial=0))
        self.power, self.unpower = (np.multiply.accumulate(np.array([1] + [b] * longest, np.uint64)) for b in (_BASE, _UNBASE))
        place = np.arange(len(hashes)) - np.repeat(self.first, self.size)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.power[place], dtype=np.uint64)])
        self.whole = self._run(self.first, self.size, 0)
        self.counts, self.near = n_words > 0, n_words >= min(short_words, near_words)

    def _run(self, first: np.ndarray, size: np.ndarray, skipped: np.ndarray | int, kind: np.ndarray | int = 0) -> np.ndarray:
        """Hash of `size` units of each line from `first` on, after `skipped` units of it."""
        value = (self.total[first + size] - self.total[first]) * self.unpower[skipped]
        return mix(value ^ mix(np.asarray(size * 8 + kind, np.uint64)))

    def halves(self) -> np.ndarray:
        """Four hashes of each near line: both halves, for its size and for one unit less."""
        first, size, found = self.first[self.near], self.size[self.near], []
        for shorter in (size, size - 1):
            half, odd = shorter // 2, 2 * (shorter % 2)
            found += [self._run(first, half, 0, odd + 1), self._run(first + size - half, half, size - half, odd + 4)]
        return np.stack(found)

    def keys(self) -> np.ndarray:
        return np.unique(np.concatenate([self.whole[self.counts], self.halves().ravel()]))

    def variants(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By hash: variants of `lines`, the place left out (from 1; 0 for none) and their line."""
        size = self.size[lines]
        line = np.repeat(lines, size)
        place = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        first = self.first[line]
        before = self.total[first + place] - self.total[first]
        after = (self.total[first + self.size[line]] - self.total[first + place + 1]) * np.uint64(_UNBASE)
        left = mix((before + after) ^ mix(((self.size[line] - 1) * 8).astype(np.uint64)))
        keys, places, line = np.concatenate([left, self.whole[lines]]), np.concatenate([place + 1, size * 0]), np.concatenate([line, lines])
        by = np.argsort(keys, kind="stable")
        return keys[by], places[by].astype(np.uint32), line[by]

    def settle(self, answered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lines that equal an earlier one, and those of the others that may be near one."""
        keys = self.keys()
        of = lambda values: answered[np.searchsorted(keys, values)]
        repeated = np.zeros(len(self.doc), bool)
        repeated[self.counts] = (of(self.whole[self.counts]) | seen(self.whole[self.counts], None, self.order[self.counts])) & EARLIER > 0
        halves = self.halves()
        order = np.tile(self.order[self.near], 4)
        shared = ((of(halves.ravel()) | seen(halves.ravel(), None, order)) > 0).reshape(halves.shape).any(axis=0)
        return repeated, np.flatnonzero(self.near)[shared & ~repeated[self.near]]

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the lines `gone`; texts that lose none are unchanged."""
        size = np.diff(self.start)
        keep = np.repeat(~gone, size)
        kept, docs = np.flatnonzero(~gone), len(self.texts) - 1
        last = np.full(docs, -1)
        last[self.doc[kept]] = kept
        final = np.searchsorted(self.doc, np.arange(docs), side="right") - 1
        cut = last[(last >= 0) & (last < final)]
        keep[self.start[cut + 1] - 1] = False  # the break after what is now the last line
        offsets = np.concatenate([[0], np.cumsum(keep)])[self.texts]
        return pa.LargeStringArray.from_buffers(docs, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[keep])).cast(pa.string())


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", short_words: int = 4, near_words: int = 10) -> DataFrame:
    """`docs` without lines that came before; adds n_lines and n_lines_removed.

    Lines are compared by their words, A-Z as a-z.  Before means in a document with a smaller
    `key` (an integer; null is the smallest) or earlier in the same document.  Lines of `near_words`
    words or more also go if an earlier one of that size is a single word apart, and shorter ones of
    `short_words` or more if an earlier one of their size is a single character apart.  Lines
    without words stay.  That is judged on the input: a removed
    line still removes later ones.  Null texts become empty.  Texts keep their other lines as
    they are.  A column with one of the new names is replaced.
    """
    names = ["n_lines", "n_lines_removed"]
    fields = [f for f in docs.schema if f.name not in names]
    chunks, total = in_chunks(docs, key, text)
    exchange = Exchange(chunks, total)
    read = lambda rows: Lines(rows, key, text, short_words, near_words)

    def near(lines: Lines, known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return lines.variants(lines.settle(known[0])[1])

    def remove(chunk: int, rows: pa.StructArray, known: list[np.ndarray]) -> pa.Table:
        lines = read(rows)
        gone, candidates = lines.settle(known[0])
        keys, places, line = lines.variants(candidates)
        earlier = (known[1] | seen(keys, places, lines.order[line])) & EARLIER > 0
        gone[line[earlier]] = True
        columns = [lines.without(gone) if f.name == text else rows.field(f.name) for f in fields]
        counts = [np.bincount(lines.doc[which], minlength=len(rows)) for which in (slice(None), gone)]
        return pa.table(columns + [pa.array(c) for c in counts], [f.name for f in fields] + names)

    exchange.ask(lambda rows, known: (read(rows).keys(), None), 64)
    exchange.ask(lambda rows, known: near(read(rows), known)[:2], 64)
    return exchange.tell(remove, T.StructType(fields + [T.StructField(n, T.LongType()) for n in names]))


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with the lines it keeps."""
    return remove_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_lines_removed", F.col("text"))
