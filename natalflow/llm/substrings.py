"""Removal of passages that an earlier document already has, word for word.

A window is a run of consecutive words of one document.  Counting every window of a corpus
exactly would shuffle far more than the text.  So each chunk of documents first sketches its
windows: a count-min row of counters, sparse, of which a slice is merged by one task.  A counter
that two chunks filled may overestimate, but never misses a repeated window.  Only the windows on
such counters are then grouped exactly, by a 64-bit hash and 16 bits of a second one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalflow.llm.shared_keys import EARLIER, Exchange, Keys, in_chunks, seen
from natalflow.llm.words import WordReader, Words, joined, sequences


class Windows:
    """The windows of a chunk's texts, with what is known of them from other chunks."""

    def __init__(self, texts: pa.Array, size: int, bits: int):
        self.words: Words = WordReader().read(texts)
        self.hash, self.at = sequences(self.words, size)
        second = sequences(self.words, size, seed=5)[0]
        self.counter, self.tag = second >> np.uint64(64 - bits), (second & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)

    def counters(self) -> np.ndarray:
        return np.unique(self.counter)

    def suspects(self, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows on counters that other chunks filled too: the first of each hash, by hash, and all."""
        all_of = np.flatnonzero(counted[np.searchsorted(self.counters(), self.counter)])
        return all_of[np.unique(self.hash[all_of], return_index=True)[1]], all_of


def remove_repeated(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with n_words, n_removed and `kept`: the words left, joined by one space.

    A word goes if a window of `size` words that covers it also starts in a document with a
    smaller `key` (an integer; null is the smallest).  Windows are judged on the input, so the
    order of removal doesn't matter.  Words are compared unchanged.  Null texts have no words;
    rows with equal keys don't shorten each other.  A column with one of the new names is replaced.
    """
    chunks, total = in_chunks(docs, key, text)
    bits = max(16, total.bit_length())  # about eight counters a window
    exchange = Exchange(chunks, total)
    names = ["n_words", "n_removed", "kept"]
    fields = [f for f in docs.schema if f.name not in names]
    new = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]

    def sketch(rows: pa.StructArray, known: list[np.ndarray]) -> Keys:
        return Windows(rows.field(text), size, bits).counters(), None

    def exact(rows: pa.StructArray, known: list[np.ndarray]) -> Keys:
        windows = Windows(rows.field(text), size, bits)
        first, _ = windows.suspects(known[0])
        return windows.hash[first], windows.tag[first]

    def remove(chunk: int, rows: pa.StructArray, known: list[np.ndarray]) -> pa.Table:
        windows = Windows(rows.field(text), size, bits)
        words = windows.words
        _, order = np.unique(rows.field(key).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), return_inverse=True)
        repeated = seen(windows.hash, None, order[words.row_of_word()[windows.at]]) & EARLIER > 0
        first, suspects = windows.suspects(known[0])
        elsewhere = known[1][np.searchsorted(windows.hash[first], windows.hash[suspects])]
        repeated[suspects] |= elsewhere & EARLIER > 0
        edge = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(edge, windows.at[repeated], 1)
        np.add.at(edge, windows.at[repeated] + size, -1)
        gone = np.cumsum(edge[:-1]) > 0
        removed = np.bincount(words.row_of_word()[gone], minlength=len(rows))
        columns = [rows.field(f.name) for f in fields] + [pa.array(np.diff(words.rows)), pa.array(removed), joined(words, ~gone)]
        return pa.table(columns, [f.name for f in fields] + names)

    exchange.ask(sketch, bits)
    exchange.ask(exact, 64)
    return exchange.tell(remove, T.StructType(fields + new))


def shortened_documents(docs: DataFrame) -> DataFrame:
    """How many words each document loses to earlier ones, and the digest of what it keeps."""
    shortened = remove_repeated(docs.select("doc_id", "text"))
    return shortened.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
