"""Benchmark passages in training texts, found although some of their words were changed.

A spaced seed is the hash of a run of words of which a mask ignores some places.  The masks leave
out every pair of four groups of places, so wherever two words of a run were substituted, one
mask sees none of them.  Seeds of the texts are looked up among the benchmark's; around a hit,
text and item are compared word by word.  Items too short for a seed are looked up whole, by one hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.llm.words import WordReader, Words, batches_of, constants, mix, sequences

SPAN = 12
#: Places of a run that each mask looks at: two of the groups 0-2, 3-5, 6-8 and 9-11.
MASKS = [[k for g in pair for k in range(3 * g, 3 * g + 3)] for pair in combinations(range(4), 2)]
#: A passage is a run of so many words, at most two of them substituted, and whatever such runs cover.
PASSAGE, SUBSTITUTED = 13, 2
#: Items of fewer words would recur by chance.
SHORTEST = 5
#: Items whose seeds are sent to the tasks at once; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 20_000

LEAK = "array<struct<item_id: string, first_word: int, n_words: int, n_equal: int>>"
_LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())]))


def seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: the seed of every run of SPAN words inside one text, and the run's first word."""
    n = max(0, len(words.hash) - SPAN + 1)
    at = np.flatnonzero(words.rows[1:][words.row_of_word()[:n]] - np.arange(n) >= SPAN)
    for number, places in enumerate(MASKS):
        total = np.full(n, number, np.uint64)
        for k, factor in zip(places, constants(3, SPAN)[places]):
            total += words.hash[k : k + n] * factor
        yield mix(total[at]), at


class LeakFinder:
    """Looks texts up among the seeds of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.reader = WordReader(fold_case=True, alphanumeric=True, ideographs=True)
        self.ids = [i for i, _ in items]
        self.items = self.reader.read(pa.array([t for _, t in items], pa.string()))
        found = [(h, at) for h, at in seeds(self.items)]
        keys, places = np.concatenate([h for h, _ in found]), np.concatenate([at for _, at in found])
        order = np.argsort(keys)
        self.keys, self.places = keys[order], places[order]
        self.item_of = self.items.row_of_word()
        self.maybe = np.zeros(1 << 22, bool)  # by the first bits: most seeds stop here
        self.maybe[self.keys >> np.uint64(42)] = True
        sizes = np.diff(self.items.rows)
        self.short = []  # for each length: the hashes of whole items in order, and the items
        for size in np.unique(sizes[(sizes >= SHORTEST) & (sizes < SPAN)]).tolist():
            hashes, at = sequences(self.items, size)
            whole = sizes[self.item_of[at]] == size
            order = np.argsort(hashes[whole])
            self.short.append((size, hashes[whole][order], self.item_of[at][whole][order]))

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct (text, item, text word that lies on the item's first word) of all hits."""
        rows, found = words.row_of_word(), [np.zeros((0, 3), np.int64)]
        for keys, at in seeds(words):
            near = self.maybe[keys >> np.uint64(42)]
            keys, at = keys[near], at[near]
            lo, hi = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            n = hi - lo
            place = self.places[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at, item = np.repeat(at, n), self.item_of[place]
            found.append(np.stack([rows[at], item, at - (place - self.items.rows[item])], axis=1))
        for size, known, items in self.short:
            hashes, at = sequences(words, size)
            lo, hi = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
            n = hi - lo
            item = items[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at = np.repeat(at, n)
            found.append(np.stack([rows[at], item, at], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        words = self.reader.read(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, item, start in self.candidates(words).tolist():
            first, last = self.items.rows[item], self.items.rows[item + 1]
            a, b = max(start, words.rows[row]), min(start + last - first, words.rows[row + 1])
            equal = words.hash[a:b] == self.items.hash[first + a - start : first + b - start]
            size = min(PASSAGE, int(last - first))
            if len(equal) < size:
                continue
            runs = np.convolve(equal, np.ones(size, np.int64), "valid") >= size - SUBSTITUTED
            covered = np.flatnonzero(np.convolve(runs, np.ones(size, np.int64)) > 0)
            if len(covered):
                lo, hi = int(covered[0]), int(covered[-1]) + 1
                out[row].append({"item_id": self.ids[item], "first_word": int(a + lo - words.rows[row]), "n_words": hi - lo, "n_equal": int(equal[lo:hi].sum())})
        return out


def _leaks(shared: Broadcast) -> Callable[[Column], Column]:
    """The column function that looks texts up among the items in `shared`."""

    @F.arrow_udf(LEAK)
    def leaks(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(shared.value)
        for part in parts:
            batches = batches_of([pa.RecordBatch.from_arrays([part], ["text"])], "text")
            yield pa.array([x for b in batches for x in finder.leaks(b.column(0))], _LEAK_TYPE)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks") -> DataFrame:
    """`docs` with an array `into` of the passages that each whole text shares with `benchmark`.

    `benchmark` has item_id and text.  A leak names the item, the passage's first word in the text
    (words are runs of letters and digits, case aside, and single Chinese or Japanese characters),
    its words and how many are equal.  Items of under SPAN words are found where they occur word for
    word.  Null or empty texts leak nothing, nor do items of under SHORTEST words.
    Texts aren't shuffled: the benchmark goes to them, ITEMS_AT_ONCE items at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own])
        found.append(_leaks(shared)(F.col(text)))
    return docs.withColumn(into, F.concat(*found) if parts > 1 else found[0])


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each passage of a document that is also in a benchmark item."""
    return find_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks")).withColumn("item_id", F.col("item_id").cast("long"))
