"""Ranked lexical search: the documents that match the terms of each query best, exactly.

A term is a longest run of letters, digits and characters beyond ASCII; only A-Z are folded to
lower case.  A document scores for each of its terms that the query has: rare terms weigh more, and a
further occurrence adds less, above all in long texts.

Queries are stated in advance, so texts stay where they are.  Every task indexes its documents
block by block and works through a query's terms from the rarest to the most frequent, adding to
the accumulators of the documents that hold them.  Once all terms left together can't lift a new
document to the k-th partial score, it opens no accumulators; those that can still get there are
brought to their exact scores.  The best k of each task are then ranked together.

Queries reach the tasks in parts of at most PART_BYTES of text, one part at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalflow.llm.words import WordReader, Words, batches_of
from natalflow.session import saved

#: Query text that is sent to the tasks at once, and document text that is indexed at once.
PART_BYTES, BLOCK_BYTES = 8 << 20, 16 << 20

#: Weight of a document's length against its number of terms, in hundredths.
LENGTH_SHARE = 75
HITS = "query long, doc_id long, score long"


def term_counts(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the sorted `terms` that a text holds: the term's place, the text's row, and how often; by term, then row."""
    n_rows = len(words.rows) - 1
    at = np.searchsorted(terms, words.hash)
    found = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.hash) if len(terms) else np.zeros(0, np.int64)
    pairs, times = np.unique(at[found] * n_rows + words.row_of_word()[found], return_counts=True)
    return *np.divmod(pairs, max(n_rows, 1)), times


@dataclass
class Queries:
    """Queries as terms: query i has those from rows[i] up to rows[i + 1], `times` being their repeats in it."""

    terms: np.ndarray
    rows: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        words = WordReader(fold_case=True, alphanumeric=True).read(pa.array(texts, pa.string()))
        terms = np.unique(words.hash)
        term, row, times = term_counts(words, terms)
        by_row = np.argsort(row, kind="stable")
        return cls(terms, np.searchsorted(row[by_row], np.arange(len(texts) + 1)), term[by_row], times[by_row])


@dataclass
class Collection:
    """What scores need to know about all documents: how many have terms, their terms in all, and each query term's weight."""

    documents: int
    length: int
    weight: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, terms: np.ndarray) -> Collection:
        """One pass over all texts; a task returns a row for each query term that it has seen."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, held, documents, length = WordReader(fold_case=True, alphanumeric=True), np.zeros(len(terms), np.int64), 0, 0
            for batch in batches_of(batches, "text", BLOCK_BYTES):
                words = reader.read(batch.column("text"))
                held += np.bincount(term_counts(words, terms)[0], minlength=len(terms))
                documents += np.count_nonzero(np.diff(words.rows))
                length += len(words.hash)
            seen = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen]), pa.array([documents, length, *held[seen]])], ["term", "n"])

        found = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
        documents = found.get(-2, 0)
        weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(t, 0) + 1))) for t in range(len(terms))]
        return cls(documents, found.get(-1, 0), np.array(weight, np.int64))


class Block:
    """An index of some documents: for each query term, the rows that hold it and what it adds to their scores."""

    def __init__(self, words: Words, terms: np.ndarray, everything: Collection):
        term, self.row, times = term_counts(words, terms)
        self.size = len(words.rows) - 1
        length = np.diff(words.rows).tolist()  # as Python integers, which don't overflow
        share = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * everything.documents // max(everything.length, 1) for n in length], np.int64)
        self.gain = everything.weight[term] * (1_000_000_000 * times // (1000 * times + 8 * share[self.row]))
        self.start = np.searchsorted(term, np.arange(len(terms) + 1))
        filled = np.flatnonzero(np.diff(self.start))
        self.most = np.zeros(len(terms), np.int64)
        self.most[filled] = np.maximum.reduceat(self.gain, self.start[filled]) if len(filled) else 0

    def best(self, term: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of all documents that may be among the best k, given that `least` is needed.

        `term` has the query's terms, rarest first.
        """
        bound = self.most[term] * times
        left = bound[::-1].cumsum()[::-1] - bound  # what the terms after each one can add at most
        scores, opened = np.zeros(self.size, np.int64), 0
        if not len(term) or left[0] + bound[0] < max(least, 1):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        for n, (t, repeats, rest) in enumerate(zip(term.tolist(), times.tolist(), left.tolist())):
            part = slice(self.start[t], self.start[t + 1])
            scores[self.row[part]] += self.gain[part] * repeats
            opened += part.stop - part.start
            needed = least
            if opened >= k and rest < bound[: n + 1].sum():
                needed = max(least, int(np.partition(scores, -k)[-k]) if self.size >= k else 0)
            if rest < needed:
                break
        rows = np.flatnonzero(scores + rest >= max(needed, 1))
        rows = rows[scores[rows] > 0]
        exact = scores[rows]
        for t, repeats in zip(term[n + 1 :].tolist(), times[n + 1 :].tolist()):
            held, gain = self.row[self.start[t] : self.start[t + 1]], self.gain[self.start[t] : self.start[t + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, rows), len(held) - 1)
                exact += np.where(held[at] == rows, gain[at] * repeats, 0)
        return rows, exact


def _search_part(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best k documents that each task finds for each query: query (its place), doc_id, score."""
    everything = Collection.measure(docs, queries.terms)
    rarest = np.lexsort((-everything.weight[queries.term], np.repeat(np.arange(len(queries.rows) - 1), np.diff(queries.rows))))
    term, times = queries.term[rarest], queries.times[rarest]
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, queries.rows, term, times, vars(everything)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, term, times, known = shared.value
        reader, collection = WordReader(fold_case=True, alphanumeric=True), Collection(**known)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(starts) - 1)
        for batch in batches_of(batches, "text", BLOCK_BYTES):
            block, ids = Block(reader.read(batch.column("text")), terms, collection), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for q, (ids_so_far, scores_so_far) in enumerate(found):
                own = slice(starts[q], starts[q + 1])
                rows, scores = block.best(term[own], times[own], k, scores_so_far[-1] if len(scores_so_far) == k else 0)
                if len(rows):
                    all_ids, all_scores = np.concatenate([ids_so_far, ids[rows]]), np.concatenate([scores_so_far, scores])
                    first = np.lexsort((all_ids, -all_scores))[:k]
                    found[q] = all_ids[first], all_scores[first]
        columns = [np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found]), *(np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    hits = saved(docs.select("doc_id", "text").mapInArrow(search, HITS), "search-hits")
    shared.destroy()
    return hits


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring documents of each item's text: item_id, rank (from 1), doc_id, score.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored.  Equal scores
    rank by doc_id, and only scores above 0 count, so an item may have fewer documents or none.
    Null and empty texts have no terms.  Equal rows of `items` count once; different texts of one
    item_id are ranked apart.
    """
    queries = saved(items.select("item_id", "text").distinct(), "search-queries")
    n_parts = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = docs.sparkSession.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for part in range(n_parts):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        if rows:
            hits = _search_part(docs, Queries.read([r.text for r in rows]), k)
            names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
            top = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            ranked = ranked.unionByName(top.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return ranked
