"""Which keys do parts of a corpus share?  Questions and answers between chunks of documents.

Documents are dealt to chunks: ranges of their ids with about equal text.  A chunk derives keys
(64-bit hashes) from its texts and asks, for each slice of the key space, whether other chunks
have them too.  The answer is a byte a key.  A key that a third of all documents contain is asked
about once by each chunk, so it weighs no more than any other, and no pair of documents is formed.

Chunks are ordered as their documents are, so "an earlier chunk has it" means "an earlier document
has it".  The texts are dealt once; each round of questions reads them again from that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalflow.session import saved

CHUNK_BYTES = 8 << 20
QUESTION = "step int, slice int, chunk int, n int, keys binary, tags binary"
ANSWER = "chunk int, step int, slice int, seen binary"
EARLIER, LATER = 1, 2

#: Keys in ascending order, with a tag each or None.
Keys = tuple[np.ndarray, np.ndarray | None]


def in_chunks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """`docs` as (chunk, row), a row being all its columns, and the bytes of all texts.

    Rows without `key` come first.  A text of more than CHUNK_BYTES has about a chunk of its own.
    """
    sizes = saved(docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")), "chunk-sizes")
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    cuts = [i * CHUNK_BYTES / total for i in range(1, -(-total // CHUNK_BYTES))]
    weighed = sizes.select("key", F.explode(F.expr(f"sequence(0, size div {CHUNK_BYTES >> 11})")))
    ends = np.array(weighed.agg(F.percentile_approx("key", F.array(*map(F.lit, cuts)), 20 * len(cuts) + 1000)).first()[0] if cuts else [], np.int64)

    @F.arrow_udf("int")
    def chunk(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, keys.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)), pa.int32())

    return docs.select(chunk(F.col(key).cast("long")).alias("chunk"), F.struct("*").alias("row")), total


def seen(keys: np.ndarray, tags: np.ndarray | None, order: np.ndarray) -> np.ndarray:
    """For each key: EARLIER and LATER as bits, if it also has a smaller or a larger `order`.

    Tags must be equal too; the tag 0 equals all.
    """
    out = np.zeros(len(keys), np.uint8)
    if not len(keys):
        return out
    by = np.argsort(keys, kind="stable") if tags is None else np.lexsort((tags, keys))
    k, o = keys[by], order[by]
    new = np.concatenate([[True], k[1:] != k[:-1]])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    first, last = np.minimum.reduceat(o, starts)[group], np.maximum.reduceat(o, starts)[group]
    if tags is not None:
        t = tags[by]
        new |= np.concatenate([[True], t[1:] != t[:-1]])
        own, own_group = np.flatnonzero(new), np.cumsum(new) - 1
        low, high = np.minimum.reduceat(o, own), np.maximum.reduceat(o, own)
        zero = t[starts][group] == 0
        of_zero = own_group[starts][group]
        first = np.where(t == 0, first, np.minimum(low[own_group], np.where(zero, low[of_zero], o)))
        last = np.where(t == 0, last, np.maximum(high[own_group], np.where(zero, high[of_zero], o)))
    out[by] = (first < o) * EARLIER + (last > o) * LATER
    return out


def _pack(values: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, in as few bytes as the longest step takes."""
    steps = np.diff(values, prepend=values[:1] * 0)
    return steps.astype(np.min_scalar_type(int(steps.max(initial=0)))).tobytes()


def _numbers(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}")


class Exchange:
    """Rounds of questions about keys below 2**`bits`, in slices of about as many keys as a chunk has."""

    def __init__(self, chunks: DataFrame, total_bytes: int):
        self.chunks, self.slice_bits = chunks, max(0, (total_bytes // CHUNK_BYTES).bit_length())
        self.answers: DataFrame | None = None
        self.steps = 0

    def ask(self, keys: Callable[[pa.StructArray, list[np.ndarray]], Keys], bits: int) -> None:
        """Ask about the distinct keys that `keys` gives for a chunk's rows and the answers so far."""
        step, slice_bits = self.steps, min(self.slice_bits, bits)

        def questions(chunk: int, rows: pa.StructArray, known: list[np.ndarray]) -> pa.Table:
            values, tags = keys(rows, known)
            cuts = np.searchsorted(values, np.arange(1, 1 << slice_bits, dtype=np.uint64) << np.uint64(bits - slice_bits))
            ends = [0, *cuts.tolist(), len(values)]
            parts = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            columns = [
                [step] * len(parts), [i for i, _, _ in parts], [chunk] * len(parts), [b - a for _, a, b in parts],
                [_pack(values[a:b]) for _, a, b in parts], [None if tags is None else tags[a:b].tobytes() for _, a, b in parts],
            ]
            kinds = [pa.int32()] * 4 + [pa.binary()] * 2
            return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["step", "slice", "chunk", "n", "keys", "tags"])

        def answer(table: pa.Table) -> pa.Table:
            table = table.sort_by("chunk")
            n, chunk = table["n"].to_pylist(), table["chunk"].to_pylist()
            values = np.concatenate([np.cumsum(_numbers(k, m), dtype=np.uint64) for k, m in zip(table["keys"].to_pylist(), n)])
            tags = [_numbers(t, m) for t, m in zip(table["tags"].to_pylist(), n) if t is not None]
            found = seen(values, np.concatenate(tags) if tags else None, np.repeat(np.array(chunk, np.int32), n))
            parts = [x.tobytes() for x in np.split(found, np.cumsum(n)[:-1])]
            return pa.table([table["chunk"], table["step"], table["slice"], pa.array(parts, pa.binary())], ["chunk", "step", "slice", "seen"])

        found = self.tell(questions, QUESTION).groupBy("slice").applyInArrow(answer, ANSWER)
        self.answers = found if self.answers is None else self.answers.union(found)
        self.steps += 1

    def tell(self, result: Callable[[int, pa.StructArray, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        """What `result` makes of each chunk's number, its rows and the answers to its questions, in order."""
        steps = self.steps

        def rows_of(table: pa.Table) -> tuple[int, pa.StructArray]:
            return table["chunk"][0].as_py(), pa.concat_arrays(table["row"].chunks)

        if self.answers is None:
            return self.chunks.groupBy("chunk").applyInArrow(lambda table: result(*rows_of(table), []), schema)

        def both(table: pa.Table, answers: pa.Table) -> pa.Table:
            answers = answers.sort_by([("step", "ascending"), ("slice", "ascending")])
            at, data = answers["step"].to_numpy(), answers["seen"].to_pylist()
            known = [np.frombuffer(b"".join(d for s, d in zip(at, data) if s == step), np.uint8) for step in range(steps)]
            return result(*rows_of(table), known)

        return self.chunks.groupBy("chunk").cogroup(self.answers.groupBy("chunk")).applyInArrow(both, schema)
