"""Toxicity scores from a factorization machine over hashed terms.

The terms of a text are its words and the first letters of its words, hashed to buckets.
Training keeps the buckets that labels are associated with, then fits a bias, a weight and a
short vector for each.  The products of the vectors let two terms that are harmless apart
count together, which a sum of weights can't do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalflow.session import saved
from natalflow.llm.words import WordReader, batches_of

#: Bytes of a word that make its terms; None is the whole word.
TERM_BYTES = (None, 4, 6)
BUCKET_BITS = 20


def terms(reader: WordReader, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every term, repeats included."""
    rows, buckets = [], []
    for n in TERM_BYTES:
        words = reader.read(texts, n)
        salted = words.hash ^ np.uint64((n or 0) * 0x9E3779B9)
        rows.append(words.row_of_word())
        buckets.append((salted >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass
class FactorizationMachine:
    """Score of a text whose known terms are i: bias + sum of w[i] x + pairs' v[i].v[j] x x,
    as a logistic probability; x is one over the root of the number of known terms."""

    slot: np.ndarray  # of each bucket: its position in w and v, or -1
    bias: float
    w: np.ndarray
    v: np.ndarray

    def arrays(self) -> tuple:
        """What the constructor takes, for tasks to build it again."""
        return self.slot, self.bias, self.w, self.v

    def active(self, rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct known terms as (text number, slot), ordered by text."""
        slots = self.slot[buckets]
        known = slots >= 0
        return np.divmod(np.unique(rows[known] * len(self.w) + slots[known]), max(1, len(self.w)))

    def parts(self, n: int, rows: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of each text: raw score and summed vectors; of each term: its x."""
        x = 1 / np.sqrt(np.maximum(1, np.bincount(rows, minlength=n)))[rows]
        vx = self.v[slots] * x[:, None]
        total = np.stack([np.bincount(rows, vx[:, k], n) for k in range(vx.shape[1])], axis=1)
        square = np.bincount(rows, (vx**2).sum(axis=1), n)
        return self.bias + np.bincount(rows, self.w[slots] * x, n) + ((total**2).sum(axis=1) - square) / 2, total, x

    def score(self, n: int, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(n, rows, slots)[0], -30, 30)))


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "label",
    association: float = 4.0,
    max_terms: int = 1 << 15,
    factors: int = 8,
    epochs: int = 30,
) -> FactorizationMachine:
    """Fit the machine to `labelled` texts (label 1 or 0; rows without a label are left out).

    Give it a bounded sample: the known terms of its rows are fitted on the driver.  Terms count
    as known if their texts' labels differ from the mean by `association` standard errors; of
    more than `max_terms` the most strongly associated stay.  Without rows, or with one label
    only, there are no terms, and every text scores about the share of label 1 (0.1 without rows).
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, size = WordReader(fold_case=True, alphanumeric=True), 1 << BUCKET_BITS
        seen = np.zeros((2, size), np.int64)
        for batch in batches_of(batches, "text"):
            rows, buckets = terms(reader, batch.column("text"))
            rows, buckets = np.divmod(np.unique(rows * size + buckets), size)
            positive = batch.column("label").to_numpy(zero_copy_only=False)[rows] == 1
            seen[1] += np.bincount(buckets[positive], minlength=size)
            seen[0] += np.bincount(buckets[~positive], minlength=size)
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[1, found]), pa.array(seen[0, found])], ["bucket", "ones", "zeros"])

    n, ones = labelled.agg(F.count("*"), F.coalesce(F.sum(F.expr("int(label = 1)")), F.lit(0))).first()
    share = ones / n if n else 0.0
    expected = (F.col("ones") + F.col("zeros")) * share
    spread = F.sqrt(expected * (1 - share) * (1 - (F.col("ones") + F.col("zeros")) / (n + 1)) + 0.25)
    known = (
        labelled.mapInArrow(frequencies, "bucket long, ones long, zeros long")
        .groupBy("bucket").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
        .withColumn("strength", F.abs(F.col("ones") - expected) / spread)
        .where(F.col("strength") >= association)
        .orderBy(F.desc("strength"), "bucket").limit(max_terms)
        .select("bucket").toPandas()["bucket"].to_numpy()
        if 0 < ones < n else np.zeros(0, np.int64)
    )
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    slot[np.sort(known)] = np.arange(len(known))
    start = np.random.default_rng(7).normal(0, 0.01, (len(known), factors))
    machine = FactorizationMachine(slot, float(np.log((ones + 0.1) / (n - ones + 0.9))), np.zeros(len(known)), start)
    if len(known):
        _fit(machine, *_encoded(labelled, machine), epochs)
    return machine


def _encoded(labelled: DataFrame, machine: FactorizationMachine) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels of the sample and the known terms of each text, in a fixed order."""
    shared = labelled.sparkSession.sparkContext.broadcast(machine.arrays())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, machine = WordReader(fold_case=True, alphanumeric=True), FactorizationMachine(*shared.value)
        for batch in batches_of(batches, "text"):
            rows, slots = machine.active(*terms(reader, batch.column("text")))
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(slots.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "slots"])

    found = labelled.mapInArrow(encode, "label int, slots array<int>").toPandas()
    order = np.argsort([hash((y, tuple(s))) for y, s in zip(found["label"], found["slots"])], kind="stable")
    return (found["label"].to_numpy()[order] == 1).astype(float), [np.asarray(found["slots"][i], np.int64) for i in order]


def _fit(machine: FactorizationMachine, y: np.ndarray, slots: list[np.ndarray], epochs: int, rate: float = 0.1, decay: float = 1e-5) -> None:
    """Adaptive gradient steps on the logistic loss, over small batches in a fixed random order."""
    rng = np.random.default_rng(11)
    w_sum, v_sum, b_sum = np.full(len(machine.w), 1e-6), np.full(machine.v.shape, 1e-6), 1e-6
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 128)):
            of, at = np.repeat(np.arange(len(part)), [len(slots[i]) for i in part]), np.concatenate([slots[i] for i in part])
            raw, total, x = machine.parts(len(part), of, at)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[part]
            step = (error[of] * x)[:, None]
            used, where = np.unique(at, return_inverse=True)
            gw = np.bincount(where, step[:, 0], len(used)) / len(part) + decay * machine.w[used]
            each = step * (total[of] - machine.v[at] * x[:, None])
            gv = np.stack([np.bincount(where, each[:, k], len(used)) for k in range(each.shape[1])], axis=1) / len(part) + decay * machine.v[used]
            w_sum[used] += gw**2
            v_sum[used] += gv**2
            machine.w[used] -= rate * gw / np.sqrt(w_sum[used])
            machine.v[used] -= rate / 4 * gv / np.sqrt(v_sum[used])
            b_sum += error.mean() ** 2
            machine.bias -= rate * error.mean() / np.sqrt(b_sum)


def score(docs: DataFrame, machine: FactorizationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """`docs` with a column `into`: the probability of label 1, from the whole text alone.

    Null and empty texts have no terms and get the bias alone.  Other columns stay as they are;
    one that is already named `into` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine.arrays())

    @F.arrow_udf("double")
    def scores(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader, machine = WordReader(fold_case=True, alphanumeric=True), FactorizationMachine(*shared.value)
        for part in parts:
            found = [
                machine.score(b.num_rows, *machine.active(*terms(reader, b.column(0))))
                for b in batches_of([pa.RecordBatch.from_arrays([part], ["text"])], "text")
            ]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.withColumn(into, scores(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """About `max_rows` texts of `docs` with their label, drawn evenly by a hash of `key`.

    The bound makes the label side small enough to be sent to every task, so texts aren't shuffled.
    """
    labels = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    return saved(docs.select(key, "text").join(F.broadcast(drawn), key), "toxicity-sample")


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity as `labels.toxic` marks it.

    A quarter of the documents, those whose crc32(doc_id) leaves 2 when divided by 4, is held out:
    its labels are never learned.  Of the other labelled rows, `max_rows` at most are fitted.
    Returns doc_id, held_out, score and predicted (1 from `threshold` up).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = train(labelled_sample(docs, labels.where(~held_out), "doc_id", "toxic", max_rows))
    scored = score(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
