"""Near-duplicate documents: links at a Jaccard similarity of word shingles, and their components.

1. Each text's set of shingles is sketched.  A SetSketch register is the smallest of the set's
   exponentially distributed hash values, kept as the rounded-down logarithm to a base near 1;
   sketches merge by their maximum, and similar sets agree in many registers.
2. Texts with equal sets are one class.  One document stands for it, however many copies there are.
3. Bands of four registers are the search keys.  All classes in a bucket meet in the group of the
   bucket's first document.  A class that shares buckets with a group often still joins it once,
   so a group grows with its documents and never with their pairs.
4. In a group, the likelihood of the registers of two sketches gives an estimate of their
   similarity.  Pairs that may reach the threshold are confirmed on the full sets.  What is
   linked to the group's first document needs no further comparison among itself.  The rest of a
   large group is compared in pairs of bounded blocks.
5. Components are found by joining each document with its smallest neighbours until nothing moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalflow.session import saved
from natalflow.llm.words import WordReader, batches_of, constants, mix, sequences

SHINGLE = 5
REGISTERS, BAND = 128, 4
#: Base of the registers, and the rate that keeps them positive.
LOG_BASE, LOG_RATE = np.log(1.001), 5.0
#: Percent of the union that two sets must share.
THRESHOLD = 75
#: Pairs estimated below this are not confirmed: over five standard errors under the threshold.
LEAST_ESTIMATE = 0.55
#: Equal registers without which no estimate is made: ten standard errors under the threshold.
LEAST_EQUAL = 48
#: Documents of a group that one task compares; larger groups are split.
GROUP_ROWS = 4096
TASK_BYTES = 8 << 20

SKETCH = "doc_id long, n_shingles long, set_id binary, registers binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, and where each text's begin.

    A text of fewer words is one shingle; one without words has none.
    """
    words = WordReader(fold_case=True).read(texts)
    hashes, at = sequences(words, SHINGLE)
    rows, size = words.row_of_word()[at], np.diff(words.rows)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    whole = np.zeros(len(short), np.uint64)
    for k, factor in enumerate(constants(4, SHINGLE - 1)):
        here = size[short] > k
        whole[here] += words.hash[words.rows[short[here]] + k] * factor
    hashes, rows = np.concatenate([hashes, mix(whole)]), np.concatenate([rows, short])
    by = np.lexsort((hashes, rows))
    hashes, rows = hashes[by], rows[by]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of each set that isn't empty, a row of REGISTERS numbers."""
    full = starts[:-1][np.diff(starts) > 0]
    out = np.zeros((len(full), REGISTERS), np.uint16)
    for i, factor in enumerate(constants(6, REGISTERS) if len(full) else ()):
        least = np.minimum.reduceat(hashes * factor, full)
        value = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-53))
        out[:, i] = np.floor(1 + (LOG_RATE - np.log(value)) / LOG_BASE)
    return out


def estimate(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Likeliest similarity of a sketch to each of `others`, by how many registers are larger,
    smaller and equal, given the sizes of the sets."""
    larger, smaller = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    u, v = (size / (size + sizes))[:, None], (sizes / (size + sizes))[:, None]
    grid = np.linspace(0, 0.999, 41)[None] * np.minimum(u / v, v / u)
    shrink = 1 - np.exp(-LOG_BASE)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * shrink) / LOG_BASE
    above, below = chance(u - v * grid), chance(v - u * grid)
    fit = larger * np.log(above) + smaller * np.log(below) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - above - below, 1e-9, 1))
    return grid[np.arange(len(others)), fit.argmax(axis=1)]


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, the size of its set, an id of the set (null if empty) and the registers."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, "text"):
            hashes, starts = shingle_sets(batch.column("text"))
            size = np.diff(starts)
            full, at = size > 0, np.cumsum(size > 0) - 1
            ids = np.stack([np.add.reduceat(mix(hashes ^ c), starts[:-1][full]) if full.any() else hashes[:0] for c in constants(7, 2)], axis=1)
            values = registers(hashes, starts)
            rows = lambda table: pa.array([table[i].tobytes() if ok else None for i, ok in zip(at, full)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), rows(ids), rows(values)], ["doc_id", "n_shingles", "set_id", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, SKETCH)


def bucket_groups(classes: DataFrame) -> DataFrame:
    """(doc_id, head): every class with the first documents of the buckets it is in, each once."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(batch.num_rows, -1, BAND).astype(np.uint64)
            keys = mix((values * constants(8, BAND)).sum(axis=2, dtype=np.uint64) + np.arange(values.shape[1], dtype=np.uint64))
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), values.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["band", "doc_id"])

    keyed = classes.select("doc_id", "registers").mapInArrow(bands, "band long, doc_id long")
    heads = keyed.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    return keyed.join(heads.drop("last"), "band").select("doc_id", "head").distinct()


def possible(i: int, others: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Those of the rows `others` that may reach the threshold with row i, by their sketches."""
    others = others[(values[others] == values[i]).sum(axis=1, dtype=np.uint8) >= LEAST_EQUAL]
    return others[estimate(values[i], sizes[i], values[others], sizes[others]) >= LEAST_ESTIMATE] if len(others) else others


def comparisons(label: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows, each with the rows to compare it with, so that all pairs of different labels and parts are met once.

    The caller may merge labels on the way.  After the first row, those of the label that is most
    common by then only answer: among themselves they are connected.
    """
    waiting = np.ones(len(label), bool)

    def others(i: int) -> np.ndarray:
        waiting[i] = False
        return np.flatnonzero(waiting & (label != label[i]) & (part != part[i]))

    yield 0, others(0)
    names, counts = np.unique(label, return_counts=True)
    for i in np.flatnonzero(waiting & (label != names[counts.argmax()])):
        yield i, others(i)


def sketches_of(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(table.num_rows, -1)


def linked(table: pa.Table) -> list[tuple[int, int]]:
    """Links that connect what is linked among rows of different parts (doc_id, text, registers, label, part).

    Rows of one label are connected already.
    """
    ids, label = table["doc_id"].to_numpy(), table["label"].to_numpy().copy()
    hashes, starts = shingle_sets(table["text"].combine_chunks())
    sizes, values = np.diff(starts), sketches_of(table)
    codes = np.unique(hashes, return_inverse=True)[1]
    mark, found = np.zeros(int(codes.max(initial=0)) + 1, bool), []
    for i, others in comparisons(label, table["part"].to_numpy()):
        near = possible(i, others, values, sizes)
        if not len(near):
            continue
        own = codes[starts[i] : starts[i + 1]]
        mark[own] = True
        common = np.array([np.count_nonzero(mark[codes[starts[j] : starts[j + 1]]]) for j in near], np.int64)
        mark[own] = False
        partners = near[100 * common >= THRESHOLD * (sizes[i] + sizes[near] - common)]
        merged, at = np.unique(label[partners], return_index=True)
        found += [(int(ids[i]), int(ids[j])) for j in partners[at]]
        label[np.isin(label, merged)] = label[i]
    return found


def link_table(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def block_pairs(members: DataFrame) -> DataFrame:
    """Deal the members of split groups (doc_id, head, label, alone) to pairs of blocks (head, one, other).

    Blocks have about GROUP_ROWS documents.  Those that are `alone`, not connected to the head,
    have blocks of their own, which meet each other and the blocks of the rest once.  So a pair
    has two blocks at most, however many documents are alone.
    """
    counts = members.groupBy("head").agg(F.count_if("alone").alias("n"), F.count_if(~F.col("alone")).alias("m")).where("n > 0")
    counts = counts.selectExpr("head", f"cast(ceil(n / {GROUP_ROWS}) as int) as n", f"cast(ceil(m / {GROUP_ROWS}) as int) as m")
    dealt = members.join(counts, "head").withColumn("block", F.expr("if(alone, pmod(xxhash64(doc_id), n), n + pmod(xxhash64(doc_id), greatest(m, 1)))"))
    met = dealt.select("*", F.expr("explode(sequence(0, if(alone, n + m, n) - 1)) as met"))
    return met.selectExpr("doc_id", "head", "label", "least(block, met) as one", "greatest(block, met) as other", "if(block = met, doc_id, block) as part")


def links_across_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among the members of split groups that involve one which is alone.

    Pairs of blocks are first compared by sketches.  Only texts that may have a partner there follow.
    """
    pair = ["head", "one", "other"]

    def promising(table: pa.Table) -> pa.Table:
        values, sizes, wanted = sketches_of(table), table["n_shingles"].to_numpy(), np.zeros(table.num_rows, bool)
        for i, others in comparisons(table["label"].to_numpy(), table["part"].to_numpy()):
            near = possible(i, others, values, sizes)
            wanted[near] = True
            wanted[i] |= len(near) > 0
        return table.select(["doc_id", *pair, "label", "part"]).filter(pa.array(wanted))

    dealt = block_pairs(members).join(texts.select("doc_id", "n_shingles", "registers"), "doc_id")
    found = dealt.groupBy(*pair).applyInArrow(promising, "doc_id long, head long, one long, other long, label long, part long")
    return found.join(texts, "doc_id").groupBy(*pair).applyInArrow(lambda table: link_table(linked(table)), "a long, b long")


def confirm_links(groups: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents which are linked within a group, on full sets.

    The documents of a group are dealt to blocks of about GROUP_ROWS, each with the group's first
    document.  Documents that this leaves unconnected to it are then sought in the other blocks.
    """
    sizes = groups.groupBy("head").agg(F.count("*").alias("members"))
    blocks = groups.join(sizes, "head").withColumn("blocks", F.expr(f"cast(ceil(members / {GROUP_ROWS}) as int)"))
    blocks = saved(blocks.withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)")), "near-blocks")
    texts = docs.select("doc_id", "text").join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id")
    tasks = blocks.agg(F.count("*")).first()[0] * 4096 // TASK_BYTES + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("head", "ascending"), ("block", "ascending"), ("doc_id", "ascending")])  # a head is the smallest
        table = table.append_column("label", table["doc_id"]).append_column("part", table["doc_id"])
        head, block = table["head"].to_numpy(), table["block"].to_numpy()
        cuts = np.flatnonzero((head[1:] != head[:-1]) | (block[1:] != block[:-1])) + 1
        return link_table([x for a, b in zip([0, *cuts], [*cuts, len(head)]) if b - a > 1 for x in linked(table.slice(a, b - a))])

    heads = blocks.where("doc_id = head and blocks > 1").selectExpr("doc_id", "head", "explode(sequence(0, blocks - 1)) as block")
    own = blocks.where("doc_id != head or blocks = 1").selectExpr("doc_id", "head", "cast(block as int) as block")
    dealt = own.unionByName(heads).join(texts.drop("n_shingles"), "doc_id").withColumn("task", F.expr(f"pmod(xxhash64(head, block), {tasks})"))
    first = saved(dealt.groupBy("task").applyInArrow(compare, "a long, b long"), "near-links")
    split = blocks.where("blocks > 1 and doc_id != head").select("doc_id", "head")
    if split.isEmpty():
        return first
    known = components(first)
    of_head = known.selectExpr("doc_id as head", "component_id as of_head")
    members = split.join(known, "doc_id", "left").join(of_head, "head", "left").selectExpr("doc_id", "head", "coalesce(component_id, doc_id) as label", "coalesce(of_head, head) as of_head")
    members = saved(members.selectExpr("doc_id", "head", "label", "label != of_head as alone"), "near-members")
    return first.union(saved(links_across_blocks(members, texts), "near-links"))


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id): each linked document with the smallest one that links lead to.

    Every round ties all neighbours of a document to the smallest of them, first the larger ones
    and then the smaller ones, which shortens paths to a fraction.  A document with very many
    links is pre-aggregated; its join can be split.
    """
    edges, before = saved(links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a > b").distinct(), "components"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "m as b").where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("b as a", "m as b").union(least.selectExpr("a", "m"))
        edges = saved(small.where("a > b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("a as doc_id", "b as component_id")
        before = state


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents (doc_id, text) whose shingle sets share THRESHOLD percent of their union.

    Returns for each document n_shingles, component_id (the smallest doc_id that links lead to,
    its own if there is none) and kept (whether that is itself).  Null and empty texts, and texts
    of white space, have an empty set and are linked with nothing.  doc_id is unique; rows without
    one are left out.
    """
    docs = docs.where("doc_id is not null")
    sketches = saved(sketch(docs), "near-sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    found = components(confirm_links(saved(bucket_groups(firsts), "near-groups"), docs, firsts))
    of_class = classes.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    labelled = sketches.drop("registers").join(of_class, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
