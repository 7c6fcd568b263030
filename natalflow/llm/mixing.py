"""A training mix that draws from each source according to its weight.

The words of a source, document after document, are packed into blocks of a fixed number of
words.  The mix is a row of shards.  Every shard draws how many blocks it takes from each source
(a multinomial draw over the targets), and the blocks themselves come from a pseudorandom
permutation of the source's block numbers, so that none repeats before all were taken.  What the
draws leave above or below a source's target is settled at the end, so totals are exact.

All of it is joins and sums of numbers.  Draws, permutations and the order of documents are
hashes of their numbers and ids, so a rerun, or a task that runs again, gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names; they repeat.
WEIGHTS = (5, 2, 1)
#: No source is taken more than so many times its size.
MOST_REPEATS = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 1024
#: Steps of a permutation; each moves a number or leaves it, by one bit of a hash.
ROUNDS = 24

TARGETS_SQL = f"""
with named as (
    select source, source_size, {MOST_REPEATS} * source_size as most,
           row_number() over (order by source asc nulls last) as source_no
    from {{sources}}
), weighed as (
    select *, element_at(array{WEIGHTS}, cast((source_no - 1) % {len(WEIGHTS)} + 1 as int)) as weight from named
), ordered as (
    select *, (sum(source_size) over () - sum(most) over (order by most / weight, source_no) + most)
              / sum(weight) over (order by most / weight desc, source_no desc) as level
    from weighed
)
-- Sources that reach their limit before the common level are full; the level is set by the others.
select source, source_no, source_size,
       least(most, coalesce(max(if(most / weight > level, level, null)) over () * weight, most)) as target
from ordered
"""

DRAWS_SQL = """
with plan as (
    select *, sum(slots) over (order by source_no) - slots as lo from {plan}
), ranges as (
    select source_no, lo, lo + slots as hi, explode(sequence(lo div {width}, (lo + slots - 1) div {width})) as near
    from plan where slots > 0
), draws as (
    select id div {width} as shard, pmod(xxhash64(id, 'draw'), {total}) as point from range({total})
), counts as (
    select shard, source_no, count(*) as n
    from draws join ranges on near = point div {width} and point >= lo and point < hi
    group by shard, source_no
), offsets as (
    select *, sum(n) over (partition by source_no order by shard) - n as first from counts
), drawn as (
    select source_no, sum(n) as n from counts group by source_no
)
select shard, source_no, explode(sequence(first, least(first + n, slots) - 1)) as ordinal
from offsets join plan using (source_no) where first < slots
union all
select pmod(xxhash64(source_no, ordinal), {shards}) as shard, source_no, ordinal
from (
    select source_no, explode(sequence(coalesce(n, 0), slots - 1)) as ordinal
    from plan left join drawn using (source_no) where slots > coalesce(n, 0)
)
"""


def permuted(number: str, size: str, key: str) -> Column:
    """`number` in a pseudorandom permutation of 0 to `size` - 1 that `key` selects (SQL texts)."""
    partner = f"pmod(xxhash64({key}, r) - x, {size})"
    return F.expr(
        f"aggregate(sequence(1, {ROUNDS}), cast({number} as bigint), (x, r) -> "
        f"if(xxhash64({key}, r, greatest(x, {partner})) % 2 = 0, x, {partner}))"
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source of `sizes` (source, size): source, source_no, source_size, target.

    The targets add up to all words.  They are in proportion to WEIGHTS, but for sources that
    would be repeated more than MOST_REPEATS times: these stop there, and the others share the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sizes.sparkSession.sql(TARGETS_SQL, sources=sources)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of every document that has an id, as a written table."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return saved(docs.where("doc_id is not null").select("doc_id", "source", size.alias("size")), "mix-sizes")


def draw_blocks(targets: DataFrame) -> DataFrame:
    """The mix as blocks: shard, source_no, ordinal, block, and the words taken of the block."""
    plan = targets.selectExpr("source_no", "source_size", "cast(round(target) as bigint) as words").selectExpr(
        "*", "if(source_size > 0, words div source_size, 0) as passes"
    ).selectExpr("*", "words - passes * source_size as rest", f"source_size div {BLOCK_WORDS} as full", f"cast(ceil(source_size / {BLOCK_WORDS}) as bigint) as blocks")
    plan = saved(plan.selectExpr("*", f"passes * blocks + cast(ceil(rest / {BLOCK_WORDS}) as bigint) as slots"), "mix-plan")
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    slots = plan.sparkSession.sql(
        DRAWS_SQL, plan=plan, total=max(1, total), width=SHARD_BLOCKS, shards=math.ceil(max(1, total) / SHARD_BLOCKS)
    ).join(plan, "source_no")
    slots = slots.selectExpr("*", "ordinal div blocks as pass", "ordinal % blocks as turn")
    # The last, short block keeps its place, so the words of the first turns are known.
    block = F.when(F.col("turn") < F.col("full"), permuted("turn", "full", "source_no, pass")).otherwise(F.col("turn"))
    taken = F.expr(f"if(pass < passes, {BLOCK_WORDS}, least({BLOCK_WORDS}, rest - turn * {BLOCK_WORDS}))")
    return slots.select("shard", "source_no", "ordinal", block.alias("block"), taken.alias("block_words"))


def place_documents(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each document begins in its source's row of words: doc_id, source_no, size, start.

    Sums run within groups of documents and then over the groups, both about as many as the
    square root of the documents, so no task sums a whole source.
    """
    groups = math.isqrt(sizes.count()) + 1
    numbered = sizes.where("size > 0").join(targets.select("source", "source_no"), sizes["source"].eqNullSafe(targets["source"])).select("doc_id", "source_no", "size", F.expr(f"pmod(xxhash64(doc_id), {groups})").alias("part"))
    return sizes.sparkSession.sql("""
        with parts as (select source_no, part, sum(size) as words from {numbered} group by source_no, part),
             begins as (select source_no, part, sum(words) over (partition by source_no order by part) - words as begin from parts)
        select doc_id, source_no, size,
               begin + sum(size) over (partition by source_no, part order by doc_id, size rows unbounded preceding) - size as start
        from {numbered} join begins using (source_no, part)
    """, numbered=numbered)


def _pieces(placed: DataFrame) -> DataFrame:
    """Each document cut where blocks end: block, first word in the document, place in the block, words."""
    cut = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")))
    return cut.selectExpr(
        "*", f"greatest(0, block * {BLOCK_WORDS} - start) as first_word", f"greatest(0, start - block * {BLOCK_WORDS}) as at",
    ).selectExpr("*", f"least(size - first_word, {BLOCK_WORDS} - at) as words").drop("start", "size")


def mix(docs: DataFrame, with_text: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw the mix from `docs` (doc_id, source, text).

    Returns the spans of the mix, the sources' targets and the documents' sizes.  A span is
    `n_words` words of a document from `first_word` on, at the place `at` of block `ordinal` of a
    source in a shard; with_text adds them, joined by spaces.  Words are runs of characters other
    than ASCII white space.  Texts that are null or without words have size 0 and are never taken;
    a null source is a source of its own; rows without doc_id are left out.
    """
    sizes = document_sizes(docs)
    targets = saved(source_targets(sizes), "mix-targets")
    placed = place_documents(sizes, targets)
    if with_text:
        texts = placed.join(docs.select("doc_id", "text"), "doc_id")  # the text travels, not its words
        pieces = _pieces(texts.withColumn("all_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).drop("text")).withColumn("text", F.expr("slice(all_words, cast(first_word + 1 as int), cast(words as int))")).drop("all_words")
    else:
        pieces = _pieces(placed)
    spans = pieces.join(draw_blocks(targets), ["source_no", "block"]).withColumn("n_words", F.least("words", F.col("block_words") - F.col("at"))).where("n_words > 0")
    text = [F.array_join(F.expr("slice(text, 1, cast(n_words as int))"), " ").alias("text")] if with_text else []
    return spans.select("shard", "source_no", "ordinal", "at", "doc_id", "first_word", "n_words", *text), targets, sizes


def words_taken(docs: DataFrame) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken (words)."""
    spans, targets, sizes = mix(docs)
    taken = spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    of_source = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select("doc_id", "size", "source_size", "target")
    return of_source.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"), F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
