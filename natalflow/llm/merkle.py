"""Fingerprints of texts as Merkle trees, so that equality and the place of an edit show without the texts.

A text has sections (each ends with its blank lines) and a section has paragraphs (lines).  A
paragraph's digest is that of its text, a section's is made from its paragraphs' digests, and the
root from the sections'.  Equal roots mean equal texts; where two trees differ, only the branches with
other digests hold edits.  Besides, short digests of runs of about five words tell how much of two
texts is alike.  A run begins at a word whose hash says so and not after a count of words, so in
any script an added word changes one run and not all that follow; line breaks count as spaces.

A fingerprint is the tree as text: `root:section/section:leaves`, a section being
`digest=paragraph,paragraph` and a leaf eight characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalflow.session import saved

#: What leaves are made of: words, and the characters of longer runs without white space.
UNIT = r"\S{1,40}+(?!\S)|\S"
#: Share of the words, and of single characters, that begin a leaf: one in so many.
WORDS, CHARACTERS = 5, 16
#: A unit and those after it up to one that begins a leaf (it is marked), 24 at most.
LEAF = r"\S++ ?+(?:(?!\x01)\S++ ?+){0,23}+"
SECTION = r"(?s).+?(?:\n[ \t\r\f]*\n\s*|\z)"


def leaves(text: Column) -> Column:
    """Digests of 32 bits of the runs that a text consists of, in order, as one string."""
    begins = lambda unit: F.pmod(F.xxhash64(unit), F.when(F.length(unit) > 1, WORDS).otherwise(CHARACTERS)) == 0
    marked = F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda unit: F.when(begins(unit), F.concat(F.lit("\x01"), unit)).otherwise(unit))
    runs = F.regexp_extract_all(F.array_join(marked, " "), F.lit(LEAF), F.lit(0))
    return F.array_join(F.transform(runs, lambda run: F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(F.rtrim(run)), 32)), 8, "0")), "")


def fingerprint(text: Column) -> Column:
    """The tree of a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.regexp_extract_all(text, F.lit(SECTION), F.lit(0)), lambda part: F.transform(F.split(part, "\n"), lambda line: F.sha2(line, 256)))
    # The root is made from whole digests; the tree shows 64 bits of each.
    sections = F.transform(paragraphs, lambda lines: F.struct(F.sha2(F.array_join(lines, ""), 256).alias("digest"), F.transform(lines, lambda line: F.left(line, F.lit(16))).alias("lines")))
    root = lambda tree: F.sha2(F.array_join(F.transform(tree, lambda part: part["digest"]), ""), 256)
    shown = lambda tree: F.array_join(F.transform(tree, lambda part: F.concat(F.left(part["digest"], F.lit(16)), F.lit("="), F.array_join(part["lines"], ","))), "/")
    both = F.transform(F.array(sections), lambda tree: F.concat_ws(":", root(tree), shown(tree)))  # so that sections are made once
    return F.concat_ws(":", both[0], leaves(text))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: how alike two fingerprints' texts are; 1 for equal roots.

    It is the share of distinct leaves in common or that of leaves equal at their place,
    whichever is larger: the first finds moved text, the second counts repeated text in full.
    """
    a, b = (F.regexp_extract_all(F.substring_index(tree, ":", -1), F.lit(".{8}"), F.lit(0)) for tree in (one, other))
    known_a, known_b = F.array_distinct(a), F.array_distinct(b)
    common = 2.0 * F.size(F.array_intersect(known_a, known_b)) / (F.size(known_a) + F.size(known_b))
    in_place = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.greatest(F.size(a), F.size(b))
    empty = (one.endswith(":")) | (other.endswith(":"))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).when(empty, 0.0).otherwise(F.greatest(common, in_place))


def changed_branches(one: Column, other: Column) -> Column:
    """Where two trees differ: an array of (section, paragraph), counted from 0.

    Sections with equal digests aren't looked into.  A paragraph that only one tree has counts.
    """
    sections = lambda tree: F.split(F.split_part(tree, F.lit(":"), F.lit(2)), "/")
    paragraphs = lambda part: F.split(F.substring_index(F.coalesce(part, F.lit("")), "=", -1), ",")

    def within(section: Column, i: Column) -> Column:
        same = F.zip_with(paragraphs(section["a"]), paragraphs(section["b"]), lambda x, y: x.eqNullSafe(y))
        places = F.transform(same, lambda equal, k: F.when(~equal, F.struct(i.alias("section"), k.alias("paragraph"))))
        return F.when(~section["a"].eqNullSafe(section["b"]), F.filter(places, lambda place: place.isNotNull()))

    pairs = F.zip_with(sections(one), sections(other), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.flatten(F.filter(F.transform(pairs, within), lambda places: places.isNotNull()))


def next_ids(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, next): each distinct non-null key with its successor in ascending order, the last with the first.

    The keys are dealt to ranges, so that no task orders them all; the ends of the ranges are
    joined through a table with a row for each range.
    """
    ranges = saved(docs.select(key).where(F.col(key).isNotNull()).distinct().repartitionByRange(key).withColumn("part", F.spark_partition_id()), "key-ranges")
    heads = ranges.groupBy("part").agg(F.min(key).alias("head"))
    following = heads.sparkSession.sql(
        "select part, coalesce(lead(head) over (order by part), min(head) over ()) as following from {heads}", heads=heads
    )
    inside = ranges.selectExpr(key, "part", f"lead({key}) over (partition by part order by {key}) as next")
    return inside.join(following, "part").select(key, F.coalesce("next", "following").alias("next"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a text edited from it, and compare them.

    The edited text's last quarter is the beginning of the next document, by ascending doc_id.
    The text travels once; what a document takes from the next one is its beginning and its tree.
    Rows without doc_id are left out.  Of rows that repeat one, each keeps its own text, and the
    document before them takes the smallest.
    """
    trees = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null").withColumn("fingerprint", fingerprint(F.col("text")))
    sizes = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("longest"))
    order = next_ids(docs).join(sizes, "doc_id").select(F.col("next").alias("doc_id"), F.col("doc_id").alias("before"), F.expr("cast(longest div 4 as int)").alias("quarter"))
    given = trees.join(order, "doc_id").groupBy("before").agg(F.min(F.struct(F.expr("left(text, quarter)").alias("head"), F.col("fingerprint").alias("tree"))).alias("next"))
    both = trees.join(given, F.col("doc_id") == F.col("before"))
    n = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - cast(length(text) div 4 as int))"), F.expr("left(next.head, cast(length(text) div 4 as int))"))
    both = both.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.tree")).alias("near_next"),
    )
