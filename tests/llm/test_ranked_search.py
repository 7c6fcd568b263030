"""Ranked search against scores of every document for every query; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from natalflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def every_score(docs, items, k):
    held = {i: terms(t) for i, t in docs}
    n, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in df}
    for item, text in items:
        scores = []
        for doc, c in held.items():
            m = 25 + 75 * c.total() * n // total if total else 0
            score = sum(times * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(text).items() if t in c)
            scores += [(-score, doc)] if score else []
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


def corpus(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Été", "日本", "ÀB", "x_y", "O'Neil"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300]))) for _ in range(n)]
    return list(enumerate(docs + docs[:5] + [None, "", "...", "W1 w1-W1"])), [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]


def test_the_best_documents_are_found(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(ranked_search, "PART_BYTES", 900)
    docs, items = corpus(random.Random(5), 300)
    items += [(100, None), (101, ""), (102, "unheard"), (None, "w1 w2 w2")]
    doc_table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    item_table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    for k, parts in ((1, 1), (10, 4), (1000, 3)):
        got = sorted(map(tuple, ranked_search.search(doc_table.repartition(parts), item_table, k).collect()), key=str)
        assert got == sorted(every_score(docs, items, k), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(docs, items).count() == 1
