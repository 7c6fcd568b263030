"""Deduplication against brute force over small made-up corpora with nulls, empty texts and ties."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from natalflow.llm import lines, near_duplicates, shared_keys, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, chunk string, row int"  # the last two names are also used inside


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(shared_keys, "CHUNK_BYTES", 1 << 11)


def corpus(seed: int, n: int = 150) -> list[tuple]:
    """Documents of few distinct words that copy, change and share passages."""
    rng, texts = random.Random(seed), [None, "", " \n", "a b", "A b"]
    while len(texts) < n:
        words = [rng.choice("abcdefghijklmnop") * rng.choice((1, 2)) for _ in range(rng.choice((3, 20, 60)))]
        if len(texts) > 20 and rng.random() < 0.6:
            words = (rng.choice(texts[5:]) or "x").split(" ")
            for _ in range(rng.choice((0, 1, 2, 5))):
                words[rng.randrange(len(words))] = rng.choice(("é", "q\n", "zz"))
        texts.append(" ".join(words))
    texts.append("long " * 3000)
    rng.shuffle(texts)
    return [(3 * i - 50, t, None, i) for i, t in enumerate(texts)]


def test_passages_of_earlier_documents_go(spark, small_chunks):
    rows = corpus(1)
    texts = {i: WORD.findall(t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    got = substrings.remove_repeated(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        words, gone = texts[r.doc_id], set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < r.doc_id:
                gone.update(range(k, k + 13))
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept == " ".join(w for k, w in enumerate(words) if k not in gone)


def one_apart(a, b) -> bool:
    """Whether two sequences are equal or differ in one item that is changed, added or left out."""
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


def test_lines_within_one_edit_of_earlier_ones_go(spark, small_chunks):
    """The edit is a word in lines of ten words or more and a character in those of four to nine."""
    rng = random.Random(2)
    base = [[rng.choice(("a", "b", "c", "d", "efg", "é", "日本")) for _ in range(rng.choice((1, 3, 4, 7, 9, 10, 11, 12)))] for _ in range(70)]

    def line() -> str:
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 2))):
            k = rng.randrange(len(words) or 1)
            words[k : k + rng.choice((0, 1))] = rng.choice(([], ["a"], ["B"], ["è"], ["eg"], ["日木"]))
        return rng.choice((" ", "  ")).join(words)

    rows = [(i, None if i % 50 == 7 else "\n".join(line() for _ in range(rng.randrange(5))) + rng.choice(("", "\n"))) for i in range(200)]
    seen, want = {"exact": [], "characters": [], "words": []}, {}
    for i, text in rows:
        kept, removed = [], 0
        for part in (text or "").split("\n"):
            words = part.lower().split()
            kind = "words" if len(words) >= 10 else "characters" if len(words) >= 4 else "exact"
            units = " ".join(words) if kind == "characters" else words
            gone = bool(words) and (units in seen[kind] or kind != "exact" and any(one_apart(units, other) for other in seen[kind]))
            seen[kind].append(units)
            removed += gone
            kept += [] if gone else [part]
        want[i] = ("\n".join(kept), removed)
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in got} == want


@pytest.mark.parametrize("group_rows", [4096, 4])
def test_components_are_those_of_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", group_rows)
    rows, sets = corpus(3), {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(FOLD))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders, root = defaultdict(list), {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in sorted(sets):
        for j, n in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_a_shared_template_fills_no_task(spark, monkeypatch):
    """Made-up texts that are half alike share a group, but none is linked to its first; tasks stay small."""
    compare, rng = near_duplicates.linked, random.Random(5)

    def bounded(table):
        assert table.num_rows <= 100
        return compare(table)

    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 25)
    monkeypatch.setattr(near_duplicates, "linked", bounded)
    template = " ".join(f"t{k}" for k in range(200))
    rows = [(i, template + "".join(f" w{rng.randrange(10**9)}" for _ in range(100))) for i in range(400)]
    rows += [(1000 + i, text + " more") for i, text in rows[::40]]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - 1000 if i >= 1000 else i for i, _ in rows}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_repeated(empty).count() == 0
    assert lines.remove_repeated_lines(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
