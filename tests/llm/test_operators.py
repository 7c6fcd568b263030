"""The other corpus operators against plain computations; all texts and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import time
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from natalflow.llm import decontamination, merkle, mixing, tokens, toxicity, url_lists, warc
from pyspark.sql import functions as F

TEXTS = [None, "", " ", "one", "Hello world's 12 <|endoftext|>x", "İstanbul ΣΑΣ é", "日本語 😀", "a\x1cb\x85c", "w" * 3000, "same text", "same text"]


def documents(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_tokens_are_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokens.Tokenizer.from_file(path)
    for r in tokens.document_tokens(documents(spark), path).collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(plain.encode(text, add_special_tokens=False)))


def test_toxicity_learns_a_pair_of_terms(spark):
    """Two words that are harmless apart are toxic together."""
    rng, rows = random.Random(1), []
    for i in range(1200):
        marks = rng.choice(([], ["pest"], ["folk"], ["pest", "folk"]))
        words = marks + [rng.choice("abcdefgh") * 3 for _ in range(12)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(len(marks) == 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_documents(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in scored) > 0.95 * len(scored)
    empty = docs.limit(0)
    assert toxicity.score_documents(empty, empty).count() == 0
    assert toxicity.score_documents(documents(spark), empty).where("predicted = 1").count() == 0


def test_pages_come_back_from_packages(spark):
    pages = [(1, "http://a/\n", "x" * 200), (2, None, "x" * 200), (3, "http://b", None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "u", "é" * 99)]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i == 2 else ("response", None))


def test_zip64_directories(monkeypatch, tmp_path):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("first", b"1" * 50)
        package.writestr("second", b"2" * 60)
    (tmp_path / "a.zip").write_bytes(out.getvalue())
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        at, size = warc.members(file)["second"]
        assert file.read_at(size, at) == b"2" * 60


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 256)
    rows = [(i, "w " * (i % 700), None if i % 9 == 0 else "big" if i % 3 else f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows + [(999, None, "none")], "doc_id long, text string, source string")
    got = mixing.words_taken(docs)
    assert got.where("taken > 3 * size").count() == 0
    sums = got.join(docs, "doc_id").groupBy("source").agg(F.sum("size").alias("size"), F.max("source_size").alias("all"), F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(r.size == r.all and abs(r.taken - r.target) <= 1 for r in sums)
    assert abs(sum(r.target for r in sums) - sum(r.size for r in sums)) < 1
    assert sorted(got.collect()) == sorted(mixing.words_taken(docs).collect())
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_changed_passages_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(5))
    item = [word() for _ in range(30)]
    changed = [w if k not in (3, 11, 22) else "other" for k, w in enumerate(item)]
    filler = lambda: [word() for _ in range(40)]
    texts = [" ".join(filler() + changed + filler()), " ".join(filler()), None, "", " ".join(item[:8] + filler()), ", ".join(item).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.leaked_passages(docs, items).collect()}
    assert set(got) == {0, 5}
    assert (got[0].item_id, got[0].first_word, got[0].n_words, got[0].n_equal) == (7, 40, 30, 27)
    assert decontamination.leaked_passages(docs, items.limit(0)).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    """Against a plain search for the items' words, of which single characters stand for Chinese."""
    rng = random.Random(5)
    some = lambda n: [rng.choice("abc") for _ in range(n)]
    han = "".join(map(chr, rng.sample(range(0x4E00, 0x9FA0), 40)))
    items = [some(n) for n in (3, 4, 5, 5, 6, 8, 11)] + [list(han[:9]), list(han[5:30])]
    texts = [" ".join(some(300)) for _ in range(20)] + [" ".join(i) for i in items[:7]] + ["x" + han, han[:8], "y " + han[1:35], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, (" " if k < 7 else "").join(i)) for k, i in enumerate(items)], "item_id long, text string")
    want = set()
    for d, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+|[\u3000-\u9fff]", text or "")
        want |= {(d, k, at, len(i)) for k, i in enumerate(items) if len(i) >= 5 for at in range(len(words)) if words[at : at + len(i)] == i}
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert got == want and {k for _, k, *_ in got} >= {2, 3, 7, 8}


def test_fingerprints_tell_equality_and_edits(spark):
    texts = {r.doc_id: r for r in merkle.compare_with_edits(documents(spark)).collect()}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert (texts[i].n_chars, texts[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert texts[9].fingerprint == texts[10].fingerprint and texts[9].near_next == 1
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nX\n\nc\nd")], "a string, b string")
    assert pair.select(merkle.changed_branches(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).first()[0] == [(0, 1)]


def test_an_added_word_or_other_line_breaks_leave_texts_alike(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghilmnoprst") for _ in range(5)) for _ in range(300)]
    text = "\n".join(" ".join(words[k : k + 60]) for k in range(0, 300, 60))
    pairs = spark.createDataFrame([(text, "new " + text), (text, text.replace("\n", " ")), (text, " ".join(words[::-1]))], "a string, b string")
    added, joined, other = (r[0] for r in pairs.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).collect())
    assert added > 0.9 and joined > 0.9 and other < 0.4


@pytest.mark.parametrize("letters, space", [("abcdefghij", " "), ("0123456789", " "), ("अआइईउऊएऐओऔकखग", " "), ("ابتثجحخدذرز", " "), ("".join(map(chr, range(0x4E00, 0x5200))), "")])
def test_an_added_word_leaves_texts_of_any_script_alike(spark, letters, space):
    rng = random.Random(8)
    words = lambda: ["".join(rng.choice(letters) for _ in range(4)) for _ in range(400)]
    text, other = space.join(words()), space.join(words())
    new = "".join(letters[:3]) + space
    pairs = spark.createDataFrame([(text, new + text), (text, text[:800] + space + new + text[800:]), (text, other)], "a string, b string")
    front, middle, different = (r[0] for r in pairs.select(merkle.likeness(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).collect())
    assert front > 0.9 and middle > 0.9 and different < 0.1


def test_every_edit_lies_in_a_branch(spark):
    text = "a b\n\nc\r\n \n\n  d\ne\n"
    edits = [text[:i] + new + text[i + cut :] for i in range(len(text) + 1) for new, cut in ((" ", 0), ("\n", 0), ("x", 1), ("", 1)) if i + cut <= len(text)]
    pairs = spark.createDataFrame([(text, e) for e in edits], "a string, b string").select("*", *[merkle.fingerprint(F.col(c)).alias("f" + c) for c in "ab"])
    for r in pairs.select("a", "b", (F.split_part("fa", F.lit(":"), F.lit(1)) == F.split_part("fb", F.lit(":"), F.lit(1))).alias("same"), merkle.changed_branches(F.col("fa"), F.col("fb")).alias("changed")).collect():
        assert r.same == (r.a == r.b) == (not r.changed), r


def test_lists_hold_for_their_time(spark):
    day = lambda text: datetime.fromisoformat(text)
    changes = [("bad.org", day("2024-01-10"), True, "block"), ("bad.org", day("2024-03-01"), False, "block"), ("ok.bad.org", day("2024-02-01"), True, "allow"), (None, None, True, "block")]
    captures = [(1, "http://x.bad.org/a", "2024-01-09"), (2, "http://x.bad.org/a", "2024-02-20"), (3, "http://u@ok.bad.org:80", "2024-02-20"), (4, "http://bad.org", "2024-03-01"), (5, None, "2024-02-20"), (6, "bad.org", None)]
    asked = spark.createDataFrame([(i, u, t and day(t)) for i, u, t in captures], "page_id long, url string, fetched_at timestamp")
    lists = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean, verdict string")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(asked, lists).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False}
    assert url_lists.judge_captures(asked.limit(0), lists).count() == 0


def test_entries_with_paths_cover_what_is_below(spark):
    changes = spark.sql("select entry, timestamp '2024-01-01' as changed_at, true as listed, 'block' as verdict from values ('example.org/en/25'), ('other.org/en/') as t(entry)")
    urls = ["http://example.org/en/25", "http://www.example.org/EN/25/a?b", "http://example.org/en/250", "http://example.org/en", "http://www.other.org/en/25", "http://other.org/"]
    asked = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "timestamp '2024-02-02' as fetched_at")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(asked, changes).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: True, 5: False}


def test_lists_hold_whatever_the_local_time_zone(spark, monkeypatch):
    changes = spark.sql("select 'bad.org' as entry, timestamp '2024-03-01 01:00:00' as changed_at, true as listed, 'block' as verdict")
    asked = spark.sql("select 1L as page_id, 'http://bad.org' as url, timestamp '2024-03-01 02:00:00' as fetched_at")
    with monkeypatch.context() as local:
        local.setenv("TZ", "America/Bogota")
        time.tzset()
        blocked = [r.blocked for r in url_lists.judge_captures(asked, changes).select("blocked").collect()]
    time.tzset()
    assert blocked == [True]
