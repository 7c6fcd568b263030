"""Byte-level BPE ids against those of the tiktoken library, and back to the texts' bytes."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken
from natalflow.llm import byte_bpe
from pyspark.sql import functions as F

TEXTS = [None, "", " ", "  two  spaces \n\n", "Don't  WE'LL 12,345 <|endoftext|>", "日本語 😀 İstanbul", "a\x00b\x1cc\x85d▁", "x" * 30000, "same", "same"]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library(path):
    ranks = {entry: i for i, entry in enumerate(byte_bpe.read_ranks(path))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_the_librarys_for_any_characters(ranks_file):
    rng, encoder, plain = random.Random(1), byte_bpe.Encoder(byte_bpe.load_vocabulary(ranks_file)), library(ranks_file)
    every = [*range(0xD800), *range(0xE000, 0x110000)]
    for _ in range(3000):
        text = "".join(chr(rng.choice(every)) if rng.random() < 0.4 else rng.choice(" \n\t'sab1é日\x1c\x85") for _ in range(rng.randint(0, 60)))
        assert list(encoder.encode(text)) == plain.encode_ordinary(text)


def test_an_entry_that_no_merge_leads_to_is_still_whole(tmp_path):
    entries = [bytes([b]) for b in range(256)] + [b"abc"]
    path = tmp_path / "small.tiktoken"
    path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(e), i) for i, e in enumerate(entries)))
    encoder = byte_bpe.Encoder(byte_bpe.load_vocabulary(str(path)))
    assert list(encoder.encode("abc abc")) == [256, 32, 97, 98, 99] == library(str(path)).encode_ordinary("abc abc")
    path.write_bytes(b"YQ== 0\n")
    with pytest.raises(ValueError):
        byte_bpe.load_vocabulary(str(path))


def test_documents_come_back(spark, ranks_file):
    plain = library(ranks_file)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    got = byte_bpe.document_codes(docs, ranks_file).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        ids = plain.encode_ordinary(text)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()), digest(text.encode()))
    assert byte_bpe.document_codes(docs.limit(0), ranks_file).count() == 0
    codec = byte_bpe.ByteBpe(docs, byte_bpe.load_vocabulary(ranks_file))
    assert docs.select(codec.decode(F.expr("cast(null as array<int>)"))).first()[0] == b""
