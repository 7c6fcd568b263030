"""Exact token counts of whole texts for a byte-level BPE tokenizer with word ends.

Such a tokenizer drops white space and never merges across it, so a text has as many tokens as
its words have, and each distinct word is counted once per task.  Many pieces of words are a
single vocabulary entry.  Which of these the tokenizer returns whole is settled in advance, by
encoding each entry alone; they count as one token without a merge, and only the other pieces
go to the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from natalflow.llm.words import WordReader, batches_of

#: Characters whose lower case, composition and class don't depend on a Unicode version.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: How the tokenizer cuts a lower-case word of plain characters into pieces.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Marks the entries that end a word.
WORD_END = "</w>"
CACHED_WORDS = 1 << 20


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pieces of plain characters that the tokenizer encodes as one token."""
    entries = [ByteLevel().decode([e.removesuffix(WORD_END)]) for e in tokenizer.get_vocab(with_added_tokens=False)]
    pieces = sorted({e for e in entries if PLAIN.fullmatch(e) and PIECE.findall(e) == [e] and e == e.lower()})
    return frozenset(p for p, found in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False)) if len(found) == 1)


class WordCounter:
    """Tokens of words.  Special strings count as the tokenizer's default has it."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer, self.whole = Tokenizer.from_str(definition), dict.fromkeys(whole, 1)
        self.sizes = dict(self.whole)
        self.reader = WordReader()
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count_words(self, words: list[str]) -> list[int]:
        """Of each word; pieces that aren't whole tokens are merged once and then remembered."""
        plain, sizes = PLAIN.fullmatch, self.sizes
        pieces = [PIECE.findall(w.lower()) if plain(w) and "<|" not in w else [w] for w in words]
        rest = [p for p in {p for found in pieces for p in found} if p not in sizes]
        if rest:
            sizes.update(zip(rest, map(len, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        counts = [sum([sizes[p] for p in found]) for found in pieces]
        if len(sizes) > CACHED_WORDS:
            self.sizes = dict(self.whole)
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null and empty texts have none."""
        words = self.reader.read(texts)
        distinct, first, where = np.unique(words.hash, return_index=True, return_inverse=True)
        hashes, counts = self.known
        new = ~np.isin(distinct, hashes, assume_unique=True)
        raw = words.data.tobytes()
        at = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
        found = self.count_words([raw[a:b].decode() for a, b in at])
        if len(hashes) > CACHED_WORDS:
            old = np.isin(hashes, distinct, assume_unique=True)
            hashes, counts = hashes[old], counts[old]
        hashes, counts = np.concatenate([hashes, distinct[new]]), np.concatenate([counts, np.array(found, np.int64)])
        order = np.argsort(hashes)
        self.known = hashes, counts = hashes[order], counts[order]
        total = np.concatenate([[0], np.cumsum(counts[np.searchsorted(hashes, distinct)][where])])
        return total[words.rows[1:]] - total[words.rows[:-1]]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """`docs` with the number of tokens of `text` as the column `into`.

    `tokenizer_file` is read once, by the caller, and sent to the tasks with the proven pieces;
    both are as large as the vocabulary.  Begin and end tokens aren't counted, nothing is cut or
    padded.  A column that is already named `into` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    @F.arrow_udf("long")
    def counts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counter = WordCounter(*shared.value)
        for part in parts:
            batches = batches_of([pa.RecordBatch.from_arrays([part], ["text"])], "text")
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.count(b.column(0)) for b in batches)]))

    return docs.withColumn(into, counts(F.col(text)))


def document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens."""
    counted = count_tokens(docs.select("doc_id", "text"), tokenizer_file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
