"""Byte-level BPE: whole texts to token ids and back, by a file of ranked byte strings.

The vocabulary becomes a sentencepiece BPE model, written out here field by field.  Each byte is
a character of its own and each entry a piece of such characters, scored by its negative rank, so
the library merges the same pairs in the same order as the ranks ask for.  Text isn't normalised.

A split pattern first cuts the text, as merges never cross its matches.  Equal pieces of text have
equal ids, so a task merges each piece once.  Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut texts: contractions, then letters, digits or other signs with the space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The character that stands for a byte, counted from here: letters without a meaning to sentencepiece.
FIRST_CHARACTER = 0x100
TO_CHARACTER = {byte: FIRST_CHARACTER + byte for byte in range(256)}

#: Pieces of text that a task remembers, and the longest of them.
CACHED_PIECES, CACHED_LENGTH = 1 << 19, 64


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (`base64 rank` a line), the id being the place in the list."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, filter(bytes.strip, file))}
    entries = [ranks.get(i) for i in range(len(ranks))]
    missing = {bytes([b]) for b in range(256)}.difference(entries)
    if None in entries or missing:
        raise ValueError(f"{path}: ranks must run from 0 without a gap and hold every single byte")
    return entries


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: whole numbers as varint, floats in 32 bits, bytes with their length."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def as_characters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(TO_CHARACTER)


def sentencepiece_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is entries[i]; the unknown piece comes last.

    Fields of the model: 1 a piece (1 text, 2 score, 3 type with 2 for unknown), 2 training
    (3 model type with 2 for BPE), 3 normalisation (1 name, 3 to 5 dummy prefix, removal and
    escaping of white space, all off).
    """
    pieces = [_field(1, _field(1, as_characters(e).encode()) + _field(2, -float(rank))) for rank, e in enumerate(entries)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    return b"".join([*pieces, unknown, _field(2, _field(3, 2)), _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))])


@lru_cache
def unknown_to_tiktoken() -> str:
    """Letters and digits that `regex` knows and the older Unicode tables of tiktoken don't.

    Asked of the library itself: would it keep the character and a letter in front in one piece?
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    newer = [c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    kinds = {c: "a" if regex.match(r"\p{L}", c) else "1" for c in newer}
    pairs = {(kinds[c] + c).encode(): 256 + i for i, c in enumerate(newer)}
    judge = tiktoken.Encoding("pairs", pat_str=SPLIT_PATTERN, mergeable_ranks={bytes([b]): b for b in range(256)} | pairs, special_tokens={})
    return "".join(c for c in newer if len(judge.encode_ordinary(kinds[c] + c)) > 1)


class Splitter:
    """Cuts texts by a split pattern as tiktoken does, whose letters and digits are those of its Unicode version."""

    def __init__(self, pattern: str, unknown: str):
        self.unknown, self.usual = frozenset(unknown), regex.compile(pattern).findall
        if unknown:
            for kind in ("L", "N"):
                pattern = pattern.replace(rf"\p{{{kind}}}", rf"[\p{{{kind}}}--[{unknown}]]")
            self.older = regex.compile(pattern, regex.V1).findall

    def __call__(self, text: str) -> list[str]:
        return self.usual(text) if text.isascii() or self.unknown.isdisjoint(text) else self.older(text)


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need: the entries, the model made of them, and how texts are cut."""

    entries: list[bytes]
    model: bytes
    whole: dict[str, tuple[int, ...]]
    pattern: str
    unknown: str


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file and prepare its model.

    A piece of text that is an entry is that entry alone, even if no merges lead to it.  Such
    entries are found here, by encoding each one, and listed in `whole`.
    """
    entries = read_ranks(path)
    model = sentencepiece_model(entries)
    found = sentencepiece.SentencePieceProcessor(model_proto=model).encode([as_characters(e) for e in entries], num_threads=1)
    whole = {as_characters(e): (i,) for i, (e, ids) in enumerate(zip(entries, found)) if ids != [i]}
    return Vocabulary(entries, model, whole, pattern, unknown_to_tiktoken())


class Encoder(dict):
    """Ids of pieces of text; a piece that isn't known yet is merged when it is asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model).encode
        self.split, self.whole = Splitter(vocabulary.pattern, vocabulary.unknown), vocabulary.whole

    def __missing__(self, piece: str) -> tuple[int, ...]:
        characters = as_characters(piece.encode())
        ids = self.whole.get(characters) or tuple(self.merge(characters))
        if len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> array:
        if len(self) > CACHED_PIECES:
            self.clear()
        return array("i", chain.from_iterable(map(self.__getitem__, self.split(text))))


class ByteBpe:
    """Encodes and decodes columns; the vocabulary goes to each executor once."""

    def __init__(self, docs: DataFrame, vocabulary: Vocabulary):
        self.shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))  # plain values, as tasks need not have this package

    def encode(self, text: Column) -> Column:
        """Ids of a string column, as array<int>; null and empty texts have none."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(Vocabulary(**shared.value))
            for part in parts:
                found = [encoder.encode(value.as_py() or "") for value in part]
                ends = np.cumsum([0, *map(len, found)])
                values = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(f, np.int32) for f in found)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array<int> column of ids stands for; null ids stand for none."""
        shared = self.shared

        @F.arrow_udf("binary")
        def text(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            entry = shared.value["entries"].__getitem__
            for part in parts:
                yield pa.array([b"".join(map(entry, row.values.to_numpy())) if row.is_valid else b"" for row in part], pa.binary())

        return text(ids)


def document_codes(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to.

    Null counts as an empty text.  Every row gives a row, equal ones too; other columns are ignored.
    """
    codec = ByteBpe(docs, load_vocabulary(ranks_file))
    coded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
