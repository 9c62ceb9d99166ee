"""Byte-pair encoding and decoding by forced boundaries.

A merge can only ever produce a token of the vocabulary.  So where two
neighbouring bytes stand next to each other in no token at all, no merge can
join them and the text can be cut there for certain.  Each word is cut at its
forced boundaries, the fragments are encoded on their own, and their ids are
concatenated; the result equals encoding the text in one piece.  White space
is the commonest forced boundary, as no token of a word vocabulary holds any,
which is why texts are first cut there and fragments are remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm.memo import WordMemo
from sparkfold.sources.tables import read_table

WORD_BPE_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for the end of a word inside the merge engine; words that hold it take the library's path.
END_MARK = "\x1f"
# The vocabulary's own split of normalised text into words.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Below this character the normal form is the text itself and lower case is the same everywhere.
PLAIN_BELOW = "ƀ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, as char -> byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ForcedBoundaryCodec:
    """Encodes texts as the tokenizer file states, fragment by fragment, and decodes ids."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        vocabulary = spec["model"]["vocab"]
        to_byte = byte_characters()
        end = END_MARK.encode()
        ranks: dict[bytes, int] = {}
        self.joined: set[tuple[int, int]] = set()
        for token, number in vocabulary.items():
            closes = token.endswith(WORD_END) and token != WORD_END
            body = bytes(to_byte[c] for c in (token[:-len(WORD_END)] if closes else token))
            self.joined.update(zip(body, body[1:]))
            ranks[body + end if closes else body] = number
        self.merger = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                        special_tokens={})
        self.token_text = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.words = WordMemo(self._encode_word)
        self.encoded = WordMemo(self._encode_chunk)

    def fragments(self, word: str) -> list[str]:
        """``word`` cut wherever its neighbouring bytes meet in no token; cuts fall between characters."""
        data = word.encode()
        joined = self.joined
        cuts = [i for i, pair in enumerate(zip(data, data[1:]), 1)
                if pair not in joined and data[i] & 0xC0 != 0x80]
        if not cuts:
            return [word]
        edges = [0, *cuts, len(data)]
        return [data[a:b].decode() for a, b in zip(edges, edges[1:])]

    def _encode_chunk(self, chunk: str) -> tuple[bytes, str]:
        """(ids as little-endian 32-bit integers, their decoded text) of a text without white space."""
        if not chunk:
            return b"", ""
        if chunk.isascii() and chunk.isalpha():
            return self.words[chunk.lower()]
        if END_MARK in chunk or max(chunk) >= PLAIN_BELOW or "\x85" in chunk or "\xa0" in chunk:
            return self._packed(self.library.encode(chunk, add_special_tokens=False).ids)
        found = [self.words[w] for w in WORD_PATTERN.findall(chunk.lower())]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])

    def _encode_word(self, word: str) -> tuple[bytes, str]:
        *inner, last = self.fragments(word)
        ids = [i for piece in inner for i in self.merger.encode_ordinary(piece)]
        return self._packed(ids + self.merger.encode_ordinary(last + END_MARK))

    def _packed(self, ids: list[int]) -> tuple[bytes, str]:
        """The ids as bytes, and their tokens each followed by a space, of which a text drops the last."""
        return struct.pack(f"<{len(ids)}I", *ids), "".join([self.token_text[i] + " " for i in ids])

    def encode_decode(self, text: str | None) -> tuple[bytes, str]:
        """(ids as little-endian 32-bit integers, text decoded from them) of a whole text."""
        text = text or ""
        if any(s in text for s in self.special):
            ids = self.library.encode(text, add_special_tokens=False).ids
            return self._packed(ids)[0], self.library.decode(ids, skip_special_tokens=False)
        chunks = text.replace("\n", " ").split(" ")
        found = [self.encoded[c] for c in chunks]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])[:-1]


@lru_cache(maxsize=2)
def codec(path: str) -> ForcedBoundaryCodec:
    """The codec of a tokenizer file, built once per Python process."""
    return ForcedBoundaryCodec(path)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, token_ids binary, decoded string) of every row; a null text counts as empty.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  Repeated keys
    give repeated rows, other columns are ignored, an empty table an empty
    result.  The tokenizer file must be readable at ``path`` on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            out = [own.encode_decode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([o[0] for o in out], pa.binary()),
                 pa.array([o[1] for o in out], pa.string())], names=["key", "token_ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, token_ids binary, decoded string")
            .withColumnRenamed("key", key))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, tokenizer_file(WORD_BPE_FILE)).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
