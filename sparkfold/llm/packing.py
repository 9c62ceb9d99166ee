"""Packing documents into fixed-length training sequences with a bounded set of open windows.

Each task keeps a fixed number of open windows.  A document's tokens go into
the window they fill best; when they fit in none, the fullest window is topped
up with their first tokens and emitted, and the rest opens a new window.  So
every emitted window is full, a task's memory does not grow with its input,
and only the windows still open at its end are left over.  Those are merged
the same way by fewer and fewer tasks; what remains in the very last task is
cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.llm.bpe import byte_characters, tokenizer_file
from sparkfold.llm.memo import WordMemo
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
OPEN_WINDOWS = 16
# A merging task gets this many times the tokens that it can leave over.
MERGE_FACTOR = 16
ID_BYTES = 4

# The byte-level vocabulary's own split of text into words.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")
ARROW_PIECES = pa.schema([(n, pa.int64()) for n in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteEncoder:
    """Token ids of whole texts, as packed 32-bit integers, from a byte-level BPE file."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        to_byte = byte_characters()
        added = set(self.special)
        ranks = {bytes(to_byte[c] for c in token): number
                 for token, number in spec["model"]["vocab"].items() if token not in added}
        self.merger = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})
        self.after_space = WordMemo(self._encode_after_space)

    def _encode_after_space(self, chunk: str) -> bytes | None:
        """Ids of a space and ``chunk``; None where white space next to the space may join it."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        return _packed(self.merger.encode_ordinary(" " + chunk))

    def encode(self, text: str) -> bytes:
        """A word can start with one space and never goes on past another, so texts are cut there."""
        if not any(s in text for s in self.special):
            first, *rest = text.split(" ")
            if first and not first[-1].isspace():
                found = [*map(self.after_space.__getitem__, rest)]
                if None not in found:
                    return _packed(self.merger.encode_ordinary(first)) + b"".join(found)
        return _packed(self.library.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a tokenizer file, built once per Python process."""
    return ByteEncoder(path)


class Packer:
    """Places runs of tokens into a bounded number of open windows; see the module's text."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.most, self.next_id = length, open_windows, first_id
        self.windows: list[tuple[int, list]] = []  # (tokens held, pieces)
        self.done: list[tuple] = []

    def add(self, doc: int, start: int, total: int, ids: bytes) -> None:
        """Place tokens ``start`` onwards of a document that has ``total``."""
        at, size = 0, len(ids) // ID_BYTES
        while size - at >= self.length:
            self._emit([(doc, start + at, total, ids[at * ID_BYTES:(at + self.length) * ID_BYTES])])
            at += self.length
        if at == size:
            return
        rest = size - at
        fits = [w for w in self.windows if w[0] + rest <= self.length]
        if not fits and len(self.windows) >= self.most:
            fullest = max(self.windows, key=lambda w: w[0])
            self.windows.remove(fullest)
            cut = at + self.length - fullest[0]
            self._emit([*fullest[1], (doc, start + at, total, ids[at * ID_BYTES:cut * ID_BYTES])])
            at, rest = cut, size - cut
        held, pieces = max(fits, key=lambda w: w[0]) if fits else (0, [])
        if fits:
            self.windows.remove((held, pieces))
        pieces = [*pieces, (doc, start + at, total, ids[at * ID_BYTES:])]
        if held + rest == self.length:
            self._emit(pieces)
        else:
            self.windows.append((held + rest, pieces))

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.done.append((doc, start, len(ids) // ID_BYTES, zlib.crc32(ids), total,
                              self.next_id, offset, None))
            offset += len(ids) // ID_BYTES
        self.next_id += 1

    def leave(self) -> None:
        """Hand the open windows' pieces on, with their ids, to be merged elsewhere."""
        for _, pieces in self.windows:
            for doc, start, total, ids in pieces:
                self.done.append((doc, start, len(ids) // ID_BYTES, zlib.crc32(ids), total,
                                  None, None, ids))
        self.windows = []

    def close(self) -> None:
        """Fill sequences from the open windows in turn; the last tokens go into powers of two."""
        pieces = [p for _, held in self.windows for p in held]
        left = sum(h for h, _ in self.windows)
        self.windows = []
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                doc, start, total, ids = pieces.pop(0)
                size = min(room, len(ids) // ID_BYTES)
                sequence.append((doc, start, total, ids[:size * ID_BYTES]))
                if size * ID_BYTES < len(ids):
                    pieces.insert(0, (doc, start + size, total, ids[size * ID_BYTES:]))
                room -= size
            self._emit(sequence)

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        columns = list(zip(*rows)) if rows else [[]] * len(ARROW_PIECES)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, ARROW_PIECES)], schema=ARROW_PIECES)


def _sequence_base(level: int) -> int:
    """First sequence id of this task: merge level, task and window number share the 63 bits."""
    return (level << 57) | (TaskContext.get().partitionId() << 32)


def _pack_texts(path: str, length: int, open_windows: int,
                batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = byte_encoder(path)
    end = struct.pack("<I", END_OF_DOCUMENT)
    packer = Packer(length, open_windows, _sequence_base(0))
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = encoder.encode(text or "") + end
            packer.add(doc, 0, len(ids) // ID_BYTES, ids)
        yield packer.take()
    packer.leave()
    yield packer.take()


def _merge_left_overs(level: int, last: bool, length: int, open_windows: int,
                      batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = Packer(length, open_windows, _sequence_base(level))
    for batch in batches:
        for row in batch.to_pylist():
            packer.add(row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
        yield packer.take()
    packer.close() if last else packer.leave()
    yield packer.take()


def pack_documents(docs: DataFrame, path: str, length: int = SEQUENCE_LENGTH,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of documents placed into sequences of ``length`` tokens.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids_crc32, doc_tokens (closing id included), sequence_id and offset (the
    piece's place in its sequence).  Every row of ``docs`` is packed: a null or
    empty text is its closing id alone, repeated rows are packed each, a null
    doc_id stays null, other columns are ignored, and an empty table gives an
    empty result.  No token is dropped or padded.
    """
    spark = docs.sparkSession
    packed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .mapInArrow(partial(_pack_texts, path, length, open_windows), PIECES))
    levels = []
    level = 0
    while True:
        # Written, so that merging reads the pieces instead of packing again, also after a lost executor.
        table = scratch_path(spark, "packed-pieces")
        packed.write.parquet(table)
        written = spark.read.schema(PIECES).parquet(table)
        levels.append(written.where("sequence_id is not null").drop("ids"))
        left = written.where("sequence_id is null")
        tokens = left.agg(F.sum("length")).first()[0]
        if not tokens:
            return _union(levels)
        level += 1
        tasks = -(-tokens // (MERGE_FACTOR * open_windows * length))
        packed = left.repartition(tasks).mapInArrow(
            partial(_merge_left_overs, level, tasks == 1, length, open_windows), PIECES)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE_FILE))
