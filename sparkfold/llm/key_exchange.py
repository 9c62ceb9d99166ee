"""Asking all other groups of documents about a group's keys.

Documents are dealt into groups by a hash of id and text.  A group sends its
distinct keys, sorted and cut into blocks by their leading bits; whoever gets a
block sees that part of every group's keys and answers one bit a key.  A key
that many documents share is sent once a group, so a very frequent key cannot
fill a task, and a key costs a few bytes instead of a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text of one group of documents, and so many times as much text has its keys in one block.
GROUP_BYTES = 2 << 20
BLOCK_GROUPS = 4
# A group sends one row to each block, with so many keys at least; a key stands for about so many bytes of text.
KEYS_PER_ROW = 32
BYTES_PER_KEY = 7

QUESTIONS = "grp long, block int, level int, n int, keys binary, details binary, base long, docs binary"
ARROW_QUESTIONS = pa.schema([("grp", pa.int64()), ("block", pa.int32()), ("level", pa.int32()), ("n", pa.int32()),
                             ("keys", pa.binary()), ("details", pa.binary()), ("base", pa.int64()),
                             ("docs", pa.binary())])
ANSWERS = "grp long, block int, level int, n int, bits binary"
ARROW_ANSWERS = pa.schema([("grp", pa.int64()), ("block", pa.int32()), ("level", pa.int32()), ("n", pa.int32()),
                           ("bits", pa.binary())])


def layout(size: int) -> tuple[int, int]:
    """(groups, blocks) for ``size`` bytes of text.

    Were groups equally large at any size, their number and that of the blocks
    would both grow with the table, and a group would send ever fewer keys in
    ever more rows.  So beyond about 35 GB of text groups grow with its square
    root, to 75 MB for 100 TB; a task holds a few arrays of 8 bytes for each
    word or byte of its group.
    """
    group = max(GROUP_BYTES, int((size * KEYS_PER_ROW * BYTES_PER_KEY / BLOCK_GROUPS) ** 0.5))
    return size // group + 1, size // (BLOCK_GROUPS * group) + 1


def in_groups(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, text, text_id, grp) and the number of blocks for the keys; see ``layout``.

    ``text_id`` is a hash of the text, which tells rows of one doc_id apart.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, blocks = layout(size)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_id"),
                       F.pmod(F.xxhash64(F.col("doc_id").cast("long"), "text"), F.lit(groups)).alias("grp"))
    return rows, blocks


def _packed_docs(docs: np.ndarray) -> tuple[int, bytes]:
    base = int(docs.min())
    wide = int(docs.max()) - base >= 1 << 32
    return base, (docs if wide else (docs - base).astype(np.uint32)).tobytes()


def question(group: int, blocks: int, level: int, keys: np.ndarray, docs: np.ndarray | None = None,
             details: np.ndarray | None = None) -> pa.Table:
    """Rows that ask about ``keys``, sorted 64-bit hashes, with the smallest document that has each.

    Without ``docs`` only 32 bits of each key are sent, which with the block is
    enough to find nearly all keys that stand alone.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    edges = [*np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(keys)]).tolist(), len(keys)]
    rows = []
    for a, b in zip(edges, edges[1:]):
        sent = keys[a:b] if docs is not None else keys[a:b].astype(np.uint32)
        base, packed = _packed_docs(docs[a:b]) if docs is not None else (0, None)
        rows.append((group, int(part[a]), level, b - a, sent.tobytes(),
                     details[a:b].tobytes() if details is not None else None, base, packed))
    columns = list(zip(*rows)) if rows else [[]] * len(ARROW_QUESTIONS)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_QUESTIONS)], schema=ARROW_QUESTIONS)


def column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)


def documents(table: pa.Table) -> np.ndarray:
    parts = []
    for n, base, data in zip(*(table[c].to_pylist() for c in ("n", "base", "docs"))):
        parts.append(np.frombuffer(data, np.int64) if len(data) == 8 * n
                     else np.frombuffer(data, np.uint32).astype(np.int64) + base)
    return np.concatenate(parts)


def answer(table: pa.Table, bits: np.ndarray) -> pa.Table:
    edges = np.r_[0, np.cumsum(table["n"].to_numpy())]
    packed = [np.packbits(bits[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table([*(table[c] for c in ("grp", "block", "level", "n")), pa.array(packed, pa.binary())],
                    schema=ARROW_ANSWERS)


def in_other_groups(table: pa.Table) -> pa.Table:
    """For each key of a block, whether another group has it."""
    keys = column(table, "keys", np.uint32)
    order = np.sort(keys)
    repeated = np.unique(order[1:][order[1:] == order[:-1]])
    at = np.minimum(np.searchsorted(repeated, keys), max(len(repeated) - 1, 0))
    return answer(table, repeated[at] == keys if len(repeated) else np.zeros(len(keys), bool))


def least_by_key(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among those with the same key."""
    order = np.lexsort((docs, keys))
    sorted_keys = keys[order]
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]][:len(keys)]
    least = np.empty(len(keys), np.int64)
    least[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return least


def in_smaller_documents(table: pa.Table) -> pa.Table:
    """For each key of a block, whether a document before the group's first one with it has it."""
    docs = documents(table)
    return answer(table, least_by_key(column(table, "keys", np.uint64), docs) < docs)


def ask(questions: DataFrame, respond: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """The answers that ``respond`` gives to each block of questions."""
    return questions.groupBy("block").applyInArrow(respond, ANSWERS)


def answers_of(table: pa.Table, levels: Iterable[int]) -> dict[int, np.ndarray]:
    """Level -> one bit for each key that the group asked about, in the keys' order."""
    found: dict[int, list] = {level: [] for level in levels}
    rows = sorted(zip(*(table[c].to_pylist() for c in ("level", "block", "n", "bits"))), key=lambda r: r[:2])
    for level, _, n, bits in rows:
        found[level].append(np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool))
    return {level: np.concatenate(parts) if parts else np.zeros(0, bool) for level, parts in found.items()}
