"""Windows over runs of tokens: identifiers, minima and documents laid end to end.

A table of documents is handled as one long array of tokens, in the order of
their ids, with the edges between documents.  Window identifiers are built by
doubling: the identifier of a window is a 64-bit hash of the identifiers of two
shorter windows that cover it, so equal identifiers mean equal content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_LARGEST_ID = np.iinfo(np.int64).max
# White space between words: space, and tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
BYTE_IDS = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value's bits spread over all 64; changes ``x`` in place."""
    x ^= x >> np.uint64(32)
    x *= _SECOND
    x ^= x >> np.uint64(29)
    return x


def widen(ids: np.ndarray, length: int, target: int) -> np.ndarray:
    """Identifiers of windows of ``target`` tokens from those of ``length``, by doubling."""
    while length < target:
        step = min(length, target - length)
        if len(ids) <= step:
            return ids[:0]
        wider = ids[:-step] * _FIRST
        wider += ids[step:]
        ids = mixed(wider)
        length += step
    return ids


def first_minimum(ids: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` identifiers, the index of its smallest (the first of equals)."""
    low = np.uint64((1 << 24) - 1)
    packed = (ids & ~low) | (np.arange(len(ids), dtype=np.uint64) & low)
    have = 1
    while have < width:
        step = min(have, width - have)
        packed = np.minimum(packed[:-step], packed[step:])
        have += step
    start = np.arange(len(packed), dtype=np.int64)
    return start + (((packed & low).astype(np.int64) - start) & int(low))


@dataclass
class Corpus:
    """Documents in the order of their ids, their texts' bytes end to end."""

    doc_ids: np.ndarray  # null ids count as the largest
    rows: pa.Table
    data: np.ndarray
    edges: np.ndarray  # document i has the bytes edges[i] to edges[i + 1]

    @classmethod
    def of(cls, table: pa.Table) -> "Corpus":
        """``table`` has doc_id, text and text_id; a null text counts as empty."""
        table = table.select(["doc_id", "text", "text_id"])
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
        texts = pc.fill_null(table["text"], "").cast(pa.large_binary()).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, dtype=np.uint8)[edges[0]:edges[-1]] if held else np.empty(0, np.uint8)
        ids = pc.fill_null(table["doc_id"], _LARGEST_ID).to_numpy()
        return cls(ids, table, data, edges - edges[0])

    def text(self, i: int) -> bytes:
        return self.data[self.edges[i]:self.edges[i + 1]].tobytes()

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """(an identifier for every word, the edges of documents among the words)."""
        if not len(self.data):
            return np.empty(0, np.uint64), np.zeros(len(self.edges), np.int64)
        inside = ~SPACES[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = self.edges[:-1][self.edges[:-1] < self.edges[1:]]
        begins[firsts] = inside[firsts]
        starts = np.flatnonzero(begins)
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
        stops = np.flatnonzero(ends) + 1
        return word_ids(self.data, starts, stops), np.searchsorted(starts, self.edges)


def word_ids(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes of every word at a time."""
    ids = (stops - starts).astype(np.uint64) * _FIRST
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
    left, at, which = stops - starts, starts.copy(), None
    while len(at):
        part = eights[at]
        short = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        part = (part << short) >> short
        if which is None:
            ids = mixed((ids ^ part) * _FIRST)
        else:
            ids[which] = mixed((ids[which] ^ part) * _FIRST)
        more = np.flatnonzero(left > 8)
        which = more if which is None else which[more]
        at, left = at[more] + 8, left[more] - 8
    return ids


def inside_documents(edges: np.ndarray, length: int, count: int) -> np.ndarray:
    """Whether each of ``count`` window starts has its ``length`` tokens in one document."""
    fits = np.zeros(count + 1, dtype=np.int64)
    begin, end = edges[:-1], edges[1:] - length + 1
    held = end > begin
    np.add.at(fits, begin[held], 1)
    np.add.at(fits, end[held], -1)
    return np.cumsum(fits[:-1]) > 0


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` tokens lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(count + 1, dtype=np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0
