"""Removing byte strings that an earlier document already has, by bucket-pointer refinement.

Suffixes are sorted into buckets by their first q bytes.  A bucket with more
than one member is refined by the identifiers of the buckets that its suffixes
reach at later offsets, and what was refined serves the next step.  An
identifier is a hash of the content it stands for, so buckets that lie in
different tasks need no common order.

Not every suffix takes part at first.  Of the q-grams in each window of the
full length, the one with the smallest identifier stands for the window; the
windows that one q-gram stands for form a stretch, and:

1. q-gram buckets with one member are final: nothing there repeats.
2. The others are refined by the buckets that lie at later offsets of the whole
   stretch.  A stretch that an earlier document has too is settled.
3. Only where refining split a bucket, at the edges of copied passages, are the
   single windows of each stretch's first copy compared, again by the buckets
   at their later offsets.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import key_exchange, windows
from sparkfold.sources.tables import read_table

STRING_BYTES = 50
GRAM_BYTES = 20
GRAMS, STRETCHES, WINDOWS, MIXED = 1, 2, 3, 4
# So many suffixes are named at a time, which keeps their arrays in a processor's cache.
BLOCK = 1 << 14
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: much faster here than NumPy's own way, which hashes."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


class Suffixes:
    """The windows of a group's documents, in stretches that share their smallest q-gram."""

    def __init__(self, table: pa.Table, length: int, gram: int):
        self.corpus = windows.Corpus.of(table)
        self.length, self.width = length, gram
        data, edges = self.corpus.data, self.corpus.edges
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from each place on.
        self.eights = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
        count = max(len(data) - length + 1, 0)
        starts, grams = self._smallest_grams(count)
        first, last = edges[:-1], edges[1:] - length + 1
        cuts = np.concatenate([starts, first[first < last], last[first < last]])
        self.first = distinct(cuts[cuts < count])  # of each stretch, the first window and the last
        self.last = np.r_[self.first[1:], count][:len(self.first)] - 1
        document = np.searchsorted(edges, self.first, side="right") - 1
        # Mixed again, as smallest identifiers are not spread evenly over blocks.
        self.gram = windows.mixed(self.buckets(grams[np.searchsorted(starts, self.first, side="right") - 1]))
        self.document = self.corpus.doc_ids[document]
        self.select(self.first + length <= edges[document + 1])

    def buckets(self, places: np.ndarray | slice) -> np.ndarray:
        """Identifiers of the q-grams at ``places``; q is 8 at least."""
        ids = windows.mixed(self.eights[places] * MULTIPLIER)
        for offset in [*range(8, self.width - 8, 8), self.width - 8]:
            ids ^= self.eights[offset:][places]
            ids *= MULTIPLIER
            windows.mixed(ids)
        return ids

    def refined(self, places: np.ndarray) -> np.ndarray:
        """Identifiers of the full windows at ``places``: their buckets, refined by those at later offsets."""
        ids = self.buckets(places)
        for offset in [*range(self.width, self.length - self.width, self.width), self.length - self.width]:
            ids *= MULTIPLIER
            ids += self.buckets(places + offset)
            windows.mixed(ids)
        return ids

    def _smallest_grams(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(windows whose smallest q-gram is not that of the window before, the places of those q-grams)."""
        starts, grams = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        span = self.length - self.width
        for a in range(0, count, BLOCK):
            chosen = a + windows.first_minimum(self.buckets(slice(a, min(a + BLOCK, count) + span)), span + 1)
            new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
            starts.append(a + new)
            grams.append(chosen[new])
        start, gram = np.concatenate(starts), np.concatenate(grams)
        new = np.r_[True, gram[1:] != gram[:-1]][:len(gram)]
        return start[new], gram[new]

    def select(self, which: np.ndarray) -> None:
        self.first, self.last, self.gram, self.document = (
            x[which] for x in (self.first, self.last, self.gram, self.document))

    def repeated_grams(self, answers: dict[int, np.ndarray]) -> None:
        """Step 1: keep the stretches whose q-gram bucket has other members."""
        _, at, counts = np.unique(self.gram, return_inverse=True, return_counts=True)
        if len(at):
            self.select((answers[GRAMS] | (counts > 1))[at])

    def stretch_ids(self) -> np.ndarray:
        """Step 2: identifiers from the windows at the stretch's start and end, which overlap."""
        span = (self.last - self.first).astype(np.uint64)
        ends = self.refined(self.first) * np.uint64(3) + self.refined(self.last)
        return windows.mixed(ends ^ (span << np.uint64(56)))

    def stretch_buckets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order of the first stretch of each distinct gram and content, index into them, their ids)."""
        ids = self.stretch_ids()
        order = np.lexsort((np.arange(len(ids)), ids, self.gram))
        new = np.r_[True, (self.gram[order][1:] != self.gram[order][:-1]) | (ids[order][1:] != ids[order][:-1])][:len(ids)]
        at = np.empty(len(ids), np.int64)
        at[order] = np.cumsum(new) - 1
        return order[new], at, ids

    def unsettled_windows(self, answers: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(settled stretches, windows to compare singly, their documents)."""
        if not len(self.first):
            return np.zeros(0, bool), np.empty(0, np.int64), np.empty(0, np.int64)
        firsts, at, _ = self.stretch_buckets()
        settled = answers[STRETCHES][at] | (self.document[firsts][at] < self.document)
        single = ~settled & answers[MIXED][at]
        first, count = self.first[single], (self.last - self.first)[single] + 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return settled, np.repeat(first, count) + within, np.repeat(self.document[single], count)


def answer_stretches(table: pa.Table) -> pa.Table:
    """Two answers for each stretch: an earlier document has it; its q-gram has other stretches too."""
    grams = key_exchange.column(table, "keys", np.uint64)
    ids = key_exchange.column(table, "details", np.uint64)
    docs = key_exchange.documents(table)
    order = np.lexsort((docs, ids, grams))
    gram, content = grams[order], ids[order]
    new_gram = np.r_[True, gram[1:] != gram[:-1]]
    new = new_gram | np.r_[True, content[1:] != content[:-1]]
    earlier, other = np.empty(len(ids), bool), np.empty(len(ids), bool)
    earlier[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1] < docs[order]
    contents = np.add.reduceat(new, np.flatnonzero(new_gram))
    other[order] = (contents > 1)[np.cumsum(new_gram) - 1]
    second = table.set_column(2, "level", pa.array(np.full(table.num_rows, MIXED), pa.int32()))
    return pa.concat_tables([key_exchange.answer(table, earlier), key_exchange.answer(second, other)])


def _ask_grams(length: int, gram: int, blocks: int, key: tuple, docs: pa.Table) -> pa.Table:
    suffixes = Suffixes(docs, length, gram)
    return key_exchange.question(key[0].as_py(), blocks, GRAMS, distinct(suffixes.gram))


def _ask_stretches(length: int, gram: int, blocks: int, key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
    suffixes = Suffixes(docs, length, gram)
    suffixes.repeated_grams(key_exchange.answers_of(answers, [GRAMS]))
    firsts, _, ids = suffixes.stretch_buckets()
    return key_exchange.question(key[0].as_py(), blocks, STRETCHES, suffixes.gram[firsts],
                                 suffixes.document[firsts], ids[firsts])


def _ask_windows(length: int, gram: int, blocks: int, key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
    suffixes = Suffixes(docs, length, gram)
    found = key_exchange.answers_of(answers, [GRAMS, STRETCHES, MIXED])
    suffixes.repeated_grams(found)
    _, places, documents = suffixes.unsettled_windows(found)
    keys, first = np.unique(suffixes.refined(places), return_index=True)
    return key_exchange.question(key[0].as_py(), blocks, WINDOWS, keys, documents[first])


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
ARROW_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                          ("n_spans", pa.int64()), ("kept", pa.binary())])


def _remove(length: int, gram: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    suffixes = Suffixes(docs, length, gram)
    found = key_exchange.answers_of(answers, [GRAMS, STRETCHES, MIXED, WINDOWS])
    suffixes.repeated_grams(found)
    settled, places, documents = suffixes.unsettled_windows(found)
    corpus = suffixes.corpus
    change = np.zeros(len(corpus.data) + 1, np.int64)
    np.add.at(change, suffixes.first[settled], 1)
    np.subtract.at(change, suffixes.last[settled] + length, 1)
    if len(places):
        _, first, at = np.unique(suffixes.refined(places), return_index=True, return_inverse=True)
        again = places[found[WINDOWS][at] | (documents[first][at] < documents)]
        np.add.at(change, again, 1)
        np.subtract.at(change, again + length, 1)
    gone = np.cumsum(change[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    edges = corpus.edges
    inner = edges[:-1][edges[:-1] < edges[1:]]
    begins[inner] = gone[inner]
    removed, spans = np.r_[0, np.cumsum(gone)][edges], np.r_[0, np.cumsum(begins)][edges]
    kept = [corpus.data[a:b][~gone[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table([corpus.rows["doc_id"], pa.array(np.diff(edges), pa.int64()), pa.array(np.diff(removed), pa.int64()),
                     pa.array(np.diff(spans), pa.int64()), pa.array(kept, pa.binary())], schema=ARROW_RESULT)


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without byte strings that a smaller doc_id has too.

    A byte of a text's UTF-8 form goes if it lies in a string of ``length``
    bytes that also starts in a document with a smaller doc_id, judged on the
    texts as given; ``n_spans`` counts the maximal runs removed and ``kept``
    joins the other bytes, which may cut a character.  A null text counts as
    empty.  Rows that repeat a doc_id do not remove each other's bytes, a null
    doc_id counts as larger than all others, other columns are ignored, and an
    empty table gives an empty result.
    """
    rows, blocks = key_exchange.in_groups(docs)
    groups = rows.groupBy("grp")
    arguments = (length, gram, blocks)

    def ask(function, answers, answer):
        run = partial(function, *arguments)
        return key_exchange.ask(groups.cogroup(answers.groupBy("grp")).applyInArrow(
            lambda key, texts, given: run(key, texts, given), key_exchange.QUESTIONS), answer)

    first = partial(_ask_grams, *arguments)
    answers = key_exchange.ask(groups.applyInArrow(lambda key, texts: first(key, texts), key_exchange.QUESTIONS),
                               key_exchange.in_other_groups)
    answers = answers.unionByName(ask(_ask_stretches, answers, answer_stretches))
    answers = answers.unionByName(ask(_ask_windows, answers, key_exchange.in_smaller_documents))
    remove = partial(_remove, length, gram)
    return groups.cogroup(answers.groupBy("grp")).applyInArrow(lambda texts, given: remove(texts, given), RESULT)


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
