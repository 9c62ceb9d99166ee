"""Removing word sequences that an earlier document already has, by level-wise doubling.

Every repeated window of words consists of repeated shorter windows.  So short
windows are compared first, and only where a short window repeats is the text
compared at twice that length, and so on up to the full length; most text drops
out at the first level.  At the short levels one window stands for all the full
windows around it: the one with the smallest identifier, which equal texts
choose alike, so a few windows decide about many.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import key_exchange, windows
from sparkfold.sources.tables import read_table

WINDOW_WORDS = 13
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# The first level has between half this many words and this many.
FIRST_LEVEL_WORDS = 8


def levels(length: int, first: int = FIRST_LEVEL_WORDS) -> list[int]:
    """Window lengths that double up to ``length``; the first is at most ``first``."""
    steps = [length]
    while steps[0] > first:
        steps.insert(0, -(-steps[0] // 2))
    return steps


class Candidates:
    """The full-length windows of a group's documents that may still repeat."""

    def __init__(self, table: pa.Table, length: int):
        self.corpus = windows.Corpus.of(table)
        self.length = length
        self.ids, self.edges = self.corpus.words()
        count = max(len(self.ids) - length + 1, 0)
        self.starts = np.flatnonzero(windows.inside_documents(self.edges, length, len(self.ids))[:count])

    def keys(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """(the window of ``words`` words that stands for each candidate, its identifier)."""
        ids = windows.widen(self.ids, 1, words)
        if words == self.length or not len(self.starts):
            return self.starts, ids[self.starts]
        chosen = windows.first_minimum(ids, self.length - words + 1)[self.starts]
        # Mixed again, as smallest identifiers are not spread evenly over blocks.
        return chosen, windows.mixed(ids[chosen])

    def documents(self) -> np.ndarray:
        """The document of each candidate."""
        return self.corpus.doc_ids[np.searchsorted(self.edges, self.starts, side="right") - 1]

    def narrow(self, steps: list[int], answers: dict[int, np.ndarray]) -> None:
        """Keep the candidates that repeated at each of the shorter levels ``steps``."""
        for words in steps:
            if not len(self.starts):
                return
            chosen, keys = self.keys(words)
            distinct, at = np.unique(keys, return_inverse=True)
            places = np.bincount(at[np.r_[True, chosen[1:] != chosen[:-1]]], minlength=len(distinct))
            self.starts = self.starts[(answers[words] | (places > 1))[at]]


def _ask(steps: list[int], done: int, length: int, blocks: int, key: tuple, docs: pa.Table,
         answers: pa.Table | None = None) -> pa.Table:
    """The group's questions at level ``steps[done]``."""
    candidates = Candidates(docs, length)
    if done:
        candidates.narrow(steps[:done], key_exchange.answers_of(answers, steps[:done]))
    words = steps[done]
    # Documents lie in the order of their ids, so a key's first place has its smallest document.
    keys, first = np.unique(candidates.keys(words)[1], return_index=True)
    return key_exchange.question(key[0].as_py(), blocks, words, keys,
                                 candidates.documents()[first] if words == length else None)


RESULT = "doc_id long, n_words long, n_removed long, kept string, text_id long"
ARROW_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                          ("kept", pa.string()), ("text_id", pa.int64())])


def cut_words(text: bytes, gone: list[bool]) -> bytes:
    """``text`` without each stretch of words marked in ``gone``; all outside the stretches stays byte for byte."""
    out, at, inside = [], 0, False
    for word, lost in zip(WORD.finditer(text), gone):
        if lost and not inside:
            out.append(text[at:word.start()])
        if lost:
            at = word.end()
        inside = lost
    return b"".join([*out, text[at:]])


def _remove(steps: list[int], length: int, keep_layout: bool, docs: pa.Table, answers: pa.Table) -> pa.Table:
    candidates = Candidates(docs, length)
    found = key_exchange.answers_of(answers, steps)
    candidates.narrow(steps[:-1], found)
    corpus, edges = candidates.corpus, candidates.edges
    gone = np.zeros(len(candidates.ids), bool)
    if len(candidates.starts):
        _, first, at = np.unique(candidates.keys(length)[1], return_index=True, return_inverse=True)
        own = candidates.documents()
        earlier = found[length][at] | (own[first][at] < own)
        gone = windows.covered(candidates.starts[earlier], length, len(candidates.ids))
    removed = np.r_[0, np.cumsum(gone)][edges]
    missing = corpus.rows["text"].is_null().to_pylist()
    kept = []
    for i in range(len(corpus.doc_ids)):
        text = corpus.text(i)
        if missing[i] and keep_layout:
            text = None
        elif removed[i + 1] > removed[i]:
            marked = gone[edges[i]:edges[i + 1]].tolist()
            text = (cut_words(text, marked) if keep_layout
                    else b" ".join([w for w, g in zip(text.split(), marked) if not g]))
        elif not keep_layout:
            text = b" ".join(text.split())
        kept.append(text)
    return pa.table([corpus.rows["doc_id"], pa.array(np.diff(edges), pa.int64()), pa.array(np.diff(removed), pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string()), corpus.rows["text_id"]], schema=ARROW_RESULT)


def remove_repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, keep_layout: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, text_id): texts without the windows that a smaller doc_id has too.

    Words are separated by ASCII white space.  A word goes if it lies in a
    window of ``length`` words whose sequence also starts in a document with a
    smaller doc_id, judged on the texts as given; ``kept`` joins the others by
    one space; with ``keep_layout`` it is the text as given but for the removed
    stretches, line breaks and all.
    ``text_id`` is the xxhash64 of the text as given, which tells rows of one
    doc_id apart.  A null text has no words.  Rows that repeat a doc_id do not
    remove each other's words, a null doc_id counts as larger than all others,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows, blocks = key_exchange.in_groups(docs)
    steps = levels(length)
    groups = rows.groupBy("grp")

    def questions(done: int, answers: DataFrame | None) -> DataFrame:
        run = partial(_ask, steps, done, length, blocks)
        if answers is None:
            return groups.applyInArrow(lambda key, texts: run(key, texts), key_exchange.QUESTIONS)
        return groups.cogroup(answers.groupBy("grp")).applyInArrow(
            lambda key, texts, given: run(key, texts, given), key_exchange.QUESTIONS)

    answers = None
    for done, words in enumerate(steps):
        given = key_exchange.ask(questions(done, answers), key_exchange.in_smaller_documents
                                 if words == length else key_exchange.in_other_groups)
        answers = given if answers is None else answers.unionByName(given)
    remove = partial(_remove, steps, length, keep_layout)
    return groups.cogroup(answers.groupBy("grp")).applyInArrow(lambda texts, given: remove(texts, given), RESULT)


def document_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word windows of earlier documents."""
    kept = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
