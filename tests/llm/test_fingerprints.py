"""Fingerprints: equal texts agree, shared passages show, neighbours follow the order of ids."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkfold.llm import fingerprints
from sparkfold.llm.fingerprints import compare_with_edits, fingerprint_documents, fingerprint_texts, likeness, likenesses


def words(count: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeilnorstu") for _ in range(pick.randint(2, 9))) for _ in range(count))


def test_equal_substrings_share_their_phrases():
    passage = words(400, 1)

    def phrases(text: str, level: int) -> set[int]:
        codes = np.array([ord(c) for c in text], dtype=np.uint64)
        levels = list(fingerprints.parse(codes, np.array([len(codes)])))
        return set(levels[level - 1][1].tolist())

    for offset in (1, 2, 3, 50):
        for level in (1, 2, 3):
            alone, inside = phrases(passage, level), phrases(words(40, offset)[:7 * offset] + passage + words(9, 7), level)
            assert len(alone - inside) <= 8


def test_fingerprints_do_not_depend_on_their_batch(monkeypatch):
    texts = [words(n, n) for n in (1, 2, 3, 30, 500)] + ["", None, "a", "aa", "a" * 5000, "ab" * 999, "é\U0001f600", "aaa bbb"]
    together = fingerprint_texts(texts)
    assert together == [fingerprint_texts([t])[0] for t in texts]
    assert len(set(together)) == len(texts) - 1 and together[5] == together[6]
    monkeypatch.setattr(fingerprints, "CHARACTERS_AT_ONCE", 100)
    assert fingerprint_texts(texts) == together


def test_likeness_follows_the_shared_part():
    texts = [words(600, n) for n in range(40)]
    mixed = [a[:len(a) // 4 * share] + b[:len(a) // 4 * (4 - share)] for share in (1, 2, 3) for a, b in zip(texts, texts[1:])]
    near = likenesses(fingerprint_texts(texts[:-1] * 3), fingerprint_texts(mixed)).reshape(3, -1).mean(axis=1)
    assert np.allclose(near, [0.25, 0.5, 0.75], atol=0.08)
    assert likenesses(fingerprint_texts(texts[:-1]), fingerprint_texts(texts[1:])).max() < 0.15


def test_neighbours_in_order_of_ids(spark, docs, no_docs, rows):
    found = compare_with_edits(docs).collect()
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (-r[0], r[1]))
    expected = []
    for i, (doc, text) in enumerate(ordered):
        following, half = ordered[(i + 1) % len(ordered)][1], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        own, changed, other = fingerprint_texts([text, edited, following])
        expected.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, changed,
                         likenesses([own], [changed])[0], likenesses([own], [other])[0]))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert compare_with_edits(no_docs).count() == 0
    single, = compare_with_edits(spark.createDataFrame([(None, "alone")], "doc_id long, text string")).collect()
    assert (single.n_chars, single.near_next) == (5, 1.0)


def test_columns(docs):
    marked = fingerprint_documents(docs)
    assert marked.columns == [*docs.columns, "fingerprint"]
    assert marked.where(likeness(F.col("fingerprint"), F.col("fingerprint")) == 1).count() == docs.count()
