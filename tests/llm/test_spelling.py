"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from sparkfold.llm.spelling import document_words, group_variants, near_words


def one_error(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    found, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        found[word] = len(near)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, found[word], counts.get(forms[word])))
    return rows


def invented_words(count: int, seed: int) -> dict[str, int]:
    """Words made up for the test, most of them one or two errors from another."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(7, 12))) for _ in range(count // 4)]
    while len(words) < count:
        word = list(pick.choice(words))
        at = pick.randrange(len(word) + 1)
        word[at:at + pick.randint(0, 1)] = pick.choice(["", "a", "b", "z", "\U0001f600"])
        words.append("".join(word))
    return {w: int(10 ** pick.uniform(0.3, 4)) for w in words if len(w) >= 7}


def test_equals_comparison_of_all_words(spark):
    counts = invented_words(900, 1) | {"x" * 300: 5, "x" * 299: 50, "x" * 301: 600, "abcdefg": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    expected = plain_variants(counts)
    assert any(r[1] != r[2] and r[1] for r in expected) and max(r[4] for r in expected) > 5
    assert {tuple(r) for r in group_variants(words).collect()} == expected
    small = near_words(words, words_per_group=3, words_per_task=40).collect()
    assert {(r.word, r.form, r.n, r.n_near, r.form_n) for r in small} == {(w, f, n, k, m) for w, f, _, n, k, m in expected}


def test_words_of_documents(spark, docs, no_docs, rows):
    letters = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    extra = [(n, "Straße strasse ÉCOLE-primaire primaire_école÷quotient " * 20) for n in range(200, 260)]
    counts: Counter = Counter()
    for doc, text in [*rows, *extra]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(letters)
            h = zlib.crc32(f"{doc}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    table = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    expected = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert "école÷quotient" in expected
    assert {r.word: r.n for r in document_words(table).collect()} == expected
    assert group_variants(document_words(no_docs)).count() == 0
