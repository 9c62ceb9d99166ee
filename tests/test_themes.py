"""Themes of made-up texts whose subject is known."""

from __future__ import annotations

import random
from collections import Counter

from sparkfold.operators import themes


def test_every_text_finds_its_subject(spark):
    pick = random.Random(4)
    # Made-up texts: 12 terms for each of three subjects, and 4 that all of them use.
    rows = []
    for i in range(900):
        held = Counter(pick.choice([*range(12 * (i % 3), 12 * (i % 3) + 12), 36, 37, 38, 39]) for _ in range(9))
        rows.append((i % 3, sorted(held), [float(held[t]) for t in sorted(held)]))
    texts = spark.createDataFrame(rows, "subject int, terms array<int>, counts array<double>").repartition(5).localCheckpoint()
    model = themes.fit_themes(texts, 40, 6, 60, seed=1)
    pairs = Counter((r.theme, r.subject) for r in themes.strongest_theme(texts, model).collect())
    assert sum(pairs.values()) == 900
    purest = {t: max(n for (u, _), n in pairs.items() if u == t) for t, _ in pairs}
    assert sum(purest.values()) >= 890
    assert all(len(model.leading(t, 10)) == 10 for t in range(6))


def test_no_texts_and_no_terms(spark):
    none = spark.createDataFrame([], "id int, terms array<int>, counts array<double>")
    assert themes.strongest_theme(none, themes.fit_themes(none, 0, 3, 9, seed=1)).collect() == []
