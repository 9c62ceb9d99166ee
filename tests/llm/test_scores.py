"""Toxicity, quality, licences and nearest neighbours."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkfold.llm import licence_scan, quality_rules, toxicity, vector_search


def test_toxicity_on_held_out_rows(spark, docs, no_docs):
    # Made-up insults and texts; a toxic text has two insults at least, some of them disguised.
    pick = random.Random(5)
    plain = ["w" + "".join(pick.choice("aeioulnst") for _ in range(6)) for _ in range(300)]
    insults = ["blorgus", "frimpel", "zonkard", "Bl0rgus", "frimp€l!"]
    rows = []
    for i in range(1500):
        words = [pick.choice(plain) for _ in range(30)]
        if i % 6 == 0:
            for at in pick.sample(range(30), 3):
                words[at] = pick.choice(insults)
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    judged = [(r.predicted, int(r.doc_id % 6 == 0)) for r in found if r.held_out]
    assert len(judged) > 300 and sum(a == b for a, b in judged) / len(judged) > 0.97
    labels = table.select("doc_id", "toxic")
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_toxicity(docs, labels).where("score between 0 and 1").count() == docs.count()
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_quality_counts(docs, no_docs, rows):
    expected = []
    for doc, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = set()
        for i in range(len(words) - 7):
            if windows[tuple(words[i:i + 8])] > 1:
                repeated |= set(range(i, i + 8))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = quality_rules.apply_quality_rules(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter(expected)
    assert not any(r.base_failed and r.kept for r in found)
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


def test_quality_limits_follow_the_source(spark):
    # One invented source uses symbols throughout, the other never; only the odd one out is dropped.
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(i, f"{text} {i}" + " #%" * 12 * (i % 2), None if i % 2 else "en", f"s{i % 2}") for i in range(400)]
    rows.append((400, text + " #%" * 12, "en", "s0"))
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.where("not kept and not base_failed").collect()] == [400]


def test_a_source_just_under_full_size_keeps_its_own_limits(spark):
    # Made-up texts: all of the small source use a symbol with every word.
    rows = [(i, " ".join(f"w{i}x{k}{'#' if i < 49 else ''}" for k in range(30)), "en", "small" if i < 49 else "large")
            for i in range(400)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.where("kept").count() == 400


def test_licences(spark, no_docs):
    rows = [(1, "foo\nLicensed under CC BY-NC 4.0.\nbar"), (2, "under the GNU General-Public LICENSE, all rights reserved"),
            (3, "Released under the MIT License."), (4, "the license of the general public"), (5, None), (6, ""),
            (7, "all rights all rights reserved " * 2), (8, "Apache License, but no version")]
    found = {r.doc_id: r for r in licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {d: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for d, r in found.items()} == {
        1: (1, 3, 3, "cc-by", "cc-by,cc-by-nc-4.0"), 2: (2, 3, 6, "gpl,reserved", "gpl,reserved"),
        3: (0, None, None, "", "mit"), 4: (0, None, None, "", ""), 5: (0, None, None, "", ""),
        6: (0, None, None, "", ""), 7: (2, 2, 7, "reserved", "reserved"), 8: (0, None, None, "", "")}
    assert found[5].n_words == 0 and found[3].score == 1.0 and found[4].score == 0.0
    assert licence_scan.scan_licences(no_docs).count() == 0


def test_shortened_notices_are_found_where_they_are_frequent(spark):
    # Made-up files: the notice lacks its last four words, which one file has elsewhere.
    short = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [*((i, f"file {i}\n{short}.") for i in range(30)), (30, f"{short}; files, documentation, associated and more")]
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.labels, r.score) for r in found} == {("mit", 0.8)} and len(found) == 31


def plain_labels(text: str) -> tuple[str, float]:
    """Labels and score of a text by trying every notice at every place."""
    words = licence_scan.notice_words(text)
    found = {label: 1.0 for phrase, label in licence_scan.BASE_PHRASES
             if f" {phrase} ".encode() in b" " + b" ".join(words) + b" "}
    for label, notice, phrase in licence_scan.NOTICES:
        wanted, needed = licence_scan.notice_words(notice), licence_scan.notice_words(phrase)
        for start in range(-len(wanted), len(words)):
            share = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(wanted)) / len(wanted)
            if share >= 0.6 and any(words[at:at + len(needed)] == needed for at in range(max(start, 0), start + len(wanted))):
                found[label] = max(found.get(label, 0.0), share)
    return ",".join(sorted(found)), max(found.values(), default=0.0)


def test_index_finds_what_trying_every_notice_everywhere_finds(spark):
    # Made-up files: notices with changed, missing and added words between other words.
    pick = random.Random(6)
    vocabulary = sorted({w.decode() for _, notice, _ in licence_scan.NOTICES for w in licence_scan.notice_words(notice)})
    texts = ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or later.",
             "// SPDX-License-Identifier: MIT", "Creative Commons Attribution-ShareAlike 4.0 International License",
             "In no event will the authors be held liable for any damages"]
    for _ in range(300):
        words = [w.decode() for w in licence_scan.notice_words(pick.choice(licence_scan.NOTICES)[1])]
        for _ in range(pick.randint(0, 4)):
            at = pick.randrange(len(words) + 1)
            words[at:at + pick.randint(0, 1)] = [pick.choice(vocabulary)] * pick.randint(0, 1)
        around = [[pick.choice([*vocabulary, "x", "y"]) for _ in range(pick.randint(0, 9))] for _ in range(2)]
        texts.append(" ".join([*around[0], *words[pick.randint(0, 2):], *around[1]]))
    found = {r.doc_id: (r.labels, r.score) for r in licence_scan.scan_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i][0] for i in range(4)] == ["gpl,gpl-3.0", "mit", "cc-by-sa-4.0", "zlib"]
    differing = [(t, found[i], plain_labels(t)) for i, t in enumerate(texts) if found[i] != plain_labels(t)]
    assert not differing


def test_words_of_texts_without_a_notice_count_for_rarity():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["by the sea, by the lake", None]})
    found, = licence_scan._find_places({b"by": 0, b"cc": 1, b"the": 2}, [], b"licence", iter([batch]))
    assert [sorted(v) for v in found.column("vocabulary").to_pylist()] == [[0, 2], []]


def test_neighbours_against_all_products(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 24)).astype(np.float32)
    vectors[40:45] = vectors[39]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] + [1.0] * 23), (904, [None] + [1.0] * 23), (905, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10, 200, 20).collect()
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 900, 20):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        scores = exact @ exact[query]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        scores[query] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(900), -scores))[:10].tolist()))
    assert len(found) == 450 and hits / 450 >= 0.95
    assert vector_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_few_vectors_are_scored_exactly(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 32)).astype(np.float32)
    # A third are copies of one vector, of which only the smallest ids can be neighbours.
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 100 = 0")
    own = vector_search._first_copies(table, 11)
    assert own.count() == 2011
    assert vector_search.likely_neighbours(own, queries, 32, 10, 1000, 16).count() < 0.3 * 2011 * 30
    found = vector_search.nearest_neighbours(table, queries, 10, 1000, 16).where("query_id = 300").collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(0, 30, 3))
