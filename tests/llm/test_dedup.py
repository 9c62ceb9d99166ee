"""Deduplication operators against plain versions that compare everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from sparkfold.llm import key_exchange, line_dedup, ngram_join, substring_dedup, suffix_dedup
from sparkfold.llm.components import connected_components


def removed(rows, length):
    """For each row, which of its tokens a window also in a smaller id covers."""
    least = {}
    for doc, tokens in rows:
        for i in range(len(tokens) - length + 1):
            key = tuple(tokens[i:i + length])
            least[key] = min(doc, least.get(key, doc))
    out = []
    for doc, tokens in rows:
        gone = [False] * len(tokens)
        for i in range(len(tokens) - length + 1):
            if least[tuple(tokens[i:i + length])] < doc:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def test_substring_dedup(docs, no_docs, rows):
    split = [(d, (t or "").encode().split()) for d, t in rows]
    for length in (5, 13, 30):
        expected = [(d, len(w), sum(g), b" ".join(x for x, y in zip(w, g) if not y).decode())
                    for (d, w), g in zip(split, removed(split, length))]
        found = substring_dedup.remove_repeated_windows(docs, length).collect()
        assert Counter(tuple(r)[:4] for r in found) == Counter(expected)
    assert substring_dedup.remove_repeated_windows(no_docs).count() == 0


def test_suffix_dedup(docs, no_docs, rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    expected = []
    for (doc, text), gone in zip(texts, removed(texts, 50)):
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    found = suffix_dedup.remove_repeated_strings(docs).collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in found) == Counter(expected)
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def gram_set(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates(docs, no_docs, rows):
    sets = {d: gram_set(t) for d, t in rows}
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = ngram_join.near_duplicates(docs).collect()
    assert Counter(map(tuple, found)) == Counter((d, len(sets[d]), group[d]) for d, _ in rows)
    assert len(set(group.values())) < len(group)
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_texts_of_one_id_share_their_links(spark):
    a, b, c = (" ".join(f"{name}{n}" for n in range(30)) for name in "abc")
    rows = [(1, a), (2, a), (2, b), (2, None), (3, b + " more"), (4, c), (4, "few words"), (None, a), (None, a)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, 26, 1), (2, 26, 1), (2, 26, 1), (2, 0, 1), (3, 27, 1), (4, 26, 4),
                                                  (4, 1, 4), (None, 26, None), (None, 26, None)])


def test_large_groups_of_pages_from_one_template(spark, monkeypatch):
    # Made-up pages that share most words, some of them in near copies; groups over 8 sets count as large.
    monkeypatch.setattr(ngram_join, "PIECE_SETS", 8)
    pick, template, texts = random.Random(4), [f"t{i}" for i in range(200)], []
    for i in range(90):
        own = [f"p{i // 3 if i % 2 else i}x{k}" for k in range(pick.choice([0, 15, 30, 45, 90]))]
        start = pick.choice([0, 0, 20, 45])
        texts.append((i, " ".join([*template[start:], *own])))
    sets, group = [gram_set(t) for _, t in texts], list(range(90))
    for i in range(90):
        for j in range(i):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = ngram_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_sets_with_too_many_ngrams_of_their_own_drop_out():
    # Made-up pages: 70 n-grams of a template and 30 of their own.
    table = pa.table({"doc_id": [1, 2], "text": [" ".join([*(f"t{i}" for i in range(74)), *(f"{d}o{i}" for i in range(30))])
                                                 for d in "ab"], "text_id": [1, 2]})
    question = ngram_join._ask_frequencies(5, 1, (pa.scalar(0),), table)
    described = ngram_join._describe_sets(5, 80, table, ngram_join.count_groups(question))
    assert described["own"].to_pylist() == [30, 30] and described["shared"].to_pylist() == [None, None]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (5, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 10) for i in range(10, 61)} | {(2, 2), (3, 2)}


def counted(places, lines, run):
    """The places of every run of lines, and of every line of 13 or more words."""
    return [*(places[i:i + run] for i in range(len(places) - run + 1)),
            *([i] for i in places if len(re.findall(r"\S+", lines[i], re.ASCII)) >= 13)]


def test_line_dedup(docs, no_docs, rows):
    texts = dict(rows)
    for run in (1, 2, 3):
        first, places = {}, {}
        for doc in sorted(texts):
            lines = (texts[doc] or "").split("\n")
            places[doc] = [i for i, line in enumerate(lines) if re.search(r"\S", line, re.ASCII)]
            for at in counted(places[doc], lines, run):
                first.setdefault(tuple(lines[j] for j in at), (doc, at))
        gone = defaultdict(set)
        for doc, held in places.items():
            lines = (texts[doc] or "").split("\n")
            for at in counted(held, lines, run):
                if first[tuple(lines[j] for j in at)] != (doc, at):
                    gone[doc] |= set(at)
        found = line_dedup.remove_repeated_lines(docs, run)
        assert found.columns == [*docs.columns, "n_lines", "n_removed"]
        for r in found.collect():
            text = texts[r.doc_id]
            kept = None if text is None else "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in gone[r.doc_id])
            assert (r.text, r.n_removed) == (kept, len(gone[r.doc_id]))
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_a_long_line_that_repeats_alone_goes(spark):
    # Made-up lines: one of 13 words, one of 12.
    long, short = " ".join(f"w{i}" for i in range(13)), " ".join(f"w{i}" for i in range(12))
    texts = spark.createDataFrame([(1, f"a\n{long}\n{short}"), (2, f"b\n{long}\nc"), (3, long), (4, f"d\n{short}\ne"), (5, short)],
                                  "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(texts).collect()} == {
        1: f"a\n{long}\n{short}", 2: "b\nc", 3: "", 4: f"d\n{short}\ne", 5: short}


def test_keys_take_about_as_many_bytes_at_any_size():
    bytes_per_key = {}
    for size in (5 * 10 ** 8, 10 ** 12, 10 ** 14):
        groups, blocks = key_exchange.layout(size)
        keys = np.sort(np.random.default_rng(1).integers(0, 2 ** 63, size // groups // 7, dtype=np.uint64) * np.uint64(2))
        sent = key_exchange.question(0, blocks, 1, keys, np.arange(len(keys)))
        assert sum(sent["n"].to_pylist()) == len(keys)
        bytes_per_key[size] = sent.nbytes / len(keys)
    assert max(bytes_per_key.values()) < 1.2 * min(bytes_per_key.values())
