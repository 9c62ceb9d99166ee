"""Finding licence notices in texts with a positional index of their rare words.

Each notice is known by the places of its words.  Of those that a text holds,
the rarest over all scanned texts are looked up: where one stands, the notice
must start so many words earlier, and places on which the rare words agree are
verified word by word and by the notice's mandatory phrase.  So many are looked
up that enough of them agree wherever enough of the notice is in place.  Only the places of licence
words leave the texts, so counting and matching work on a small table.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

# The identifier that a source file states for each label.
IDENTIFIERS = {
    "agpl": "AGPL-3.0", "apache-2.0": "Apache-2.0", "bsd": "BSD-3-Clause", "cc-by-4.0": "CC-BY-4.0",
    "cc-by-nc-4.0": "CC-BY-NC-4.0", "cc-by-nd-4.0": "CC-BY-ND-4.0", "cc-by-sa-4.0": "CC-BY-SA-4.0", "cc0": "CC0-1.0",
    "epl-2.0": "EPL-2.0", "gpl-2.0": "GPL-2.0", "gpl-3.0": "GPL-3.0", "isc": "ISC", "lgpl": "LGPL", "mit": "MIT",
    "mpl-2.0": "MPL-2.0", "unlicense": "Unlicense", "zlib": "Zlib",
}
# Label, standard wording, and the phrase without which the wording is not that licence's.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files", "hereby granted"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Licensed under the MIT License", "mit license"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "public license version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "public license version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License", "affero general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", "binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted", "without fee"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "eclipse public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "public domain"),
    ("cc0", "Creative Commons CC0 1.0 Universal", "cc0 1"),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License", "foundation either version 2"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License", "foundation either version 3"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this "
             "software", "authors be held liable"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0", "commons attribution 4"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0", "attribution sharealike 4"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0", "attribution noncommercial 4"),
    ("cc-by-nd-4.0", "Creative Commons Attribution-NoDerivatives 4.0", "attribution noderivatives 4"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4"),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", "cc by nd 4"),
    *((label, f"SPDX-License-Identifier: {name}", f"identifier {name}") for label, name in IDENTIFIERS.items()),
]
# Phrases that alone give a text their label.
BASE_PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

# So many of the words looked up must agree on a place (fewer if fewer make a notice).
AGREEING_WORDS = 2
# Least share of a notice's words that stand in their places.
LEAST_SHARE = 0.6

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def notice_words(text: str) -> list[bytes]:
    """Words of ASCII letters, digits and all other characters beyond ASCII, with A-Z lower-cased."""
    return WORDS.findall(text.encode().lower())


def _vocabulary(notices: list[tuple[str, str, str]]) -> dict[bytes, int]:
    words = {w for _, notice, phrase in notices for w in notice_words(notice) + notice_words(phrase)}
    return {w: i for i, w in enumerate(sorted(words))}


PLACES = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels array<string>, vocabulary array<int>, word_ids array<int>, places array<int>")
ARROW_PLACES = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                          ("first_word", pa.int64()), ("last_word", pa.int64()),
                          ("base_labels", pa.list_(pa.string())), ("vocabulary", pa.list_(pa.int32())), ("word_ids", pa.list_(pa.int32())),
                          ("places", pa.list_(pa.int32()))])


def _base_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """(start, label) wherever a phrase's words stand consecutively."""
    found = []
    for phrase, label in phrases:
        at = -1
        while True:
            try:
                at = words.index(phrase[0], at + 1)
            except ValueError:
                break
            if words[at:at + len(phrase)] == phrase:
                found.append((at, label))
    return found


def _telling_words(phrases: list[str]) -> bytes:
    """A pattern that every text with one of the phrases matches: each phrase's longest word."""
    return b"|".join(sorted({max(notice_words(p), key=len) for p in phrases}))


def _find_places(vocabulary: dict[bytes, int], phrases: list[tuple[list[bytes], str]], telling_words: bytes,
                 batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    telling = re.compile(telling_words)
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = (text or "").encode().lower()
            words = WORDS.findall(data)
            # Every text counts for how rare a word is; only some can match.
            present = [vocabulary[w] for w in vocabulary.keys() & set(words)]
            if telling.search(data):
                base = _base_places(words, phrases)
                held = [(vocabulary[w], i) for i, w in enumerate(words) if w in vocabulary]
            else:
                base, held = [], []
            starts = [b[0] for b in base]
            rows.append((doc, len(words), len(base), min(starts, default=None), max(starts, default=None),
                         sorted({b[1] for b in base}), present, [h[0] for h in held], [h[1] for h in held]))
        columns = list(zip(*rows)) if rows else [[]] * len(ARROW_PLACES)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_PLACES)],
                                         schema=ARROW_PLACES)


class NoticeIndex:
    """The notices' words, and the places of each notice from its rarest word to its most frequent one."""

    def __init__(self, notices: list[tuple[str, str, str]], vocabulary: dict[bytes, int],
                 weights: dict[int, float]):
        self.labels = [label for label, _, _ in notices]
        self.words = [[vocabulary[w] for w in notice_words(notice)] for _, notice, _ in notices]
        self.phrases = [[vocabulary[w] for w in notice_words(phrase)] for _, _, phrase in notices]
        self.rarest_first = [sorted(range(len(words)), key=lambda i: (-weights.get(words[i], math.inf), words[i], i))
                             for words in self.words]
        # The least number of words in place that makes the notice's share.
        self.least = [next((n for n in range(1, len(words)) if n / len(words) >= LEAST_SHARE), len(words))
                      for words in self.words]
        self.needed = [min(AGREEING_WORDS, least) for least in self.least]

    def match(self, word_ids: list[int], places: list[int]) -> dict[str, float]:
        """Label -> best share of a notice's words found in their places."""
        stands: dict[int, list[int]] = defaultdict(list)
        for word, at in zip(word_ids, places):
            stands[word].append(at)
        votes: dict[tuple[int, int], int] = defaultdict(int)
        for notice, words in enumerate(self.words):
            present = [i for i in self.rarest_first[notice] if words[i] in stands]
            # At most len(present) - least of them are out of place, so the needed ones agree.
            for place in present[:len(present) - self.least[notice] + self.needed[notice]
                                 if len(present) >= self.least[notice] else 0]:
                for at in stands[words[place]]:
                    votes[notice, at - place] += 1
        found: dict[str, float] = {}
        if votes:
            held = dict(zip(places, word_ids))
        for (notice, start), agreeing in votes.items():
            if agreeing < self.needed[notice]:
                continue
            words, phrase = self.words[notice], self.phrases[notice]
            share = sum(held.get(start + i) == w for i, w in enumerate(words)) / len(words)
            if share >= LEAST_SHARE and any(
                    all(held.get(at + i) == w for i, w in enumerate(phrase))
                    for at in range(start, start + len(words))):
                label = self.labels[notice]
                found[label] = max(found.get(label, 0.0), share)
        return found


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def _label(index: NoticeIndex, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base_labels, labels, scores = [], [], []
        for base, word_ids, places in zip(*(batch.column(c).to_pylist() for c in
                                            ("base_labels", "word_ids", "places"))):
            found = index.match(word_ids, places)
            base_labels.append(",".join(base))
            labels.append(",".join(sorted({*base, *found})))
            scores.append(1.0 if base else max(found.values(), default=0.0))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(5)), pa.array(base_labels, pa.string()),
             pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
            names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licences(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES,
                  base_phrases: list[tuple[str, str]] = BASE_PHRASES) -> DataFrame:
    """One row per row of ``docs`` with the licences its text names.

    ``n_base``, ``first_word`` and ``last_word`` count and place the base
    phrases; ``labels`` adds the notices found through the index.  ``score`` is
    the best share of a notice's words in their places, 1 for a base phrase and
    0 without any licence.  A null text counts as empty: no words, empty labels,
    null places.  Repeated rows are scanned each, other columns are ignored, and
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = _vocabulary([*notices, *((label, phrase, phrase) for phrase, label in base_phrases)])
    phrases = [(notice_words(phrase), label) for phrase, label in base_phrases]
    telling = _telling_words([phrase for _, _, phrase in notices] + [phrase for phrase, _ in base_phrases])
    table = scratch_path(spark, "licence-words")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(partial(_find_places, vocabulary, phrases, telling), PLACES).write.parquet(table))
    places = spark.read.schema(PLACES).parquet(table)
    # One row per word of the notices' vocabulary at most.
    counts = (places.select(F.explode("vocabulary").alias("word"))
              .groupBy("word").count().collect())
    weights = {r["word"]: -math.log(r["count"]) for r in counts}
    return places.mapInArrow(partial(_label, NoticeIndex(notices, vocabulary, weights)), RESULT)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(read_table(spark, data_dir, "documents"))
