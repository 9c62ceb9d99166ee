"""Themes of short texts: a mixture of word distributions, fitted by expectation-maximisation.

A short text is about one thing, so each text is taken to come from a single
theme, whose word shares and size are learnt from all texts.  Each round passes over
every text once; tasks send home sums for each term only, so what meets in
one place depends on the vocabulary, not on the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows of the sums that hold no term: the themes' sizes and the texts' log-likelihood.
SIZES, LIKELIHOOD = -1, -2


@dataclass(frozen=True)
class Themes:
    """Logarithms of each term's share in each theme (terms x themes) and of the themes' sizes."""

    terms: np.ndarray
    sizes: np.ndarray

    def leading(self, theme: int, n: int) -> list[int]:
        """The ``n`` terms that tell the theme most from all texts: heavy in it, and heavier than elsewhere."""
        shares = np.exp(self.terms)
        telling = shares[:, theme] * (self.terms[:, theme] - np.log(shares @ np.exp(self.sizes)))
        return np.argsort(-telling, kind="stable")[:n].tolist()

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms and counts of all texts in a row, each text's number of terms, and its log-likelihood in each theme."""
        idx, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
        lengths = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
        return idx, counts, lengths, np.add.reduceat(self.terms[idx] * counts[:, None], np.cumsum(lengths) - lengths) + self.sizes


def _sums(themes: Themes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in each theme, texts counting for a theme by its probability."""
    vocabulary, k = themes.terms.shape
    total = np.zeros((vocabulary + 2, k))
    for batch in batches:
        if batch.num_rows:
            idx, counts, lengths, scores = themes.scores(batch)
            top = scores.max(axis=1, keepdims=True)
            share = np.exp(scores - top)
            whole = share.sum(axis=1, keepdims=True)
            share /= whole
            weights = np.repeat(share, lengths, axis=0) * counts[:, None]
            for t in range(k):
                total[:vocabulary, t] += np.bincount(idx, weights[:, t], vocabulary)
            total[SIZES] += share.sum(axis=0)
            total[LIKELIHOOD, 0] += (top + np.log(whole)).sum()
    names = np.append(np.arange(vocabulary), [LIKELIHOOD, SIZES])
    yield pa.RecordBatch.from_arrays([pa.array(names), *map(pa.array, total.T)], ["term", *[f"theme{t}" for t in range(k)]])


def fit_themes(texts: DataFrame, vocabulary: int, k: int, rounds: int, seed: int, tolerance: float = 1e-5) -> Themes:
    """``k`` themes of texts with at least one term each: ``terms`` (indices below ``vocabulary``) and their ``counts``.

    Ends when a round raises the log-likelihood by less than ``tolerance`` as a
    share, or after ``rounds``.  ``texts`` is read once a round, so it should be a
    written table.
    """
    columns = [f"theme{t}" for t in range(k)]
    themes, before = Themes(np.random.default_rng(seed).standard_normal((vocabulary, k)), np.zeros(k)), -np.inf
    for turn in range(rounds):
        sums = (texts.select("terms", "counts").mapInArrow(partial(_sums, themes), ", ".join(["term long", *[f"{c} double" for c in columns]]))
                .groupBy("term").sum(*columns).toPandas().set_index("term"))
        if sums.empty:
            break
        sizes, likelihood = sums.loc[SIZES].to_numpy() + 1.0, sums.loc[LIKELIHOOD].iloc[0]
        found = sums.drop([SIZES, LIKELIHOOD]).sort_index().to_numpy() + 1.0 / k
        themes = Themes(np.log(found / found.sum(axis=0)), np.log(sizes / sizes.sum()))
        # The start is no distribution, so its likelihood says nothing.
        if turn > 1 and likelihood - before < tolerance * abs(likelihood):
            break
        before = likelihood
    return themes


def strongest_theme(texts: DataFrame, themes: Themes) -> DataFrame:
    """``texts`` with the number of their likeliest ``theme`` instead of ``terms`` and ``counts``."""
    kept = [c for c in texts.columns if c not in ("terms", "counts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = themes.scores(batch)[3].argmax(axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(best)], [*kept, "theme"])

    return texts.mapInArrow(run, texts.select(*kept).schema.add("theme", "integer"))
