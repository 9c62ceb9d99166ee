"""Elastic-net logistic regressions fitted side by side.

A grid search fits many models to the same rows.  Fitted one by one, each
packs, summarises and scans the rows for itself.  Here the rows are packed once
into blocks of sparse entries, and one pass over the blocks serves every model
that has not settled yet.  Tasks send home one sum for each feature and model,
so what meets in one place does not grow with the rows.

The models minimise what Spark's ``LogisticRegression`` minimises with an
intercept and standardised features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.session import scratch_path

# Rows of a block.  Their counts are kept in single precision, far finer than the tolerance of a fit.
BLOCK_ROWS = 4096
# Blocks that a task gets at a time.
BATCH_BLOCKS = 8
# Earlier steps from which the next direction is estimated.
MEMORY = 10


def _entries(vector: str, size: int) -> list[Column]:
    """``terms`` and ``counts`` of a sparse or dense vector, and behind them the intercept's entry, always 1."""
    held = F.unwrap_udt(vector)
    places = F.coalesce(held["indices"], F.transform(held["values"], lambda _, i: i))
    return [F.concat(places, F.array(F.lit(size))).alias("terms"),
            F.concat(held["values"], F.array(F.lit(1.0))).alias("counts")]


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and counts of all rows one after the other, and where each row starts."""
    terms, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
    lengths = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
    return terms, counts, np.cumsum(lengths) - lengths


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            terms, counts, starts = _arrays(rows)
            parts = (rows.column("label").to_numpy(), terms.astype(np.int32), counts.astype(np.float32), starts.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             ["labels", "terms", "counts", "starts"])


def _read_blocks(spark: SparkSession, table: str) -> DataFrame:
    """The packed rows, of which tasks get a few at a time.

    Spark's usual 10,000 rows would be all blocks of a partition at once.  The
    setting is made in a session of its own, so other queries keep theirs.
    """
    own, partitions = spark.newSession(), "spark.sql.shuffle.partitions"
    own.conf.set(partitions, spark.conf.get(partitions))
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_BLOCKS)
    return own.read.parquet(table)


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's group, labels, terms, counts and row starts."""
    for batch in batches:
        columns = [batch.column(c) for c in ("labels", "terms", "counts", "starts")]
        for i, group in enumerate(batch.column("group").to_pylist()):
            yield group, *(np.frombuffer(c[i].as_buffer(), t) for c, t in zip(columns, (float, np.int32, np.float32, np.int32)))


def _table(sums: dict[int, np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """The sums of each group, a row for each place and ``width`` columns."""
    for group, found in sums.items():
        columns = [*found, *np.zeros((width - len(found), found.shape[1]))]
        place = np.arange(found.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(np.full_like(place, group)), pa.array(place), *map(pa.array, columns)],
                                         ["group", "place", *[f"sum{k}" for k in range(width)]])


def _moments(sizes: dict[int, int], width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group and feature the sums of its values and of their squares; in front the number of ones."""
    sums = {g: np.zeros((2, size + 2)) for g, size in sizes.items()}
    for group, labels, terms, counts, _ in _unpacked(batches):
        sums[group][:, 0] += labels.sum()
        for row, values in zip(sums[group], (counts, counts.astype(float) ** 2)):
            row[1:] += np.bincount(terms, values, len(row) - 1)
    return _table(sums, width)


def _slopes(models: dict[int, np.ndarray], width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group and model the loss, then its slope by each coefficient, summed over the rows."""
    sums = {g: np.zeros((len(weights), weights.shape[1] + 1)) for g, weights in models.items()}
    for group, labels, terms, counts, starts in _unpacked(batches):
        lengths = np.diff(starts, append=len(terms))
        for total, w in zip(sums[group], models[group]):
            margin = np.add.reduceat(w[terms] * counts, starts)
            small = np.exp(-np.abs(margin))
            total[0] += (np.maximum(margin, 0.0) + np.log1p(small) - labels * margin).sum()
            off = np.where(margin > 0, 1.0, small) / (1.0 + small) - labels
            total[1:] += np.bincount(terms, np.repeat(off, lengths) * counts, len(w))
    return _table(sums, width)


class _Descent:
    """One model on its way to the minimum, told the loss and slope at each ``trial`` point.

    Quasi-Newton steps; with an absolute penalty a coefficient stops at zero
    before it changes its sign (OWL-QN).  The last entry is the intercept.
    """

    def __init__(self, start: np.ndarray, absolute: float, squared: float, curvature: float):
        free = np.append(np.ones(len(start) - 1), 0.0)
        self.absolute, self.squared = absolute * free, squared * free
        self.scale = 1.0 / np.maximum(curvature + self.squared, 1e-9)
        self.trial, self.point, self.value, self.turns, self.done = start, None, np.inf, 0, False
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []

    def _newton(self, slope: np.ndarray) -> np.ndarray:
        out, shares = slope.copy(), []
        for step, change in reversed(self.steps):
            shares.append(step @ out / (step @ change))
            out -= shares[-1] * change
        if self.steps:
            step, change = self.steps[-1]
            out *= step @ change / (change @ (self.scale * change))
        out *= self.scale
        for (step, change), share in zip(self.steps, reversed(shares)):
            out += (share - change @ out / (step @ change)) * step
        return out

    def tell(self, loss: float, slope: np.ndarray, tolerance: float, turns: int) -> None:
        value = loss + self.absolute @ np.abs(self.trial) + self.squared @ self.trial ** 2 / 2
        slope = slope + self.squared * self.trial
        if self.point is not None and value > self.value + 1e-4 * self.steepest @ (self.trial - self.point) + 1e-13 * abs(value):
            self.length /= 2
            self.done = self.length < 1e-9
        else:
            if self.point is not None and (self.trial - self.point) @ (slope - self.slope) > 0:
                self.steps = [*self.steps, (self.trial - self.point, slope - self.slope)][-MEMORY:]
            self.point, self.value, self.slope, self.length = self.trial, value, slope, 1.0
            self.steepest = np.where(self.point != 0, slope + self.absolute * np.sign(self.point),
                                     slope - np.clip(slope, -self.absolute, self.absolute))
            self.direction = -self._newton(self.steepest)
            self.direction[(self.absolute > 0) & (self.direction * self.steepest >= 0)] = 0.0
            self.turns += 1
            self.done = self.turns > turns or np.linalg.norm(self.steepest) <= tolerance * max(abs(value), 1e-2)
        side = np.where(self.point != 0, np.sign(self.point), -np.sign(self.steepest))
        self.trial = self.point + self.length * self.direction
        self.trial[(self.absolute > 0) & (self.trial * side < 0)] = 0.0


def fit_side_by_side(groups: list[DataFrame], penalties: list[tuple[float, float]], label: str = "label",
                     vector: str = "features", tolerance: float = 1e-6, turns: int = 100) -> list[np.ndarray]:
    """One model for each group of rows and each penalty (regularisation, elastic-net mixing).

    Returns for each group an array with a row for each penalty: the coefficients
    and, last, the intercept.  A group of a single label gets that label for every row.
    """
    spark = groups[0].sparkSession
    sizes = {g: int(rows.select(vector).first()[0].size) for g, rows in enumerate(groups)}
    packed = [rows.select(F.col(label).cast("double").alias("label"), *_entries(vector, sizes[g]))
              .mapInArrow(_pack, "labels binary, terms binary, counts binary, starts binary").withColumn("group", F.lit(g))
              for g, rows in enumerate(groups)]
    table = scratch_path(spark, "packed-rows")
    reduce(DataFrame.unionByName, packed).write.parquet(table)
    blocks = _read_blocks(spark, table)

    names = [f"sum{k}" for k in range(max(2, len(penalties)))]

    def summed(task: Callable, models: dict) -> dict[int, np.ndarray]:
        sums = (blocks.where(F.col("group").isin(list(models)))
                .mapInArrow(partial(task, models, len(names)), ", ".join(["group long, place long", *[f"{n} double" for n in names]]))
                .groupBy("group", "place").agg(*[F.sum(n).alias(n) for n in names]).toArrow().to_pandas().sort_values("place"))
        return {g: rows[names].to_numpy().T for g, rows in sums.groupby("group")}

    fits, scales = {}, {}
    for g, sums in summed(_moments, sizes).items():
        n, ones = sums[0, -1], sums[0, 0]
        mean, spread = sums[0, 1:-1] / n, sums[1, 1:-1] - sums[0, 1:-1] ** 2 / n
        varies = spread > 1e-12 * sums[1, 1:-1]
        scales[g] = n, mean, np.where(varies, 1.0 / np.sqrt(np.where(varies, spread, 1.0) / max(n - 1, 1)), 0.0)
        share = ones / n
        with np.errstate(divide="ignore"):
            start = np.append(np.zeros(sizes[g]), np.log(share) - np.log1p(-share))
        for k, (strength, mixing) in enumerate(penalties):
            fits[g, k] = _Descent(start, strength * mixing, strength * (1 - mixing), share * (1 - share))
            if share in (0.0, 1.0):
                fits[g, k].point, fits[g, k].done = start, True

    def plain(g: int, point: np.ndarray) -> np.ndarray:
        """Coefficients for the features as they are, from those for centred features of spread 1."""
        _, mean, scale = scales[g]
        return np.append(point[:-1] * scale, point[-1] - mean @ (point[:-1] * scale))

    while moving := {g: ks for g in sizes if (ks := [k for k in range(len(penalties)) if not fits[g, k].done])}:
        models = {g: np.stack([plain(g, fits[g, k].trial) for k in ks]) for g, ks in moving.items()}
        for g, sums in summed(_slopes, models).items():
            n, mean, scale = scales[g]
            for k, (loss, *_), slope in zip(moving[g], sums, sums[:, 1:] / n):
                fits[g, k].tell(loss / n, np.append((slope[:-1] - mean * slope[-1]) * scale, slope[-1]), tolerance, turns)
    return [np.stack([plain(g, fits[g, k].point) for k in range(len(penalties))]) for g in sizes]


def with_margins(rows: DataFrame, models: np.ndarray, vector: str = "features") -> DataFrame:
    """``rows`` with ``margins``, one for each model, instead of ``vector``: above 0, label 1 is the likelier."""
    kept = [c for c in rows.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                terms, counts, starts = _arrays(batch)
                margins = np.column_stack([np.add.reduceat(w[terms] * counts, starts) for w in models])
                lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(models), margins.ravel())
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], lists], [*kept, "margins"])

    return rows.select(*kept, *_entries(vector, models.shape[1] - 1)).mapInArrow(
        run, rows.select(*kept).schema.add("margins", T.ArrayType(T.DoubleType())))
