"""Whitened principal components of embeddings by shifted Cholesky QR.

Centred rows X are orthogonalised in passes over the table.  Each pass sums the
Gram matrix of the present rows in every task, factors it on the Spark driver
and divides the rows by that triangular factor in the next pass; the first
factor is shifted, so it exists however dependent the dimensions are.  The
factors multiply to R with X = QR, and the singular value decomposition of R,
as small as one vector squared, gives the components: the covariance itself,
whose rounding would hide small ones, is never decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.sources.tables import read_table

COMPONENTS = 8
# Entries become integers: so many steps to 1, moved by an offset that keeps them positive.
STEPS = 1024
OFFSET = 100_000
# Larger entries count as this, so that integers hold them.
LARGEST = 2.0 ** 30
GRAM_PASSES = 6
ROUNDING = 2.0 ** -53

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def _integers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(which vectors have finite entries only, their entries as integers)."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    usable = np.isfinite(entries).all(axis=1)
    steps = np.floor(STEPS * np.clip(entries[usable], -LARGEST, LARGEST))
    return usable, steps.astype(np.int64) + OFFSET


def _divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q of rows = Q factor, by a triangular solve over all rows at once."""
    out = np.empty_like(rows)
    for i in range(rows.shape[1]):
        out[:, i] = (rows[:, i] - out[:, :i] @ factor[:i, i]) / factor[i, i]
    return out


def _summed(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``measure`` over all vectors, entry by entry; each task sends one row an entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(_integers(batch.column("embedding"), size)[1]).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    cells = vectors.select("embedding").mapInArrow(run, f"cell long, value {kind}")
    return [r["value"] for r in cells.groupBy("cell").agg(F.sum(value).alias("value")).orderBy("cell").collect()]


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x)], x.sum(axis=0)])


def _gram(centre: np.ndarray, count: int, factors: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    rows = (x - centre) / np.sqrt(count)
    for factor in factors:
        rows = _divide(rows, factor)
    return rows.T @ rows


def _triangular_factor(gram: np.ndarray, count: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, or gram with a small shift where it is not definite."""
    size = len(gram)
    shift = 11 * (count * size + size * (size + 1)) * ROUNDING * np.trace(gram)
    try:
        return np.linalg.cholesky(gram + shift * shifted * np.eye(size)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_components(vectors: DataFrame, size: int, count: int, centre: np.ndarray,
                   components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """(directions as columns, their variances, total variance), largest first; those without variance are left out."""
    factors: list[np.ndarray] = []
    product = np.eye(size)
    for i in range(GRAM_PASSES):
        gram = np.array(_summed(vectors, size, partial(_gram, centre, count, factors))).reshape(size, size)
        if not gram.any():
            return np.empty((size, 0)), np.empty(0), 0.0
        factor = _triangular_factor(gram, count, shifted=i == 0)
        product = factor @ product
        if np.abs(gram - np.eye(size)).max() < 1e-9:
            break
        factors.append(factor)
    _, lengths, directions = np.linalg.svd(product)
    variances = lengths ** 2
    kept = np.flatnonzero(variances > variances[0] * size * 8 * ROUNDING)[:components]
    directions = directions[kept].T
    signs = np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))])
    return directions * signs, variances[kept], float(variances.sum())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``vectors`` (vec_id, embedding) on the leading principal components, scaled to variance 1.

    Entries are rounded down to steps of 1/1024.  One row per vector and
    component: ``whitened`` is the coordinate, ``explained`` the component's
    share of the total variance, ``deviation`` the vector's squared distance
    from the mean times n squared (exact; null where a long cannot hold it),
    ``identity_error`` how far the covariance of all coordinates is from the
    identity.  Vectors that are null, empty, of another size than most others,
    or hold null or non-finite entries are left out; so are components
    without variance, so equal vectors only, or a single one, give no rows.
    Repeated rows count and return each; other columns are ignored.
    """
    spark = vectors.sparkSession
    sizes = (vectors.select(F.size("embedding").alias("size")).where("size > 0")
             .groupBy("size").count().orderBy(F.desc("count"), "size").first())
    if sizes is None:
        return spark.createDataFrame([], WHITENED)
    size = sizes["size"]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(F.size("embedding") == size)
    count, *sums = (int(v) for v in _summed(rows, size, _count_and_sums, "long"))
    if not count:
        return spark.createDataFrame([], WHITENED)
    centre = np.array([s / count for s in sums])
    directions, variances, total = fit_components(rows, size, count, centre, components)
    if not len(variances):
        return spark.createDataFrame([], WHITENED)
    scaled = directions / np.sqrt(variances)
    covariance = np.array(_summed(rows, size, partial(_coordinate_gram, centre, count, scaled)))
    error = float(np.abs(covariance.reshape(len(variances), -1) - np.eye(len(variances))).max())
    # Integers of 64 bits wrap around, so the exact sum is right wherever it fits.
    wrapped = np.array([s % 2 ** 64 for s in sums], dtype=np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches:
            usable, x = _integers(batch.column("embedding"), size)
            ids = batch.column("vec_id").filter(pa.array(usable))
            deviation = ((count * x - wrapped) ** 2).sum(axis=1)
            centred = x - centre
            too_large = (centred ** 2).sum(axis=1) * float(count) ** 2 > 2.0 ** 63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, count)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)),
                pa.array((centred @ scaled).ravel()),
                pa.array(np.tile(variances / total, len(x))),
                pa.array(np.full(len(x) * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, WHITENED)


def _coordinate_gram(centre: np.ndarray, count: int, scaled: np.ndarray, x: np.ndarray) -> np.ndarray:
    coordinates = (x - centre) @ scaled
    return coordinates.T @ coordinates / count


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight leading components, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))
