"""Clustering operators: k-means fitting, assignment, centres, cost and profiles.

Training is Spark ML's k-means (parallel initialisation, Lloyd iterations
reduced across the cluster).  Everything after the fit uses only the k
centres, which are model-sized: assignment and distance are a projection
with the centres as literals, so no join or shuffle touches the rows, and
per-cluster reports are one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_kmeans(df: DataFrame, k: int, seed: int, features_col: str = "features",
               max_iter: int = 10_000, tol: float = 1e-10) -> KMeansModel:
    """Euclidean k-means with parallel initialisation.

    Iterates until no centre moves by more than ``tol``, which only leaves
    room for the rounding of sums whose order changes from run to run; so
    every row is nearest the mean of its own cluster's members.  A fit that
    has not ended after ``max_iter`` iterations raises an error.  If a cluster ends up empty (its centre lost every
    row during the iterations), the fit is retried once from random initial
    centres with the same seed, and the retry is kept when it fills all k.
    """
    km = KMeans(k=k, seed=seed, featuresCol=features_col, predictionCol="__raw_cluster",
                maxIter=max_iter, tol=tol, initMode="k-means||")
    model = km.fit(df)
    if model.hasSummary and 0 in model.summary.clusterSizes:
        retry = km.copy().setInitMode("random").fit(df)
        if 0 not in retry.summary.clusterSizes:
            model = retry
    if model.hasSummary and model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means has not converged after {max_iter} iterations")
    return model


def centres_literal(centres: Sequence[Sequence[float]]) -> Column:
    """The centres as a literal array<array<double>> expression."""
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])


def squared_distance(point: Column, centre: Column) -> Column:
    """Squared Euclidean distance between two array<double> expressions."""
    diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(point: Column, centres: Sequence[Sequence[float]],
                   ids: Sequence[int] | None = None) -> Column:
    """struct(d2, id) of the nearest centre; ties go to the smaller id."""
    ids = list(ids) if ids is not None else list(range(len(centres)))
    cands = [F.struct(squared_distance(point, F.array(*[F.lit(float(v)) for v in c])).alias("d2"),
                      F.lit(i).alias("id"))
             for c, i in zip(centres, ids)]
    return F.array_min(F.array(*cands))


def assign_to_centres(df: DataFrame, centres: Sequence[Sequence[float]],
                      ids: Sequence[int] | None = None, features_col: str = "features",
                      out: str = "cluster") -> DataFrame:
    """Label each row with its nearest given centre and the squared distance to it."""
    feats = F.col(features_col)
    if dict(df.dtypes)[features_col] == "vector":
        feats = vector_to_array(feats)
    best = nearest_centre(feats, centres, ids)
    return df.withColumn("__best", best).withColumn(out, F.col("__best.id")).withColumn(
        "sq_distance", F.col("__best.d2")).drop("__best")


def centre_summary(assigned: DataFrame, ids: Sequence[int], cluster_col: str = "cluster",
                   id_alias: str = "cluster") -> DataFrame:
    """members and cost (sum of squared distances) for every given centre id.

    Centres without members still get a row (0 members, cost 0): the ids are
    known, so each carries a conditional count and sum in one aggregate.
    """
    aggs = []
    for j, i in enumerate(ids):
        hit = F.col(cluster_col) == F.lit(i)
        aggs += [F.count_if(hit).alias(f"m{j}"),
                 F.coalesce(F.sum(F.when(hit, F.col("sq_distance"))), F.lit(0.0)).alias(f"c{j}")]
    wide = assigned.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias(id_alias), F.col(f"m{j}").alias("members"),
                 F.col(f"c{j}").alias("cost"))
        for j, i in enumerate(ids)])))


def renumber(df: DataFrame, mapping: dict[int, int], col: str, out: str) -> DataFrame:
    """Replace cluster ids by a small literal mapping (k entries)."""
    pairs = []
    for raw, new in mapping.items():
        pairs += [F.lit(int(raw)), F.lit(int(new))]
    return df.withColumn(out, F.element_at(F.create_map(*pairs), F.col(col)).cast("int"))


def member_means(assigned: DataFrame, cluster_col: str, array_col: str, dims: int) -> DataFrame:
    """Per cluster: rows and the mean of each element of an array column."""
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(array_col)[d]).alias(f"m{d}") for d in range(dims)])


def within_cluster_ss(assigned: DataFrame, cluster_col: str, array_col: str,
                      dims: int, extra: Sequence[Column] = ()) -> DataFrame:
    """Per cluster: rows and the sum of squared distances of members to their mean.

    That is the number of rows times the variances, which Spark computes around
    running means in one aggregate, so large values lose no digits.  ``extra``
    aggregates ride along.
    """
    variances = [F.var_pop(F.col(array_col)[d]) for d in range(dims)]
    return assigned.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("rows"), *extra,
        (F.count(F.lit(1)) * reduce(add, variances)).alias("within_ss"))


def cluster_sizes(assigned: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Rows per cluster."""
    return assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("rows"))


def cluster_cost(df: DataFrame, centres: Sequence[Sequence[float]],
                 features_col: str = "features") -> DataFrame:
    """One row: rows and the sum of squared distances to the nearest given centre."""
    assigned = assign_to_centres(df, centres, features_col=features_col)
    return assigned.agg(F.count(F.lit(1)).alias("rows"),
                        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"))
