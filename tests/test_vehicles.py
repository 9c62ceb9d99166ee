"""Vehicle segmentation jobs: SQL-stated steps and the laws of the clustering."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkfold.operators.regression import fit_least_squares
from sparkfold.plans import embeddings, vehicles
from sql_compare import compare_with_sql

JOBS = ["vehicle_clean", "vehicle_impute", "vehicle_null_counts", "vehicle_describe",
        "vehicle_describe_text", "vehicle_features_scaled", "vehicle_scaler_stats"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    compare_with_sql(getattr(vehicles, name)(spark, sf001),
                     getattr(vehicles, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd, name):
    compare_with_sql(getattr(vehicles, name)(spark, odd),
                     getattr(vehicles, f"{name.upper()}_SQL"), odd)


def _sq(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("k", [4, 3])
def test_segmentation_laws(spark, odd, k):
    assigned = vehicles.assignments(spark, odd, k)
    rows = assigned.count()
    profile = (vehicles.vehicle_segmentation_job if k == 4
               else vehicles.vehicle_segmentation_k3)(spark, odd).orderBy("cluster").collect()
    assert sum(r["rows"] for r in profile) == rows == spark.read.parquet(
        f"{odd}/vehicles.parquet").count()
    assert [r["cluster"] for r in profile] == list(range(k))
    mpgs = [r["mpg"] for r in profile]
    assert mpgs == sorted(mpgs)
    # Every vehicle is at least as near the mean of its own cluster as to any other mean.
    means = {r["cluster"]: [r[f"m{d}"] for d in range(7)] for r in
             vehicles.clustering.member_means(assigned, "cluster", "scaled", 7).collect()}
    for r in assigned.select("scaled", "cluster").collect():
        own = _sq(r["scaled"], means[r["cluster"]])
        assert all(own <= _sq(r["scaled"], m) + 1e-9 for m in means.values())


def test_centres_cost_and_assignments_agree(spark, odd):
    centres = vehicles.vehicle_kmeans_centers(spark, odd).collect()
    stds = {r["feature"]: r["stddev"] for r in vehicles.vehicle_scaler_stats(spark, odd).collect()}
    profile = {r["cluster"]: r for r in vehicles.vehicle_segmentation_job(spark, odd).collect()}
    for c in centres:
        assert math.isclose(c["value"] * stds[c["feature"]], profile[c["cluster"]][c["feature"]],
                            rel_tol=1e-6)
    cost = vehicles.vehicle_cluster_cost(spark, odd).first()
    summed = vehicles.vehicle_cluster_assignments(spark, odd).agg(
        F.sum(F.col("distance") ** 2)).first()[0]
    assert cost["k"] == 4 and math.isclose(cost["cost"], summed, rel_tol=1e-9)
    dupes = (vehicles.vehicle_cluster_assignments(spark, odd)
             .groupBy(*vehicles.FEATURES, "car_name").agg(F.count_distinct("cluster").alias("n")))
    assert dupes.where("n > 1").count() == 0


def test_embedding_segmentation_laws(spark, odd):
    out = embeddings.embedding_segmentation(spark, odd).orderBy("cluster").collect()
    kept = embeddings.valid_embeddings(spark.read.parquet(f"{odd}/embeddings.parquet")).count()
    assert sum(r["rows"] for r in out) == kept
    assert [r["cluster"] for r in out] == list(range(4))
    sizes = [r["rows"] for r in out]
    assert sizes == sorted(sizes, reverse=True)
    assert all(r["within_ss"] >= 0 for r in out)


def test_k_sweep(spark, sf0001):
    rows = vehicles.vehicle_k_sweep(spark, sf0001).orderBy("k").collect()
    n = spark.read.parquet(f"{sf0001}/vehicles.parquet").count()
    assert [r["k"] for r in rows] == [2, 3, 4, 5, 6]
    assert all(r["rows"] == n and r["cost"] >= 0 for r in rows)
    assert all(-1 <= r["silhouette"] <= 1 for r in rows)


def test_embedding_members_are_nearest_their_own_mean(spark, sf001):
    assigned = embeddings.embedding_assignments(spark, sf001)
    means = {r["cluster"]: [r[f"m{d}"] for d in range(embeddings.DIMS)] for r in
             embeddings.clustering.member_means(assigned, "cluster", "scaled", embeddings.DIMS).collect()}
    rows = assigned.select("scaled", "cluster").collect()
    assert len(means) == 4
    for r in rows:
        own = _sq(r["scaled"], means[r["cluster"]])
        assert all(own <= _sq(r["scaled"], m) + 1e-9 for m in means.values())
    total = {r["cluster"]: r["within_ss"] for r in
             embeddings.clustering.within_cluster_ss(assigned, "cluster", "scaled", embeddings.DIMS).collect()}
    for c, m in means.items():
        direct = sum(_sq(r["scaled"], m) for r in rows if r["cluster"] == c)
        assert math.isclose(total[c], direct, rel_tol=1e-6)


def test_origin_profile(spark, odd):
    rows = vehicles.vehicle_origin_profile(spark, odd).collect()
    raw = spark.read.parquet(f"{odd}/vehicles.parquet")
    assert sum(r["rows"] for r in rows) == raw.count()
    by_origin: dict = {}
    for r in rows:
        by_origin[r["origin"]] = by_origin.get(r["origin"], 0.0) + r["share"]
    assert all(math.isclose(v, 1.0) for v in by_origin.values())
    counts = {r["origin"]: r["count"] for r in raw.groupBy("origin").count().collect()}
    assert {o: sum(r["rows"] for r in rows if r["origin"] == o) for o in counts} == counts


def test_expected_mpg_is_the_least_squares_fit(spark, sf001, odd):
    for data_dir in (sf001, odd):
        rows = vehicles.imputed(spark, data_dir).select("car_name", "model_year", "mpg", *vehicles.BUILD).toPandas()
        x = np.column_stack([np.ones(len(rows)), rows[list(vehicles.BUILD)].to_numpy(dtype=float)])
        scaled = x / np.abs(x).max(axis=0)
        expected = scaled @ np.linalg.lstsq(scaled, rows["mpg"].to_numpy(), rcond=None)[0]
        found = vehicles.vehicle_expected_mpg(spark, data_dir).toPandas()
        assert np.allclose(np.sort(found["expected_mpg"]), np.sort(expected), atol=1e-8)
        assert abs(found["expected_mpg"].mean() - found["mpg"].mean()) < 1e-9


def test_least_squares_with_dependent_features(spark):
    pick = np.random.default_rng(1)
    a, b = pick.normal(1e6, 1, 300), pick.normal(0, 1e-3, 300)
    y = a + 500 * b + pick.normal(0, 1, 300)
    table = spark.createDataFrame(pd.DataFrame({"a": a, "same": a, "b": b, "both": 2 * a - b, "fixed": 7.5, "y": y}))
    plain = np.column_stack([np.ones(300), a - a.mean(), b])
    expected = plain @ np.linalg.lstsq(plain, y, rcond=None)[0]
    fit = fit_least_squares(table, ["a", "same", "b", "both", "fixed"], "y")
    found = table.select("y", fit.expected().alias("e")).toPandas()
    assert np.allclose(found.sort_values("y")["e"], expected[np.argsort(y)], atol=1e-6)
    assert fit_least_squares(table.limit(0), ["a"], "y") is None
    constant = fit_least_squares(table, ["fixed"], "y")
    assert constant.slopes == (0.0,)
