"""Trained models: counting laws, tuning tables, and an exact check of one fit."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparkfold import jobstore
from sparkfold.functions.text import clean_text
from sparkfold.operators import metrics
from sparkfold.plans import churn, churn_model, tweets


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def _counting_laws(row):
    assert row["total"] == row["correct"] + row["wrong"] == row["tp"] + row["fp"] + row["fn"] + row["tn"]
    assert row["correct"] == row["tp"] + row["tn"]


def test_churn_forest(spark, sf001):
    job = churn_model.churn_forest_job(spark, sf001).first()
    _counting_laws(job)
    assert math.isclose(job["accuracy"], job["correct"] / job["total"])
    preds = churn_model.churn_forest_predictions(spark, sf001)
    assert preds.count() == preds.select("customerID").distinct().count() == job["total"]
    test_ids = (churn.subscriber_split(spark, sf001).where("split = 'test'")
                .join(churn.subscriber_clean(spark, sf001).where("Churn IS NOT NULL"), "customerID"))
    assert preds.select("customerID").exceptAll(test_ids.select("customerID")).count() == 0
    assert test_ids.select("customerID").exceptAll(preds.select("customerID")).count() == 0
    assert preds.where("(probability > 0.5) AND prediction = 0.0").count() == 0
    assert preds.where("(probability < 0.5) AND prediction = 1.0").count() == 0
    assert preds.where("probability < 0 OR probability > 1").count() == 0


def test_tfidf_job_laws(spark, small):
    job = tweets.tweet_tfidf_job(spark, small).first()
    _counting_laws(job)
    preds = tweets.tweet_tfidf_predictions(spark, small)
    split = tweets.tweet_split(spark, small).where("split = 'test'")
    assert preds.count() == split.count() == job["total"]
    assert preds.select("id").exceptAll(split.select("id")).count() == 0
    tuning = tweets.tweet_tfidf_tuning(spark, small).collect()
    assert len(tuning) == 6 and sum(r["best"] for r in tuning) == 1
    best = next(r for r in tuning if r["best"])
    assert best["mean_roc_area"] == max(r["mean_roc_area"] for r in tuning)
    assert (best["elastic_net"], best["reg_param"]) == (job["elastic_net"], job["reg_param"])
    assert metrics.roc_area_value(preds, "label", "prediction") == job["roc_area_hard"]


def test_equal_texts_get_equal_scores(spark, small):
    preds = tweets.tweet_tfidf_predictions(spark, small)
    texts = tweets.unique_tweets(spark, small).select("id", clean_text("tweet").alias("c"))
    spread = (preds.join(texts, "id").groupBy("c")
              .agg((F.max("probability") - F.min("probability")).alias("d")))
    assert spread.where("d > 1e-12").count() == 0


def test_counts_job_and_selection(spark, small):
    counts = tweets.tweet_counts_job(spark, small).first()
    tfidf = tweets.tweet_tfidf_job(spark, small).first()
    assert counts["total"] == tfidf["total"]
    assert 0 <= counts["roc_area_hard"] <= 1 and 0 <= counts["roc_area_score"] <= 1
    sel = {r["model"]: r for r in tweets.tweet_model_selection_job(spark, small).collect()}
    assert sel["tfidf"]["test_rows"] == sel["counts"]["test_rows"]
    assert sel["tfidf"]["better"] != sel["counts"]["better"]
    assert sel["tfidf"]["better"] == (sel["tfidf"]["roc_area_hard"] > sel["counts"]["roc_area_hard"])
    ids_a = tweets.tweet_counts_predictions(spark, small).select("id")
    ids_b = tweets.tweet_tfidf_predictions(spark, small).select("id")
    assert ids_a.exceptAll(ids_b).count() == 0 and ids_b.exceptAll(ids_a).count() == 0
    tuning = tweets.tweet_counts_tuning(spark, small).collect()
    assert len(tuning) == 6 and sum(r["best"] for r in tuning) == 1


def test_logistic_coefficients_are_the_minimiser(spark, small):
    data = tweets.prepared_tweets(spark, small)
    train = data.where("split = 'train'")
    idf = IDF(inputCol="tf", outputCol="x", minDocFreq=2).fit(train)
    rows = idf.transform(train).select("label", vector_to_array("x").alias("x")).collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([r["label"] for r in rows])
    n, d = X.shape
    sigma = X.std(axis=0, ddof=1)
    live = sigma > 0
    Z = np.hstack([np.ones((n, 1)), X[:, live]])
    pen = np.concatenate([[0.0], 0.1 * sigma[live] ** 2])
    w = np.zeros(Z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ w))
        grad = Z.T @ (p - y) / n + pen * w
        hess = (Z.T * (p * (1 - p))) @ Z / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    want = np.zeros(d)
    want[live] = w[1:]
    got = {r["bucket"]: r["coefficient"] for r in tweets.tweet_logistic_coefficients(spark, small).collect()}
    assert math.isclose(got[-1], w[0], rel_tol=1e-2, abs_tol=1e-4)
    for b in range(d):
        assert math.isclose(got[b], want[b], rel_tol=1e-2, abs_tol=1e-4), (b, got[b], want[b])
    preds = tweets.tweet_logistic_predictions(spark, small)
    assert preds.where("(probability > 0.5) != (prediction = 1.0)").count() == 0


def test_forest_importances(spark, sf001):
    rows = churn_model.churn_forest_importances(spark, sf001).collect()
    assert [r["feature"] for r in rows] == ["MonthlyCharges", "TotalCharges_scaled"]
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, rel_tol=1e-9)


def test_count_model_top_terms(spark, small):
    rows = tweets.tweet_counts_top_terms(spark, small).collect()
    assert 0 < len(rows) <= 40
    assert all((r["coefficient"] > 0) == (r["direction"] == "abusive") for r in rows)
    vocab = {r["term"]: r["idx"] for r in tweets.tweet_vocabulary(spark, small).collect()}
    assert all(r["term"] in vocab for r in rows)


def test_shared_feature_search_equals_cross_validation(spark, small):
    from pyspark.ml import Pipeline
    from sparkfold.operators import tuning
    train = tweets.prepared_tweets(spark, small).where("split = 'train'")
    lr, grid = tweets.logistic_grid()
    shared = tuning.search_shared_features(tweets.feature_stages("tfidf"), lr, grid, train)
    full = Pipeline(stages=[*tweets.feature_stages("tfidf").getStages(), lr])
    cv = tuning.cross_validate(full, grid, train)
    assert shared.avg_metrics == pytest.approx(list(cv.avgMetrics), abs=1e-12)
    table = tuning.tuning_table(spark, cv, {"elastic_net": lr.elasticNetParam,
                                            "reg_param": lr.regParam}).collect()
    assert [r["best"] for r in table].index(True) == shared.best_index


def test_churn_score_by_segment(spark, sf001):
    rows = churn_model.churn_score_by_segment(spark, sf001).collect()
    assert sum(r["subscribers"] for r in rows) == churn_model.churn_forest_predictions(spark, sf001).count()
    assert all(0 <= r[c] <= 1 for r in rows for c in ("mean_probability", "churn_rate", "predicted_rate"))


@pytest.mark.parametrize("partitions", ["3", "16"])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forest_keeps_up_with_the_majority_rate(spark, monkeypatch, folder, partitions):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    monkeypatch.setattr(jobstore, "_RESULTS", {})
    try:
        job = churn_model.churn_forest_job(spark, data_dir).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    majority = max(job["tp"] + job["fn"], job["fp"] + job["tn"]) / job["total"]
    assert job["accuracy"] >= majority - 0.02


def test_forest_is_tested_on_three_tenths(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    total = churn_model.churn_forest_job(spark, big).first()["total"]
    cleaned = churn.subscriber_clean(spark, big).where("Churn IS NOT NULL").count()
    assert abs(total / cleaned - 0.3) <= 0.01


def test_text_models_rank_held_out_tweets(spark, small):
    for preds in (tweets.tweet_tfidf_predictions(spark, small),
                  tweets.tweet_counts_predictions(spark, small)):
        assert metrics.roc_area_value(preds, "label", "probability") >= 0.6


def test_forest_calibration(spark, sf001):
    rows = churn_model.churn_forest_calibration(spark, sf001).collect()
    preds = churn_model.churn_forest_predictions(spark, sf001)
    assert sum(r["subscribers"] for r in rows) == preds.count()
    for r in rows:
        assert 0 <= r["bin"] < 10
        assert r["lower"] - 1e-12 <= r["mean_probability"] <= r["upper"] + 1e-12
        assert 0 <= r["churn_rate"] <= 1
