"""Logistic regressions fitted side by side equal those fitted one by one."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from sparkfold.operators import logistic, tuning
from sparkfold.plans import tweets

PENALTIES = [(0.1, 0.0), (0.02, 0.5), (0.02, 1.0), (5.0, 1.0)]


def _rows(spark, seed, ones=True):
    """Made-up counts of six terms, one of them constant, as sparse and dense vectors and a row without any."""
    rng = np.random.default_rng(seed)
    counts = np.column_stack([rng.poisson([0.2, 0.5, 1.0, 2.0, 0.1], (400, 5)), np.full(400, 3)]).astype(float)
    labels = (counts @ [1.5, -1.0, 0.5, 0.0, 2.0, 0.0] + rng.normal(size=400) > 1.0) & ones
    counts[0, :5] = 0.0
    return spark.createDataFrame([(float(y), Vectors.dense(x) if i % 2 else Vectors.sparse(6, np.flatnonzero(x), x[x != 0]))
                                  for i, (x, y) in enumerate(zip(counts, labels))], ["label", "features"])


def test_side_by_side_equals_one_by_one(spark):
    groups = [_rows(spark, 1), _rows(spark, 2)]
    for rows, models in zip(groups, logistic.fit_side_by_side(groups, PENALTIES, tolerance=1e-8)):
        for (strength, mixing), found in zip(PENALTIES, models):
            one = LogisticRegression(regParam=strength, elasticNetParam=mixing, tol=1e-10, maxIter=500).fit(rows)
            assert found == pytest.approx([*one.coefficients, one.intercept], abs=2e-5)
        margins = logistic.with_margins(rows, models).first()["margins"]
        assert margins == pytest.approx((models @ [0, 0, 0, 0, 0, 3, 1]).tolist())


def test_tasks_get_few_blocks_at_a_time(spark, monkeypatch):
    moments, most = logistic._moments, logistic.BATCH_BLOCKS

    def checked(sizes, width, batches):
        def few():
            for batch in batches:
                assert batch.num_rows <= most
                yield batch
        return moments(sizes, width, few())

    monkeypatch.setattr(logistic, "_moments", checked)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(logistic.fit_side_by_side([_rows(spark, 4).repartition(150)], PENALTIES)[0]) == len(PENALTIES)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_rows_of_one_label_get_that_label(spark):
    rows = _rows(spark, 3, ones=False)
    models = logistic.fit_side_by_side([rows], PENALTIES)[0]
    assert all(m < 0 for r in logistic.with_margins(rows, models).collect() for m in r["margins"])


def test_search_reads_the_rows_for_all_models_at_once(spark, sf0001):
    """Fitted one by one, the 18 models of the folds alone take several hundred jobs."""
    train = tweets.prepared_tweets(spark, sf0001).where("split = 'train'")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    tuning.search_shared_features(tweets.feature_stages("tfidf"), *tweets.logistic_grid(), train)
    assert len(set(tracker.getJobIdsForGroup()) - before) < 200


def test_features_of_all_rows_are_fitted_beside_those_of_the_folds(spark):
    together = Barrier(tweets.FOLDS + 1, timeout=20)

    class AllStarted(Exception):
        """Ends the search once every fit has begun."""

    class Together(Pipeline):
        def fit(self, rows):
            together.wait()
            raise AllStarted

    with pytest.raises(AllStarted):
        tuning.search_shared_features(Together(stages=[]), *tweets.logistic_grid(), spark.createDataFrame([(0,)], "fold int"))
