"""Grid search by k-fold cross-validation on fixed, key-hashed folds.

Folds come from a ``fold`` column (see ``operators.splitting.fold_of``), so
they do not depend on partitioning or row order and two searches over the
same rows use the same folds.  ``cross_validate`` wraps Spark's CrossValidator
for any pipeline and fits grid points concurrently (``parallelism``), each fit
itself distributed.  ``search_shared_features`` gives the same result for a
logistic regression whose feature stages do not depend on the grid, fitting
those stages once per fold and the models of all grid points side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.operators import classification, logistic
from sparkfold.session import scratch_path


def grid(*axes: tuple[Param, Sequence]) -> list[dict]:
    builder = ParamGridBuilder()
    for param, values in axes:
        builder = builder.addGrid(param, list(values))
    return builder.build()


def hard_label_roc(label_col: str = "label") -> BinaryClassificationEvaluator:
    """ROC area of the 0/1 predictions, the selection score of the text models."""
    return BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol=label_col,
                                         metricName="areaUnderROC", numBins=0)


def cross_validate(estimator: Estimator, param_grid: list[dict], train: DataFrame,
                   evaluator=None, folds: int = 3, fold_col: str = "fold",
                   parallelism: int = 4, seed: int = 1123) -> CrossValidatorModel:
    """Score every grid point by its mean fold metric; refit the best on all rows."""
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=param_grid,
                        evaluator=evaluator or hard_label_roc(), numFolds=folds,
                        foldCol=fold_col, parallelism=parallelism, seed=seed)
    return cv.fit(train)


def tuning_table(spark, model: CrossValidatorModel, columns: dict[str, Param],
                 metric_name: str = "mean_roc_area") -> DataFrame:
    """One row per grid point: its parameter values, mean fold metric and ``best``.

    ``best`` marks the first grid point with the largest mean, the one the
    search refitted.
    """
    metrics = list(model.avgMetrics)
    maps = model.getEstimatorParamMaps()
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [tuple(float(m[p]) for p in columns.values()) + (float(metrics[i]), i == best)
            for i, m in enumerate(maps)]
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in columns]
                          + [T.StructField(metric_name, T.DoubleType()),
                             T.StructField("best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def best_params(model: CrossValidatorModel, columns: dict[str, Param]) -> dict[str, float]:
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    m = model.getEstimatorParamMaps()[best]
    return {n: float(m[p]) for n, p in columns.items()}


def out_of_fold(df: DataFrame, fit: Callable[[DataFrame], Transformer | None], folds: int = 3,
                fold_col: str = "fold") -> DataFrame:
    """Every row of ``df`` transformed by a model fitted on the other folds only.

    ``df`` is read once per fold to fit and once to transform, so it should be a
    written table.  Rows of a fold for which ``fit`` returns None come back with
    nulls in the model's columns.
    """
    parts = []
    for i in range(folds):
        model, rows = fit(df.where(F.col(fold_col) != i)), df.where(F.col(fold_col) == i)
        parts.append(model.transform(rows) if model else rows)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


@dataclass(frozen=True)
class SearchResult:
    """Outcome of a grid search: mean fold metric per grid point and the refitted model.

    ``held_out`` holds the training rows, each with the prediction and the
    probability of label 1 by the winning setting's model of the fold that did
    not see it.
    """

    avg_metrics: tuple[float, ...]
    best_index: int
    model: PipelineModel
    held_out: DataFrame


def _argmax_first(values: Sequence[float]) -> int:
    clean = [v if v == v else float("-inf") for v in values]
    return max(range(len(clean)), key=lambda i: (clean[i], -i))


def _hard_roc_area(row: Row, setting: int) -> float:
    """ROC area of 0/1 predictions from their counts, as ``hard_label_roc`` gives it."""
    ones, zeros, hits, misses = row["ones"], row["zeros"], row[f"hits{setting}"], row[f"misses{setting}"]
    if ones and zeros:
        return (hits / ones + 1 - misses / zeros) / 2
    return float(ones > 0)


def search_shared_features(features: Pipeline, learner: LogisticRegression, param_grid: list[dict],
                           train: DataFrame, folds: int = 3, fold_col: str = "fold",
                           keep: Sequence[str] = ()) -> SearchResult:
    """k-fold grid search over a logistic regression's settings, for all folds and settings at once.

    The feature stages (IDF, vocabulary, formula) do not depend on the
    learner's settings, so each fold fits them once on its training part.  The
    models of all folds and settings are then fitted side by side, each pass
    over the rows serving all of them (see ``operators.logistic``), and every row
    is scored once by the models that did not see it.  Settings are judged by
    the ROC area of the 0/1 predictions, as in a cross-validation of the whole
    pipeline with ``hard_label_roc``.  The best grid point (first of equal means)
    is refitted on all rows.  The grid sets regularisation and elastic-net
    mixing; use ``cross_validate`` for other learners.  ``keep`` names columns
    that the held-out rows need besides label and scores.
    """
    label, vector = learner.getLabelCol(), learner.getFeaturesCol()
    spark = train.sparkSession
    settings = [learner.copy(point) for point in param_grid]

    parts = [*(train.where(F.col(fold_col) != i) for i in range(folds)), train]
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        *stages, fitted = pool.map(features.fit, parts)
    models = logistic.fit_side_by_side(
        [stages[i].transform(train.where(F.col(fold_col) != i)) for i in range(folds)],
        [(s.getRegParam(), s.getElasticNetParam()) for s in settings], label, vector, learner.getTol(), learner.getMaxIter())

    table = scratch_path(spark, "fold-scores")
    reduce(DataFrame.unionByName, [
        logistic.with_margins(stages[i].transform(train.where(F.col(fold_col) == i)).select(fold_col, label, vector, *keep),
                              models[i], vector) for i in range(folds)]).write.parquet(table)
    scored = spark.read.parquet(table)
    one = F.col(label) > 0.5
    counts = [c for j in range(len(settings)) for c in (
        F.count_if(one & (F.col("margins")[j] > 0)).alias(f"hits{j}"),
        F.count_if(~one & (F.col("margins")[j] > 0)).alias(f"misses{j}"))]
    found = scored.groupBy(fold_col).agg(F.count_if(one).alias("ones"), F.count_if(~one).alias("zeros"), *counts).collect()
    means = [sum(_hard_roc_area(row, j) for row in found) / folds for j in range(len(settings))]
    best = _argmax_first(means)
    margin = F.col("margins")[best]
    held_out = scored.select(*keep, label, (margin > 0).cast("double").alias("prediction"),
                             classification.logistic(margin).alias("probability"))
    learner_model = settings[best].fit(fitted.transform(train))
    return SearchResult(tuple(means), best, PipelineModel(stages=[*fitted.stages, learner_model]), held_out)
