"""Classifiers and their scoring: random forest, logistic regression, linear scores.

Training is Spark ML (distributed tree induction, L-BFGS/OWL-QN with
gradients reduced across the cluster).  Scoring is a projection with the
model broadcast to the tasks.  ``linear_margin`` scores given coefficients
directly, for models fitted elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def random_forest(num_trees: int = 50, max_depth: int = 10, impurity: str = "gini",
                  subset: str = "auto", seed: int = 1123, features_col: str = "features",
                  label_col: str = "label", leaf_rows: int = 1) -> RandomForestClassifier:
    """A forest classifier (bootstrap samples, 32 bins by default) with leaves of ``leaf_rows`` or more.

    Execution settings only: more nodes are split per pass over the data
    (1 GB of statistics instead of 256 MB) and each row's node ids are
    cached between levels, checkpointed every 10 levels when the session has
    a checkpoint folder, so deep trees need fewer passes and a lost executor
    does not replay every level.
    """
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, impurity=impurity,
                                  featureSubsetStrategy=subset, seed=seed,
                                  featuresCol=features_col, labelCol=label_col,
                                  minInstancesPerNode=leaf_rows, maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)


def logistic_regression(reg_param: float = 0.0, elastic_net: float = 0.0,
                        features_col: str = "features", label_col: str = "label",
                        max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    """Binary elastic-net logistic regression with intercept and standardisation."""
    return LogisticRegression(regParam=reg_param, elasticNetParam=elastic_net,
                              featuresCol=features_col, labelCol=label_col, maxIter=max_iter,
                              tol=tol, standardization=True, fitIntercept=True, threshold=0.5,
                              family="binomial")


def probability_of_one(col: str = "probability") -> Column:
    """The model's probability of class 1 from its probability vector."""
    return vector_to_array(F.col(col))[1]


def scored_rows(predictions: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """keys, label (double), prediction, probability of class 1."""
    return predictions.select(*keys, F.col(label).cast("double").alias("label"),
                              F.col("prediction").cast("double").alias("prediction"),
                              probability_of_one().alias("probability"))


def coefficients_table(spark, model: LogisticRegressionModel) -> DataFrame:
    """One row per feature (bucket 0..n-1) with its coefficient, and bucket -1 for the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(i, float(c)) for i, c in enumerate(coef)] + [(-1, float(model.intercept))]
    schema = T.StructType([T.StructField("bucket", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def linear_margin(features: Column, coefficients: Sequence[float], intercept: float) -> Column:
    """intercept + coefficients . features for an array<double> feature column."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    prods = F.zip_with(features, coef, lambda x, w: x * w)
    return F.aggregate(prods, F.lit(float(intercept)), lambda acc, v: acc + v)


def logistic(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def linear_scores(df: DataFrame, features_col: str, coefficients: Sequence[float],
                  intercept: float) -> DataFrame:
    """Add margin, probability (logistic of the margin) and prediction (margin > 0)."""
    feats = F.col(features_col)
    if dict(df.dtypes)[features_col] == "vector":
        feats = vector_to_array(feats)
    margin = linear_margin(feats, coefficients, intercept)
    return (df.withColumn("margin", margin)
              .withColumn("probability", logistic(F.col("margin")))
              .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))
