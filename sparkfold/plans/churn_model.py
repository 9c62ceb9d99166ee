"""Churn model: a random forest on monthly and scaled total charges.

Cleaned subscribers with a known Churn value are split 70/30 by a hash of
customerID (seed 1123).  The label order comes from all of them; everything
else -- charge imputation and scaling, category codes, the 50-tree forest of
depth 10 -- is fitted on training rows only, so no test statistic leaks into
it.  The rows and the test predictions are written once to the shared folder;
the reports read them.

The same pipeline takes further numbers and categories, to compare feature
sets, and is fitted per fold to score subscribers who have not left.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold import jobstore
from sparkfold.operators import metrics, splitting, tuning
from sparkfold.operators.classification import random_forest, scored_rows
from sparkfold.operators.features import assembler, category_indexer, std_scaler
from sparkfold.operators.ordering import global_rank
from sparkfold.plans.churn import CATEGORY_COLUMNS, cleaned
from sparkfold.session import scratch_path
from sparkfold.sources import tables

SEED = 1123
NUM_TREES = 50
MAX_DEPTH = 10
FOLDS = 3


# A leaf speaks for at least this share of the training rows, so small tables are not learnt by heart.
LEAF_SHARE = 0.02


def churn_pipeline(leaf_rows: int = 1, numbers: Sequence[str] = (), categories: Sequence[str] = ()) -> Pipeline:
    """Charge imputation and scaling, one-hot codes, and the forest, fitted together.

    A missing MonthlyCharges (ragged export lines) takes the training mean, and
    a missing or new value of a category has a code of its own, so every test
    subscriber is scored.  Missing ``numbers`` must be filled before.
    """
    encoding = [
        StringIndexer(inputCols=list(categories), outputCols=[f"{c}_index" for c in categories],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in categories], outputCols=[f"{c}_code" for c in categories],
                      dropLast=False),
    ] if categories else []
    return Pipeline(stages=[
        Imputer(inputCols=["MonthlyCharges"], outputCols=["MonthlyCharges_filled"],
                strategy="mean"),
        assembler(["TotalCharges"], "TotalCharges_vec"),
        std_scaler("TotalCharges_vec", "TotalCharges_scaled"),
        *encoding,
        assembler(["MonthlyCharges_filled", "TotalCharges_scaled", *numbers, *[f"{c}_code" for c in categories]],
                  "features"),
        random_forest(NUM_TREES, MAX_DEPTH, "gini", "auto", SEED, leaf_rows=leaf_rows),
    ])


FEATURE_NAMES = ("MonthlyCharges", "TotalCharges_scaled")


@dataclass(frozen=True)
class ChurnForest:
    predictions_path: str
    importances: tuple[float, ...]


def _key(spark: SparkSession, data_dir: str, job: str) -> tuple:
    return (job, jobstore.input_key(spark, [tables.table_path(data_dir, "subscribers")]), SEED)


def churn_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """(cleaned subscribers with a known Churn value and its ``label``, the values in order of their labels)."""
    def build() -> tuple[str, list[str]]:
        table = scratch_path(spark, "churn-rows")
        cleaned(spark, data_dir).where(F.col("Churn").isNotNull()).write.parquet(table)
        return table, list(category_indexer("Churn", "label").fit(spark.read.parquet(table)).labels)

    table, values = jobstore.fetch(spark, _key(spark, data_dir, "churn_rows"), build)
    indexer = StringIndexerModel.from_labels(values, "Churn", "label")
    return indexer.transform(spark.read.parquet(table)), values


def _fit(spark: SparkSession, data_dir: str, numbers: Sequence[str] = (), categories: Sequence[str] = ()) -> ChurnForest:
    rows, _ = churn_rows(spark, data_dir)
    # Trees tell a missing number from all others by its value.
    rows = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in numbers})
    train, test = splitting.train_test_split(rows, "customerID", SEED, 0.7)
    model = churn_pipeline(max(1, int(LEAF_SHARE * train.count())), numbers, categories).fit(train)
    preds = scored_rows(model.transform(test), ["customerID"])
    path = scratch_path(spark, "churn-forest-predictions")
    preds.write.parquet(path)
    forest = model.stages[-1]
    return ChurnForest(path, tuple(float(v) for v in forest.featureImportances.toArray()))


def churn_forest(spark: SparkSession, data_dir: str) -> ChurnForest:
    return jobstore.fetch(spark, _key(spark, data_dir, "churn_forest"), lambda: _fit(spark, data_dir))


def churn_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test subscribers scored by the forest: customerID, label, prediction, probability."""
    return spark.read.parquet(churn_forest(spark, data_dir).predictions_path)


def churn_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole churn job: test total, correct, wrong, tp, fp, fn, tn and accuracy."""
    return metrics.tally_and_confusion(churn_forest_predictions(spark, data_dir))


def churn_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature drives the churn forest: feature, importance (summing to 1)."""
    forest = churn_forest(spark, data_dir)
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(list(zip(FEATURE_NAMES, forest.importances)), schema)


def churn_score_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forest churn probability and observed churn rate per contract and internet service.

    The test predictions are joined back to the cleaned subscribers on
    customerID (both keyed by it; a shuffle join, or a broadcast when
    adaptive execution finds the predictions small), then grouped.  One row
    per (Contract, InternetService): subscribers, mean_probability,
    churn_rate (share with label 1), predicted_rate (share predicted 1).
    """
    preds = churn_forest_predictions(spark, data_dir)
    segments = cleaned(spark, data_dir).select("customerID", "Contract", "InternetService")
    joined = preds.join(segments, "customerID")
    return (joined.groupBy("Contract", "InternetService")
                  .agg(F.count(F.lit(1)).alias("subscribers"),
                       F.avg("probability").alias("mean_probability"),
                       F.avg("label").alias("churn_rate"),
                       F.avg("prediction").alias("predicted_rate")))


CALIBRATION_BINS = 10


def churn_forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the forest's probabilities can be read as chances of churning.

    Test subscribers are put in ten equal-width bins of predicted
    probability (0-0.1, ..., 0.9-1.0).  One row per bin holding anyone: bin,
    lower and upper edge, subscribers, mean predicted probability, observed
    churn rate.  A calibrated forest has the last two close in every bin.
    One grouped aggregate over the written test predictions.
    """
    preds = churn_forest_predictions(spark, data_dir)
    b = F.least(F.floor(F.col("probability") * CALIBRATION_BINS),
                F.lit(CALIBRATION_BINS - 1)).cast("int")
    grouped = preds.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("churn_rate"))
    return grouped.select("bin", (F.col("bin") / CALIBRATION_BINS).alias("lower"),
                          ((F.col("bin") + 1) / CALIBRATION_BINS).alias("upper"),
                          "subscribers", "mean_probability", "churn_rate")


# What each compared forest sees besides the charges: (numbers, categories).
FEATURE_SETS = {
    "charges": ((), ()),
    "contract": ((), ("Contract",)),
    "all": (("tenure", "SeniorCitizen"), tuple(c for c in CATEGORY_COLUMNS if c != "Churn")),
}


def churn_feature_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which attributes are worth collecting: one forest per feature set, scored on the same test subscribers.

    features, test_rows, accuracy, roc_area, better (the highest accuracy; of
    equals the larger set).
    """
    rows = []
    for order, (name, (numbers, categories)) in enumerate(FEATURE_SETS.items()):
        forest = _fit(spark, data_dir, numbers, categories) if order else churn_forest(spark, data_dir)
        preds = spark.read.parquet(forest.predictions_path)
        tally = metrics.tally_and_confusion(preds).first()
        rows.append((name, tally["total"], tally["accuracy"], metrics.roc_area_value(preds, "label", "probability"), order))
    scores = spark.createDataFrame(
        rows, "features string, test_rows bigint, accuracy double, roc_area double, order int")
    return metrics.compare_models(scores, "features", "accuracy", "order").drop("order")


def churn_retention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers who have not left, by the monthly revenue that their likely departure puts at risk.

    customerID, monthly_charges, probability of leaving, expected_loss (their
    product) and rank.  Each subscriber is scored by a forest that was trained on
    two of three folds and never saw them.  The ranked list is written once.
    """
    def build() -> str:
        rows, values = churn_rows(spark, data_dir)
        folded = rows.withColumn("fold", splitting.fold_of("customerID", SEED, FOLDS))

        def fit(train: DataFrame):
            return churn_pipeline(max(1, int(LEAF_SHARE * train.count()))).fit(train)

        if "Yes" in values and len(values) > 1:
            scored = tuning.out_of_fold(folded, fit, FOLDS).withColumn(
                "chance", vector_to_array("probability")[values.index("Yes")])
        else:
            # Nobody has left, so there is nothing to learn.
            scored = folded.withColumn("chance", F.lit(0.0))
        table = scratch_path(spark, "retention-scores")
        scored.where(F.col("Churn") == "No").select(
            "customerID", F.col("MonthlyCharges").alias("monthly_charges"), F.col("chance").alias("probability"),
            (F.col("chance") * F.col("MonthlyCharges")).alias("expected_loss")).write.parquet(table)
        ranked = scratch_path(spark, "retention-list")
        global_rank(spark.read.parquet(table), [F.desc_nulls_last("expected_loss"), F.col("customerID")]).write.parquet(ranked)
        return ranked

    return spark.read.parquet(jobstore.fetch(spark, _key(spark, data_dir, "churn_retention_list"), build))
