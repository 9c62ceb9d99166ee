"""Evaluation of scored tables with ``label`` and ``prediction`` columns.

Counting metrics (tally, confusion, accuracy, F1) are one conditional
aggregate each, partial per task.  Curve areas use Spark's binary
classification metrics with no binning: scores are grouped, sorted and
accumulated across the cluster, and only the area comes back.  Undefined
ratios are NULL rather than errors, so tiny or one-class samples still
report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from sparkfold.operators.ordering import running_totals


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tally_columns(label: str, prediction: str) -> list[Column]:
    hit = _col(prediction) == _col(label)
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(hit).alias("correct"),
            F.count_if(~hit).alias("wrong")]


def _confusion_columns(label: str, prediction: str, positive: float) -> list[Column]:
    p = _col(prediction) == F.lit(positive)
    y = _col(label) == F.lit(positive)
    return [F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
            F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn")]


def prediction_tally(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: total, correct and wrong predictions."""
    return df.agg(*_tally_columns(label, prediction))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     positive: float = 1.0) -> DataFrame:
    """One row: tp, fp, fn, tn with ``positive`` as the positive class."""
    return df.agg(*_confusion_columns(label, prediction, positive))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of correct predictions, NULL for an empty table."""
    t = prediction_tally(df, label, prediction)
    return t.select(F.try_divide(F.col("correct").cast("double"),
                                 F.col("total")).alias("accuracy"))


def tally_and_confusion(df: DataFrame, label: str = "label", prediction: str = "prediction",
                        positive: float = 1.0) -> DataFrame:
    """One pass: total, correct, wrong, tp, fp, fn, tn and accuracy."""
    out = df.agg(*_tally_columns(label, prediction),
                 *_confusion_columns(label, prediction, positive))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                   F.col("total")))


def f1_by_label(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """F1 = 2TP / (2TP + FP + FN) for each label value present, each class in turn positive.

    The scored rows collapse to (label, prediction) pair counts; each pair
    then credits TP to its class when it is a hit, FN to the label's class
    and FP to the predicted class when it is a miss.  No join is needed.
    """
    pairs = (df.where(_col(label).isNotNull() & _col(prediction).isNotNull())
               .groupBy(_col(label).alias("l"), _col(prediction).alias("p"))
               .agg(F.count(F.lit(1)).alias("n")))
    zero = F.lit(0).cast("bigint")
    credit = F.when(
        F.col("l") == F.col("p"),
        F.array(F.struct(F.col("l").alias("cls"), F.col("n").alias("tp"),
                         zero.alias("fp"), zero.alias("fn"))),
    ).otherwise(F.array(
        F.struct(F.col("l").alias("cls"), zero.alias("tp"), zero.alias("fp"), F.col("n").alias("fn")),
        F.struct(F.col("p").alias("cls"), zero.alias("tp"), F.col("n").alias("fp"), zero.alias("fn"))))
    per_class = (pairs.select(F.inline(credit))
                 .groupBy("cls").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
                                     F.sum("fn").alias("fn")))
    f1 = F.try_divide(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    return (per_class.where(F.col("tp") + F.col("fn") > 0)
            .select(F.col("cls").cast("double").alias("label"), f1.alias("f1")))


def _class_counts(df: DataFrame, label: str, score: str) -> tuple[int, int]:
    row = (df.where(_col(score).isNotNull() & _col(label).isNotNull())
             .agg(F.count_if(_col(label) == 1.0).alias("pos"),
                  F.count_if(_col(label) != 1.0).alias("neg")).first())
    return row["pos"], row["neg"]


def _area(df: DataFrame, label: str, score: str, metric: str) -> float:
    scored = (df.where(_col(score).isNotNull() & _col(label).isNotNull())
                .select(_col(label).cast("double").alias("__label"),
                        _col(score).cast("double").alias("__score")))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="__score", labelCol="__label",
                                              metricName=metric, numBins=0)
    return float(evaluator.evaluate(scored))


def roc_area_value(df: DataFrame, label: str = "label", score: str = "prediction") -> float | None:
    """Trapezoidal ROC area over distinct scores (ties admitted together).

    Equals the chance that a random positive scores above a random negative,
    ties counting one half.  NULL without both classes; rows with a NULL
    score are left out.
    """
    pos, neg = _class_counts(df, label, score)
    if pos == 0 or neg == 0:
        return None
    return _area(df, label, score, "areaUnderROC")


def pr_area_value(df: DataFrame, label: str = "label", score: str = "prediction") -> float | None:
    """Trapezoidal precision-recall area; the curve starts at (0, first precision).

    NULL without a positive label; rows with a NULL score are left out.
    """
    pos, _ = _class_counts(df, label, score)
    if pos == 0:
        return None
    return _area(df, label, score, "areaUnderPR")


def scalar_row(spark, values: dict[str, float | None]) -> DataFrame:
    """A one-row DataFrame of named doubles (metric results)."""
    schema = T.StructType([T.StructField(k, T.DoubleType()) for k in values])
    return spark.createDataFrame([tuple(values.values())], schema)


def area_under_roc(df: DataFrame, label: str = "label", score: str = "prediction",
                   alias: str = "roc_area") -> DataFrame:
    return scalar_row(df.sparkSession, {alias: roc_area_value(df, label, score)})


def area_under_pr(df: DataFrame, label: str = "label", score: str = "prediction",
                  alias: str = "pr_area") -> DataFrame:
    return scalar_row(df.sparkSession, {alias: pr_area_value(df, label, score)})


def compare_models(scores: DataFrame, model_col: str = "model", metric_col: str = "metric",
                   order_col: str = "order") -> DataFrame:
    """Flag the best candidate by ``metric_col``; a tie goes to the later ``order_col``.

    ``scores`` holds one metric row per candidate (a handful of rows, e.g. a
    ``unionByName`` of per-model reports), so the comparison window spans
    the candidates only.  ``better`` is true on exactly one row; a NULL
    metric never wins over a known one.
    """
    rank = F.struct(F.coalesce(F.col(metric_col), F.lit(float("-inf"))), F.col(order_col))
    best = F.max_by(F.col(model_col), rank).over(Window.partitionBy())
    return scores.withColumn("better", F.col(model_col) == best)


DEFAULT_THRESHOLD = 0.5


def best_f1_threshold(df: DataFrame, label: str = "label", score: str = "probability") -> float:
    """A threshold above which flagging rows gives the highest F1 of label 1 on ``df``.

    Equal scores are counted first, so a score that very many rows share is one
    row; the running counts need no single task.  Of equal thresholds the
    highest is taken; it lies halfway to the next lower score, so rounding
    elsewhere changes no flag.  Without a positive row it is 0.5.
    """
    counts = (df.where(_col(score).isNotNull() & _col(label).isNotNull()).groupBy(_col(score).alias("score"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_col(label) == 1.0).alias("ones")))
    flagged = running_totals(counts, [F.col("score").desc()], {"all": F.col("rows"), "hits": F.col("ones")})
    ones = F.lit(counts.agg(F.coalesce(F.sum("ones"), F.lit(0))).first()[0])
    # F1 = 2 tp / (flagged + positive), as fp + fn + 2 tp is that sum.
    best = (flagged.select("score", (2 * F.col("hits") / (F.col("all") + ones)).alias("f1")).where("f1 > 0")
            .orderBy(F.desc("f1"), F.desc("score")).first())
    if best is None:
        return DEFAULT_THRESHOLD
    lower = counts.where(F.col("score") < best["score"]).agg(F.max("score")).first()[0] or 0.0
    middle = (best["score"] + lower) / 2
    return middle if middle < best["score"] else lower


def threshold_report(df: DataFrame, thresholds: dict[str, float], label: str = "label",
                     score: str = "probability") -> DataFrame:
    """How well flagging the rows above each threshold finds label 1.

    One row per named threshold: choice, threshold, tp, fp, fn, tn, precision,
    recall and f1 (null where nothing can be divided).  All are counted in one pass.
    """
    cells = []
    for name, threshold in thresholds.items():
        flag, one = _col(score) > F.lit(threshold), _col(label) == 1.0
        cells.append(F.struct(F.lit(name).alias("choice"), F.lit(float(threshold)).alias("threshold"),
                              F.count_if(flag & one).alias("tp"), F.count_if(flag & ~one).alias("fp"),
                              F.count_if(~flag & one).alias("fn"), F.count_if(~flag & ~one).alias("tn")))
    counts = df.agg(F.array(*cells).alias("c")).select(F.inline("c"))
    tp = F.col("tp").cast("double")
    return counts.select("*", F.try_divide(tp, F.col("tp") + F.col("fp")).alias("precision"),
                         F.try_divide(tp, F.col("tp") + F.col("fn")).alias("recall"),
                         F.try_divide(2 * tp, 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))
