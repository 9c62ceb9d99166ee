"""Tabular feature operators: category indexes, one-hot codes, assembly, scaling.

Learned state (category orders, standard deviations) is fitted with Spark ML
stages or one aggregate and stays model-sized; applying it is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import (OneHotEncoder, RFormula, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str):
    return F.col(f"`{name}`")


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rank each column's non-null values by row count, ties by value (code points).

    Long form: column, value, idx (0 for the most frequent), rows.  This is
    the order ``StringIndexer(stringOrderType="frequencyDesc")`` assigns.
    The ranking window runs over the distinct values only, one column per
    partition.
    """
    long = df.select(*[_q(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column", "value")
    counts = (long.where(F.col("value").isNotNull())
                  .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    rank = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("column", "value",
                         (F.row_number().over(rank) - 1).cast("int").alias("idx"), "rows")


def category_indexer(col: str, out: str, handle_invalid: str = "error") -> StringIndexer:
    """A frequency-ordered indexer: most frequent value 0.0, ties alphabetical."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid=handle_invalid)


def one_hot_table(df: DataFrame, col: str, drop_last: bool = True) -> DataFrame:
    """Index ``col`` and one-hot encode it with a two-stage pipeline.

    One row per distinct value: value, idx, rows and encoding (k-1 doubles
    with ``drop_last``; the last category is all zeros).  The pipeline is
    fitted on ``df``; only the distinct values are encoded.
    """
    pipeline = Pipeline(stages=[
        category_indexer(col, "__idx"),
        OneHotEncoder(inputCols=["__idx"], outputCols=["__code"], dropLast=drop_last),
    ])
    model = pipeline.fit(df)
    counts = df.groupBy(_q(col)).agg(F.count(F.lit(1)).alias("rows"))
    coded = model.transform(counts)
    return coded.select(_q(col).alias("value"), F.col("__idx").cast("int").alias("idx"),
                        "rows", vector_to_array("__code").alias("encoding"))


def assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Concatenate scalar and vector columns in order; NULL becomes NaN."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def std_scaler(col: str, out: str) -> StandardScaler:
    """Divide by the sample standard deviation without centring (constant -> 0)."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True)


def scale_vectors(df: DataFrame, cols: Sequence[str], out: str = "features",
                  fit_on: DataFrame | None = None) -> tuple[DataFrame, object]:
    """Assemble ``cols`` and scale them; the scaler is fitted on ``fit_on`` (default ``df``)."""
    model = Pipeline(stages=[assembler(cols, "__raw"), std_scaler("__raw", out)]).fit(
        fit_on if fit_on is not None else df)
    return model.transform(df).drop("__raw"), model


def scale_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """One column divided by its sample standard deviation, as a double column."""
    scaled, _ = scale_vectors(df, [col], "__scaled")
    return scaled.withColumn(out, vector_to_array("__scaled")[0]).drop("__scaled")


def stddev_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """position, feature, sample stddev (NULL below two rows) -- a scaler's fitted state."""
    wide = df.agg(*[F.stddev_samp(_q(c).cast("double")).alias(f"s{i}")
                    for i, c in enumerate(cols)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                 F.col(f"s{i}").alias("stddev"))
        for i, c in enumerate(cols)])))


def formula_features(df: DataFrame, formula: str, features_col: str = "features",
                     label_col: str = "label") -> DataFrame:
    """Build ``features`` and ``label`` from an R-style formula (fitted on ``df``)."""
    model = RFormula(formula=formula, featuresCol=features_col, labelCol=label_col).fit(df)
    return model.transform(df)


def feature_pipeline(df: DataFrame, stages: Sequence, fit_on: DataFrame | None = None):
    """Fit stages in order on ``fit_on`` (default ``df``) and apply them as one model.

    Returns the transformed ``df`` and the fitted ``PipelineModel``.
    """
    model = Pipeline(stages=list(stages)).fit(fit_on if fit_on is not None else df)
    return model.transform(df), model
