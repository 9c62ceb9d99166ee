"""Segmentation of the shared embedding table with the vehicle recipe.

Rows whose embedding is missing, not 64 long or holds a NULL or NaN are left
out.  Each dimension is divided by its sample standard deviation (not
centred), k-means with k = 4 groups the rows, and each cluster reports its
size and within-cluster sum of squares.  Clusters are numbered by falling
size, ties by the smallest vec_id, so the numbering is stable across fits.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.operators import clustering
from sparkfold.operators.features import std_scaler
from sparkfold.sources import tables

SEED = 1123
DIMS = 64


def valid_embeddings(df: DataFrame, dims: int = DIMS) -> DataFrame:
    emb = F.col("embedding")
    bad = F.exists(emb, lambda x: x.isNull() | F.isnan(x))
    return df.where(emb.isNotNull() & (F.size(emb) == dims) & ~bad)


def embedding_assignments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Kept embeddings with their scaled vector (``scaled``) and k-means cluster (raw id)."""
    kept = valid_embeddings(tables.embeddings(spark, data_dir)).select(
        "vec_id", array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("raw"))
    scaler = std_scaler("raw", "features").fit(kept)
    points = scaler.transform(kept).select("vec_id", "features")
    model = clustering.fit_kmeans(points, k, SEED)
    return model.transform(points).select(
        "vec_id", vector_to_array("features").alias("scaled"),
        F.col("__raw_cluster").alias("cluster"))


def embedding_segmentation(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Scale 64 dimensions, k-means with four clusters; rows and spread of each cluster."""
    assigned = embedding_assignments(spark, data_dir, k)
    spread = clustering.within_cluster_ss(assigned, "cluster", "scaled", DIMS,
                                          extra=[F.min("vec_id").alias("first_id")])
    # k rows: number them by falling size, ties by the smallest member id.
    rows = sorted(spread.collect(), key=lambda r: (-r["rows"], r["first_id"]))
    return spark.createDataFrame(
        [(i, r["rows"], float(r["within_ss"])) for i, r in enumerate(rows)], RESULT_SCHEMA)


RESULT_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("within_ss", T.DoubleType()),
])
