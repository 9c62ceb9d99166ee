"""Typed readers for the raw input tables.

Each table is read with its declared schema, so no job pays for schema
inference or footer merging, and Catalyst can prune columns and push filters
into the Parquet scan.  ``data_dir`` is the folder holding one
``<name>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six service columns whose "No internet service" value the churn job merges into "No".
SERVICE_COLUMNS = (
    "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies",
)

SUBSCRIBERS = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
])

VEHICLES = T.StructType([
    T.StructField("mpg", T.DoubleType()),
    T.StructField("cylinders", T.IntegerType()),
    T.StructField("displacement", T.DoubleType()),
    T.StructField("horsepower", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("car_name", T.StringType()),
])

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("tweet", T.StringType()),
])

TWEET_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("tweet", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "vehicles": VEHICLES,
    "tweets": TWEETS,
    "tweet_feed": TWEET_FEED,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
}


# Streams read files whose modification time lies at most so long before the newest one's.
OLDEST_FILE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (or the file's own if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def tweet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_feed")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a Structured Streaming source.

    Files and folders of part files named like the table are watched, so new
    ones next to them or in them are picked up as they arrive, however old
    their modification time is.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}*.parquet"))
