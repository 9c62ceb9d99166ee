"""Connected components of a graph of links that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b); component_id is the smallest id reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows.  The number of
    rounds grows with the logarithm of the number of links.  Each round is written,
    so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def written(rows: DataFrame) -> DataFrame:
        table = scratch_path(spark, "links")
        rows.write.parquet(table)
        return spark.read.parquet(table)

    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        links = written(large.join(lower, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lower.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        before = state
