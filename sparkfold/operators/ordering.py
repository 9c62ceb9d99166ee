"""Ranks and running totals over a whole table in one global order.

A window without a partition would pull every row into one task.  Here rows go
to ranges of the order, each range is summed, and a row's total is that of the
ranges before it plus a window within its own range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.session import scratch_path


def running_totals(df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each named amount, its sum over all rows up to and with the row.

    ``order`` must put no two rows level, or rows of one level are summed in any
    order.  The ranges are written once: a range must not change between the
    pass that sums it and the one that reads it.
    """
    spark = df.sparkSession
    table = scratch_path(spark, "ordered")
    placed = df.withColumns({f"__{name}": amount for name, amount in amounts.items()})
    placed.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).write.parquet(table)
    ranged = spark.read.parquet(table)
    # One row a range: as many as the session has shuffle partitions.
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("__range").agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in amounts])
               .select("__range", *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}_before")
                                    for n in amounts]))
    within = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(offsets), "__range").select(
        *df.columns, *[(F.sum(f"__{n}").over(within) + F.col(f"__{n}_before")).alias(n) for n in amounts])


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1 to the number of rows without gaps."""
    return running_totals(df, order, {out: F.lit(1).cast("bigint")})
