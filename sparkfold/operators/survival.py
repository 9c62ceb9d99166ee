"""Survival estimates for durations of which some have not ended yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def product_limit(df: DataFrame, group: str, duration: str, ended: Column) -> DataFrame:
    """The share of each group that lasts beyond each duration (Kaplan-Meier).

    One row per group and duration that occur together: ``at_risk`` counts the
    rows that last at least so long, ``ended`` those that end exactly then, and
    ``survival`` is the product of 1 - ended / at_risk over this and all
    shorter durations.  Rows that have not ended count for as long as they have
    lasted.  The rows are counted first, so the windows see one row per group
    and duration only.
    """
    counts = df.groupBy(group, duration).agg(F.count(F.lit(1)).alias("rows"), F.count_if(ended).alias("ended"))
    longer = Window.partitionBy(group).orderBy(F.col(duration).desc())
    shorter = Window.partitionBy(group).orderBy(F.col(duration))
    known = counts.withColumn("at_risk", F.sum("rows").over(longer))
    stays = (F.col("at_risk") - F.col("ended")) / F.col("at_risk")
    return known.select(group, duration, "at_risk", "ended", F.product(stays).over(shorter).alias("survival"))
