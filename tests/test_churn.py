"""Churn program jobs against their DuckDB SQL, on a regular and an odd table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_compare import compare_with_sql
from sparkfold.plans import churn

JOBS = [
    "subscriber_clean", "subscriber_null_counts", "subscriber_describe",
    "subscriber_describe_text", "subscriber_preview", "churn_counts",
    "churn_segment_charges", "churn_segment_describe", "churn_crosstabs",
    "charges_correlation", "subscriber_split", "churn_label_index", "category_index",
    "contract_one_hot", "total_charges_scaled",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    compare_with_sql(getattr(churn, name)(spark, sf001), getattr(churn, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd, name):
    compare_with_sql(getattr(churn, name)(spark, odd), getattr(churn, f"{name.upper()}_SQL"), odd)


def test_clean_laws(spark, odd):
    out = churn.subscriber_clean(spark, odd)
    services = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
                "StreamingTV", "StreamingMovies"]
    assert out.where(F.greatest(*[F.col(c) == "No internet service" for c in services])).count() == 0
    assert out.count() == out.select("customerID").distinct().count()
    again = churn.clean_subscribers(out.withColumn("TotalCharges", F.col("TotalCharges").cast("string")))
    assert again.count() == out.count()


def test_split_is_layout_independent(spark, sf001):
    a = churn.subscriber_split(spark, sf001)
    b = churn.subscriber_split(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    share = a.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 3 * (0.21 / n) ** 0.5


def test_crosstab_counts_sum_to_rows(spark, odd):
    rows = churn.subscriber_clean(spark, odd).count()
    sums = churn.churn_crosstabs(spark, odd).groupBy("attribute").agg(F.sum("count").alias("n"))
    assert {r["n"] for r in sums.collect()} == {rows}
