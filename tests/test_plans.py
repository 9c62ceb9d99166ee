"""Physical plans: unused columns never reach the Parquet scan, filters are pushed."""

from __future__ import annotations

import re

import pytest

from sparkfold.plans import churn, tweets, vehicles
from sql_compare import compare_with_sql


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    """Scan descriptions are cut at 100 characters by default; show them whole."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)", plan)


@pytest.mark.parametrize("job, absent", [
    (churn.churn_counts, ["gender", "PaymentMethod", "tenure"]),
    (churn.churn_segment_charges, ["gender", "Contract", "tenure"]),
    (tweets.tweet_label_counts, ["tweet"]),
    (vehicles.vehicle_describe, ["car_name"]),
])
def test_scans_read_only_needed_columns(spark, sf0001, job, absent):
    schemas = _read_schemas(_plan(job(spark, sf0001)))
    assert schemas
    for schema in schemas:
        assert not [c for c in absent if f"{c}:" in schema], schema


def test_split_filter_needs_no_shuffle(spark, sf0001):
    plan = _plan(tweets.prepared_tweets(spark, sf0001).where("split = 'train'"))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in plan


@pytest.fixture
def other_layout(spark):
    """A different shuffle layout: 3 partitions and no adaptive coalescing."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("module, name", [
    (churn, "subscriber_clean"), (churn, "churn_crosstabs"), (churn, "category_index"),
    (churn, "subscriber_split"), (vehicles, "vehicle_impute"), (tweets, "tweet_copy_counts"),
    (tweets, "tweet_vocabulary"), (tweets, "tweet_term_counts"),
])
def test_results_do_not_depend_on_layout(spark, sf001, other_layout, module, name):
    compare_with_sql(getattr(module, name)(spark, sf001), getattr(module, f"{name.upper()}_SQL"), sf001)
