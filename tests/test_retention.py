"""Survival, forecast and risk groups against SQL, on regular and odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sparkfold.operators.ordering import global_rank, running_totals
from sparkfold.operators.survival import product_limit
from sparkfold.plans import churn, churn_model, retention
from sparkfold.sources import tables
from sql_compare import compare_with_sql

JOBS = [(retention.churn_survival_by_contract, retention.CHURN_SURVIVAL_BY_CONTRACT_SQL),
        (retention.subscriber_revenue_forecast_job, retention.SUBSCRIBER_REVENUE_FORECAST_SQL),
        (retention.churn_risk_groups_job, retention.CHURN_RISK_GROUPS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(job(spark, data_dir), sql, data_dir)


def test_survival_equals_a_plain_product(spark):
    rows = [("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 3, True), ("b", 2, False), ("b", 5, True), ("b", 9, False)]
    found = {(r.g, r.t): (r.at_risk, r.ended, r.survival) for r in product_limit(
        spark.createDataFrame(rows, "g string, t int, over boolean"), "g", "t", F.col("over")).collect()}
    assert found == {("a", 1): (4, 1, 0.75), ("a", 3): (2, 2, 0.0), ("b", 2): (3, 0, 1.0), ("b", 5): (2, 1, 0.5),
                     ("b", 9): (1, 0, 0.5)}


def test_forecast_starts_with_todays_subscribers(spark, sf001):
    now = retention.observed(spark, sf001).where("Churn != 'Yes'").groupBy("Contract").agg(
        F.count("*").alias("n"), F.sum(F.nanvl("MonthlyCharges", F.lit(0.0))).alias("charges")).collect()
    found = retention.subscriber_revenue_forecast_job(spark, sf001).collect()
    first = {r.contract: r for r in found if r.month == 0}
    assert len(found) == 13 * len(now)
    for r in now:
        assert math.isclose(first[r.Contract].subscribers, r.n) and math.isclose(first[r.Contract].revenue, r.charges)


def test_ranks_and_totals_over_all_ranges(spark):
    rows = [(i, (i * 7919) % 1000 / 10) for i in range(5000)]
    table = spark.createDataFrame(rows, "id long, value double").repartition(9)
    order = [F.col("value").desc(), F.col("id")]
    expected = {i: k for k, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}
    assert {r.id: r["rank"] for r in global_rank(table, order).collect()} == expected
    totals = {r.id: r.total for r in running_totals(table, order, {"total": F.col("id")}).collect()}
    total = 0
    for i in sorted(expected, key=expected.get):
        total += i
        assert totals[i] == total
    assert global_rank(table.limit(0), order).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_retention_list_ranks_every_remaining_subscriber(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = churn_model.churn_retention_list(spark, data_dir).collect()
    cleaned = {r.customerID: r for r in churn.subscriber_clean(spark, data_dir).where("Churn is not null").collect()}
    assert sorted(r.customerID for r in rows) == sorted(i for i, r in cleaned.items() if r.Churn == "No")
    rows.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    losses = [(r.expected_loss is None, -(r.expected_loss or 0), r.customerID) for r in rows]
    assert losses == sorted(losses)
    for r in rows:
        assert 0 <= r.probability <= 1 and r.monthly_charges == cleaned[r.customerID].MonthlyCharges
        assert r.expected_loss is None if r.monthly_charges is None else math.isclose(
            r.expected_loss, r.probability * r.monthly_charges)
    share = sum(r.Churn == "Yes" for r in cleaned.values()) / len(cleaned)
    assert sum(r.probability for r in rows) / len(rows) <= share + 0.02


def test_retention_list_without_anyone_who_left(spark, tmp_path, sf0001):
    folder = str(tmp_path / "loyal")
    tables.subscribers(spark, sf0001).where("Churn = 'No'").write.parquet(f"{folder}/subscribers.parquet")
    assert {r.probability for r in churn_model.churn_retention_list(spark, folder).collect()} == {0.0}


def test_feature_sets_are_scored_on_the_same_rows(spark, sf01, odd):
    for data_dir in (sf01, odd):
        rows = {r.features: r for r in churn_model.churn_feature_comparison_job(spark, data_dir).collect()}
        total = churn_model.churn_forest_job(spark, data_dir).first()["total"]
        assert list(rows) == ["charges", "contract", "all"] and {r.test_rows for r in rows.values()} == {total}
        best = max(r.accuracy for r in rows.values())
        assert [n for n, r in rows.items() if r.better] == [[n for n, r in rows.items() if r.accuracy == best][-1]]
        if data_dir == sf01:
            assert rows["all"].roc_area >= rows["charges"].roc_area - 0.02


def test_unseen_and_missing_categories_are_scored(spark, sf0001):
    rows, _ = churn_model.churn_rows(spark, sf0001)
    model = churn_model.churn_pipeline(1, ["tenure"], ["Contract", "gender"]).fit(rows.where("Contract != 'Two year'"))
    new = rows.withColumn("gender", F.lit(None).cast("string"))
    assert model.transform(new).where("prediction in (0.0, 1.0)").count() == rows.count()
