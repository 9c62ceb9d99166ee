"""What moderators use: thresholds, the review list, label audits, trending and related tags."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkfold import jobstore
from sparkfold.functions.text import clean_text, hashtags, normalise_text
from sparkfold.operators import metrics
from sparkfold.plans import tweets
from sparkfold.sources import tables
from sparkfold.streaming import feed
from sql_compare import compare_with_sql


def _f1(rows, threshold: float) -> float:
    hits = sum(y == 1 and p > threshold for y, p in rows)
    return 2 * hits / max(1, sum(p > threshold for _, p in rows) + sum(y == 1 for y, _ in rows))


def test_threshold_has_the_highest_f1(spark):
    pick = random.Random(2)
    rows = [(float(pick.random() < 0.2), round(pick.random(), 2)) for _ in range(800)]
    rows = [(y, min(1.0, p + 0.2 * y)) for y, p in rows]
    found = metrics.best_f1_threshold(spark.createDataFrame(rows, "label double, probability double"))
    assert _f1(rows, found) == max(_f1(rows, t) for t in [-1.0, *{p for _, p in rows}])
    assert metrics.best_f1_threshold(spark.createDataFrame([(0.0, 0.7)], "label double, probability double")) == 0.5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_threshold_job(spark, request, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {r.choice: r for r in tweets.tweet_threshold_job(spark, data_dir).collect()}
    job = tweets.tweet_tfidf_job(spark, data_dir).first()
    assert list(rows) == ["default", "tuned"] and rows["default"].threshold == 0.5
    assert all(r.tp + r.fp + r.fn + r.tn == job.total and r.tp + r.fn == job.tp + job.fn for r in rows.values())
    assert [rows["default"][c] for c in ("tp", "fp", "fn", "tn")] == [job[c] for c in ("tp", "fp", "fn", "tn")]
    # Only training rows are held out, each once, and a later application finds the same threshold.
    held_out = spark.read.parquet(tweets.tuned(spark, data_dir, "tfidf").held_out_path)
    train = tweets.tweet_split(spark, data_dir).where("split = 'train'")
    assert held_out.select("id").exceptAll(train.select("id")).isEmpty() and held_out.count() == train.count()
    monkeypatch.setattr(jobstore, "_RESULTS", {})
    monkeypatch.setattr(metrics, "best_f1_threshold", None)
    assert tweets.flag_threshold(spark, data_dir) == rows["tuned"].threshold


def test_review_list_agrees_with_scores_and_copies(spark, sf001):
    listed = {r.text: r for r in feed.tweet_feed_review_stream(spark, sf001).collect()}
    threshold = tweets.flag_threshold(spark, sf001)
    texts = tables.tweet_feed(spark, sf001).dropDuplicates(["id"]).select("id", normalise_text("tweet").alias("text"))
    scored = feed.tweet_feed_scoring_stream(spark, sf001).join(texts, "id").where("text != ''").collect()
    assert {r.text for r in scored if r.probability > threshold} == set(listed) != set()
    assert all(listed[r.text].probability == r.probability for r in scored if r.text in listed)
    copies = {r.text: r for r in feed.tweet_feed_copy_counts_stream(spark, sf001).collect()}
    for text, row in listed.items():
        assert row.copies == 1 if text not in copies else row[2:] == copies[text][1:]


def test_hashtags(spark):
    texts = ["#One #one##TWO x#three_3 # #!", "#ÄÖ #да,#ab-c", None, "none", "#٣กิ"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(hashtags("t")).collect()]
    assert found == [["one", "three_3", "two"], ["ab", "äö", "да"], None, [], ["٣ก"]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tags_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(feed.tweet_feed_trending_tags_stream(spark, data_dir), feed.TRENDING_TAGS_SQL, data_dir)
    compare_with_sql(tweets.tweet_related_tags_job(spark, data_dir), tweets.TWEET_RELATED_TAGS_SQL, data_dir)


def test_trending_tags_after_a_restart(spark):
    # Made-up feed: late and repeated tweets arrive while the job is stopped.
    folder = tempfile.mkdtemp(prefix="feed-")
    pq.write_table(spark.createDataFrame([(1, 1, "#A"), (2, 0, "#a #b"), (3, None, "#b")], tables.TWEETS).toArrow(),
                   os.path.join(folder, "tweets.parquet"))

    def arrive(name, rows):
        made = spark.createDataFrame(rows, "id long, at string, tweet string").select(
            "id", F.col("at").cast("timestamp").alias("created_at"), "tweet")
        pq.write_table(made.toArrow(), os.path.join(folder, f"tweet_feed_{name}.parquet"))

    def trending():
        return sorted((str(r.day), *r[1:]) for r in feed.tweet_feed_trending_tags_stream(spark, folder).collect())

    arrive("a", [(10, "2026-03-05 23:59:59", "#b"), (11, "2026-03-06 00:00:00", "#a #c")])
    assert trending() == [("2026-03-05", 1, "b", 1, 1, 0), ("2026-03-06", 1, "a", 1, 2, 1), ("2026-03-06", 2, "c", 1, 0, 0)]
    arrive("b", [(10, "2026-03-05 23:59:59", "#b"), (12, "2026-03-05 10:00:00", "#C #b"), (13, "2026-03-06 10:00:00", "#c")])
    expected = [("2026-03-05", 1, "b", 2, 1, 0), ("2026-03-05", 2, "c", 1, 0, 0), ("2026-03-06", 1, "c", 2, 0, 0),
                ("2026-03-06", 2, "a", 1, 2, 1)]
    assert trending() == expected == trending()


def test_label_audit(spark, sf001, odd):
    for data_dir in (sf001, odd):
        rows = tweets.tweet_label_audit_job(spark, data_dir)
        unique = tweets.unique_tweets(spark, data_dir).where("label in (0, 1)").select("id", clean_text("tweet").alias("c"))
        assert rows.count() == unique.count() == rows.join(unique, "id").count()
        assert rows.join(unique, "id").groupBy("c").agg(F.count_distinct("probability").alias("n")).where("n != 1").isEmpty()
        means = {r.label: r.p for r in rows.groupBy("label").agg(F.avg("probability").alias("p")).collect()}
        for r in rows.collect():
            assert r.suspect == (r.probability >= means[1] if r.label == 0 else r.probability <= means[0])
        suspects = spark.read.parquet(tweets.label_audit(spark, data_dir)["suspects"])
        assert suspects.count() == rows.where("suspect").count() and "tweet" in suspects.columns
        assert data_dir == odd or means[1] > means[0]


def test_label_audit_of_one_text_has_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([(1, 1, "same"), (2, 0, "Same!")], tables.TWEETS).write.parquet(str(tmp_path / "tweets.parquet"))
    rows = tweets.tweet_label_audit_job(spark, str(tmp_path)).collect()
    assert [(r.probability, r.suspect) for r in rows] == [(None, False)] * 2


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_topics_cover_all_tweets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = tweets.tweet_topics_job(spark, data_dir).collect()
    unique = tweets.unique_tweets(spark, data_dir)
    assert sum(r.tweets for r in rows) == unique.count()
    assert sum(r.abusive for r in rows) == unique.where("label = 1").count()
    assert len({r.topic for r in rows}) == len(rows) > 2
    assert all((r.terms is None) == (r.topic == -1) and (r.topic == -1 or len(r.terms.split()) == 10) for r in rows)


def test_topics_tell_two_subjects_apart(spark, tmp_path):
    # Made-up tweets about two subjects, one of them abusive.
    pick = random.Random(3)
    words = [["garden", "flowers", "spring", "soil", "roses"], ["blorg", "frimp", "zonk", "grumb", "snark"]]
    rows = [(i, i % 2, " ".join(pick.choice(words[i % 2]) for _ in range(8))) for i in range(600)]
    spark.createDataFrame(rows, tables.TWEETS).write.parquet(str(tmp_path / "tweets.parquet"))
    found = tweets.tweet_topics_job(spark, str(tmp_path)).collect()
    assert sum(r.tweets for r in found if r.abusive_share in (0.0, 1.0)) > 550
