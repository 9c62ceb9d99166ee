"""Feed streams: the final tables equal the batch computation, and a restart resumes."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparkfold.functions.text import normalise_text, text_tokens
from sparkfold.operators import text
from sparkfold.plans import tweets
from sparkfold.sources import tables
from sparkfold.streaming import feed


def _same(a, b):
    """Equal as multisets of rows (small inputs, compared on the driver)."""
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def _batch_feed(spark, data_dir):
    return tables.tweet_feed(spark, data_dir).dropDuplicates(["id"])


def test_tokens_and_buckets_equal_batch(spark, sf0001):
    batch = _batch_feed(spark, sf0001).select("id", "created_at", text_tokens("tweet").alias("tokens"))
    _same(feed.tweet_feed_tokens_stream(spark, sf0001),
          text.token_rows(batch, "id", extra=("created_at",)).select("id", "created_at", "position", "token"))
    _same(feed.tweet_feed_hashed_tf_stream(spark, sf0001),
          text.hashed_counts_long(batch, "id", extra=("created_at",)))


def test_copy_counts_equal_batch(spark, odd):
    norm = (_batch_feed(spark, odd).select("id", "created_at", normalise_text("tweet").alias("text"))
            .where("text != ''"))
    batch = (norm.groupBy("text").agg(F.count("*").alias("copies"), F.min("created_at").alias("first_seen"),
                                      F.max("created_at").alias("last_seen")).where("copies >= 2"))
    _same(feed.tweet_feed_copy_counts_stream(spark, odd), batch)


def test_scores_every_feed_id_once(spark, sf0001):
    scored = feed.tweet_feed_scoring_stream(spark, sf0001)
    ids = _batch_feed(spark, sf0001).select("id")
    assert scored.count() == ids.count() == scored.select("id").distinct().count()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert scored.where("(probability > 0.5) != (prediction = 1.0)").count() == 0
    # The same model scoring the feed as a batch gives the same probabilities.
    model = tweets.tuned_pipeline(spark, sf0001, "tfidf")
    batch = feed.score_stream(_batch_feed(spark, sf0001).select(
        "id", text_tokens("tweet").alias("tokens")), model)
    joined = scored.join(batch.select("id", vector_to_array("probability")[1].alias("p")), "id")
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("probability") - F.col("p")) > 1e-12).count() == 0


def test_restart_resumes_without_loss_or_doubles(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = pq.read_table(os.path.join(sf0001, "tweet_feed.parquet"))
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), os.path.join(folder, "tweet_feed.parquet"))
    first = feed.tweet_feed_tokens_stream(spark, folder).count()
    # More of the feed arrives while the job is stopped; the restart picks up only the new file.
    pq.write_table(rows.slice(half), os.path.join(folder, "tweet_feed_more.parquet"))
    out = feed.tweet_feed_tokens_stream(spark, folder)
    all_rows = spark.read.schema(tables.TWEET_FEED).parquet(folder).dropDuplicates(["id"])
    want = text.token_rows(all_rows.select("id", "created_at", text_tokens("tweet").alias("tokens")),
                           "id", extra=("created_at",))
    _same(out, want)
    assert out.count() >= first


def test_bounded_dedupe_state_gives_the_same_tokens(spark, sf0001):
    # Redeliveries in the feed arrive well within 40 days of the first copy.
    exact = feed.tweet_feed_tokens_stream(spark, sf0001)
    bounded = feed.tweet_feed_tokens_stream(spark, sf0001, dedupe_within="40 days")
    _same(bounded, exact)


def test_hourly_flags_equal_batch(spark, sf0001):
    out = feed.tweet_feed_hourly_flags_stream(spark, sf0001)
    model = tweets.tuned_pipeline(spark, sf0001, "tfidf")
    scored = feed.score_stream(_batch_feed(spark, sf0001).select(
        "id", "created_at", text_tokens("tweet").alias("tokens")), model)
    batch = (scored.groupBy(F.window("created_at", "1 hour").alias("w"))
             .agg(F.count("*").alias("tweets"), F.count_if(F.col("prediction") == 1.0).alias("flagged"))
             .select(F.col("w.start").alias("window_start"), "tweets", "flagged"))
    _same(out.select("window_start", "tweets", "flagged"), batch)
    assert out.where("flagged > tweets OR mean_probability < 0 OR mean_probability > 1").count() == 0


def test_tuned_model_is_reused_by_a_later_application(spark, sf0001, monkeypatch):
    from sparkfold import jobstore
    first = tweets.tuned(spark, sf0001, "tfidf")
    scores = feed.tweet_feed_scoring_stream(spark, sf0001).count()
    # A later application starts with nothing in memory; it must load, not refit.
    monkeypatch.setattr(jobstore, "_RESULTS", {})

    def no_refit(*args, **kwargs):
        raise AssertionError("the tuned model was fitted again")

    monkeypatch.setattr(tweets, "_tune", no_refit)
    again = tweets.tuned(spark, sf0001, "tfidf")
    assert again.model_path == first.model_path and again.best_index == first.best_index
    assert feed.tweet_feed_scoring_stream(spark, sf0001).count() == scores


def test_feed_and_held_out_scores_agree_on_equal_texts(spark, sf0001):
    from sparkfold.functions.text import clean_text
    stream = feed.tweet_feed_scoring_stream(spark, sf0001).join(
        _batch_feed(spark, sf0001).select("id", clean_text("tweet").alias("c")), "id")
    held_out = tweets.tweet_tfidf_predictions(spark, sf0001).join(
        tweets.unique_tweets(spark, sf0001).select("id", clean_text("tweet").alias("c")), "id")
    both = (stream.select("c", F.col("probability").alias("p1"))
            .join(held_out.select("c", F.col("probability").alias("p2")), "c"))
    assert both.where(F.abs(F.col("p1") - F.col("p2")) > 1e-12).count() == 0
    # The feed's scoring path gives the held-out tweets their stored probabilities.
    model = tweets.tuned_pipeline(spark, sf0001, "tfidf")
    rescored = feed.score_stream(tweets.unique_tweets(spark, sf0001).select(
        "id", text_tokens("tweet").alias("tokens")), model)
    pairs = held_out.join(rescored.select("id", vector_to_array("probability")[1].alias("p")), "id")
    assert pairs.count() == held_out.count()
    assert pairs.where(F.abs(F.col("probability") - F.col("p")) > 1e-12).count() == 0


def test_update_streams_across_micro_batches(spark, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = pq.read_table(os.path.join(sf0001, "tweet_feed.parquet"))
    third = rows.num_rows // 3
    # Arrival order is kept: three files, one admitted per micro-batch.
    for i, (start, stop) in enumerate([(0, third), (third, 2 * third), (2 * third, rows.num_rows)]):
        pq.write_table(rows.slice(start, stop - start), os.path.join(folder, f"tweet_feed_{i}.parquet"))
    pq.write_table(pq.read_table(os.path.join(sf0001, "tweets.parquet")), os.path.join(folder, "tweets.parquet"))
    monkeypatch.setattr(feed, "MAX_FILES_PER_TRIGGER", 1)
    everything = spark.read.schema(tables.TWEET_FEED).parquet(
        *[os.path.join(folder, f"tweet_feed_{i}.parquet") for i in range(3)]).dropDuplicates(["id"])

    norm = everything.select("id", "created_at", normalise_text("tweet").alias("text")).where("text != ''")
    want = (norm.groupBy("text").agg(F.count("*").alias("copies"), F.min("created_at").alias("first_seen"),
                                     F.max("created_at").alias("last_seen")).where("copies >= 2"))
    _same(feed.tweet_feed_copy_counts_stream(spark, folder), want)

    model = tweets.tuned_pipeline(spark, folder, "tfidf")
    scored = feed.score_stream(everything.select("id", "created_at", text_tokens("tweet").alias("tokens")), model)
    hourly = (scored.groupBy(F.window("created_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("tweets"), F.count_if(F.col("prediction") == 1.0).alias("flagged"))
              .select(F.col("w.start").alias("window_start"), "tweets", "flagged"))
    _same(feed.tweet_feed_hourly_flags_stream(spark, folder).select("window_start", "tweets", "flagged"), hourly)


def test_score_drift(spark, sf0001):
    rows = feed.tweet_feed_score_drift(spark, sf0001).collect()
    assert sum(r["tweets"] for r in rows) == _batch_feed(spark, sf0001).count()
    assert len({r["held_out_mean_probability"] for r in rows}) == 1
    assert all(0 <= r["flagged_share"] <= 1 and 0 <= r["mean_probability"] <= 1 for r in rows)


def test_folder_tables_and_old_files_are_read(spark, sf0001, monkeypatch):
    rows = tables.tweet_feed(spark, sf0001)
    data_dir = tempfile.mkdtemp(prefix="feed-")
    rows.where("id % 2 = 0").repartition(3).write.parquet(os.path.join(data_dir, "tweet_feed.parquet"))
    first = feed.tweet_feed_tokens_stream(spark, data_dir).select("id").distinct().count()
    assert first == rows.where("id % 2 = 0").select("id").distinct().count()
    late = os.path.join(data_dir, "tweet_feed-late.parquet")
    pq.write_table(rows.where("id % 2 = 1").toArrow(), late)
    os.utime(late, (1_700_000_000, 1_700_000_000))
    monkeypatch.chdir(tempfile.mkdtemp())
    assert (feed.tweet_feed_tokens_stream(spark, data_dir).select("id").distinct().count()
            == rows.select("id").distinct().count())


def test_late_rows_count_and_old_batches_are_not_read_again(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    pq.write_table(pq.read_table(os.path.join(sf0001, "tweets.parquet")), os.path.join(folder, "tweets.parquet"))

    # Made-up feed: five copies of one text, the last posted 30 days before the others.
    def arrive(name, ids, day):
        rows = spark.range(*ids).select("id", F.lit(f"{day} 10:00:00").cast("timestamp").alias("created_at"),
                                        F.lit("same words again").alias("tweet"))
        pq.write_table(rows.toArrow(), os.path.join(folder, f"tweet_feed_{name}.parquet"))

    arrive("a", (0, 4), "2026-03-31")
    assert [r.copies for r in feed.tweet_feed_copy_counts_stream(spark, folder).collect()] == [4]
    assert [r.tweets for r in feed.tweet_feed_hourly_flags_stream(spark, folder).collect()] == [4]
    arrive("b", (4, 5), "2026-03-01")
    copies = feed.tweet_feed_copy_counts_stream(spark, folder)
    assert [r.copies for r in copies.collect()] == [5]
    assert sorted(r.tweets for r in feed.tweet_feed_hourly_flags_stream(spark, folder).collect()) == [1, 4]
    # The result is one snapshot, which a run without new rows reads as it is.
    assert {os.path.dirname(f) for f in copies.inputFiles()} == {
        os.path.dirname(f) for f in feed.tweet_feed_copy_counts_stream(spark, folder).inputFiles()}
