"""Structured Streaming jobs over the arriving tweet feed.

Tweets arrive in files next to the labelled data, in arrival order; some
are redelivered (same id, same values) and some arrive days late.  Each job
reads the feed as a stream, keeps the first copy of every id in the state
store, processes late rows like any other, and writes to a table in the
shared folder.  The checkpoint and the output live at a path fixed by the
job and its input, so a stopped job restarted later resumes from its last
committed batch: the file sink's commit log makes every batch land exactly
once.

Deduplication keeps every id seen so far in state (exact, whatever the
delay).  Where redeliveries are known to arrive within a bounded delay,
``dedupe_within`` bounds the state with an event-time watermark instead.

The functions run the stream until all available input is processed and
return the output table, so a batch caller sees the final result.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.text import hashtags, normalise_text, text_tokens
from sparkfold.operators import text
from sparkfold.operators.classification import probability_of_one
from sparkfold.jobstore import completed_attempt, mark_complete, new_attempt, qualified_path, subfolders
from sparkfold.session import shared_dir
from sparkfold.sources import tables

NUM_BUCKETS = 400
# Files admitted per micro-batch: a backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def _job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    digest = hashlib.sha1(qualified_path(spark, data_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "streams", f"{job}-{digest}")


def arriving_tweets(spark: SparkSession, data_dir: str,
                    dedupe_within: str | None = None) -> DataFrame:
    """The feed as a stream, one row per id (the first copy to arrive).

    With ``dedupe_within`` (an event-time delay such as ``"4 days"``) the
    state keeps ids only that long.  The watermark then also drops rows that
    arrive later than the delay, so it must exceed both the redelivery delay
    and the lateness of any row.
    """
    stream = tables.stream_table(spark, data_dir, "tweet_feed", MAX_FILES_PER_TRIGGER)
    if dedupe_within:
        return stream.withWatermark("created_at", dedupe_within).dropDuplicatesWithinWatermark(["id"])
    return stream.dropDuplicates(["id"])


def _run_append(spark: SparkSession, df: DataFrame, job: str, data_dir: str,
                schema: T.StructType) -> DataFrame:
    base = _job_dir(spark, job, data_dir)
    out, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(out)


TOKENS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()), T.StructField("token", T.StringType())])


def _job_name(job: str, dedupe_within: str | None) -> str:
    return job if not dedupe_within else f"{job}-within-{dedupe_within.replace(' ', '')}"


def tweet_feed_tokens_stream(spark: SparkSession, data_dir: str,
                             dedupe_within: str | None = None) -> DataFrame:
    """Clean and tokenise each arriving tweet once: id, created_at, position, token."""
    feed = arriving_tweets(spark, data_dir, dedupe_within).select(
        "id", "created_at", text_tokens("tweet").alias("tokens"))
    rows = text.token_rows(feed, "id", extra=("created_at",))
    return _run_append(spark, rows, _job_name("feed-tokens", dedupe_within), data_dir,
                       TOKENS_SCHEMA)


HASHED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("bucket", T.IntegerType()), T.StructField("count", T.DoubleType())])


def tweet_feed_hashed_tf_stream(spark: SparkSession, data_dir: str,
                                dedupe_within: str | None = None) -> DataFrame:
    """400-bucket hashed term counts of each arriving tweet: id, created_at, bucket, count."""
    feed = arriving_tweets(spark, data_dir, dedupe_within).select(
        "id", "created_at", text_tokens("tweet").alias("tokens"))
    rows = text.hashed_counts_long(feed, "id", num_features=NUM_BUCKETS, extra=("created_at",))
    return _run_append(spark, rows, _job_name("feed-hashed-tf", dedupe_within), data_dir,
                       HASHED_SCHEMA)


SCORES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.DoubleType())])


def score_stream(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply a fitted TF-IDF text model (IDF, formula, logistic regression) to a stream.

    The formula stage of a one-term formula passes the TF-IDF vector through
    unchanged, so the logistic model reads that vector directly.
    """
    idf = next(s for s in model.stages if isinstance(s, IDFModel))
    lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
    tf = text.hashing_tf("tokens", idf.getInputCol(), NUM_BUCKETS).transform(feed)
    weighted = idf.transform(tf)
    scorer = lr.copy().setFeaturesCol(idf.getOutputCol())
    return scorer.transform(weighted)


def _model_tag(model_path: str) -> str:
    """A short tag of a saved model: a scoring stream's state belongs to one model."""
    return hashlib.sha1(model_path.encode()).hexdigest()[:10]


def tweet_feed_scoring_stream(spark: SparkSession, data_dir: str,
                              dedupe_within: str | None = None) -> DataFrame:
    """Score each arriving tweet once with the tuned TF-IDF model trained from the tweets.

    The model is fitted (or reused) before the stream starts and never
    changes while it runs; a new model starts its own output table.
    """
    from sparkfold.plans import tweets
    model_path = tweets.tuned(spark, data_dir, "tfidf").model_path
    model = PipelineModel.load(model_path)
    feed = arriving_tweets(spark, data_dir, dedupe_within).select(
        "id", "created_at", text_tokens("tweet").alias("tokens"))
    scored = score_stream(feed, model).select(
        "id", "created_at", probability_of_one().alias("probability"),
        F.col("prediction").cast("double").alias("prediction"))
    job = _job_name(f"feed-scores-{_model_tag(model_path)}", dedupe_within)
    return _run_append(spark, scored, job, data_dir, SCORES_SCHEMA)


COPY_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("copies", T.LongType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType())])


def _batch_writer(out: str):
    """foreachBatch sink: each (re)run of a batch lands in a new attempt folder.

    A batch replayed after a failure writes the same rows again under a new
    attempt, so nothing is overwritten or deleted; readers take one row per
    key from the latest batch, where every attempt holds the same values.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(os.path.join(
            out, f"batch={batch_id:012d}", f"attempt={uuid.uuid4().hex[:12]}"))
    return write


def _run_update(spark: SparkSession, df: DataFrame, base: str, schema: T.StructType, keys: int = 1) -> DataFrame:
    """Work off the feed in update mode and return the latest row of each key, the first column or first ``keys``.

    Each micro-batch appends its changed rows under its batch id.  After the
    run the latest rows are written as a snapshot, so the next run reads that
    snapshot and newer batches only, however long the feed has been running.
    """
    changes, snapshots = os.path.join(base, "changes"), os.path.join(base, "snapshots")
    query = (df.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    batches = subfolders(spark, changes)
    if not batches:
        return spark.createDataFrame([], schema)
    taken, snapshot = "", None
    for name in reversed(subfolders(spark, snapshots)):
        snapshot = completed_attempt(spark, os.path.join(snapshots, name))
        if snapshot:
            taken = name
            break
    newer = [name for name in batches if name > taken]
    if newer:
        logged = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        rows = (spark.read.schema(logged).option("basePath", changes)
                .parquet(*(os.path.join(changes, name) for name in newer)).select(logged.names))
        if snapshot:
            rows = rows.union(spark.read.schema(schema).parquet(snapshot).withColumn("batch", F.lit(-1)))
        key, values = schema.names[:keys], schema.names[keys:]
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*key, "v.*")
        snapshot = new_attempt(os.path.join(snapshots, newer[-1]))
        latest.write.parquet(snapshot)
        mark_complete(spark, snapshot)
    return spark.read.schema(schema).parquet(snapshot)


def tweet_feed_copy_counts_stream(spark: SparkSession, data_dir: str,
                                  dedupe_within: str | None = None) -> DataFrame:
    """Running copies of each normalised feed text held by two or more ids.

    The stream keeps one running row per text in state.  Counts never fall, so
    only texts that have reached two copies leave it.
    """
    base = _job_dir(spark, _job_name("feed-repeated-texts", dedupe_within), data_dir)
    counts = (arriving_tweets(spark, data_dir, dedupe_within)
              .select("id", "created_at", normalise_text("tweet").alias("text"))
              .where(F.col("text") != "")
              .groupBy("text")
              .agg(F.count(F.lit(1)).alias("copies"), F.min("created_at").alias("first_seen"),
                   F.max("created_at").alias("last_seen"))
              .where(F.col("copies") >= 2))
    return _run_update(spark, counts, base, COPY_SCHEMA)


REVIEW_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("probability", T.DoubleType()),
    T.StructField("copies", T.LongType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType())])


def tweet_feed_review_stream(spark: SparkSession, data_dir: str,
                             dedupe_within: str | None = None) -> DataFrame:
    """Arriving texts that the tuned model flags, one row each with its probability and reach.

    text, probability, copies, first_seen, last_seen.  Model and threshold are
    fixed before the stream starts; others start a table of their own.  Tweets
    are scored before they are grouped, so the state holds flagged texts only.
    """
    from sparkfold.plans import tweets
    model_path, threshold = tweets.tuned(spark, data_dir, "tfidf").model_path, tweets.flag_threshold(spark, data_dir)
    feed = (arriving_tweets(spark, data_dir, dedupe_within)
            .select("created_at", normalise_text("tweet").alias("text"), text_tokens("tweet").alias("tokens"))
            .where(F.col("text") != ""))
    flagged = (score_stream(feed, PipelineModel.load(model_path))
               .select("text", "created_at", probability_of_one().alias("probability"))
               .where(F.col("probability") > threshold)
               .groupBy("text")
               .agg(F.max("probability").alias("probability"), F.count(F.lit(1)).alias("copies"),
                    F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen")))
    job = _job_name(f"feed-review-{_model_tag(f'{model_path} {threshold!r}')}", dedupe_within)
    return _run_update(spark, flagged, _job_dir(spark, job, data_dir), REVIEW_SCHEMA)


TAGS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("tag", T.StringType()),
                            T.StructField("tweets", T.LongType())])
TRENDING_TAGS = 10


def utc_day(c: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def tweet_feed_trending_tags_stream(spark: SparkSession, data_dir: str,
                                    dedupe_within: str | None = None) -> DataFrame:
    """Each day's ten most used hashtags, with how many labelled tweets carry them and how many are abusive.

    day, rank, tag, tweets, labelled, abusive.  The stream keeps one count per
    day and tag, so late tweets still count on their own day.  The ranking reads
    those counts and looks up only the leading tags among the labelled tweets.
    """
    from sparkfold.plans import tweets
    counts = (arriving_tweets(spark, data_dir, dedupe_within)
              .select(utc_day("created_at").alias("day"), F.explode(hashtags("tweet")).alias("tag"))
              .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("tweets")))
    base = _job_dir(spark, _job_name("feed-tags", dedupe_within), data_dir)
    daily = _run_update(spark, counts, base, TAGS_SCHEMA, keys=2)
    leading = Window.partitionBy("day").orderBy(F.desc("tweets"), "tag")
    top = daily.withColumn("rank", F.row_number().over(leading)).where(F.col("rank") <= TRENDING_TAGS)
    carried = tweets.unique_tweets(spark, data_dir).where(F.col("label").isNotNull()).select(
        "label", F.explode(hashtags("tweet")).alias("tag"))
    labelled = carried.join(top.select("tag").distinct(), "tag", "left_semi").groupBy("tag").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("abusive"))
    none = F.lit(0).cast("bigint")
    return top.join(labelled, "tag", "left").select(
        "day", "rank", "tag", "tweets", F.coalesce("labelled", none).alias("labelled"), F.coalesce("abusive", none).alias("abusive"))


TRENDING_TAGS_SQL = rf"""
WITH f AS (SELECT DISTINCT id, CAST(created_at AS DATE) AS day,
             unnest(regexp_extract_all(lower(tweet), '#([\pL\p{{Nd}}_]+)', 1)) AS tag FROM tweet_feed),
d AS (SELECT day, tag, count(*) AS tweets FROM f GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY tweets DESC, tag COLLATE C) AS INTEGER) AS rank FROM d),
t AS (SELECT DISTINCT id, label, unnest(regexp_extract_all(lower(tweet), '#([\pL\p{{Nd}}_]+)', 1)) AS tag FROM tweets),
l AS (SELECT tag, count(label) AS labelled, count(*) FILTER (WHERE label = 1) AS abusive FROM t GROUP BY tag)
SELECT day, rank, r.tag, tweets, coalesce(labelled, 0) AS labelled, coalesce(abusive, 0) AS abusive
FROM r LEFT JOIN l ON r.tag = l.tag WHERE rank <= {TRENDING_TAGS}
"""


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("tweets", T.LongType()), T.StructField("flagged", T.LongType()),
    T.StructField("mean_probability", T.DoubleType())])


def tweet_feed_hourly_flags_stream(spark: SparkSession, data_dir: str,
                                   dedupe_within: str | None = None) -> DataFrame:
    """Per hour of posting: feed tweets scored, how many the tuned model flags, mean score.

    State holds one row per hour, so hours stay open and a tweet that arrives
    late, by whatever time, still counts.  With ``dedupe_within`` the watermark
    bounds the state and drops tweets that arrive later than that.
    """
    from sparkfold.plans import tweets
    model_path = tweets.tuned(spark, data_dir, "tfidf").model_path
    model = PipelineModel.load(model_path)
    job = _job_name(f"feed-flags-by-hour-{_model_tag(model_path)}", dedupe_within)
    feed = arriving_tweets(spark, data_dir, dedupe_within).select(
        "id", "created_at", text_tokens("tweet").alias("tokens"))
    scored = score_stream(feed, model).select(
        "created_at", probability_of_one().alias("probability"),
        F.col("prediction").cast("double").alias("prediction"))
    hourly = (scored.groupBy(F.window("created_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("tweets"),
                   F.count_if(F.col("prediction") == 1.0).alias("flagged"),
                   F.avg("probability").alias("mean_probability"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "tweets", "flagged", "mean_probability"))
    return _run_update(spark, hourly, _job_dir(spark, job, data_dir), HOURLY_SCHEMA)


def tweet_feed_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of posting: the feed's mean score and flagged share next to the held-out values.

    Reads the scoring stream's table (running the stream first so it is
    current) and the tuned model's held-out test predictions.  One row per
    day: day, tweets, mean_probability, flagged_share, and the held-out
    test tweets' mean_probability and flagged_share as reference lines; a
    widening gap says the feed no longer looks like the training tweets.
    """
    from sparkfold.plans import tweets
    scores = tweet_feed_scoring_stream(spark, data_dir)
    held = tweets.tweet_tfidf_predictions(spark, data_dir).agg(
        F.avg("probability").alias("p"), F.avg("prediction").alias("f")).first()
    daily = scores.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg("probability").alias("mean_probability"),
        F.avg("prediction").alias("flagged_share"))
    return daily.select("day", "tweets", "mean_probability", "flagged_share",
                        F.lit(held["p"]).cast("double").alias("held_out_mean_probability"),
                        F.lit(held["f"]).cast("double").alias("held_out_flagged_share"))
