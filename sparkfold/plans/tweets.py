"""Tweet program: explore labels, build text features, tune and compare two models.

The labelled tweets repeat some rows exactly (same id), carry NULL and empty
texts and a few NULL labels, and one viral text makes up a large share of
rows.  Every job first keeps one row per id.  Text goes through the chain of
``sparkfold.functions.text`` (lower-case, strip punctuation, ASCII word
split, English stop words).  Model 1 weights 400 hashed buckets by IDF;
model 2 counts a vocabulary of up to 5,000 terms.  Both are logistic
regressions tuned by 3-fold cross-validation on key-hashed folds and
compared on one key-hashed 70/30 split.

The model jobs share one prepared table (tokens, term-frequency vectors,
split and fold per id) written once to the shared folder; each tuned model
writes its test predictions, and the metric, tuning and prediction reports
read those instead of tuning again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, CountVectorizerModel, RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold import jobstore
from sparkfold.functions.text import STOP_WORDS, clean_text, hashtags, normalise_text, text_tokens
from sparkfold.operators import cleaning, metrics, profiling, splitting, text, themes, tuning
from sparkfold.operators.relational import sql_query
from sparkfold.operators.classification import logistic_regression, scored_rows
from sparkfold.session import scratch_path
from sparkfold.sources import tables

SEED = 1123
FOLDS = 3
NUM_BUCKETS = 400
VOCAB_SIZE = 5000
MIN_DF = 2
ELASTIC_NET = (0.0, 0.5, 1.0)
REG_PARAM = (0.1, 0.2)


def unique_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id (rows equal in id are copies)."""
    return cleaning.dedupe_by_key(tables.tweets(spark, data_dir), "id")


def tokenised(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and the kept tokens of every distinct id."""
    return unique_tweets(spark, data_dir).select("id", "label",
                                                 text_tokens("tweet").alias("tokens"))


# --- exploration --------------------------------------------------------------

def tweet_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct label values over all stored rows."""
    return sql_query(spark, "SELECT DISTINCT label AS distinct_labels FROM {tweets}",
                     tweets=tables.tweets(spark, data_dir))


TWEET_DISTINCT_LABELS_SQL = "SELECT DISTINCT label AS distinct_labels FROM tweets"


def tweet_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per label value (NULL its own group): the class balance."""
    return profiling.group_count(unique_tweets(spark, data_dir), "label", "label_count")


_UNIQUE_TWEETS_SQL = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn "
                      "FROM tweets) WHERE rn = 1")

TWEET_LABEL_COUNTS_SQL = (f"WITH u AS ({_UNIQUE_TWEETS_SQL})\n"
                          "SELECT label, count(*) AS label_count FROM u GROUP BY label")


def tweet_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored rows with the lowest ids, untouched."""
    return profiling.preview(tables.tweets(spark, data_dir), "id", 5)


TWEET_PREVIEW_SQL = "SELECT * FROM tweets ORDER BY id LIMIT 5"


def tweet_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and the text lower-cased with Unicode punctuation deleted."""
    return unique_tweets(spark, data_dir).select("id", "label", clean_text("tweet").alias("clean"))


_CLEAN_SQL = "regexp_replace(lower(coalesce(tweet, '')), '\\pP', '', 'g')"

TWEET_CLEAN_SQL = (f"WITH u AS ({_UNIQUE_TWEETS_SQL})\n"
                   f"SELECT id, label, {_CLEAN_SQL} AS clean FROM u")


def tweet_copy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts held by two or more ids, with copies, positives and unlabelled.

    Ids are made unique first (a shuffle by id, evenly spread), so each text
    group is a plain count combined map-side: a viral text sends one partial
    row per task, not one row per copy.
    """
    norm = unique_tweets(spark, data_dir).select(
        "label", normalise_text("tweet").alias("text")).where(F.col("text") != "")
    grouped = norm.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"))
    return grouped.where(F.col("copies") >= 2)


_NORM_SQL = (f"regexp_replace(regexp_replace({_CLEAN_SQL}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), "
             "'^ | $', '', 'g')")

TWEET_COPY_COUNTS_SQL = (
    f"WITH u AS ({_UNIQUE_TWEETS_SQL}), n AS (SELECT label, {_NORM_SQL} AS text FROM u)\n"
    "SELECT text, count(*) AS copies, count(*) FILTER (WHERE label = 1) AS positives, "
    "count(*) FILTER (WHERE label IS NULL) AS unlabelled FROM n WHERE text <> '' "
    "GROUP BY text HAVING count(*) >= 2")


def tweet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per labelled id, by key hash with seed 1123 (about 70/30)."""
    df = unique_tweets(spark, data_dir).where(F.col("label").isNotNull())
    return df.select("id", "label", splitting.split_label("id", SEED, 0.7).alias("split"))


TWEET_SPLIT_SQL = (
    f"WITH u AS ({_UNIQUE_TWEETS_SQL})\n"
    "SELECT id, label, CASE WHEN CAST(('0x' || substr(md5('1123:' || CAST(id AS VARCHAR)), 1, 8)) "
    "AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split FROM u WHERE label IS NOT NULL")


# --- tokens and features ------------------------------------------------------

def tweet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, position, token for every kept token, order and repeats kept."""
    return text.token_rows(tokenised(spark, data_dir), "id")


# The stop words as a DuckDB list literal (apostrophes doubled), for the SQL below.
STOP_WORDS_SQL_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
_TOKENS_LIST_SQL = (
    f"list_filter(regexp_split_to_array(lower({_CLEAN_SQL}), '[^a-zA-Z0-9_]'), "
    f"lambda t: t <> '' AND NOT list_contains([{STOP_WORDS_SQL_LIST}], lower(t)))")

TWEET_TOKENS_SQL = (
    f"WITH u AS ({_UNIQUE_TWEETS_SQL}), k AS (SELECT id, {_TOKENS_LIST_SQL} AS toks FROM u)\n"
    "SELECT id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, "
    "unnest(toks) AS token FROM k")


def tweet_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, bucket, count: tokens counted in 400 hashed buckets, collisions adding up."""
    return text.hashed_counts_long(tokenised(spark, data_dir), "id", num_features=NUM_BUCKETS)


def _idf_over_all(spark: SparkSession, data_dir: str):
    tf = text.hashing_tf("tokens", "tf", NUM_BUCKETS).transform(tokenised(spark, data_dir))
    return tf, text.fit_idf(tf, "tf", "tfidf", MIN_DF)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and the ``tfidf`` vector of every distinct id, IDF fitted over all ids."""
    tf, model = _idf_over_all(spark, data_dir)
    return model.transform(tf).select("id", "label", "tfidf")


def tweet_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """bucket, df, idf over all distinct ids (minimum document frequency 2)."""
    tf = text.hashing_tf("tokens", "tf", NUM_BUCKETS).transform(tokenised(spark, data_dir))
    return text.idf_table(spark, text.fit_idf(tf, "tf", "tfidf", 0), MIN_DF)


def tweet_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, bucket, weight = count x idf, for every non-zero count (no normalisation)."""
    tf, model = _idf_over_all(spark, data_dir)
    counts = text.nonzero_rows(tf, "tf", "bucket", "count", ("id",))
    return counts.select("id", "bucket", text.weight_counts(counts, model).alias("weight"))


def tweet_formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, label and the 400 TF-IDF weights built by the formula 'label ~ tweets_tfidf'."""
    tf, model = _idf_over_all(spark, data_dir)
    weighted = model.transform(tf.where(F.col("label").isNotNull())).select(
        "id", F.col("label").cast("double").alias("label"),
        F.col("tfidf").alias("tweets_tfidf"))
    formula = RFormula(formula="label ~ tweets_tfidf").fit(weighted)
    return formula.transform(weighted).select(
        "id", "label", vector_to_array("features").alias("features"))


def tweet_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent terms held by at least two tweets: term, idx, total, df."""
    return text.vocabulary(tokenised(spark, data_dir), "tokens", VOCAB_SIZE, MIN_DF)


_TERMS_SQL = (f"WITH t AS ({TWEET_TOKENS_SQL}),\n"
              "s AS (SELECT token AS term, count(*) AS total, count(DISTINCT id) AS df FROM t "
              f"GROUP BY token HAVING count(DISTINCT id) >= {MIN_DF}),\n"
              "v AS (SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term COLLATE C) - 1 "
              f"AS INTEGER) AS idx, total, df FROM s ORDER BY total DESC, term COLLATE C "
              f"LIMIT {VOCAB_SIZE})\n")

TWEET_VOCABULARY_SQL = _TERMS_SQL + "SELECT term, idx, total, df FROM v"


def tweet_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, idx, count of each vocabulary term in each tweet (model 2's features, long form)."""
    toks = tokenised(spark, data_dir)
    vocab = text.vocabulary(toks, "tokens", VOCAB_SIZE, MIN_DF)
    return text.term_counts_long(toks, "id", vocab)


TWEET_TERM_COUNTS_SQL = (_TERMS_SQL + "SELECT t.id, v.idx, CAST(count(*) AS DOUBLE) AS count "
                         "FROM t JOIN v ON t.token = v.term GROUP BY t.id, v.idx")


# --- model jobs ---------------------------------------------------------------

def _input_key(spark: SparkSession, data_dir: str) -> tuple:
    return jobstore.input_key(spark, [tables.table_path(data_dir, "tweets")])


def _build_prepared(spark: SparkSession, data_dir: str) -> str:
    labelled = unique_tweets(spark, data_dir).where(F.col("label").isNotNull())
    prepared = labelled.select(
        "id", F.col("label").cast("double").alias("label"),
        text_tokens("tweet").alias("tokens"),
        splitting.split_label("id", SEED, 0.7).alias("split"),
        splitting.fold_of("id", SEED, FOLDS).alias("fold"))
    prepared = text.hashing_tf("tokens", "tf", NUM_BUCKETS).transform(prepared)
    path = scratch_path(spark, "tweets-prepared")
    prepared.write.parquet(path)
    return path


def prepared_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled ids with tokens, hashed term frequencies, split and fold (written once)."""
    path = jobstore.fetch(spark, ("tweets_prepared", _input_key(spark, data_dir), SEED),
                          lambda: _build_prepared(spark, data_dir))
    return spark.read.parquet(path)


@dataclass(frozen=True)
class TunedText:
    """A tuned text model: saved pipeline, written test predictions, tuning results.

    The held-out table has the training rows, each scored by the winning
    setting's model of the folds without it.
    """

    model_path: str
    predictions_path: str
    held_out_path: str
    avg_metrics: tuple[float, ...]
    settings: tuple[tuple[float, float], ...]
    best_index: int

    @property
    def chosen(self) -> tuple[float, float]:
        return self.settings[self.best_index]


def logistic_grid() -> tuple[LogisticRegression, list[dict]]:
    """The classifier and its six settings: elastic net {0, 0.5, 1} x regularisation {0.1, 0.2}."""
    lr = LogisticRegression(labelCol="label", featuresCol="features")
    param_grid = tuning.grid((lr.elasticNetParam, ELASTIC_NET), (lr.regParam, REG_PARAM))
    return lr, param_grid


def feature_stages(which: str) -> Pipeline:
    """Model 1: IDF over hashed counts; model 2: a stable vocabulary of counts.

    Either ends with the formula 'label ~ <features>' the classifier reads.
    """
    if which == "tfidf":
        return Pipeline(stages=[IDF(inputCol="tf", outputCol="tweets_tfidf", minDocFreq=MIN_DF),
                                RFormula(formula="label ~ tweets_tfidf")])
    return Pipeline(stages=[
        text.FrequentTermsVectorizer(inputCol="tokens", outputCol="tweets_cvec",
                                     vocabSize=VOCAB_SIZE, minDF=MIN_DF, minTF=1.0),
        RFormula(formula="label ~ tweets_cvec")])


_META_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()),
                             T.StructField("elastic_net", T.DoubleType()),
                             T.StructField("reg_param", T.DoubleType()),
                             T.StructField("mean_roc_area", T.DoubleType()),
                             T.StructField("best", T.BooleanType())])


def _tune(spark: SparkSession, data_dir: str, which: str, folder: str) -> None:
    data = prepared_tweets(spark, data_dir)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    lr, param_grid = logistic_grid()
    result = tuning.search_shared_features(feature_stages(which), lr, param_grid, train,
                                           folds=FOLDS, keep=["id"])
    result.model.write().save(os.path.join(folder, "model"))
    scored_rows(result.model.transform(test), ["id"]).write.parquet(
        os.path.join(folder, "predictions"))
    result.held_out.write.parquet(os.path.join(folder, "held-out"))
    rows = [(i, float(m[lr.elasticNetParam]), float(m[lr.regParam]), float(result.avg_metrics[i]),
             i == result.best_index) for i, m in enumerate(param_grid)]
    spark.createDataFrame(rows, _META_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "search"))
    jobstore.mark_complete(spark, folder)


def _load_tuned(spark: SparkSession, folder: str) -> TunedText:
    rows = sorted(spark.read.parquet(os.path.join(folder, "search")).collect(),
                  key=lambda r: r["i"])
    return TunedText(os.path.join(folder, "model"), os.path.join(folder, "predictions"),
                     os.path.join(folder, "held-out"),
                     tuple(r["mean_roc_area"] for r in rows),
                     tuple((r["elastic_net"], r["reg_param"]) for r in rows),
                     next(r["i"] for r in rows if r["best"]))


def tuned(spark: SparkSession, data_dir: str, which: str) -> TunedText:
    """The tuned text model for these tweets, fitted once and kept in the shared folder.

    The folder is fixed by the input files and the search settings, so a
    later application (a scoring stream restarted tomorrow) loads the same
    model instead of refitting it.
    """
    key = ("tweets_tuned_held_out", which, _input_key(spark, data_dir), SEED, FOLDS, ELASTIC_NET,
           REG_PARAM, NUM_BUCKETS, VOCAB_SIZE, MIN_DF)

    def build() -> TunedText:
        folder = jobstore.durable_dir(spark, f"tweets-{which}", key)
        attempt = jobstore.completed_attempt(spark, folder)
        if attempt is None:
            attempt = jobstore.new_attempt(folder)
            _tune(spark, data_dir, which, attempt)
        return _load_tuned(spark, attempt)

    return jobstore.fetch(spark, key, build)


def tuned_pipeline(spark: SparkSession, data_dir: str, which: str = "tfidf") -> PipelineModel:
    return PipelineModel.load(tuned(spark, data_dir, which).model_path)


def _predictions(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return spark.read.parquet(tuned(spark, data_dir, which).predictions_path)


def tweet_tfidf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test tweets scored by the tuned TF-IDF model: id, label, prediction, probability."""
    return _predictions(spark, data_dir, "tfidf")


def tweet_counts_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test tweets scored by the tuned vocabulary-count model."""
    return _predictions(spark, data_dir, "counts")


def _tuning_table(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    t = tuned(spark, data_dir, which)
    rows = [(en, rp, m, i == t.best_index)
            for i, ((en, rp), m) in enumerate(zip(t.settings, t.avg_metrics))]
    schema = T.StructType([T.StructField("elastic_net", T.DoubleType()),
                           T.StructField("reg_param", T.DoubleType()),
                           T.StructField("mean_roc_area", T.DoubleType()),
                           T.StructField("best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def tweet_tfidf_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six settings of the TF-IDF search with their mean fold ROC area and the choice."""
    return _tuning_table(spark, data_dir, "tfidf")


def tweet_counts_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six settings of the vocabulary-count search with their mean fold ROC area."""
    return _tuning_table(spark, data_dir, "counts")


def _f1(hits: int, misses: int) -> float | None:
    """F1 of a class from its correct rows and all wrong ones; null without either."""
    return 2 * hits / (2 * hits + misses) if hits + misses else None


def tweet_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 1 end to end: test counts, confusion, ROC/PR areas, F1 per class, chosen setting."""
    t = tuned(spark, data_dir, "tfidf")
    preds = spark.read.parquet(t.predictions_path)
    counts = metrics.tally_and_confusion(preds).drop("accuracy").first()
    values = dict(counts.asDict())
    missed = values["fp"] + values["fn"]
    values.update({
        "roc_area_hard": metrics.roc_area_value(preds, "label", "prediction"),
        "pr_area_hard": metrics.pr_area_value(preds, "label", "prediction"),
        "roc_area_score": metrics.roc_area_value(preds, "label", "probability"),
        "f1_0": _f1(values["tn"], missed), "f1_1": _f1(values["tp"], missed),
        "elastic_net": t.chosen[0], "reg_param": t.chosen[1],
    })
    return spark.createDataFrame([tuple(values[c] for c in _TFIDF_JOB_SCHEMA.names)],
                                 _TFIDF_JOB_SCHEMA)


_COUNT_FIELDS = ("total", "correct", "wrong", "tp", "fp", "fn", "tn")
_TFIDF_JOB_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in _COUNT_FIELDS]
    + [T.StructField(c, T.DoubleType()) for c in (
        "roc_area_hard", "pr_area_hard", "roc_area_score", "f1_0", "f1_1",
        "elastic_net", "reg_param")])


def flag_threshold(spark: SparkSession, data_dir: str) -> float:
    """The probability above which the tuned TF-IDF model should flag a tweet.

    It gives the highest F1 of label 1 on training rows that the scoring model
    did not see.  It is kept in the shared folder, so that streams of later
    applications flag by the same one.
    """
    model = tuned(spark, data_dir, "tfidf")

    def build() -> float:
        folder = jobstore.durable_dir(spark, "tweets-threshold", model.model_path)
        attempt = jobstore.completed_attempt(spark, folder)
        if attempt is None:
            attempt = jobstore.new_attempt(folder)
            threshold = metrics.best_f1_threshold(spark.read.parquet(model.held_out_path))
            spark.createDataFrame([(threshold,)], "threshold double").coalesce(1).write.parquet(os.path.join(attempt, "value"))
            jobstore.mark_complete(spark, attempt)
        return spark.read.parquet(os.path.join(attempt, "value")).first()["threshold"]

    return jobstore.fetch(spark, ("tweets_threshold", model.model_path), build)


def tweet_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default and the tuned threshold compared on the test tweets: counts, precision, recall and F1."""
    thresholds = {"default": metrics.DEFAULT_THRESHOLD, "tuned": flag_threshold(spark, data_dir)}
    return metrics.threshold_report(tweet_tfidf_predictions(spark, data_dir), thresholds)


def _areas(spark: SparkSession, data_dir: str, which: str) -> tuple[int, float, float, TunedText]:
    t = tuned(spark, data_dir, which)
    preds = spark.read.parquet(t.predictions_path)
    total = preds.count()
    return (total, metrics.roc_area_value(preds, "label", "prediction"),
            metrics.roc_area_value(preds, "label", "probability"), t)


def tweet_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 2 end to end: test rows, ROC areas (hard and by probability), chosen setting."""
    total, hard, score, t = _areas(spark, data_dir, "counts")
    schema = T.StructType([T.StructField("total", T.LongType())] + [
        T.StructField(c, T.DoubleType())
        for c in ("roc_area_hard", "roc_area_score", "elastic_net", "reg_param")])
    return spark.createDataFrame([(total, hard, score, t.chosen[0], t.chosen[1])], schema)


def exploration_reports(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the distinct labels and the per-label counts once per input; their paths."""
    def build() -> dict[str, str]:
        paths = {}
        for name, report in (("distinct-labels", tweet_distinct_labels),
                             ("label-counts", tweet_label_counts)):
            paths[name] = scratch_path(spark, f"tweets-{name}")
            report(spark, data_dir).write.parquet(paths[name])
        return paths
    return jobstore.fetch(spark, ("tweets_exploration", _input_key(spark, data_dir)), build)


def tweet_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tuned models on one split; the better by hard-label test ROC area (tie: counts)."""
    exploration_reports(spark, data_dir)
    n1, hard1, score1, _ = _areas(spark, data_dir, "tfidf")
    n2, hard2, score2, _ = _areas(spark, data_dir, "counts")
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("test_rows", T.LongType()),
                           T.StructField("roc_area_hard", T.DoubleType()),
                           T.StructField("roc_area_score", T.DoubleType()),
                           T.StructField("order", T.IntegerType())])
    scores = spark.createDataFrame([("tfidf", n1, hard1, score1, 0),
                                    ("counts", n2, hard2, score2, 1)], schema)
    return metrics.compare_models(scores, "model", "roc_area_hard", "order").drop("order")


TOP_TERMS = 20


def tweet_counts_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terms that most raise and most lower the tuned count model's score.

    One row per term among the 20 largest and the 20 smallest coefficients:
    term, idx (vocabulary index), coefficient, direction ('abusive' when it
    raises the score, 'benign' when it lowers it).  Terms whose coefficient
    is zero are left out.  The vocabulary and the coefficients are
    model-sized (at most 5,000 each).
    """
    model = tuned_pipeline(spark, data_dir, "counts")
    vocab = next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary
    coef = next(s for s in model.stages if isinstance(s, LogisticRegressionModel)).coefficients
    weights = [(t, i, float(c)) for i, (t, c) in enumerate(zip(vocab, coef.toArray())) if c != 0.0]
    top = sorted((w for w in weights if w[2] > 0), key=lambda w: (-w[2], w[0]))[:TOP_TERMS]
    bottom = sorted((w for w in weights if w[2] < 0), key=lambda w: (w[2], w[0]))[:TOP_TERMS]
    rows = [(t, i, c, "abusive" if c > 0 else "benign") for t, i, c in top + bottom]
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("idx", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType()),
                           T.StructField("direction", T.StringType())])
    return spark.createDataFrame(sorted(rows, key=lambda r: -r[2]), schema)


# --- one untuned model --------------------------------------------------------

@dataclass(frozen=True)
class PlainModel:
    predictions_path: str
    coefficients: tuple[float, ...]
    intercept: float


def _fit_plain(spark: SparkSession, data_dir: str) -> PlainModel:
    data = prepared_tweets(spark, data_dir)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DF).fit(train)
    # Run the solver to convergence: the report states the exact minimiser.
    lr = logistic_regression(reg_param=0.1, elastic_net=0.0, max_iter=1000, tol=1e-10)
    model = lr.fit(idf.transform(train))
    preds = scored_rows(model.transform(idf.transform(test)), ["id"])
    path = scratch_path(spark, "tweets-plain-predictions")
    preds.write.parquet(path)
    return PlainModel(path, tuple(model.coefficients.toArray().tolist()), float(model.intercept))


def plain_model(spark: SparkSession, data_dir: str) -> PlainModel:
    return jobstore.fetch(spark, ("tweets_plain", _input_key(spark, data_dir), SEED),
                          lambda: _fit_plain(spark, data_dir))


def tweet_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test tweets scored by one logistic regression (elastic net 0, regularisation 0.1)."""
    return spark.read.parquet(plain_model(spark, data_dir).predictions_path)


def tweet_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient per hashed bucket, and the intercept as bucket -1."""
    m = plain_model(spark, data_dir)
    rows = [(i, c) for i, c in enumerate(m.coefficients)] + [(-1, m.intercept)]
    schema = T.StructType([T.StructField("bucket", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)



# --- labels and tags ----------------------------------------------------------

def tweet_label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tweets with the probability that models without them give, and whether the label looks wrong.

    id, label, probability, suspect.  Equal texts share a fold, so no model has
    seen a copy of what it scores.  A label is suspect if the probability is
    typical of the other label.  The suspect tweets are also written with their
    texts, for people to review; see ``label_audit``.
    """
    return spark.read.parquet(label_audit(spark, data_dir)["scores"])


def label_audit(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Paths of the audit's ``scores`` and of its ``suspects`` with their texts, written once per input."""
    def fit(train: DataFrame) -> PipelineModel | None:
        if train.isEmpty():
            return None
        return Pipeline(stages=[IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DF),
                                logistic_regression(reg_param=0.1, elastic_net=0.0, max_iter=1000, tol=1e-10)]).fit(train)

    def build() -> dict[str, str]:
        paths = {n: scratch_path(spark, f"tweets-audit-{n}") for n in ("rows", "all", "scores", "suspects")}
        rows = unique_tweets(spark, data_dir).where("label in (0, 1)").select(
            "id", "label", "tweet", text_tokens("tweet").alias("tokens"),
            splitting.fold_of(clean_text("tweet"), SEED, FOLDS).alias("fold"))
        text.hashing_tf("tokens", "tf", NUM_BUCKETS).transform(rows).drop("tokens").write.parquet(paths["rows"])
        scored = tuning.out_of_fold(spark.read.parquet(paths["rows"]), fit, FOLDS)
        chance = (F.when(F.col("probability").isNotNull(), vector_to_array("probability")[1])
                  if "probability" in scored.columns else F.lit(None).cast("double"))
        scored.select("id", "label", "tweet", chance.alias("probability")).write.parquet(paths["all"])
        scored = spark.read.parquet(paths["all"])
        typical = {r["label"]: r["p"] for r in scored.groupBy("label").agg(F.avg("probability").alias("p")).collect()}
        ones, zeros = (F.lit(typical.get(v)).cast("double") for v in (1, 0))
        suspect = F.when(F.col("label") == 0, F.col("probability") >= ones).otherwise(F.col("probability") <= zeros)
        judged = scored.withColumn("suspect", F.coalesce(suspect, F.lit(False)))
        judged.drop("tweet").write.parquet(paths["scores"])
        judged.where("suspect").drop("suspect").write.parquet(paths["suspects"])
        return paths

    return jobstore.fetch(spark, ("tweets_label_audit", _input_key(spark, data_dir), SEED), build)


RELATED_TAGS = 5
LEAST_SHARED = 3


def tweet_related_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag's five most similar ones by the tweets that carry both, and how many of those are abusive.

    tag, rank, related, shared, similarity (shared over the tweets with either),
    abusive.  Tweets with the same tags are counted first, so a text posted again
    and again gives its pairs once.
    """
    feed = cleaning.dedupe_by_key(tables.tweet_feed(spark, data_dir), "id").select(F.lit(None).cast("int").alias("label"), "tweet")
    every = unique_tweets(spark, data_dir).select("label", "tweet").unionByName(feed)
    table = scratch_path(spark, "tag-sets")
    (every.select("label", hashtags("tweet").alias("tags")).where(F.size("tags") > 0).groupBy("tags")
     .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("abusive")).write.parquet(table))
    sets = spark.read.parquet(table)
    totals = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("total"))
    both = F.flatten(F.transform("tags", lambda a: F.transform(
        F.filter("tags", lambda b: b > a), lambda b: F.struct(a.alias("tag"), b.alias("related")))))
    pairs = (sets.where(F.size("tags") > 1).select(F.explode(both).alias("pair"), "n", "abusive").groupBy("pair")
             .agg(F.sum("n").alias("shared"), F.sum("abusive").alias("abusive")).where(F.col("shared") >= LEAST_SHARED)
             .select("pair.*", "shared", "abusive"))
    known = (pairs.join(totals, "tag").withColumnRenamed("total", "own")
             .join(totals.withColumnRenamed("tag", "related"), "related")
             .select("tag", "related", "shared", "abusive",
                     (F.col("shared") / (F.col("own") + F.col("total") - F.col("shared"))).alias("similarity")))
    directed = known.unionByName(known.select(F.col("related").alias("tag"), F.col("tag").alias("related"),
                                              "shared", "abusive", "similarity"))
    nearest = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("shared"), "related")
    return (directed.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= RELATED_TAGS)
            .select("tag", "rank", "related", "shared", "similarity", "abusive"))


_TAGS_SQL = r"unnest(list_distinct(regexp_extract_all(lower(tweet), '#([\pL\p{Nd}_]+)', 1)))"

TWEET_RELATED_TAGS_SQL = f"""
WITH t AS (SELECT DISTINCT 0 AS source, id, label, {_TAGS_SQL} AS tag FROM tweets
           UNION ALL SELECT DISTINCT 1, id, NULL, {_TAGS_SQL} FROM tweet_feed),
n AS (SELECT tag, count(*) AS total FROM t GROUP BY tag),
p AS (SELECT a.tag, b.tag AS related, count(*) AS shared, count(*) FILTER (WHERE a.label = 1) AS abusive
      FROM t a JOIN t b ON a.source = b.source AND a.id = b.id AND a.tag <> b.tag GROUP BY ALL HAVING count(*) >= {LEAST_SHARED}),
s AS (SELECT p.*, shared / (x.total + y.total - shared) AS similarity
      FROM p JOIN n x ON p.tag = x.tag JOIN n y ON p.related = y.tag),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, shared DESC, related COLLATE C) AS INTEGER)
      AS rank FROM s)
SELECT tag, rank, related, shared, similarity, abusive FROM r WHERE rank <= {RELATED_TAGS}
"""


# --- themes -------------------------------------------------------------------

TOPICS = 8
TOPIC_TERMS = 10
# Passes of the fit over all texts at most.
TOPIC_ROUNDS = 60


def tweet_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The themes of the tweets: leading words, size and share of abusive tweets.

    topic, terms (the ten that tell it most from the others, as one text), tweets,
    labelled, abusive, abusive_share.  Copies of a text count as one while the
    themes are learnt, so a viral text is no theme of its own, and each by itself
    in the counts.  A text belongs to its strongest theme; those without a known
    term are counted in a last row, topic -1.
    """
    table, counted, numbered = (scratch_path(spark, f"tweet-{name}") for name in ("texts", "terms", "themes"))
    (unique_tweets(spark, data_dir).groupBy(normalise_text("tweet").alias("text"))
     .agg(F.count(F.lit(1)).alias("tweets"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("abusive"))
     .select(text_tokens("text").alias("tokens"), "tweets", "labelled", "abusive").write.parquet(table))
    texts = spark.read.parquet(table)
    vectorizer = text.FrequentTermsVectorizer(inputCol="tokens", outputCol="vector", vocabSize=VOCAB_SIZE, minDF=MIN_DF,
                                              minTF=1.0).fit(texts)
    held = F.unwrap_udt("vector")
    (vectorizer.transform(texts).select(held["indices"].alias("terms"), held["values"].alias("counts"), "tweets", "labelled", "abusive")
     .write.parquet(counted))
    rows = spark.read.parquet(counted)
    known = rows.where(F.size("terms") > 0)
    model = themes.fit_themes(known, len(vectorizer.vocabulary), TOPICS, TOPIC_ROUNDS, SEED)
    themes.strongest_theme(known, model).withColumnRenamed("theme", "topic").unionByName(
        rows.where(F.size("terms") == 0).drop("terms", "counts").withColumn("topic", F.lit(-1))).write.parquet(numbered)
    leading = [(t, " ".join(vectorizer.vocabulary[i] for i in model.leading(t, TOPIC_TERMS))) for t in range(TOPICS)]
    sizes = spark.read.parquet(numbered).groupBy("topic").agg(*[F.sum(c).alias(c) for c in ("tweets", "labelled", "abusive")])
    return sizes.join(F.broadcast(spark.createDataFrame(leading, "topic int, terms string")), "topic", "left").select(
        "topic", "terms", "tweets", "labelled", "abusive", F.try_divide("abusive", "labelled").alias("abusive_share"))
