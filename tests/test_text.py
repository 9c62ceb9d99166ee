"""Text chain and text features: DuckDB SQL, brute-force checks and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from sql_compare import compare_with_sql
from sparkfold.functions.text import STOP_WORDS, clean_text, normalise_text, text_tokens
from sparkfold.operators import text
from sparkfold.plans import documents, tweets

SQL_JOBS = ["tweet_distinct_labels", "tweet_label_counts", "tweet_preview", "tweet_clean",
            "tweet_copy_counts", "tweet_split", "tweet_tokens", "tweet_vocabulary",
            "tweet_term_counts"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql(spark, sf001, name):
    compare_with_sql(getattr(tweets, name)(spark, sf001), getattr(tweets, f"{name.upper()}_SQL"),
                     sf001)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_matches_sql_on_odd_rows(spark, odd, name):
    compare_with_sql(getattr(tweets, name)(spark, odd), getattr(tweets, f"{name.upper()}_SQL"), odd)


def test_document_tokens_match_sql(spark, sf0001):
    compare_with_sql(documents.document_tokens(spark, sf0001), documents.DOCUMENT_TOKENS_SQL, sf0001)


def test_stop_words_are_the_default_english_list():
    assert list(STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_chain_examples(spark):
    # Made-up text for the test, mixing mentions, hashtags, symbols and accents.
    sample = "@User I don't #Love café_au-lait $5+x<3 the ❤ naïve"
    df = spark.createDataFrame([(sample,), (None,), ("",)], "t string")
    row = df.select(clean_text("t").alias("c"), text_tokens("t").alias("k")).collect()
    assert row[0]["c"] == "user i dont love caféaulait $5+x<3 the ❤ naïve"
    assert row[0]["k"] == ["user", "dont", "love", "caf", "aulait", "5", "x", "3", "na", "ve"]
    assert row[1]["c"] == "" and row[1]["k"] == [] and row[2]["k"] == []
    spaced = spark.createDataFrame([("  A\tb \n\n c  ",)], "t string")
    assert spaced.select(normalise_text("t")).first()[0] == "a b c"


def test_chain_equals_spark_ml_stages(spark, sf001):
    raw = tweets.unique_tweets(spark, sf001).select("id", clean_text("tweet").alias("clean"),
                                                    text_tokens("tweet").alias("ours"))
    ml = RegexTokenizer(inputCol="clean", outputCol="split", pattern=r"\W").transform(raw)
    ml = StopWordsRemover(inputCol="split", outputCol="theirs").transform(ml)
    assert ml.where(F.col("ours") != F.col("theirs")).count() == 0


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86_32, written out here as an independent check."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail, k = data[4 * nblocks:], 0
    for j in reversed(range(len(tail))):
        k ^= tail[j] << (8 * j)
    if tail:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def _bucket(term: str, n: int = 400) -> int:
    return _murmur3_32(term.encode("utf-8")) % n


def test_bucket_examples():
    assert [_bucket(t) for t in ["a", "ab", "abc", "love", "spark"]] == [67, 119, 376, 240, 86]


def test_hashed_counts_brute_force(spark, sf0001):
    got = {(r["id"], r["bucket"]): r["count"]
           for r in tweets.tweet_hashed_tf(spark, sf0001).collect()}
    want: dict = {}
    for r in tweets.tweet_tokens(spark, sf0001).collect():
        key = (r["id"], _bucket(r["token"]))
        want[key] = want.get(key, 0.0) + 1.0
    assert got == want


def test_idf_and_tf_idf_laws(spark, sf0001):
    counts = tweets.tweet_hashed_tf(spark, sf0001)
    m = tweets.unique_tweets(spark, sf0001).count()
    dfs = {r["bucket"]: r["n"] for r in counts.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
    idf = {r["bucket"]: r for r in tweets.tweet_idf_weights(spark, sf0001).collect()}
    assert sorted(idf) == list(range(400))
    for b, r in idf.items():
        df = dfs.get(b, 0)
        assert r["df"] == df
        want = math.log((m + 1) / (df + 1)) if df >= 2 else 0.0
        assert math.isclose(r["idf"], want, rel_tol=1e-12, abs_tol=1e-12)
    weights = {(r["id"], r["bucket"]): r["weight"] for r in tweets.tweet_tf_idf(spark, sf0001).collect()}
    for r in counts.collect():
        assert math.isclose(weights[(r["id"], r["bucket"])], r["count"] * idf[r["bucket"]]["idf"],
                            rel_tol=1e-12, abs_tol=1e-12)
    feats = tweets.tweet_formula_features(spark, sf0001).collect()
    assert all(len(r["features"]) == 400 for r in feats)
    for r in feats[:50]:
        for b, w in enumerate(r["features"]):
            assert math.isclose(w, weights.get((r["id"], b), 0.0), abs_tol=1e-12)


def test_vocabulary_is_partition_independent(spark, sf001):
    toks = tweets.tokenised(spark, sf001)
    a = text.vocabulary(toks, "tokens", 5000, 2).collect()
    b = text.vocabulary(toks.repartition(13), "tokens", 5000, 2).collect()
    assert sorted(a) == sorted(b)
    ranked = sorted(a, key=lambda r: r["idx"])
    assert [r["idx"] for r in ranked] == list(range(len(ranked)))
    assert all(x["total"] >= y["total"] for x, y in zip(ranked, ranked[1:]))
    assert all(r["df"] >= 2 for r in ranked) and len(ranked) <= 5000


def test_frequent_terms_vectorizer_matches_vocabulary(spark, sf0001):
    toks = tweets.tokenised(spark, sf0001)
    model = text.FrequentTermsVectorizer(inputCol="tokens", outputCol="v", vocabSize=50,
                                         minDF=2).fit(toks)
    vocab = [r["term"] for r in text.vocabulary(toks, "tokens", 50, 2).orderBy("idx").collect()]
    assert model.vocabulary == vocab


def test_term_counts_never_exceed_token_counts(spark, odd):
    counts = tweets.tweet_term_counts(spark, odd).groupBy("id").agg(F.sum("count").alias("n"))
    toks = tweets.tweet_tokens(spark, odd).groupBy("id").agg(F.count("*").alias("t"))
    assert counts.join(toks, "id", "left").where(F.col("t").isNull() | (F.col("n") > F.col("t"))).count() == 0


def test_terms_are_counted_row_by_row(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", "x"]), (2, ["x"]), (None, ["a"]), (3, [])], "id long, tokens array<string>")
    vocab = spark.createDataFrame([("a", 1), ("b", 0)], "term string, idx int")
    found = text.term_counts_long(rows, "id", vocab)
    assert found.dtypes == [("id", "bigint"), ("idx", "int"), ("count", "double")]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 2.0), (1, 1, 1.0), (None, 1, 1.0)]
    assert text.term_counts_long(rows, "id", vocab.where("false")).count() == 0
    # A table of counts grows with the rows of a task, so there is none.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
