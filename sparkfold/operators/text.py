"""Text feature operators: tokens, hashed term counts, IDF, vocabularies, term counts.

Per-document work (cleaning, tokenising, hashing into buckets) is a
projection over each row, so it runs where the row is read with no shuffle.
Corpus statistics are aggregates combined map-side: document frequencies of
hashed buckets come from Spark ML's IDF (one tree aggregate of 400-slot
vectors); the vocabulary is one grouped aggregate per term whose partial
sums are merged inside each task, so a term used by every document still
sends only one row per task.  Long-form outputs unpack vectors with
``posexplode`` inside generated code, not per-row Python.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.text import text_tokens

NUM_BUCKETS = 400


def with_tokens(df: DataFrame, text_col: str, out: str = "tokens") -> DataFrame:
    """Add the array of kept tokens of ``text_col`` (NULL text gives an empty array)."""
    return df.withColumn(out, text_tokens(text_col))


def token_rows(df: DataFrame, key: str, tokens_col: str = "tokens",
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Long form: key, extra columns, position (0-based among kept tokens), token."""
    return df.select(key, *extra, F.posexplode(tokens_col).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int"))


def hashing_tf(tokens_col: str = "tokens", out: str = "tf",
               num_features: int = NUM_BUCKETS) -> HashingTF:
    """Raw term counts in hashed buckets (MurmurHash3 x86_32, seed 42, UTF-8 bytes)."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features)


def nonzero_rows(df: DataFrame, vector_col: str, index_name: str, value_name: str,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form of a vector column: ``keep`` columns, index, value for each non-zero slot.

    The vector is unpacked with ``posexplode`` and filtered, which whole-stage
    code generation compiles into one loop; element-wise higher-order
    functions are evaluated slot by slot and are several times slower.
    """
    exploded = df.select(*keep, F.posexplode(vector_to_array(F.col(vector_col)))
                         .alias(index_name, value_name))
    return exploded.where(F.col(value_name) != 0.0).withColumn(
        index_name, F.col(index_name).cast("int"))


def hashed_counts_long(df: DataFrame, key: str, tokens_col: str = "tokens",
                       num_features: int = NUM_BUCKETS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Long form: key, extra columns, bucket, count -- one row per non-zero bucket."""
    tf = hashing_tf(tokens_col, "__tf", num_features).transform(df)
    return nonzero_rows(tf, "__tf", "bucket", "count", (key, *extra))


def fit_idf(tf_vectors: DataFrame, tf_col: str = "tf", out: str = "tfidf",
            min_doc_freq: int = 2):
    """IDF over documents: ln((m + 1) / (df + 1)), 0 below ``min_doc_freq``."""
    return IDF(inputCol=tf_col, outputCol=out, minDocFreq=min_doc_freq).fit(tf_vectors)


def idf_table(spark, idf_model, min_doc_freq: int = 2) -> DataFrame:
    """One row per bucket: bucket, df, idf -- the fitted state (bucket-sized).

    ``idf_model`` must be fitted with ``minDocFreq=0``: Spark reports the
    document frequency only for buckets at or above the minimum, so the
    true counts come from an unrestricted fit and the minimum is applied
    here, ln((m + 1) / (df + 1)) or 0 below it.
    """
    m = int(idf_model.numDocs)
    dfs = [int(d) for d in idf_model.docFreq]
    schema = T.StructType([T.StructField("bucket", T.IntegerType()),
                           T.StructField("df", T.LongType()),
                           T.StructField("idf", T.DoubleType())])
    rows = [(i, d, math.log((m + 1.0) / (d + 1.0)) if d >= min_doc_freq else 0.0)
            for i, d in enumerate(dfs)]
    return spark.createDataFrame(rows, schema)


def weight_counts(counts_long: DataFrame, idf_model, bucket_col: str = "bucket",
                  count_col: str = "count") -> Column:
    """count x idf[bucket] for long-form rows, with the IDF vector as a literal."""
    idf = F.array(*[F.lit(float(v)) for v in idf_model.idf.toArray()])
    return F.col(count_col) * F.element_at(idf, F.col(bucket_col) + 1)


def term_statistics(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per term: total occurrences and the number of rows (documents) holding it.

    Each document contributes its tokens and, behind them, its distinct tokens;
    one grouped count of either, combined map-side, gives both.
    """
    toks = F.col(tokens_col)
    held = df.select(F.size(toks).alias("tokens"), F.posexplode(F.concat(toks, F.array_distinct(toks))).alias("place", "term"))
    repeat = F.col("place") < F.col("tokens")
    return held.groupBy("term").agg(F.count_if(repeat).alias("total"), F.count_if(~repeat).alias("df"))


def vocabulary(df: DataFrame, tokens_col: str = "tokens", vocab_size: int = 5000,
               min_df: int = 2) -> DataFrame:
    """The ``vocab_size`` most frequent terms held by at least ``min_df`` documents.

    Ranked by total occurrences descending, ties by term in code-point order,
    so the result does not depend on partitioning.  Columns: term, idx,
    total, df.  The top-k keeps one candidate list per task and merges them,
    so at most ``vocab_size`` rows ever meet in one place.
    """
    stats = term_statistics(df, tokens_col).where(F.col("df") >= min_df)
    top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(vocab_size)
    rank = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return top.select("term", (F.row_number().over(rank) - 1).cast("int").alias("idx"),
                      "total", "df")


def term_counts_long(df: DataFrame, key: str, vocab: DataFrame,
                     tokens_col: str = "tokens") -> DataFrame:
    """Long form: key, idx, count of each vocabulary term present in a document.

    ``df`` has one row per document, so each row is counted by itself: a task
    holds the vocabulary, which is capped at its size parameter, and one document.
    """
    terms = [r["term"] for r in vocab.orderBy("idx").collect()]
    if not terms:
        return df.select(key, F.lit(0).alias("idx"), F.lit(0.0).alias("count")).where(F.lit(False))
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol="__counts").transform(df)
    sparse = F.unwrap_udt("__counts")
    return counted.select(key, F.inline(F.arrays_zip(sparse["indices"].alias("idx"), sparse["values"].alias("count"))))


class FrequentTermsVectorizer(Estimator, HasInputCol, HasOutputCol,
                              DefaultParamsReadable, DefaultParamsWritable):
    """Count vectoriser whose vocabulary is ranked by (total desc, term asc).

    Spark's CountVectorizer breaks frequency ties in an order that depends on
    partitioning; this estimator fixes the order so every fold of a
    cross-validation refits the same vocabulary for the same rows.  It
    produces a standard ``CountVectorizerModel``.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size",
                      typeConverter=TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum number of documents holding a term",
                  typeConverter=TypeConverters.toInt)
    minTF = Param(Params._dummy(), "minTF", "minimum count of a term in a document",
                  typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str = "tokens", outputCol: str = "counts",
                 vocabSize: int = 5000, minDF: int = 2, minTF: float = 1.0):
        super().__init__()
        self._setDefault(vocabSize=5000, minDF=2, minTF=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        vocab = vocabulary(dataset, self.getInputCol(), self.getOrDefault(self.vocabSize),
                           self.getOrDefault(self.minDF))
        terms = [r["term"] for r in vocab.orderBy("idx").collect()]
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
            minTF=self.getOrDefault(self.minTF))
