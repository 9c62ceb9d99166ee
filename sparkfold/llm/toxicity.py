"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon is learnt first: words and word beginnings that stand in toxic texts
far more often than in others.  Each text then becomes a few densities (lexicon
words, how near they stand to an address in the second person, capitals,
punctuation, obfuscated spellings), boosted trees turn these into a raw score,
and isotonic regression on rows of their own turns that into a probability.

All three learn from a bounded sample of labelled rows.  Trees and calibration
use separate rows, and both see each row through a lexicon learnt from the other
half of the sample, as a lexicon fits its own texts too well.  Scoring reads
every whole text with the lexicon of the whole sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.llm.memo import WordMemo
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

# At most so many labelled rows, in the order of a hash of their ids, are learnt from.
FIT_ROWS = 20_000
TREES = 20
TREE_DEPTH = 3
SEED = 11
TOXIC_FROM = 0.7

# A lexicon entry stands in so many of the sampled texts at least, and this share of them is toxic.
LEAST_TEXTS = 4
LEAST_TEXTS_SHARE = 0.001
LEAST_TOXIC_SHARE = 0.75
PREFIXES = (4, 5, 6)

SECOND_PERSON = {
    "you", "your", "yours", "yourself", "ur", "u",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos",
    "tú", "ti", "usted", "ustedes", "vosotros", "vuestro",
}
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!€", "oieasteasie")
INNER_SIGNS = re.compile(r"[\W_]+")
OUTER_SIGNS = re.compile(r"^[\W_]+|[\W_]+$")

LEXICON_WORD, DISGUISED, ADDRESSED, CAPITALS, EXCLAIMED = 1, 2, 4, 8, 16
FEATURES = ["lexicon_density", "lexicon_words", "disguised_density", "address_proximity",
            "capitals_share", "exclaimed_share", "disguised_share", "log_words"]


def plain_word(word: str) -> tuple[str, bool]:
    """(the word lower-cased without outer signs and disguises, whether it was disguised)."""
    bare = OUTER_SIGNS.sub("", word).lower()
    if bare.isalpha() or bare.isdigit() or not bare:
        return bare, False
    plain = INNER_SIGNS.sub("", bare.translate(DISGUISES))
    return plain, plain.isalpha()


def _entries(word: str) -> list[str]:
    """The lexicon entries that cover a word: itself, and its beginnings marked with a dash."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(half, entry, toxic texts, texts) of this task's rows."""
    entries = WordMemo(lambda w: _entries(plain_word(w)[0]))
    texts, toxic = Counter(), Counter()
    for batch in batches:
        for half, label, text in zip(*(c.to_pylist() for c in batch.columns)):
            held = {(half, e) for w in set((text or "").split()) for e in entries[w]}
            texts.update(held)
            if label:
                toxic.update(held)
    keys = list(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.string()),
         pa.array([toxic[k] for k in keys], pa.int64()), pa.array([texts[k] for k in keys], pa.int64())],
        names=["half", "entry", "toxic", "texts"])


def learn_lexicons(sample: DataFrame) -> list[frozenset[str]]:
    """Entries that mark toxic texts in half 0, in half 1 and in all of ``sample`` (half, label, text).

    Copies of one text count once.  The result is bounded by the sample's size.
    """
    counts = (sample.dropDuplicates(["text"]).select("half", "label", "text")
              .mapInArrow(_count_entries, "half int, entry string, toxic long, texts long")
              .where(F.length("entry") > 2).groupBy("entry"))
    rows = {r["half"]: r["count"] for r in sample.groupBy("half").count().collect()}
    parts = {"first": [0], "second": [1], "whole": [0, 1]}

    def marks_toxic(halves: list[int]) -> F.Column:
        toxic, texts = (F.sum(F.when(F.col("half").isin(halves), F.col(c)).otherwise(0)) for c in ("toxic", "texts"))
        least = max(LEAST_TEXTS, LEAST_TEXTS_SHARE * sum(rows.get(h, 0) for h in halves))
        return (texts >= least) & (toxic >= LEAST_TOXIC_SHARE * texts)

    chosen = counts.agg(*(marks_toxic(halves).alias(name) for name, halves in parts.items())).where(
        "first or second or whole").collect()
    return [frozenset(r["entry"] for r in chosen if r[name]) for name in parts]


def _word_flags(lexicon: frozenset[str], word: str) -> int:
    plain, disguised = plain_word(word)
    flags = DISGUISED if disguised else 0
    if any(e in lexicon for e in _entries(plain)):
        flags |= LEXICON_WORD
    if plain in SECOND_PERSON:
        flags |= ADDRESSED
    if len(plain) > 1 and word.isupper():
        flags |= CAPITALS
    if "!" in word or "?" in word:
        flags |= EXCLAIMED
    return flags


def text_features(flags: np.ndarray) -> list[float]:
    """The features named in FEATURES from the flags of a text's words, in order."""
    n = max(len(flags), 1)
    hits = np.flatnonzero(flags & LEXICON_WORD)
    near = 0.0
    if len(hits):
        addressed = np.flatnonzero(flags & ADDRESSED)
        if len(addressed):
            after = np.searchsorted(addressed, hits)
            gaps = np.minimum(np.abs(addressed[np.minimum(after, len(addressed) - 1)] - hits),
                              np.abs(addressed[np.maximum(after - 1, 0)] - hits))
            near = 1.0 / (1.0 + float(gaps.min()))
    disguised = (flags & DISGUISED) > 0
    return [len(hits) / n, float(min(len(hits), 20)), float(disguised[hits].sum()) / n, near,
            float(np.count_nonzero(flags & CAPITALS)) / n, float(np.count_nonzero(flags & EXCLAIMED)) / n,
            float(disguised.sum()) / n, float(np.log1p(len(flags)))]


def _featurise(lexicon: frozenset[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, a text, by its features."""
    memo = WordMemo(partial(_word_flags, lexicon))
    for batch in batches:
        *others, texts = batch.columns
        rows = [text_features(np.frombuffer(bytes(map(memo.__getitem__, (t or "").split())), dtype=np.uint8))
                for t in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays([*others, pa.array(rows, pa.list_(pa.float64()))],
                                         names=[*batch.schema.names[:-1], "features"])


@dataclass
class ToxicityModel:
    """A fitted scorer; without both labels in the sample it gives everything the labels' mean."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    mean: float

    def scored(self, docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """(row, score): each row's ``columns``, by default all, as one struct, and its score."""
        rows = docs.select(F.struct(*(columns or docs.columns)).alias("row"), "text")
        if self.trees is None:
            return rows.select("row", F.lit(self.mean).alias("score"))
        schema = T.StructType([rows.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))])
        features = rows.mapInArrow(partial(_featurise, self.lexicon), schema)
        return self.calibration.transform(_raw_scores(self.trees, features)).select(
            "row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def _raw_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    scored = trees.transform(features.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    Null labels and ids take no part, a repeated id counts once and is toxic if
    any of its rows is.  At most ``fit_rows`` labelled ids are used.
    """
    spark = docs.sparkSession
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
             .dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    # Bounded by fit_rows, so it may be sent to every task.
    table = scratch_path(spark, "toxicity-sample")
    part = F.pmod(F.xxhash64("text", F.lit(SEED)), F.lit(10)).cast("int")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id")
     .select("label", part.alias("part"), (part % 2).alias("half"), "text").write.parquet(table))
    sample = spark.read.parquet(table)
    first, second, lexicon = learn_lexicons(sample)
    described = [sample.where(F.col("half") == half).select("label", "part", "text")
                 .mapInArrow(partial(_featurise, other), "label int, part int, features array<double>")
                 for half, other in ((0, second), (1, first))]
    features = scratch_path(spark, "toxicity-features")
    described[0].union(described[1]).write.parquet(features)
    rows = spark.read.parquet(features).withColumn("label", F.col("label").cast("double"))
    mean = rows.agg(F.avg("label")).first()[0] or 0.0
    sides = rows.groupBy((F.col("part") < 6).alias("trees")).agg(F.countDistinct("label").alias("n")).collect()
    if len(sides) < 2 or min(r["n"] for r in sides) < 2:
        return ToxicityModel(lexicon, None, None, mean)
    training = rows.where("part < 6").withColumn("features", array_to_vector("features")).coalesce(4)
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, seed=SEED).fit(training)
    held_back = _raw_scores(trees, rows.where("part >= 6"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held_back)
    return ToxicityModel(lexicon, trees, calibration, mean)


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labelled rows to learn from: two thirds by a checksum of the id; the others measure the result."""
    return labels.where(~held_out("doc_id"))


def held_out(key: str) -> F.Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``score`` is the calibrated probability that the text is toxic, and
    ``predicted`` is 1 from 0.7 on.  Null and empty texts are scored like any
    text, as texts without words.  Repeated rows are scored each, other columns
    are ignored, and an empty table gives an empty result.
    """
    model = fit_toxicity(docs, learning_rows(labels))
    return model.scored(docs, ["doc_id"]).select(F.col("row.doc_id").cast("long").alias("doc_id"), "score").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is scored as toxic; all columns are kept as they are."""
    model = fit_toxicity(docs, learning_rows(labels))
    return model.scored(docs).where(F.col("score") < TOXIC_FROM).select("row.*")
