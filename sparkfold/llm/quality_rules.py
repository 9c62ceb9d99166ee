"""Text quality rules whose limits adapt to each language and source.

Four measures of every text are compared with the spread of the same measure
among texts of its language and source.  The spread comes from quantile
sketches, which each task builds from its own rows and which are merged
afterwards, so no group is ever gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

LEAST_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED_PERCENT = 30

# White space between words: space, and tab to carriage return.
SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"

# Measure -> the least distance from the upper quartile at which a text can stand out.
MEASURES = {"symbols_per_word": 0.15, "repeated_share": 0.3, "duplicate_lines_share": 0.4, "word_length": 4.0}
# A text stands out beyond so many interquartile ranges above the upper quartile.
FENCE = 4.0
SKETCH_ACCURACY = 1000
# The fewer of these rows a group has, the more the limits of its language count, and for a language those of all texts.
FULL_GROUP_ROWS = 50


def _named(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, length: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``length`` words that the array holds more than once."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, length)))

    def places(found: Column) -> Column:
        numbered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _named(numbered, lambda s: F.sort_array(F.transform(F.filter(
            s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda x: x["i"])))

    def words_covered(starts: Column) -> Column:
        return _named(starts, lambda s: F.aggregate(F.transform(
            s, lambda v, k: F.least(F.lit(length), F.coalesce(F.get(s, k + 1) - v, F.lit(length)))),
            F.lit(0), lambda total, n: total + n))

    counted = _named(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                     .otherwise(words_covered(places(w))))
    return F.when(F.size(words) < length, F.lit(0)).otherwise(counted)


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source with the counts the rules use; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", "source",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    return split.select(
        "doc_id", "lang", "source", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _with_ratios(measured: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return measured.withColumns({
        "symbols_per_word": F.col("n_symbols") / words, "repeated_share": F.col("n_repeat_words") / words,
        "duplicate_lines_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words})


def _limits() -> list[Column]:
    """The upper limit of each measure, from a quantile sketch of the rows aggregated."""
    found = []
    for name, least in MEASURES.items():
        quartiles = F.percentile_approx(name, [0.25, 0.75], SKETCH_ACCURACY)
        found.append((quartiles[1] + F.greatest(F.lit(least), FENCE * (quartiles[1] - quartiles[0]))).alias(f"{name}_limit"))
    return found


def _blended(limit: Column, rows: Column, wider: Column) -> Column:
    """A group's limit, moved towards the wider group's as far as the group lacks rows."""
    share = F.least(rows / FULL_GROUP_ROWS, F.lit(1.0))
    return share * limit + (1 - share) * wider


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdicts for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` is true for fewer than 20 words or more than 30% repeated
    words.  ``kept`` is false for those, and for texts of which a measure stands
    out from its language and source; the limits of small groups are blended with
    those of their language by their number of rows.  Limits come from the texts that pass the
    base rules; null languages and sources form groups of their own.  Repeated
    rows are judged each, other columns are ignored, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    table = scratch_path(spark, "text-measures")
    text_measures(docs).write.parquet(table)
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    measured = _with_ratios(spark.read.parquet(table)).withColumn("base_failed", failed)
    passed = measured.where(~F.col("base_failed"))
    overall = passed.agg(*_limits()).first()
    languages = passed.groupBy("lang").agg(F.count("*").alias("rows"), *_limits()).select(
        F.col("lang").alias("wider_lang"), *[_blended(F.col(f"{name}_limit"), F.col("rows"), F.lit(
            overall[f"{name}_limit"]).cast("double")).alias(f"{name}_wider") for name in MEASURES])
    groups = passed.groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(
        F.count("*").alias("rows"), *_limits())
    groups = groups.join(languages, F.col("of_lang").eqNullSafe(F.col("wider_lang"))).select(
        "of_lang", "of_source", *[_blended(F.col(f"{name}_limit"), F.col("rows"), F.col(f"{name}_wider")).alias(
            f"{name}_limit") for name in MEASURES])
    joined = measured.join(groups, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for name in MEASURES:
        # Only groups without a text that passes the base rules have no limits.
        within &= F.col(name) <= F.coalesce(f"{name}_limit", F.lit(float("inf")))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & within).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
