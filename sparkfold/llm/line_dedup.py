"""Deleting runs of lines that an earlier document or place already has.

Each text is a sequence of line identifiers.  Its suffixes are named by prefix
doubling, one Spark round a length: suffixes that share a name share that many
lines and form an interval of the suffix array with that common prefix.  Only
they go on to the next round, where the name of 2n lines is made from the names
of n lines here and n lines further on; most suffixes leave after the first.
Of each interval the first suffix stays and the shared lines of the others go;
overlapping intervals together delete whole maximal runs.  Doubling stops at
the shortest run that counts, as longer runs consist of such runs.  Short lines
repeat by chance, so they only count in runs; a long line is a run by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

RUN_LINES = 2
# A line of so many words, cut at white space, counts alone; word sequences of this length count as repeated too.
LONG_LINE_WORDS = 13
# No task gets much more than one of so many parts of the repeated suffixes for a single name.
PARTS = 1000
# Tells a suffix from all others: its text and the number of lines with a word before it.
ROW = ("doc_id", "text_id")
SUFFIX = (*ROW, "start")


def _has_words(line: Column, least: int) -> Column:
    return line.rlike(rf"\A\s*+(?:\S++\s++){{{least - 1}}}\S")


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` from a table in the shared folder, so that a lost executor repeats no earlier round."""
    table = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(table)
    return rows.sparkSession.read.parquet(table)


def _line_suffixes(docs: DataFrame, long_line_words: int) -> DataFrame:
    """Every suffix, named by its first line; ``places`` are the places of the named lines in the text."""
    lines = _written(docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.when(line.rlike(r"\S"), F.struct(
            i.alias("at"), F.xxhash64(line).alias("name"), _has_words(line, long_line_words).alias("long")))),
        lambda x: x.isNotNull()).alias("lines")), "lines")
    return lines.select(*ROW, F.posexplode("lines").alias("start", "line")).select(
        *SUFFIX, "line.name", "line.long", F.array("line.at").alias("places"))


def _in_intervals(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose name is found elsewhere too; ``later`` unless theirs is the first place."""
    # One row per name and task is shuffled, however many texts hold a run.
    first = _written(suffixes.groupBy("name").agg(F.count("*").alias("copies"), F.min(F.struct(*SUFFIX)).alias("first"))
                     .where(F.col("copies") > 1), "intervals")
    # Larger intervals are dealt in parts; there are fewer of them than PARTS, so they can be broadcast.
    most = F.lit(max(1, (first.agg(F.sum("copies")).first()[0] or 0) // PARTS))
    parts = F.ceil(F.col("copies") / most)
    large = first.where(F.col("copies") > most).select("name", parts.alias("parts"))
    dealt = suffixes.join(F.broadcast(large), "name", "left").withColumn(
        "part", F.pmod(F.xxhash64(*SUFFIX), F.coalesce("parts", F.lit(1)))).drop("parts")
    first = first.select("name", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.when(
        F.col("copies") > most, parts - 1).otherwise(0))).alias("part"))
    return _written(dealt.join(first, ["name", "part"]).withColumn("later", F.struct(*SUFFIX) != F.col("first"))
                    .drop("first", "part"), "suffixes")


def _extended(suffixes: DataFrame, step: int) -> DataFrame:
    """The suffixes named by their own lines and those of the suffix ``step`` lines further on, where both are left."""
    # Rows that repeat a text would multiply from round to round.
    further = suffixes.select(*ROW, (F.col("start") - step).alias("start"), F.col("name").alias("next"),
                              F.col("places").alias("more")).dropDuplicates([*SUFFIX])
    return suffixes.join(further, [*SUFFIX]).select(
        *SUFFIX, F.xxhash64("name", "next").alias("name"), F.array_union("places", "more").alias("places"))


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """(doc_id, text_id, gone): the places, from 0, of the lines in later copies of repeated runs.

    ``text_id`` is a hash of the text, which tells rows of one doc_id apart.
    Lines without a word are passed over: they neither join nor break a run.
    """
    shared, length = _in_intervals(_line_suffixes(docs, long_line_words)), 1
    alone = shared.where("later and long").select(*ROW, "places")
    while length < run_lines:
        step = min(length, run_lines - length)
        shared = _in_intervals(_extended(shared, step))
        length += step
    later = shared.where("later").select(*ROW, "places").unionByName(alone)
    return later.select(*ROW, F.explode("places").alias("place")).groupBy(*ROW).agg(F.collect_set("place").alias("gone"))


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES,
                          long_line_words: int = LONG_LINE_WORDS) -> DataFrame:
    """``docs`` without later copies of runs of ``run_lines`` or more lines; adds n_lines and n_removed.

    A line of ``long_line_words`` or more words goes wherever it repeats, alone too.

    The copy in the smallest doc_id, and there the first, stays.  A null text
    stays null and has no lines; a null doc_id is left as it is.  Rows
    that repeat both doc_id and text count as one and are cut alike; other rows
    of one doc_id are texts of their own.  All other columns are kept, but for
    any named n_lines or n_removed, and an empty table gives an empty result.
    """
    gone = repeated_lines(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text"), run_lines,
                          long_line_words)
    gone = gone.select(F.col("doc_id").alias("_gone_id"), F.col("text_id").alias("_gone_text"), F.col("gone").alias("_gone"))
    lines = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone"),
                       lambda i: F.get("_lines", i))
    joined = docs.join(gone, (docs["doc_id"] == gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_text"]),
                       "left").withColumn("_lines", lines)
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.col("_gone")), F.lit(0)).cast("long").alias("n_removed"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated runs of lines and repeated long lines."""
    kept = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
