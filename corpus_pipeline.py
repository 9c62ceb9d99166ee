"""From raw documents to packed training sequences, in five stages.

Toxic documents go first; then repeated runs of lines, near-duplicate
documents and repeated word sequences, each judged on what the stage before
kept; what remains is packed.  Every stage but the last returns the columns of
``documents``.  ``run`` writes each stage's result to the shared folder, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import line_dedup, ngram_join, packing, substring_dedup, toxicity
from sparkfold.llm.bpe import tokenizer_file
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

# Stands for a missing doc_id in joins.
NO_ID = 2 ** 63 - 1


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is not scored as toxic; texts that are null or empty stay."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of runs of lines; those that lose every line go."""
    kept = line_dedup.remove_repeated_lines(docs.select("doc_id", "text", _others(docs)))
    return _restored(kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that repeat both doc_id and text stay once.  Different texts of one
    doc_id are one document, which stays or goes as a whole; rows without a
    doc_id are linked with nothing and stay.
    """
    copies = ngram_join.near_duplicates(docs).where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without word sequences of earlier ones; those that lose every word go."""
    # A row is known by its id and a hash of its text; one that is there twice comes back twice.
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id")
    kept = (substring_dedup.remove_repeated_windows(docs, keep_layout=True)
            .where("n_removed < n_words or n_words = 0")
            .select(row_id, "text_id", F.col("kept").alias("text")).dropDuplicates(["_id", "text_id"]))
    return _restored(docs.select(_others(docs), row_id, F.xxhash64("text").alias("text_id")).join(kept, ["_id", "text_id"]), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(packing.BYTE_BPE_FILE))


def _others(docs: DataFrame) -> Column:
    """All columns but the text in one, so that none clashes with a stage's own."""
    return F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("others")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``others`` and the new ``text``, whose length replaces n_chars."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select([new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        table = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(table)
        docs = spark.read.parquet(table)
    return STAGES[-1][1](spark, docs, data_dir)
