"""The short-text chain applied to the shared document collection at scale.

Documents are long (up to tens of thousands of words) and multilingual; the
chain is the same as for tweets (lower-case, strip Unicode punctuation, ASCII
word split, English stop words).  Each document is tokenised where it is
read, whole, with no shuffle; the output is one row per kept token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import text_tokens
from sparkfold.operators import text
from sparkfold.plans.tweets import STOP_WORDS_SQL_LIST
from sparkfold.sources import tables


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, position, token for every kept token of every document (NULL text: none)."""
    docs = tables.documents(spark, data_dir).where(F.col("text").isNotNull())
    toks = docs.select("doc_id", text_tokens("text").alias("tokens"))
    return text.token_rows(toks, "doc_id")


DOCUMENT_TOKENS_SQL = (
    "WITH k AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(regexp_replace("
    "lower(text), '\\pP', '', 'g')), '[^a-zA-Z0-9_]'), "
    f"lambda t: t <> '' AND NOT list_contains([{STOP_WORDS_SQL_LIST}], lower(t))) AS toks "
    "FROM documents WHERE text IS NOT NULL)\n"
    "SELECT doc_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, "
    "unnest(toks) AS token FROM k")
