"""Document fingerprints from a locally consistent parse.

A text is parsed into phrases, the phrases' names into phrases again, and so on
until one name is left.  Where a phrase ends is decided by deterministic coin
tossing: each name is compared with the one before it, and the lowest bit in
which they differ becomes its label; after four rounds six labels are left, and
phrases start at the labels' local maxima.  A cut thus depends on a few names
around it only, so equal passages get equal phrases inside, wherever they stand.

The fingerprint holds the last name, which stands for the whole text, and a
sample of the phrase names by which two texts can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.windows import mixed
from sparkfold.sources.tables import read_table

# Phrases of the first level are as short as syllables, which all texts share; comparisons use those above.
LEAST_LEVEL = 2
# The sample keeps the least phrase name of each of so many classes, as 16 bits; 0 stands for none.
CLASSES = 64
# Characters that are parsed together; a longer text is parsed alone.
CHARACTERS_AT_ONCE = 1_000_000
# Ranges of ids for each shuffle partition.
RANGES_PER_PARTITION = 4

_NAME, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _tossed() -> np.ndarray:
    """The next label of each pair (label, label before it) of 7 bits, as table[label * 128 + before]."""
    label, before = np.divmod(np.arange(128 * 128), 128)
    differing = (label ^ before) & -(label ^ before)
    bit = np.log2(np.maximum(differing, 1)).astype(np.int64)
    return (2 * bit + (label >> bit & 1)).astype(np.uint8)


TOSSED = _tossed()


def _joined(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each stretch of names that begins at ``starts``."""
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    return mixed(np.add.reduceat(mixed(names * _NAME + place.astype(np.uint64) * _PLACE), starts) + _PLACE)


def parse_once(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of sequences laid end to end, and the index of each one's first name.

    ``firsts`` are the indexes at which the sequences begin; none is empty.
    """
    first = np.zeros(len(names), dtype=bool)
    first[firsts] = True
    # Runs of one name become a name of their own, so that neighbours differ.
    run = first.copy()
    run[1:] |= names[1:] != names[:-1]
    starts = np.flatnonzero(run)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    names, first = names[starts], first[starts]
    long = lengths > 1
    names[long] = mixed(names[long] * _PLACE + lengths[long])

    before = np.roll(names, 1)
    differing = names ^ before
    lowest = differing & (~differing + np.uint64(1))
    bit = np.bitwise_count(lowest - np.uint64(1)) & np.uint8(63)
    own = (names & np.uint64(1)).astype(np.uint8)
    labels = 2 * bit + (names >> bit & np.uint64(1)).astype(np.uint8)
    labels[first] = own[first]
    for _ in range(3):
        own = labels & 1
        labels = TOSSED[labels.astype(np.int64) * 128 + np.roll(labels, 1)]
        labels[first] = own[first]

    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    starts = np.flatnonzero(peak)
    return _joined(names, starts), np.flatnonzero(first[starts])


def parse(names: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Level by level (texts, phrase names of them end to end, their number in each text).

    ``lengths`` are the texts' lengths, none of them 0.  A text that has become
    one name is left out of the levels after that.
    """
    texts = np.arange(len(lengths))
    while len(texts):
        names, firsts = parse_once(names, np.cumsum(lengths) - lengths)
        lengths = np.diff(firsts, append=len(names))
        yield texts, names, lengths
        open_ = lengths > 1
        names = names[np.repeat(open_, lengths)]
        texts, lengths = texts[open_], lengths[open_]


def _sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(last name, sample of phrase names) of texts, none of them empty."""
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    whole = np.zeros(len(texts), dtype=np.uint64)
    least = np.full(len(texts) * CLASSES, np.iinfo(np.uint64).max)
    levels = parse(np.concatenate(codes).astype(np.uint64), np.array([len(c) for c in codes]))
    for level, (found, names, counts) in enumerate(levels, 1):
        closed = np.repeat(counts == 1, counts)
        whole[found[counts == 1]] = names[closed]
        chosen = closed | (level >= LEAST_LEVEL)
        names = mixed(names[chosen] * _PLACE)
        np.minimum.at(least, np.repeat(found, counts)[chosen] * CLASSES + (names >> np.uint64(58)).astype(np.int64),
                      names & np.uint64(2 ** 58 - 1))
    sample = (least % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    sample[least == np.iinfo(np.uint64).max] = 0
    return whole, sample.reshape(-1, CLASSES)


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text as hexadecimal digits: 16 for the whole text, 4 for each class of phrases.

    Equal texts have equal fingerprints.  A null or empty text has zeros only.
    """
    out = ["0" * (16 + 4 * CLASSES)] * len(texts)
    group: list[int] = []
    size = 0
    for i, text in enumerate([*texts, None]):
        if group and (i == len(texts) or size + len(text or "") > CHARACTERS_AT_ONCE):
            whole, sample = _sketches([texts[g] for g in group])
            for g, name, row in zip(group, whole.tolist(), sample.astype(">u2")):
                out[g] = f"{name:016x}{row.tobytes().hex()}"
            group, size = [], 0
        if text:
            group.append(i)
            size += len(text)
    return out


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """How alike the texts of two fingerprints are, pair by pair: about the share of phrases in common, 1 if equal."""
    a, b = (np.frombuffer(bytes.fromhex("".join(f[16:] for f in side)), ">u2").reshape(-1, CLASSES) for side in (left, right))
    held = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    overlap = ((a == b) & (a > 0)).sum(axis=1) / held
    equal = np.array([x == y for x, y in zip(left, right)], dtype=bool)
    return np.where(equal, 1.0, 2 * overlap / (1 + overlap))


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` added (or replaced)."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(texts.tolist()))

    return docs.withColumn("fingerprint", fingerprint(F.col(text)))


def likeness(left: Column, right: Column) -> Column:
    """How alike the texts of two fingerprint columns are, from 0 to 1."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likenesses(a.tolist(), b.tolist()))

    return compare(left, right)


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str, str]]]:
    """(doc_id, text, next text) of sorted rows; the rows lent to a range end it and are nobody's own."""
    waiting = None
    for batch in batches:
        found = []
        for part, lent, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            if waiting and waiting[0] == part:
                found.append((*waiting[1:], text or ""))
            waiting = None if lent else (part, doc, text or "")
        yield found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _with_next(batches):
        if not rows:
            continue
        docs, texts, following = zip(*rows)
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
        distinct = list(dict.fromkeys([*texts, *edited, *following]))
        known = dict(zip(distinct, fingerprint_texts(distinct)))
        own, changed, others = ([known[t] for t in side] for side in (texts, edited, following))
        yield pa.RecordBatch.from_arrays([
            pa.array(docs, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
            pa.array(own), pa.array(changed), pa.array(likenesses(own, changed)), pa.array(likenesses(own, others))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they and the next text are.

    The next document is the one with the next smaller doc_id, and after the
    smallest the largest.  The edited text has the second half (rounded down)
    replaced by as many characters from the start of the next text.  Rows that
    repeat a doc_id follow each other in order of their texts; rows without one
    come last; a null text counts as empty; a single row is its own next; an
    empty table gives an empty result.  Other columns are ignored.

    Texts move once, to ranges of ids.  The first text of each range also goes
    to the range before, whose last one it follows.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order.alias("place"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (partitions * RANGES_PER_PARTITION) for i in range(1, partitions * RANGES_PER_PARTITION)]
    edges = docs.select("doc_id").agg(F.percentile_approx(F.col("doc_id").cast("double"), shares, 10 * len(shares))).first()[0]
    splits = [float("-inf"), *sorted(set(edges or [0.0])), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    # As many rows as there are ranges.
    tops = ranged.groupBy("range").agg(F.max("place").alias("place")).orderBy("range").collect()
    if not tops:
        return spark.createDataFrame([], COMPARED)
    lent = spark.createDataFrame([(top["place"], tops[(i + 1) % len(tops)]["range"]) for i, top in enumerate(tops)],
                                 "place double, lent_to double")
    targets = F.array_compact(F.array("range", "lent_to"))
    placed = (ranged.join(F.broadcast(lent), "place", "left")
              .select(F.posexplode(targets).alias("lent", "range"), "doc_id", "text")
              .select("range", "lent", "doc_id", "text"))
    return (placed.repartition(partitions, "range")
            .sortWithinPartitions("range", "lent", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(_compare, COMPARED))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents compared with their edited texts and their next documents by fingerprint."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
