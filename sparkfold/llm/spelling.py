"""Groups of spelling variants by a search for words that differ in one character.

Two such words share the first or the last half of either one.  So every word is
sent to the words that hold its first half in front, and to those that hold its
last half at the end; there the half is matched exactly and extended across the
other one, allowing one error.  The words of a task stand end to end in an
index of their sorted suffixes: a piece of text is an interval of suffix ranks,
and one more character in front of it narrows the interval by two searches in a
sorted array.  First halves are searched the same way in words written backwards.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

# So many words that hold the same half stand in one index; more are dealt to several.
WORDS_PER_GROUP = 20_000
# Words that one task indexes, about.
WORDS_PER_TASK = 50_000
# A form is at least so many times as frequent as its variant.
FORM_RATIO = 10

FOUND = "word string, n_near long, form_n long, form string"


@dataclass
class SuffixIndex:
    """Suffix ranks of words laid end to end, each behind a delimiter smaller than all characters.

    Equal suffixes are ranked in order of their words.  The suffixes of rank
    below the number of words are the empty ones, so words a to b start from
    the interval (a, b).
    """

    steps: np.ndarray
    before: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray, lengths: np.ndarray) -> SuffixIndex:
        """The index of words given as character numbers (from 1) end to end."""
        words, total = len(lengths), len(letters) + len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(total, dtype=np.int64)
        inside = np.ones(total, dtype=bool)
        inside[ends] = False
        text[inside] = letters
        # Ranks by ever longer prefixes; a delimiter ranks by its word, which settles all ties.
        ranks = text + words
        ranks[ends] = np.arange(words)
        length, distinct = 1, 0
        while distinct < total:
            following = np.zeros(total, dtype=np.int64)
            following[:-length] = ranks[length:]
            keys = ranks * (max(total, int(ranks.max())) + 1) + following
            rows = np.argsort(keys, kind="stable")
            new = np.concatenate([[False], keys[rows[1:]] != keys[rows[:-1]]])
            ranks = np.empty(total, dtype=np.int64)
            ranks[rows] = np.cumsum(new)
            distinct, length = int(new.sum()) + 1, 2 * length
        before = np.roll(text, 1)[rows]
        starts = np.concatenate([[0], ends[:-1] + 1])
        # Whole words in order of their ranks.
        order = np.argsort(ranks[starts])
        return cls(np.sort(before * total + np.arange(total)), before, order)

    def narrowed(self, letter: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """The edge of the interval whose text has ``letter`` in front."""
        return np.searchsorted(self.steps, letter * len(self.steps) + edge)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval number, letter) of all letters in front of the texts of disjoint intervals."""
        sizes = high - low
        number = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        letters = self.before[rows]
        width = int(self.before.max()) + 1
        return np.divmod(np.unique((number * width + letters)[letters > 0]), width)


@dataclass
class Matches:
    """Searches under way: the word searched for, how many of its letters are matched, and the interval."""

    query: np.ndarray
    matched: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, chosen: np.ndarray) -> Matches:
        return Matches(self.query[chosen], self.matched[chosen], self.low[chosen], self.high[chosen])

    def joined(self, *others: Matches) -> Matches:
        return Matches(*(np.concatenate([getattr(m, name) for m in (self, *others)])
                         for name in ("query", "matched", "low", "high")))

    def extended(self, index: SuffixIndex, letter: np.ndarray, by: int = 1) -> Matches:
        """The matches that go on with ``letter``, which counts as ``by`` letters of the word searched for."""
        found = Matches(self.query, self.matched + by, index.narrowed(letter, self.low), index.narrowed(letter, self.high))
        return found.where(found.low < found.high)


def one_error_matches(index: SuffixIndex, queries: np.ndarray, begins: np.ndarray, lengths: np.ndarray,
                      halves: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for all words one error away from a query, the error not in its last ``halves`` letters.

    ``queries`` are letters end to end, each word's from ``begins`` on; ``low``
    and ``high`` give the words of the index that a query is compared with.
    """
    def wanted(m: Matches) -> np.ndarray:
        return queries[begins[m.query] + lengths[m.query] - 1 - m.matched]

    exact = Matches(np.arange(len(begins)), np.zeros(len(begins), dtype=np.int64), low, high)
    wrong = exact.where(np.zeros(len(begins), dtype=bool))
    found = [np.empty(0, dtype=np.int64)]
    while len(exact.query) or len(wrong.query):
        done = wrong.matched == lengths[wrong.query]
        whole = wrong.where(done).extended(index, np.zeros(int(done.sum()), dtype=np.int64))
        found.append(whole.query * len(index.order) + whole.low)
        wrong = wrong.where(~done)
        wrong = wrong.extended(index, wanted(wrong))

        open_ = exact.where(exact.matched >= halves[exact.query])
        if len(open_.query):
            # Searches that stand at the same text share the letters in front of it.
            width = len(index.steps) + 1
            places, at = np.unique(open_.low * width + open_.high, return_inverse=True)
            number, letters = index.extensions(*np.divmod(places, width))
            firsts = np.searchsorted(number, np.arange(len(places) + 1))
            counts = np.diff(firsts)[at]
            branch = open_.where(np.repeat(np.arange(len(at)), counts))
            offset = np.arange(len(branch.query)) - np.repeat(np.cumsum(counts) - counts, counts)
            letter = letters[np.repeat(firsts[at], counts) + offset]
            left = open_.matched < lengths[open_.query]
            missing = open_.where(left)
            inside = branch.matched < lengths[branch.query]
            replaced = branch.where(inside)
            other = letter[inside] != wanted(replaced)
            wrong = wrong.joined(replace(missing, matched=missing.matched + 1), branch.extended(index, letter, by=0),
                                 replaced.where(other).extended(index, letter[inside][other]))
        exact = exact.where(exact.matched < lengths[exact.query])
        exact = exact.extended(index, wanted(exact))
    query, rank = np.divmod(np.unique(np.concatenate(found)), max(1, len(index.order)))
    return query, index.order[rank]


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return text, np.array([len(w) for w in words], dtype=np.int64)


def _search(table: pa.Table) -> pa.Table:
    """Near words of the searching rows of one task among its indexed rows: their number and the best form."""
    table = table.sort_by([("group", "ascending"), ("word", "ascending")])
    searching = table["searching"].to_numpy()
    indexed, asking = table.filter(pa.array(~searching)), table.filter(pa.array(searching))
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
    if not indexed.num_rows or not asking.num_rows:
        return schema.empty_table()
    backwards = asking["backwards"][0].as_py()

    def spelled(part: pa.Table) -> list[str]:
        return [w[::-1] for w in part["word"].to_pylist()] if backwards else part["word"].to_pylist()

    (own, own_lengths), (sought, lengths) = _letters(spelled(indexed)), _letters(spelled(asking))
    known, numbers = np.unique(np.concatenate([own, sought]), return_inverse=True)
    index = SuffixIndex.of(numbers[:len(own)] + 1, own_lengths)
    groups = indexed["group"].to_numpy()
    low, high = (np.searchsorted(groups, asking["group"].to_numpy(), side) for side in ("left", "right"))
    query, word = one_error_matches(index, numbers[len(own):] + 1, np.cumsum(lengths) - lengths, lengths,
                                    asking["half"].to_numpy().astype(np.int64), low, high)
    words, n, asked = indexed["word"].to_pylist(), indexed["n"].to_numpy(), asking["word"].to_pylist()
    if backwards:
        # Words that share the last half too were found from there.
        new = np.array([not words[w].endswith(asked[q][len(asked[q]) // 2:]) for q, w in zip(query, word)], dtype=bool)
        query, word = query[new], word[new]
    enough = n[word] >= FORM_RATIO * asking["n"].to_numpy()[query]
    # In a group the words stand in order, so the first of the largest is the smallest.
    order = np.lexsort((word, -n[word], query))
    first, counts = np.unique(query[order], return_index=True, return_counts=True)[1:]
    best = order[first]
    return pa.table([pa.array([asked[q] for q in query[best]], pa.string()), pa.array(counts),
                     pa.array(n[word[best]], mask=~enough[best]),
                     pa.array([words[w] if e else None for w, e in zip(word[best], enough[best])], pa.string())], schema=schema)


def _half_rows(words: DataFrame, backwards: bool) -> DataFrame:
    """Each word as one that searches by its half, and as one found by the halves of words about as long.

    A word of n letters has a first half of n // 2 and a last one of the rest;
    one letter more or less changes these by at most one.
    """
    length = F.char_length("word")

    def half(n: Column) -> Column:
        return F.floor(n / 2) if backwards else F.ceil(n / 2)

    def key(size: Column) -> Column:
        piece = F.left(F.col("word"), size) if backwards else F.right(F.col("word"), size)
        return F.concat(size.cast("string"), F.lit(":"), piece)

    sizes = F.array_distinct(F.array(half(length - 1), half(length), half(length + 1)))
    both = F.concat(F.array(F.struct(half(length).cast("int").alias("half"), F.lit(True).alias("searching"))),
                    F.transform(sizes, lambda s: F.struct(s.cast("int").alias("half"), F.lit(False).alias("searching"))))
    rows = words.select("word", "n", F.explode(both).alias("row")).select("word", "n", "row.*")
    return rows.select("*", key(F.col("half")).alias("key"), F.lit(backwards).alias("backwards"))


def _written(rows: DataFrame) -> DataFrame:
    table = scratch_path(rows.sparkSession, "spelling")
    rows.write.parquet(table)
    return rows.sparkSession.read.parquet(table)


def near_words(words: DataFrame, words_per_group: int = WORDS_PER_GROUP, words_per_task: int = WORDS_PER_TASK) -> DataFrame:
    """(word, n, n_near, form_n, form) of ``words`` (word, n), whose words are distinct.

    ``n_near`` counts the words that differ in exactly one inserted, deleted or
    replaced character.  ``form`` is the most frequent of them (of equals the
    smallest) if it is at least ten times as frequent, else null.
    """
    tasks = max(1, -(-3 * words.count() // words_per_task))
    rows = _half_rows(words, False).unionByName(_half_rows(words, True))
    # Halves that very many words hold are indexed in several parts, and searched in each.
    frequent = _written(rows.where("not searching").groupBy("backwards", "key").count()
                        .where(F.col("count") > words_per_group)
                        .select("backwards", "key", F.ceil(F.col("count") / words_per_group).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own_part = F.pmod(F.xxhash64("word"), parts).cast("int")
    dealt = rows.join(frequent, ["backwards", "key"], "left").withColumn("part", F.explode(
        F.when(F.col("searching"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own_part))))
    placed = dealt.select("word", "n", "half", "searching", "backwards", F.xxhash64("key", "part").alias("group"))
    found = (placed.groupBy("backwards", F.pmod("group", F.lit(tasks)).alias("task"))
             .applyInArrow(_search, FOUND))
    every = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast("long").alias("form_n"),
                         F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form_n").isNotNull(), F.struct((-F.col("form_n")).alias("least"), F.col("form"))))
    return (every.unionByName(found.withColumn("n", F.lit(None).cast("long"))).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.least")).alias("form_n"), F.col("best.form").alias("form")))


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n): ``near_words`` with the end of each word's chain of forms.

    Chains at least double their reach each round, and a form is ten times as
    frequent as its variant, so a few rounds suffice at any size.
    """
    found = _written(near_words(words))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = _written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = stepped.select("word", "root")
        if stepped.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


RUN = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# One in so many words of a document loses a letter, so that variants can be told from their forms.
DELETED_OF = 31


def document_words(docs: DataFrame) -> DataFrame:
    """(word, n): the words of seven letters or more in ``docs``, found at least twice.

    Only A to Z are lower-cased.  A checksum of doc_id and word decides which
    words lose a letter, and which one.  Null texts hold no words.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc"),
                       F.explode(F.regexp_extract_all("text", F.lit(f"({RUN}{{{LEAST_LETTERS},}})"))).alias("run"))
    lowered = runs.select("doc", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("run"))
    checked = lowered.select("run", F.crc32(F.concat("doc", F.lit(":"), "run").cast("binary")).alias("h"))
    cut = (F.col("h") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring(F.col("run"), F.lit(1), cut), F.substring(F.col("run"), cut + 2, F.char_length("run")))
    words = checked.select(F.when(F.col("h") % DELETED_OF == 0, shorter).otherwise(F.col("run")).alias("word"))
    return (words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their near words, forms and roots."""
    return group_variants(_written(document_words(read_table(spark, data_dir, "documents"))))
