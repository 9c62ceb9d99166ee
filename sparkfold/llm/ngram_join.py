"""Near-duplicate texts by the Jaccard similarity of their word n-grams, with a size-aware join.

Texts are sets of distinct n-grams, ordered alike everywhere: rare n-grams
first.  Similar sets then share members among their first ones:

* Small (light) sets enumerate the pairs of their first members; similar ones
  have a pair in common.
* Large (heavy) sets, whose pairs would be too many, look up the inverted list
  of each first member.

The boundary is where enumerating pairs costs as much as scanning lists; sets
near it do both.  Texts that hold too many n-grams of their own cannot be
similar to anything and drop out before that.

All sets that meet under one pair or list are compared with the one of them
that has the least of its own, their leader.  Sets similar to it are linked
through it, so a large group of copies costs one comparison each.  In a small
group, whatever is not similar to the leader is compared with all others.  In a
large one such sets only meet

* sets similar to the leader if they are near enough to it themselves: the
  distances of two sets to a third differ by no more than their own distance;
* each other if they share a member among their first ones in an order that
  puts the leader's members last.  These groups get leaders of their own.

Comparisons run in blocks with a bounded number of sets on both sides.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import key_exchange, windows
from sparkfold.llm.components import connected_components
from sparkfold.session import scratch_path
from sparkfold.sources.tables import read_table

GRAM_WORDS = 5
SIMILAR_PERCENT = 80
# Sets are compared in pieces of about this many; groups of more are regrouped.
PIECE_SETS = 1024
FREQUENCIES = 1
# So many times the sets that miss their leader get new groups; then they are compared with each other.
REGROUPINGS = 3
# Large groups are cut into pieces of sets whose sizes differ by this factor at most.
SIZE_STEP = 1.02
# Shuffling one key costs about as much as scanning so many entries of an inverted list.
ENTRIES_PER_KEY = 2


class GramSets:
    """The distinct n-grams of each document of a group, sorted by document and identifier."""

    def __init__(self, table: pa.Table, words: int):
        self.corpus = windows.Corpus.of(table)
        data = self.corpus.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        self.corpus.data = data
        ids, edges = self.corpus.words()
        grams = windows.widen(ids, 1, words)
        starts = np.flatnonzero(windows.inside_documents(edges, words, len(ids))[:len(grams)])
        owner = np.searchsorted(edges, starts, side="right") - 1
        counts = np.diff(edges)
        short = np.flatnonzero((counts > 0) & (counts < words))
        # A text of fewer words is one n-gram: all its words.
        whole = np.array([windows.widen(ids[edges[i]:edges[i + 1]], 1, int(counts[i]))[0] ^ np.uint64(counts[i])
                          for i in short], dtype=np.uint64)
        grams, owner = np.concatenate([grams[starts], whole]), np.concatenate([owner, short])
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][:len(grams)]
        self.grams, self.owner = grams[new], owner[new]
        self.edges = np.searchsorted(self.owner, np.arange(len(self.corpus.doc_ids) + 1))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """(the group's distinct n-grams sorted, the place of each set's members among them)."""
        return np.unique(self.grams, return_inverse=True)


def _ask_frequencies(words: int, blocks: int, key: tuple, docs: pa.Table) -> pa.Table:
    return key_exchange.question(key[0].as_py(), blocks, FREQUENCIES, GramSets(docs, words).distinct()[0])


def count_groups(table: pa.Table) -> pa.Table:
    """For each key of a block, the binary magnitude of the number of groups that have it, in one byte."""
    _, at, counts = np.unique(key_exchange.column(table, "keys", np.uint32), return_inverse=True, return_counts=True)
    magnitude = (np.floor(np.log2(counts)).astype(np.uint8) + 1)[at]
    edges = np.r_[0, np.cumsum(table["n"].to_numpy())]
    return pa.table([*(table[c] for c in ("grp", "block", "level", "n")),
                     pa.array([magnitude[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                    schema=key_exchange.ARROW_ANSWERS)


def needed(size: int, percent: int) -> int:
    """The least number of members that a set of ``size`` shares with any similar set."""
    return -(-size * percent // 100)


def light_boundary(list_length: float, percent: int) -> int:
    """The largest set whose pairs of first members cost no more than scanning lists of this length.

    Each of m first members takes part in (m - 1) / 2 pairs of its own.
    """
    members = 1 + 2 * list_length / ENTRIES_PER_KEY
    return max(2, int((members - 2) * 100 / (100 - percent))) if percent < 100 else 2


SETS = ("doc_id long, n_shingles long, print binary, own long, lists double, first binary, shared binary")
ARROW_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print", pa.binary()), ("own", pa.int64()),
                        ("lists", pa.float64()), ("first", pa.binary()), ("shared", pa.binary())])


def _describe_sets(words: int, percent: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document's set: its size, fingerprint and, if it can be similar to another, its shared members.

    ``shared`` holds the members that other documents have too, in the common
    order, ``first`` the leading ones, ``own`` counts the others, ``lists`` is the mean binary magnitude of
    the lengths of the leading members' lists.
    """
    sets = GramSets(docs, words)
    distinct, at = sets.distinct()
    magnitude, alone = np.zeros(len(sets.grams), np.uint8), np.zeros(len(sets.grams), bool)
    if len(distinct):
        parts = sorted(zip(answers["block"].to_pylist(), answers["bits"].to_pylist()))
        groups = np.frombuffer(b"".join(p[1] for p in parts), np.uint8)
        magnitude = groups[at]
        alone = ((groups == 1) & (np.bincount(at, minlength=len(distinct)) == 1))[at]
    rows = []
    for i, doc in enumerate(sets.corpus.rows["doc_id"].to_pylist()):
        grams = sets.grams[sets.edges[i]:sets.edges[i + 1]]
        size = len(grams)
        if not size:
            rows.append((doc, 0, None, 0, None, None, None))
            continue
        own = alone[sets.edges[i]:sets.edges[i + 1]]
        n_own, spare = int(own.sum()), size - needed(size, percent)
        if n_own > spare or doc is None:
            rows.append((doc, size, None, n_own, None, None, None))
            continue
        a, b = windows.mixed(grams.copy()).sum(), np.bitwise_xor.reduce(windows.mixed(grams + np.uint64(size)))
        rank = magnitude[sets.edges[i]:sets.edges[i + 1]]
        order = np.lexsort((grams, rank, ~own))[n_own:]
        # One more than needed for lists, so that pairs find two members in common.
        first = order[:max(spare + 2 - n_own, 0)]
        lists = float(rank[first].mean()) if len(first) else None
        rows.append((doc, size, a.tobytes() + b.tobytes(), n_own, lists, grams[first].tobytes(), grams[order].tobytes()))
    columns = list(zip(*rows)) if rows else [[]] * len(ARROW_SETS)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_SETS)], schema=ARROW_SETS)


KEYS = "doc_id long, own long, keys array<long>"


def _enumerate_keys(percent: int, boundary: int, batches):
    """Pair keys of light sets and list keys of heavy ones; sets near the boundary give both."""
    for batch in batches:
        keys = []
        for size, own, first in zip(*(batch.column(c).to_pylist() for c in ("n_shingles", "own", "first"))):
            first = np.frombuffer(first, np.uint64)
            found = []
            if size <= boundary and len(first) > 1:
                a, b = np.triu_indices(len(first), 1)
                found.append(windows.mixed(first[a] * np.uint64(3) + first[b]))
            if 100 * size >= percent * boundary:
                # The last member only serves pairs.
                found.append(first[:size - needed(size, percent) + 1 - own])
            keys.append(np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("own"), pa.array(keys, pa.list_(pa.int64()))],
                                         names=["doc_id", "own", "keys"])


LED = "leader long, doc_id long, linked boolean, near boolean, keys array<long>"
ARROW_LED = pa.schema([("leader", pa.int64()), ("doc_id", pa.int64()), ("linked", pa.bool_()), ("near", pa.bool_()),
                       ("keys", pa.list_(pa.int64()))])


def _compare_with_leader(percent: int, regroup: bool, key: tuple, heads: pa.Table, members: pa.Table) -> pa.Table:
    """Whether each member of one piece is similar to the leader, or near enough to be similar to a set that is.

    ``heads`` has the leader's set, or several if its id has several texts.  With
    ``regroup`` the members of large groups that are not similar get new keys.
    """
    leader = key[0].as_py()
    members = members.filter(pc.not_equal(members["doc_id"], leader))
    if not heads.num_rows or not members.num_rows:
        return ARROW_LED.empty_table()
    sizes, own = members["n_shingles"].to_numpy(), members["own"].to_numpy()
    held = [np.frombuffer(m, np.uint64) for m in members["shared"].to_pylist()]
    edges = np.r_[0, np.cumsum([len(h) for h in held])]
    grams, owner = np.concatenate(held), np.repeat(np.arange(len(held)), np.diff(edges))
    linked, near, in_leader = np.zeros(len(held), bool), np.zeros(len(held), bool), np.zeros(len(grams), bool)
    for size, shared in zip(heads["n_shingles"].to_pylist(), heads["shared"].to_pylist()):
        inside = np.isin(grams, np.frombuffer(shared, np.uint64))
        common = np.bincount(owner[inside], minlength=len(held))
        union = sizes + size - common
        linked |= 100 * common >= percent * union
        near |= 100 * common >= (2 * percent - 100) * union
        in_leader |= inside
    keys: list[np.ndarray | None] = [None] * len(held)
    if regroup and heads["pieces"][0].as_py() > 1:
        salt = windows.mixed(np.array([leader], np.int64).view(np.uint64) + np.uint64(1))
        for i in np.flatnonzero(~linked):
            inside = in_leader[edges[i]:edges[i + 1]]
            first = np.concatenate([held[i][~inside], held[i][inside]])[:sizes[i] - needed(int(sizes[i]), percent) + 1 - own[i]]
            keys[i] = windows.mixed(first * np.uint64(3) + salt).view(np.int64)
    return pa.table([pa.array([leader] * len(held), pa.int64()), members["doc_id"], pa.array(linked), pa.array(near),
                     pa.array(keys, pa.list_(pa.int64()))], schema=ARROW_LED)


LINKS = "a long, b long"
ARROW_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _compare(percent: int, probes: pa.Table, members: pa.Table) -> pa.Table:
    """Compares each probe with the members of one block, by scanning the block's inverted lists.

    Only as many links are given as connect everything that is linked.
    """
    rows = []
    if probes.num_rows and members.num_rows:
        ids, sizes = members["doc_id"].to_numpy(), members["n_shingles"].to_numpy()
        held = [np.frombuffer(m, np.uint64) for m in members["shared"].to_pylist()]
        grams, owner = np.concatenate(held), np.repeat(np.arange(len(ids)), [len(h) for h in held])
        order = np.argsort(grams, kind="stable")
        grams, owner = grams[order], owner[order]
        part = np.arange(len(ids))
        for probe, size, shared in zip(*(probes[c].to_pylist() for c in ("doc_id", "n_shingles", "shared"))):
            shared = np.frombuffer(shared, np.uint64)
            a, b = np.searchsorted(grams, shared), np.searchsorted(grams, shared, side="right")
            lengths = b - a
            places = np.repeat(a - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            common = np.bincount(owner[places], minlength=len(ids))
            linked = 100 * common >= percent * (sizes + size - common)
            linked &= ids != probe
            # One link to each part of the block that earlier probes have joined; this one joins them all.
            joined, chosen = np.unique(np.where(linked, part, -1), return_index=True)
            joined, chosen = joined[joined >= 0], chosen[joined >= 0]
            if len(joined) > 1:
                part[np.isin(part, joined)] = joined[0]
            rows += zip(ids[chosen].tolist(), [probe] * len(chosen))
    columns = list(zip(*rows)) if rows else [[]] * 2
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, ARROW_LINKS)], schema=ARROW_LINKS)


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _pieces(rows: Column) -> Column:
    return F.ceil(rows / PIECE_SETS).cast("int")


def _links_in_blocks(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the ``probes`` and ``members`` (leader, doc_id, n_shingles, own) of each leader.

    Members of a large group are put together by size.  A probe skips those
    that are too large or too small for it, or have too few members that others
    have too.
    """
    content = sets.select("doc_id", "n_shingles", "shared")
    block = ["leader", "sizes"]
    large = members.groupBy("leader").count().where(F.col("count") > PIECE_SETS).select("leader", F.lit(True).alias("large"))
    members = members.join(large, "leader", "left").withColumn("sizes", F.when(
        F.col("large"), F.floor(F.log("n_shingles") / math.log(SIZE_STEP))).otherwise(0).cast("int"))
    bounds = members.groupBy(*block).agg(_pieces(F.count("*")).alias("parts"), F.min("n_shingles").alias("least"),
                                         F.max(F.col("n_shingles") - F.col("own")).alias("most_shared"))
    common = F.least(F.col("n_shingles") - F.col("own"), "most_shared")
    asking = probes.join(bounds, "leader").where(
        (100 + percent) * common >= percent * (F.col("n_shingles") + F.col("least"))).select(*block, "parts", "doc_id").distinct()
    asked = asking.groupBy(*block, "parts").agg(_pieces(F.count("*")).alias("probe_parts"))
    left = (asking.join(asked.drop("parts"), block).withColumn("probe_part", _part("probe_parts"))
            .select(*block, "probe_part", _every("parts").alias("part"), "doc_id").join(content, "doc_id"))
    right = (members.select(*block, "doc_id").distinct().join(asked, block).withColumn("part", _part("parts"))
             .select(*block, "part", _every("probe_parts").alias("probe_part"), "doc_id").join(content, "doc_id"))
    left = left.toDF(*left.columns)  # columns of their own, though both sides read the same sets
    run, key = partial(_compare, percent), [*block, "part", "probe_part"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(lambda a, b: run(a, b), LINKS)


def _links_of_groups(keyed: DataFrame, sets: DataFrame, percent: int, regroup: bool) -> tuple[DataFrame, DataFrame | None]:
    """Links between similar sets that share a key, and new keys for the sets of large groups that still need some."""
    spark = sets.sparkSession
    leaders = (keyed.groupBy("key").agg(F.min(F.struct("own", "doc_id")).alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("leader.doc_id").alias("leader")))
    table = scratch_path(spark, "leaders")
    keyed.join(leaders, "key").select("leader", "doc_id").distinct().write.parquet(table)
    under = spark.read.parquet(table)
    pieces = under.groupBy("leader").agg(_pieces(F.count("*")).alias("pieces"))
    content = sets.select("doc_id", "n_shingles", "own", "shared")
    members = under.join(pieces, "leader").withColumn("piece", _part("pieces")).select(
        "leader", "piece", "doc_id").join(content, "doc_id")
    heads = pieces.select("leader", "pieces", _every("pieces").alias("piece"), F.col("leader").alias("doc_id")).join(
        content, "doc_id")
    heads = heads.toDF(*heads.columns)
    run = partial(_compare_with_leader, percent, regroup)
    table = scratch_path(spark, "leader-links")
    heads.groupBy("leader", "piece").cogroup(members.groupBy("leader", "piece")).applyInArrow(
        lambda key, left, right: run(key, left, right), LED).write.parquet(table)
    led = spark.read.schema(LED).parquet(table).join(sets.select("doc_id", "n_shingles", "own"), "doc_id")
    missed, new_keys = ~F.col("linked"), F.col("keys").isNotNull()
    columns = ["leader", "doc_id", "n_shingles", "own"]
    # Sets with new keys find each other by them, and here only those that are similar to the leader.
    regrouped = led.where(new_keys).select("leader").distinct().withColumn("regrouped", F.lit(True))
    others = led.join(regrouped, "leader", "left").where(F.col("linked") | F.col("regrouped").isNull())
    probes = led.where(missed & (~new_keys | F.col("near")))
    table = scratch_path(spark, "links")
    _links_in_blocks(probes.select(columns), others.select(columns), sets, percent).unionByName(
        led.where("linked").select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))).write.parquet(table)
    again = led.where(new_keys).select("doc_id", "own", F.explode("keys").alias("key"))
    return spark.read.schema(LINKS).parquet(table), None if again.isEmpty() else again


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) between similar sets of ``sets``, enough to connect every pair of similar ones."""
    lists = 2 ** (sets.agg(F.avg("lists")).first()[0] or 0)
    boundary = light_boundary(lists, percent)
    keyed = sets.select("doc_id", "own", "n_shingles", "first").mapInArrow(
        partial(_enumerate_keys, percent, boundary), KEYS).select("doc_id", "own", F.explode("keys").alias("key"))
    links, rounds = None, 0
    while keyed is not None:
        found, keyed = _links_of_groups(keyed, sets, percent, rounds < REGROUPINGS)
        links, rounds = found if links is None else links.unionByName(found), rounds + 1
    return links


def near_duplicates(docs: DataFrame, words: int = GRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    A text's words are cut at ASCII white space, A-Z lower-cased.  Its set is
    that of its distinct runs of ``words`` words, or all its words as one run if
    it has fewer.  Two texts are linked when their sets' intersection is at least
    ``percent`` per cent of their union; component_id is the smallest doc_id that
    links lead to, the text's own included.  Texts without words (null too) and
    rows with a null doc_id are linked with nothing.  Repeated rows give repeated
    rows; if their texts differ, the links of either count for the doc_id.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows, blocks = key_exchange.in_groups(docs)
    groups = rows.groupBy("grp")
    ask, describe = partial(_ask_frequencies, words, blocks), partial(_describe_sets, words, percent)
    answers = key_exchange.ask(groups.applyInArrow(lambda key, texts: ask(key, texts), key_exchange.QUESTIONS), count_groups)
    table = scratch_path(spark, "gram-sets")
    groups.cogroup(answers.groupBy("grp")).applyInArrow(
        lambda texts, given: describe(texts, given), SETS).write.parquet(table)
    sets = spark.read.schema(SETS).parquet(table)
    # Equal sets are one class, known by its smallest document.
    linkable = sets.where("print is not null")
    classes = linkable.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("head"))
    of_heads = scratch_path(spark, "distinct-sets")
    linkable.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").write.parquet(of_heads)
    found = (sets.select("doc_id", "n_shingles", "print").join(classes, ["print", "n_shingles"], "left")
             .select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")))
    # Different texts of one doc_id may belong to different classes, which the doc_id then links.
    several = found.groupBy("doc_id").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low < high")
    by_id = found.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    components = connected_components(_links(spark.read.schema(SETS).parquet(of_heads), percent).unionByName(by_id))
    return found.join(components, F.col("head") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "head").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
