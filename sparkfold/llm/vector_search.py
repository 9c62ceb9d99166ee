"""Nearest neighbours by largest inner product, from randomly rotated one-bit codes.

Each vector is padded with zeros, rotated at random and kept as the signs of
its coordinates, packed into bits, with two scalars: one turns the signs' inner
product with a query into an estimate of the vector's own, the other is the
estimate's standard error, which falls with the number of bits.

Only codes and scalars are sent to the search, where every block of queries
meets every block of codes in some task.  They meet twice: first for each query's
k-th best estimate over all codes, then for the vectors whose estimate and error
bound reach it.  Just these are fetched and scored exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.sources.tables import read_table

NEIGHBOURS = 20
QUERY_STEP = 20
ROTATION_SEED = 7
# Bits of a code, or one for each component if a vector has more.
CODE_BITS = 1024
# Codes and queries that meet in one task.
CODES_PER_BLOCK = 16384
QUERIES_PER_BLOCK = 2048
# Codes unpacked at once, and queries whose estimates a task holds at once.
UNPACKED_AT_ONCE = 2048
QUERIES_AT_ONCE = 128
# Estimates whose error would have to exceed so many standard errors are not reranked.
ERROR_DEVIATIONS = 2.0

CODES = "vec_id long, bits binary, scale double, error double"
BEST = pa.schema([("query_id", pa.int64()), ("estimate", pa.float64())])
LIKELY = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64())])
SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def rotation(size: int, bits: int, seed: int = ROTATION_SEED) -> np.ndarray:
    """The first ``size`` rows of a random orthogonal matrix: it pads vectors to ``bits`` components and turns them."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))
    return (q * np.sign(np.diag(r))).T


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [c.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in chunks]
    return np.concatenate(flat or [np.empty(0)]).reshape(-1, size)


def _encode(size: int, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of vectors: packed signs, the scale of their estimates and its standard error for a query of length 1."""
    turn = rotation(size, bits)
    for batch in batches:
        vectors = _matrix(batch["embedding"], size)
        turned = vectors @ turn
        lengths = np.linalg.norm(vectors, axis=1)
        # The cosine between a vector and its own code.
        own = np.abs(turned).sum(axis=1) / (lengths * np.sqrt(bits))
        packed = np.packbits(turned > 0, axis=1)
        yield pa.record_batch([
            batch["vec_id"], pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(lengths / (own * np.sqrt(bits))),
            pa.array(lengths * np.sqrt(np.maximum(1 - own ** 2, 0)) / (own * np.sqrt(max(bits - 1, 1))))],
            names=["vec_id", "bits", "scale", "error"])


def _estimates(size: int, bits: int, left: pa.Table, right: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Estimated inner products of some queries of a block, each scaled to length 1, with all codes of another.

    A query's estimate for itself is minus infinity.
    """
    query_ids, code_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    queries = _matrix(left["embedding"], size)
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    packed = np.frombuffer(b"".join(right["bits"].to_pylist()), np.uint8).reshape(len(code_ids), -1)
    # Signs turned back once serve all queries, which then need not be turned.
    back = rotation(size, bits).T.astype(np.float32)
    codes = np.concatenate([
        (np.unpackbits(packed[i:i + UNPACKED_AT_ONCE], axis=1).astype(np.float32) * 2 - 1) @ back
        for i in range(0, len(packed), UNPACKED_AT_ONCE)]).astype(np.float64) * right["scale"].to_numpy()[:, None]
    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
        at = slice(start, start + QUERIES_AT_ONCE)
        estimates = queries[at] @ codes.T
        estimates[query_ids[at, None] == code_ids] = -np.inf
        yield at, estimates


def _best_in_block(k: int, size: int, bits: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """The k best estimates in one block of codes, for each query of one block."""
    if not left.num_rows or not right.num_rows:
        return BEST.empty_table()
    ids, out = left["vec_id"].to_numpy(), []
    for at, estimates in _estimates(size, bits, left, right):
        best = np.partition(estimates, -k, axis=1)[:, -k:] if estimates.shape[1] > k else estimates
        out.append((np.repeat(ids[at], best.shape[1]), best.ravel()))
    return pa.table([np.concatenate(c) for c in zip(*out)], schema=BEST)


def _likely_in_block(size: int, bits: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """The vectors of one block of codes that may reach the floor, for each query of one block."""
    if not left.num_rows or not right.num_rows:
        return LIKELY.empty_table()
    query_ids, code_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    floors, margin = left["floor"].to_numpy(), ERROR_DEVIATIONS * right["error"].to_numpy()
    out = []
    for at, estimates in _estimates(size, bits, left, right):
        query, code = np.nonzero((estimates + margin >= floors[at, None]) & (estimates > -np.inf))
        out.append((query_ids[at][query], code_ids[code]))
    return pa.table([np.concatenate(c) for c in zip(*out)], schema=LIKELY)


def _score(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact inner products; einsum sums each row alike, whatever else is there, so scores repeat exactly."""
    for batch in batches:
        products = np.einsum("ij,ij->i", _matrix(batch["query"], size), _matrix(batch["embedding"], size))
        yield pa.record_batch([batch["query_id"], batch["vec_id"], pa.array(products)], schema=SCORES)


def _usable(table: DataFrame, size: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & finite
                   & F.exists("embedding", lambda x: x != 0)))


def _first_copies(vectors: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest ids of each distinct vector.

    Equal vectors tie in every search, where the smaller ids win, so no more of
    them are ever needed.  Spark sets the others aside before the shuffle.
    """
    copy = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return vectors.withColumn("copy", copy).where(F.col("copy") <= count).drop("copy").dropDuplicates()


def likely_neighbours(vectors: DataFrame, queries: DataFrame, size: int, k: int = NEIGHBOURS,
                      codes_per_block: int = CODES_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """(query_id, vec_id): the pairs worth an exact score, chosen from codes alone.

    A pair is chosen if its estimate and error bound together reach the query's
    k-th best estimate.  Both tables hold usable vectors of ``size`` components.
    """
    bits = -(-max(size, CODE_BITS) // 8) * 8
    code_blocks = max(1, -(-vectors.count() // codes_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))

    def blocks(own: str, count: int, other: str, others: int) -> list:
        return [F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    codes = vectors.mapInArrow(partial(_encode, size, bits), CODES).select(
        "*", *blocks("c", code_blocks, "q", query_blocks)).groupBy("q", "c")
    asked = queries.select("*", *blocks("q", query_blocks, "c", code_blocks))
    best = asked.groupBy("q", "c").cogroup(codes).applyInArrow(
        partial(_best_in_block, k, size, bits), "query_id long, estimate double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("estimate")))
    # With fewer than k estimates the floor is minus infinity, so all are kept.
    floors = best.withColumn("place", place).where(F.col("place") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("estimate")).otherwise(float("-inf")).alias("floor"))
    reaching = asked.join(floors, asked["vec_id"] == floors["query_id"]).drop("query_id").groupBy("q", "c").cogroup(
        codes).applyInArrow(partial(_likely_in_block, size, bits), "query_id long, vec_id long")
    return reaching.distinct()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       codes_per_block: int = CODES_PER_BLOCK,
                       queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of largest inner product.

    Both tables have vec_id and embedding.  A query's own id is no neighbour of
    its own.  Ties go to the smaller vec_id.  Vectors that are null, zero, of
    another size than most others, or hold null or non-finite components take
    no part; with none left the result is empty.  Repeated rows of one id count
    once per distinct vector, and other columns are ignored.
    """
    sizes = (vectors.select(F.size("embedding").alias("size")).where("size > 0")
             .groupBy("size").count().orderBy(F.desc("count"), "size").first())
    spark = vectors.sparkSession
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = sizes["size"]
    # One more than k, as a query is not among its own neighbours.
    vectors, queries = _first_copies(_usable(vectors, size), k + 1), _usable(queries, size).dropDuplicates()
    pairs = likely_neighbours(vectors, queries, size, k, codes_per_block, queries_per_block)
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    found = pairs.join(asked, "query_id").join(vectors, "vec_id").select(
        "query_id", "vec_id", "query", "embedding").mapInArrow(partial(_score, size), "query_id long, vec_id long, score double")
    # Spark keeps only the first k of each query in every task before it shuffles them.
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
