"""The nearest row that is clearly better in some measure, without comparing all pairs.

Places are put into blocks of about a thousand that lie near each other and have
similar measures.  A row looks into the most promising block first, then into
a few near ones, then into every other block whose box may still hold a clearly
nearer match, so it meets few blocks, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import scratch_path

PLACES_A_BLOCK = 1000
# Places from which the borders of the blocks are chosen; every place is put into a block.
SAMPLE = 200_000
# Blocks that a row looks into before it asks which others are left.
NEAR_BLOCKS = 6
# Rows that look into one block in one task, and distances that a task holds at once.
ROWS_A_GROUP, AT_ONCE = 100_000, 2_000_000


def _borders(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """Column and value at which each inner node of a binary tree cuts the points in halves, level by level."""
    borders, level = [], [points]
    for _ in range(depth):
        halves = []
        for held in level:
            column = int(np.argmax(np.ptp(held, axis=0))) if len(held) else 0
            values = held[:, column]
            cut = np.median(values) if len(held) else np.inf
            if len(held) and cut == values.max() > values.min():
                cut = values[values < cut].max()
            borders.append((column, float(cut)))
            halves += [held[values <= cut], held[values > cut]]
        level = halves
    return borders


def _number(borders: list[tuple[int, float]], depth: int, scale: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the block of each row, whose first columns are those of the borders."""
    column, cut = (np.array(part) for part in zip(*borders)) if borders else (None, None)
    for rows in batches:
        points, node = rows.iloc[:, :len(scale)].to_numpy(float) * scale, np.zeros(len(rows), int)
        for _ in range(depth):
            node = 2 * node + 1 + (points[np.arange(len(rows)), column[node]] > cut[node])
        yield rows.assign(_block=node)


def _ask(boxes: pd.DataFrame, ratio: float, tolerance: float, turn: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row once for every block that it looks into in this turn."""
    low, high, top = (np.stack(boxes[c]) for c in ("low", "high", "top"))
    names, size = boxes["_block"].to_numpy(), low.shape[1]
    for batch in batches:
        for start in range(0, len(batch), step := max(AT_ONCE // len(boxes), 1)):
            rows = batch.iloc[start:start + step]
            own = rows["_own"].to_numpy()[:, None]
            gap, known = np.zeros((2, len(rows), len(boxes)))
            for i in range(size):
                x = rows.iloc[:, i].to_numpy()[:, None]
                gap += np.maximum(np.maximum(low[:, i] - x, x - high[:, i]), 0.0) ** 2
                known += (top[:, i] - x) ** 2
            gap = np.sqrt(gap)
            better = (top[:, size] > own) & (top[:, size] >= ratio * own)
            # A block promises much if its box is near, and also the place in it that surely matches.
            promise = np.where(better, gap + np.sqrt(known), np.inf)
            first = np.arange(len(boxes)) == promise.argmin(axis=1)[:, None]
            if turn == 0:
                asked = first & better
            else:
                nth = min(NEAR_BLOCKS, len(boxes)) - 1
                near = promise <= np.partition(promise, nth, axis=1)[:, nth:nth + 1]
                asked = better & ~first & (near if turn == 1 else ~near) & (gap * (1 + tolerance) < rows["_distance"].to_numpy()[:, None])
            row, block = np.nonzero(asked)
            yield rows.iloc[row, :size + 1].assign(_block=names[block])


def _look(size: int, ratio: float, rows: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """The nearest match of each row in one block."""
    measure, found = places["_own"].to_numpy(), []
    for start in range(0, len(rows), step := max(AT_ONCE // max(len(places), 1), 1)):
        part = rows.iloc[start:start + step]
        own = part["_own"].to_numpy()[:, None]
        squares = np.where((measure > own) & (measure >= ratio * own), 0.0, np.inf)
        for i in range(size):
            squares += (part.iloc[:, i].to_numpy()[:, None] - places.iloc[:, i].to_numpy()) ** 2
        best = squares.argmin(axis=1)
        distance = np.sqrt(squares[np.arange(len(part)), best])
        found.append(part.iloc[:, :size + 1].assign(_distance=distance, _place=places["_place"].to_numpy()[best])[distance < np.inf])
    return pd.concat(found)


def nearest_better(rows: DataFrame, axes: Sequence[str], measure: str, ratio: float, details: Sequence[str],
                   tolerance: float = 0.09) -> DataFrame:
    """``rows`` with ``match``, the ``details`` of a near row with a clearly larger measure, and its ``distance``.

    A row matches if its ``measure`` is larger and at least ``ratio`` times as
    large.  ``distance`` is Euclidean over ``axes`` and exceeds that of the
    nearest match by at most ``tolerance`` as a share.  Both columns are null for
    rows without a match and for rows with a null, NaN or infinite axis or
    measure, which match nothing either.  Equal rows each get a result.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at, own = [f"_at{i}" for i in range(len(axes))], "_own"
    known = rows.where(reduce(and_, [F.abs(F.col(c)) < float("inf") for c in [*axes, measure]])).select(
        *[F.col(c).cast("double").alias(a) for c, a in zip([*axes, measure], [*at, own])], F.struct(*details).alias("_details"))

    def written(df: DataFrame, name: str) -> DataFrame:
        table = scratch_path(spark, f"nearest-{name}")
        df.write.parquet(table)
        return spark.read.parquet(table)

    # Of rows in one place, only that with the largest measure is ever needed.
    places = written(known.groupBy(*at).agg(F.max(F.struct(own, "_details")).alias("_most")).select(
        *at, "_most.*", F.monotonically_increasing_id().alias("_place")), "places")
    points = places.select(*at, own).orderBy(F.xxhash64(*at)).limit(SAMPLE).toPandas().to_numpy(float)
    # The measure counts as much as the axes do together on average.
    spread = points.std(axis=0) if len(points) else np.ones(len(at) + 1)
    scale = np.append(np.ones(len(at)), spread[:-1].max() / spread[-1] if spread[-1] > 0 else 0.0)
    depth = max(places.count() // PLACES_A_BLOCK, 1).bit_length() - 1
    number = partial(_number, _borders(points * scale, depth), depth, scale)
    keys = ", ".join(f"{c} double" for c in [*at, own])
    blocks = written(places.select(*at, own, "_place").mapInPandas(number, f"{keys}, _place long, _block long"), "blocks")
    boxes = blocks.groupBy("_block").agg(F.array(*[F.min(a) for a in at]).alias("low"), F.array(*[F.max(a) for a in at]).alias("high"),
                                         F.max(F.struct(own, *at)).alias("top")).select(
        "_block", "low", "high", F.array(*[f"top.{c}" for c in [*at, own]]).alias("top")).toPandas()
    if boxes.empty:
        return rows.select("*", F.lit(None).cast(known.schema["_details"].dataType).alias("match"), F.lit(None).cast("double").alias("distance"))

    state = known.select(*at, own).distinct().repartition(tasks)
    for turn in range(3):
        asked = written(state.mapInPandas(partial(_ask, boxes, ratio, tolerance, turn), f"{keys}, _block long"), "asked")
        # A block that many rows look into is dealt to several tasks.
        parts = F.broadcast(asked.groupBy("_block").agg(F.ceil(F.count("*") / ROWS_A_GROUP).alias("_parts")))
        looking = asked.join(parts, "_block").withColumn("_part", F.pmod(F.xxhash64(*at, own), "_parts"))
        held = blocks.join(parts, "_block").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
        # Few bytes make much work here, so rows are dealt out by number, not by size.
        near = looking.select(*at, own, "_block", "_part").repartition(tasks, "_block", "_part").groupBy("_block", "_part").cogroup(
            held.select(*at, own, "_place", "_block", "_part").repartition(tasks, "_block", "_part").groupBy("_block", "_part")).applyInPandas(
            _looking(len(at), ratio), f"{keys}, _distance double, _place long")
        if turn:
            near = near.unionByName(state).groupBy(*at, own).agg(F.min(F.struct("_distance", "_place")).alias("_best")).select(
                *at, own, "_best.*")
        state = written(near, "found")
    matches = state.join(places.select("_place", "_details"), "_place")
    same = reduce(and_, [F.col(c) == F.col(a) for c, a in zip([*axes, measure], [*at, own])])
    return rows.join(matches, same, "left").select(*[rows[c] for c in rows.columns], F.col("_details").alias("match"),
                                                   F.col("_distance").alias("distance"))


def _looking(size: int, ratio: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda rows, places: _look(size, ratio, rows, places)
