"""Repeatable train/test splits and cross-validation folds keyed on row content.

``randomSplit`` depends on partitioning and row order, so the same seed can
put a row on different sides in two runs.  Here a row's side depends only on
its key and the seed: ``h`` is the first eight hex digits of
``md5("<seed>:<key>")`` read as an integer; the row trains when
``h mod 100`` is below the training percentage, and its fold is
``(h div 100) mod folds``.  Exact copies of a key always land together, and
adding rows never moves an existing one.  The rule is a projection, so a
split costs no shuffle and no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash(key: str | Column, seed: int) -> Column:
    """The 32-bit integer taken from the md5 of ``"<seed>:<key>"``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(key: str | Column, seed: int, train_fraction: float = 0.7) -> Column:
    percent = int(round(train_fraction * 100))
    return (key_hash(key, seed) % 100) < percent


def split_label(key: str | Column, seed: int, train_fraction: float = 0.7) -> Column:
    """'train' or 'test' for each key."""
    return F.when(is_train(key, seed, train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: str | Column, seed: int, folds: int = 3) -> Column:
    """The cross-validation fold (0 .. folds-1) of a key, independent of its side."""
    return (F.floor(key_hash(key, seed) / 100) % folds).cast("int")


def train_test_split(df: DataFrame, key: str | None, seed: int = 1123,
                     train_fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts, about ``train_fraction`` / the rest.

    Without a key the split falls back to ``randomSplit``, which is seeded
    but depends on the partitioning of ``df``.
    """
    if key is None:
        train, test = df.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train, test
    flag = is_train(key, seed, train_fraction)
    return df.where(flag), df.where(~flag)


def with_split(df: DataFrame, key: str, seed: int = 1123, train_fraction: float = 0.7,
               folds: int | None = None) -> DataFrame:
    """Add ``split`` ('train' / 'test') and, optionally, ``fold`` columns."""
    out = df.withColumn("split", split_label(key, seed, train_fraction))
    if folds:
        out = out.withColumn("fold", fold_of(key, seed, folds))
    return out
