"""Cleaning operators: sentinels, casts, dropped rows, recoding and imputation.

All are projections or filters that Catalyst collapses into one stage, except
``dedupe_by_key`` (one shuffle on the key, combined map-side so a key with
many copies sends at most one row per task) and ``impute_mean`` (one global
aggregate whose single value is folded back into the plan).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.functions.numbers import is_blank, parse_decimal


def _names(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def dedupe_by_key(df: DataFrame, keys: str | Iterable[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in the key are copies.

    The result is hash-partitioned by the key, which later aggregations on
    the key (or on the key plus other columns) reuse without a new shuffle.
    """
    return df.dropDuplicates(_names(keys))


def sentinel_to_null(df: DataFrame, cols: str | Iterable[str], sentinel: str) -> DataFrame:
    """Turn an exact marker value (a single space, ``?``) into NULL."""
    return df.withColumns({c: F.when(F.col(c) != F.lit(sentinel), F.col(c))
                           for c in _names(cols)})


def blank_to_null(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Turn empty or white-space-only texts into NULL."""
    return df.withColumns({c: F.when(~is_blank(c), F.col(c)) for c in _names(cols)})


def cast_columns(df: DataFrame, cols: str | Iterable[str], to: str = "double") -> DataFrame:
    """Convert columns in place; text that is not a number becomes NULL."""
    if to == "double":
        return df.withColumns({c: parse_decimal(c) for c in _names(cols)})
    return df.withColumns({c: F.col(c).try_cast(to) for c in _names(cols)})


def drop_nulls(df: DataFrame, cols: str | Iterable[str], how: str = "all") -> DataFrame:
    """Drop rows whose listed columns are all (``how="all"``) or any NULL or NaN."""
    return df.na.drop(how=how, subset=_names(cols))


def recode_values(df: DataFrame, cols: str | Iterable[str],
                  mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values in several columns at once; other values pass through."""
    def recode(c: str) -> Column:
        expr = F.col(c)
        for old, new in mapping.items():
            expr = F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(expr)
        return expr
    return df.withColumns({c: recode(c) for c in _names(cols)})


def fill_nulls(df: DataFrame, value: float, cols: str | Iterable[str]) -> DataFrame:
    """Replace NULL and NaN in numeric columns with a constant."""
    return df.na.fill(value, subset=_names(cols))


def column_means(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """One row with the mean of each column over its non-null values."""
    return df.agg(*[F.avg(c).alias(c) for c in _names(cols)])


def fit_means(df: DataFrame, cols: str | Iterable[str]) -> dict[str, float | None]:
    """Fit a mean imputer: one global aggregate, a single row to the driver."""
    names = _names(cols)
    row = column_means(df, names).first()
    return {c: row[c] for c in names}


def apply_means(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Fill NULLs with fitted means; a column whose mean is unknown stays NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double"))
                           for c, m in means.items() if m is not None})


def impute_mean(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Fill each column's NULLs with the mean of its known values.

    Listed columns should already be doubles, so the mean is kept exactly;
    integer columns that are not listed are untouched.
    """
    return apply_means(df, fit_means(df, cols))
