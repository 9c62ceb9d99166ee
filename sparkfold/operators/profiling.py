"""Profiling operators: counts, describes, contingency tables, correlation.

Each profile is a single aggregate pass over the table, however many columns
it covers: per-column statistics are computed side by side in one ``agg``
(partial aggregation per task, one small final merge) and then turned into
long rows with ``inline``.  Nothing row-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.numbers import is_blank, parse_decimal

def _names(cols: str | Iterable[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _q(name: str) -> Column:
    """A column by exact name, even when it holds spaces or dots."""
    return F.col(f"`{name}`")


def simple_type(dt: T.DataType) -> str:
    """The engine's short type name: string, int, bigint, double, timestamp, ..."""
    return dt.simpleString()


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def table_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: table name, all stored rows, distinct non-null values of ``key``."""
    return df.agg(F.lit(table).alias("table"),
                  F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(_q(key)).alias("distinct_keys"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, *,
                blanks: bool = False, nan_as_null: bool = False) -> DataFrame:
    """Missing values per column, one row per column in the given order.

    Columns: position (1-based), column, nulls, and with ``blanks`` the count
    of non-null texts that are empty or white space (0 for other types).
    ``nan_as_null`` counts NaN in floating-point columns as missing too.
    """
    names = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(names):
        missing = _q(c).isNull()
        if nan_as_null and isinstance(types[c], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(_q(c))
        aggs.append(F.count_if(missing).alias(f"n{i}"))
        if blanks:
            blank = (F.count_if(is_blank(_q(c))) if isinstance(types[c], T.StringType)
                     else F.lit(0).cast("bigint"))
            aggs.append(blank.alias(f"b{i}"))
    wide = df.agg(*aggs)

    def fields(i: int, c: str) -> list[Column]:
        out = [F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
               F.col(f"n{i}").alias("nulls")]
        if blanks:
            out.append(F.col(f"b{i}").alias("blanks"))
        return out

    return wide.select(F.inline(F.array(*[F.struct(*fields(i, c))
                                          for i, c in enumerate(names)])))


def distinct_values(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    return df.select(_q(col).alias(alias or col)).distinct()


def group_count(df: DataFrame, keys: str | Iterable[str], alias: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*[_q(k) for k in _names(keys)]).agg(F.count(F.lit(1)).alias(alias))


def group_means(df: DataFrame, keys: str | Iterable[str], cols: Iterable[str],
                count_alias: str | None = None) -> DataFrame:
    aggs = [F.avg(_q(c)).alias(c) for c in cols]
    if count_alias:
        aggs.insert(0, F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*[_q(k) for k in _names(keys)]).agg(*aggs)


def _numeric_stats(c: Column) -> list[Column]:
    v = c.cast("double")
    return [F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)]


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, one row each.

    ``None`` describes every numeric column.  Statistics are typed doubles
    (count a bigint); stddev is NULL below two values.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for i, c in enumerate(cols):
        for j, a in enumerate(_numeric_stats(_q(c))):
            aggs.append(a.alias(f"s{i}_{j}"))
    wide = df.agg(*aggs)
    names = ("count", "mean", "stddev", "min", "max")
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(f"s{i}_{j}").alias(n) for j, n in enumerate(names)])
        for i, c in enumerate(cols)])))


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Describe text columns as stored.

    count counts non-null values, sentinels included; min and max compare in
    code-point order, untrimmed; numeric counts values that are plain decimal
    numbers after trimming, and mean and sample stddev are over those.
    """
    aggs = []
    for i, c in enumerate(cols):
        num = parse_decimal(_q(c))
        stats = [F.count(_q(c)), F.min(_q(c)), F.max(_q(c)),
                 F.count(num), F.avg(num), F.stddev_samp(num)]
        aggs += [a.alias(f"s{i}_{j}") for j, a in enumerate(stats)]
    wide = df.agg(*aggs)
    names = ("count", "min", "max", "numeric", "mean", "stddev")
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(f"s{i}_{j}").alias(n) for j, n in enumerate(names)])
        for i, c in enumerate(cols)])))


def describe_by_segment(df: DataFrame, key: str, cols: Sequence[str],
                        key_alias: str | None = None) -> DataFrame:
    """``describe_numeric`` for each value of ``key``, in one grouped aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [a.alias(f"s{i}_{j}") for j, a in enumerate(_numeric_stats(_q(c)))]
    grouped = df.groupBy(_q(key).alias("__key")).agg(*aggs)
    names = ("count", "mean", "stddev", "min", "max")
    return grouped.select(
        F.col("__key").alias(key_alias or key),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"),
                     *[F.col(f"s{i}_{j}").alias(n) for j, n in enumerate(names)])
            for i, c in enumerate(cols)])))


def crosstab_long(df: DataFrame, row: str, cols: Sequence[str],
                  row_alias: str = "row") -> DataFrame:
    """Contingency counts of ``row`` against several attributes, zero cells included.

    Columns: attribute, <row_alias>, value (attribute value as text), count.
    For each attribute every pair of a ``row`` value and an attribute value
    that occur in the table gets a row.  NULL is its own value on both sides.

    Counts are combined before the shuffle, and the pairs without rows come
    from joining the values that occur on each side by attribute, so neither
    side's values need to be few enough for the Spark driver.
    """
    long = df.select(_q(row).cast("string").alias("__row"),
                     *[_q(c).cast("string").alias(c) for c in cols]).unpivot(
        ["__row"], list(cols), "attribute", "value")
    counted = long.groupBy("attribute", "__row", "value").agg(F.count(F.lit(1)).alias("n"))
    cells = (counted.select("attribute", "__row").distinct()
             .join(counted.select("attribute", "value").distinct(), "attribute")
             .withColumn("n", F.lit(0).cast("bigint")))
    return (counted.unionByName(cells).groupBy("attribute", "__row", "value").agg(F.sum("n").alias("count"))
            .select("attribute", F.col("__row").alias(row_alias), "value", "count"))


def crosstab_wide(df: DataFrame, row: str, col: str, values: Sequence) -> DataFrame:
    """Contingency table in wide form: one row per ``row`` value, one count column per
    given ``col`` value (zero-filled).  The values are given, so the output
    schema does not depend on the data and no extra pass lists them.
    """
    return (df.groupBy(_q(row).alias(row))
              .agg(*[F.count_if(_q(col).eqNullSafe(F.lit(v))).alias(str(v)) for v in values]))


def pearson_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation over rows where both columns are known.

    One row: pairs, correlation.  NULL when there are fewer than two pairs
    or either column is constant over them; clipped to [-1, 1] against
    rounding.
    """
    both = df.where(_q(x).isNotNull() & _q(y).isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias("pairs"),
                     F.covar_samp(_q(x), _q(y)).alias("cov"),
                     F.stddev_samp(_q(x)).alias("sx"),
                     F.stddev_samp(_q(y)).alias("sy"))
    raw = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return stats.select("pairs", corr.alias("correlation"))


def profile_schema(df: DataFrame, table: str | None = None) -> DataFrame:
    """Columns with position (1-based), exact name, short type and non-null count."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(_q(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
    lead = [F.lit(table).alias("table")] if table is not None else []
    return wide.select(F.inline(F.array(*[
        F.struct(*lead,
                 F.lit(i + 1).alias("position"),
                 F.lit(f.name).alias("column"),
                 F.lit(simple_type(f.dataType)).alias("type"),
                 F.col(f"n{i}").alias("non_null"))
        for i, f in enumerate(fields)])))


def preview(df: DataFrame, order_by: str | Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order: a distributed top-k, no full sort."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[_q(k).asc_nulls_last() for k in keys]).limit(n)
