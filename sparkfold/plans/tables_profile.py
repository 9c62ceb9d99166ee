"""Profiles across the four raw input tables: row counts and typed schemas.

The programs print a row count and a schema after every load; these jobs
return both as tables instead, one aggregate pass per input table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sparkfold.operators import profiling
from sparkfold.sources import tables

RAW_TABLES = ("subscribers", "vehicles", "tweets", "tweet_feed")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: all stored rows and the distinct values of its first column."""
    parts = []
    for name in RAW_TABLES:
        df = tables.read_table(spark, data_dir, name)
        parts.append(profiling.table_counts(df, name, df.columns[0]))
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows, count(DISTINCT {key}) AS distinct_keys "
    f"FROM {name}"
    for name, key in (("subscribers", "customerID"), ("vehicles", "mpg"), ("tweets", "id"),
                      ("tweet_feed", "id")))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table column: position, exact name, type as read and non-null count."""
    parts = [profiling.profile_schema(tables.read_table(spark, data_dir, name), name)
             for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _schema_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        for i, f in enumerate(tables.SCHEMAS[name].fields):
            parts.append(f"SELECT '{name}' AS \"table\", {i + 1} AS position, '{f.name}' AS "
                         f"\"column\", '{f.dataType.simpleString()}' AS type, "
                         f"count(\"{f.name}\") AS non_null FROM {name}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _schema_sql()
