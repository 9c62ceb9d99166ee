"""Relational building blocks: SQL over named tables, projections and filters.

These are the user-level forms the programs use between richer operators:
a SQL query over tables given by name, a projection by SQL
expressions (names with spaces or dots quoted), and a filter by SQL text or
Column predicates.  Catalyst merges them with the surrounding plan, pushes
filters into the scan and prunes columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text``, in which ``{name}`` stands for the table given under that keyword.

    The session's own views keep their names and contents.
    """
    return spark.sql(text, **tables)


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """Select columns or SQL expressions (``"cast(x AS double) AS x"``, ```car name```)."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def filter_rows(df: DataFrame, *predicates: str | Column) -> DataFrame:
    """Keep rows satisfying every predicate (SQL text or Column), chained with AND."""
    for p in predicates:
        df = df.where(p)
    return df
