"""Compares a job's rows with those of DuckDB SQL over the same tables."""

from __future__ import annotations

import math

TABLES = ("subscribers", "vehicles", "tweets", "tweet_feed", "embeddings", "documents")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9):
    """Order-insensitive comparison; floats compare with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=max(rel, 1e-6),
                                    abs_tol=max(abs_tol, 1e-6)), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare_with_sql(df, sql: str, data_dir: str):
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_same_rows(spark_rows(df), expected)
