"""Comparisons of Spark results with rows and with DuckDB."""

from __future__ import annotations

import math

import duckdb

from basketlens.sources.feeds import FEEDS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_rows, duck_rows, places=6, rel=1e-9):
    """Compare two row lists as multisets, floats to a tolerance."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))

    def key(r):
        return tuple((0, "") if v is None else (1, str(_norm(v, 4))) for v in r)

    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None or (isinstance(va, float) and math.isnan(va)):
                    assert _norm(va, places) is None and _norm(vb, places) is None, (ra, rb)
                else:
                    assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=10 ** -places), (ra, rb)
            else:
                assert va == vb, (ra, rb)


def compare_with_sql(df, root, sql, places=6):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert set(cols) == set(df.columns), (cols, df.columns)
    assert_same_rows(rows_of_spark(df, cols), expected, places)
