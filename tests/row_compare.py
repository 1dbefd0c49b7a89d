"""Compare Spark results with expected rows, or with SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import math

import duckdb


def duck_rows(data_dir: str, sql: str, tables: tuple[str, ...]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same_value(a, b, tol: float = 1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(b))
    return a == b


def assert_same_rows(spark_df, cols, rows, tol: float = 1e-6) -> None:
    """Order-insensitive comparison of a Spark result with expected rows."""
    assert spark_df.columns == cols
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(rows)
    key = lambda r: tuple("" if _norm(v) is None else str(_norm(v) if not isinstance(_norm(v), float)
                                                           else round(_norm(v), 4)) for v in r)
    for g, e in zip(sorted(got, key=key), sorted(rows, key=key)):
        assert all(same_value(x, y, tol) for x, y in zip(g, e)), (g, e)
