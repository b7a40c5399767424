"""Small helpers shared by the tests."""

from __future__ import annotations

from collections import Counter

import duckdb


def rows(df) -> list[tuple]:
    """Rows of a DataFrame as sorted tuples (None sorts first)."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _key(t: tuple) -> tuple:
    return tuple((x is not None, x) for x in t)


def bag(df) -> Counter:
    """Rows of a DataFrame as a multiset."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def _norm(v):
    if isinstance(v, bool):
        return int(v)
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of ``data_dir`` as a view."""
    from pathlib import Path

    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for p in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"create view {p.stem} as select * from read_parquet('{p}')")
    return con


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
