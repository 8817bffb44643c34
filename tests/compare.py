"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from vitrine.schemas import INPUT_SCHEMAS


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # Compared exactly: means are exact decimal sums over counts and every
        # other double is computed in the same order by both sides.
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "is_finite") and not isinstance(v, (int, float)):  # Decimal
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, base_dir: str, sql: str, check_columns: bool = True):
    cols, expected = duckdb_rows(base_dir, sql)
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
