"""Comparing a Spark result with the reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from placekit import checks_sql
from placekit.sources.schemas import REGISTRY


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*REGISTRY, "lookup_backlog", "geocode_misses"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def reference_rows(data_dir: str, name: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    rel = con.execute(checks_sql.load(name))
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by floating-point rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_matches(df, data_dir: str, name: str) -> None:
    cols, expected = reference_rows(data_dir, name)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
