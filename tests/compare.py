"""Result comparison for tests: multisets of rows, doubles within a relative tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("event_lines", "event_archives", "feed_manifest", "places", "country_codes",
          "country_shapes", "indicator_rows")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}e}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(left, right, digits: int = 9) -> tuple[bool, list, list]:
    """Compare two row collections as multisets after rounding doubles to ``digits`` significant digits."""
    a = Counter(_norm(tuple(r), digits) for r in left)
    b = Counter(_norm(tuple(r), digits) for r in right)
    return a == b, list((a - b).elements())[:5], list((b - a).elements())[:5]
