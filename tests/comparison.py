"""DuckDB over the test tables, and comparison of its rows with Spark's."""

from __future__ import annotations

import math
import os

TABLES = ["alert_wire", "search_pages", "labelled_alerts", "gazetteer", "watchlist",
          "index_snapshot", "documents"]


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _floats_apart(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return any(_floats_apart(p, q) for p, q in zip(x, y))
    return x != y


def _exact_part(row: tuple) -> str:
    def strip(v):
        if isinstance(v, float):
            return "<float>"
        if isinstance(v, tuple):
            return tuple(strip(x) for x in v)
        return v
    return repr(tuple(strip(v) for v in row))


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[list, list]:
    """Rows only in a, rows only in b (multiset difference); doubles are
    compared with a relative tolerance of 1e-9, everything else exactly."""
    from collections import defaultdict
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a:
        ga[_exact_part(r)].append(r)
    for r in b:
        gb[_exact_part(r)].append(r)
    only_a, only_b = [], []
    for key in set(ga) | set(gb):
        left, right = sorted(ga.get(key, []), key=repr), sorted(gb.get(key, []), key=repr)
        unmatched = list(right)
        for r in left:
            match = next((i for i, q in enumerate(unmatched) if not _floats_apart(r, q)), None)
            if match is None:
                only_a.append(r)
            else:
                unmatched.pop(match)
        only_b.extend(unmatched)
    return sorted(map(repr, only_a)), sorted(map(repr, only_b))
