"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("sites", "detections", "weather", "weather_payloads")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int,)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall(), digits)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def same_rows(a_records, b_records, rel: float = 1e-7) -> bool:
    """Multiset equality with a relative tolerance on floats.

    Rows are grouped by their non-float values; inside a group they are paired
    in order of their float values and compared with the tolerance.
    """
    if len(a_records) != len(b_records):
        return False

    def grouped(records):
        groups: dict = {}
        for r in records:
            vals = tuple(_norm(v, 17) for v in r)
            key = tuple("<f>" if isinstance(v, float) else v for v in vals)
            groups.setdefault(str(key), []).append(vals)
        for rows in groups.values():
            rows.sort(key=lambda t: tuple((-math.inf if not isinstance(v, float) else v) for v in t))
        return groups

    ga, gb = grouped(a_records), grouped(b_records)
    if ga.keys() != gb.keys():
        return False
    for k, rows_a in ga.items():
        rows_b = gb[k]
        if len(rows_a) != len(rows_b):
            return False
        for ra, rb in zip(rows_a, rows_b):
            if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
                return False
    return True


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
