"""Order-insensitive comparison of a Spark result with a DuckDB result.

Floating-point columns are compared with a relative tolerance: the two
engines sum in different orders.
"""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import duckdb

PROJECT_TABLES = ("air_readings", "topic_messages", "location_pages", "sensor_pages",
                  "measurement_pages", "city_centres")


class DuckResult:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duckdb_result(data_dir: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    key = tuple(None if isinstance(x, float) else x for x in row)
    floats = tuple(x for x in row if isinstance(x, float))
    return key, floats


def _close(a, b, rel=1e-7):
    return all((x is None and y is None) or (x is not None and y is not None and
               math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)) for x, y in zip(a, b))


def diff_rows(cols_a, rows_a, cols_b, rows_b, limit: int = 5) -> list[str]:
    """Differences between two row sets (empty when they agree)."""
    if list(cols_a) != list(cols_b):
        return [f"columns differ: {list(cols_a)} vs {list(cols_b)}"]
    a = [tuple(_norm(v) for v in r) for r in rows_a]
    b = [tuple(_norm(v) for v in r) for r in rows_b]
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in a:
        k, f = _split(r)
        groups_a[repr(k)].append((r, f))
    for r in b:
        k, f = _split(r)
        groups_b[repr(k)].append((r, f))
    only_a, only_b = [], []
    for k in set(groups_a) | set(groups_b):
        left = sorted(groups_a.get(k, []), key=lambda t: repr(t[1]))
        right = sorted(groups_b.get(k, []), key=lambda t: repr(t[1]))
        unmatched = list(right)
        for row, fl in left:
            hit = next((i for i, (_, g) in enumerate(unmatched) if _close(fl, g)), None)
            if hit is None:
                only_a.append(row)
            else:
                unmatched.pop(hit)
        only_b.extend(r for r, _ in unmatched)
    problems += [f"only in spark: {r}" for r in only_a[:limit]]
    problems += [f"only in reference: {r}" for r in only_b[:limit]]
    if only_a or only_b:
        problems.append(f"{len(only_a)} spark rows and {len(only_b)} reference rows unmatched")
    return problems


def diff(spark_df, duck: DuckResult, limit: int = 5) -> list[str]:
    return diff_rows(spark_df.columns, [tuple(r) for r in spark_df.collect()],
                     duck.columns, duck.rows, limit)
