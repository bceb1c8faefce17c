"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TRANSIT_TABLES = [
    "vehicle_positions", "vehicle_polls", "weather_snapshots", "weather_history", "gtfs_feeds",
    "gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001`` ...) below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRANSIT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _round_sig(v: float, digits: int) -> float:
    """Round to ``digits`` decimals, but never beyond 12 significant digits."""
    if v == 0 or math.isinf(v):
        return v + 0.0
    magnitude = int(math.floor(math.log10(abs(v))))
    return round(v, min(digits, 11 - magnitude)) + 0.0


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, _round_sig(v, digits))
    if isinstance(v, Decimal):
        return (1, _round_sig(float(v), digits))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x, digits) for x in v))
    return (1, str(v))


def normalise(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def sql_rows(root: str, sql: str):
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, digits: int = 6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(root, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [r for r in a if r not in sb][:5]
        only_d = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} sql rows; spark only: {only_s}; sql only: {only_d}"
        )
