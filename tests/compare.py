"""Comparing a job's rows with the rows of its DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("subjects", "beat_samples", "ecg_records", "replay_lines", "ecg_messages", "device_assignments")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if hasattr(v, "__float__") and not isinstance(v, bool | int):
        return float(v)
    return v


def _key(v):
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return _close(float(a), float(b), rel, abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """The job's rows equal the statement's rows as multisets, column by
    column in order, doubles within a tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=lambda r: tuple(_key(x) for x in r))
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(_key(x) for x in r))
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"rows differ:\n  job: {str(g)[:600]}\n  sql: {str(e)[:600]}"
