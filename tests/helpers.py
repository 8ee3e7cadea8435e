"""Shared test helpers: DuckDB views over the delivered tables and row-set comparison."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

TABLES = ("ledger_postings", "account_versions", "opening_balances", "exchange_rates",
          "currencies", "ledger_chart", "feed_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        return (1, format(v.normalize(), "f"))
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else repr(v))
    if isinstance(v, (_dt.date, _dt.datetime)):
        return (1, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (1, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    return (1, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual_rows, expected_rows, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    b = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: {x} != {y}"
