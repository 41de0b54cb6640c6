"""Shared helpers: test-data location, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb

TABLES = ("payments", "ledger_csv_lines", "feature_requests", "scaler_exports", "logistic_models", "tree_nodes")


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, tables_dir: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def assert_rows_match(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows; floats compared with a tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {ra} != {re_}"
            else:
                assert x == y, f"row {i} col {j}: {ra} != {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
