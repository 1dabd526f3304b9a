"""Helpers shared by the tests: DuckDB views over landed tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

LANDED = (
    "activity_raw",
    "country_codes",
    "population_raw",
    "location_overrides",
    "manifest_lines",
    "quality_log",
)


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Nullable integer columns arrive as floats on one side and integers on the other.
        return int(v) if v.is_integer() and abs(v) < 2**53 else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_canon(x) for x in list(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_canon(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=rel) for x, y in zip(a, b))


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, ignore=(), rel: float = 1e-9) -> list[str]:
    """Differences between two results as messages (empty when they agree as multisets).

    Rows are matched on their non-float values; floats then agree within a
    relative tolerance, so summation order does not matter.
    """
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"]
    cols = [c for c in spark_pdf.columns if c not in ignore]
    a, b = rows_of(spark_pdf, cols), rows_of(ref_pdf, cols)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs reference {len(b)}"]
    groups: dict[tuple, list[tuple]] = {}
    for row in b:
        exact, floats = _split(row)
        groups.setdefault(exact, []).append(floats)
    unmatched = []
    for row in a:
        exact, floats = _split(row)
        candidates = groups.get(exact, [])
        hit = next((i for i, f in enumerate(candidates) if _close(f, floats, rel)), None)
        if hit is None:
            unmatched.append(row)
        else:
            candidates.pop(hit)
    if unmatched:
        left = [r for rs in groups.values() for r in rs][:3]
        return [f"{len(unmatched)} rows unmatched, e.g. spark {unmatched[:3]}; reference floats left {left}"]
    return []


# Columns whose value is the build's clock and is left open.
CLOCK_COLUMNS = ("warehouse_built_at", "built_at")
