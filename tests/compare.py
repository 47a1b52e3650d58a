"""Order-free comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def canonical(value):
    """A comparable form: instants as UTC text, integral numbers as int."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (bool,)):
        return value
    if isinstance(value, (int, Decimal)) or (hasattr(value, "item") and not isinstance(value, str)):
        value = value.item() if hasattr(value, "item") else value
    if isinstance(value, (int, Decimal)):
        return float(value) if isinstance(value, Decimal) and value % 1 else int(value)
    if isinstance(value, float) and value.is_integer() and abs(value) < 2**53:
        return int(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(canonical(v) for v in rec))
    return sorted(out, key=_sort_key)


def _sort_key(row: tuple) -> str:
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two tables over the left table's columns."""
    columns = list(left.columns)
    missing = [c for c in columns if c not in right.columns]
    if missing:
        return False, f"missing columns {missing}"
    a, b = rows_of(left, columns), rows_of(right, columns)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{c}: {u!r} != {v!r} in {x}"
            elif u != v:
                return False, f"{c}: {u!r} != {v!r} in {x}"
    return True, ""
