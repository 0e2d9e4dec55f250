"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def bag(rows, places: int = 9) -> Counter:
    return Counter(tuple(norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    """Rows with timestamps as UTC (the session time zone is UTC)."""
    out = []
    for r in df.collect():
        out.append(tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in r))
    return out


def assert_same_bag(spark_df, duck_rows, places: int = 9):
    got, want = bag(spark_rows(spark_df), places), bag(duck_rows, places)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
