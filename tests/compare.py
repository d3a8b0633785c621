"""Order-insensitive comparison of result tables with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

DIGITS = 6


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, DIGITS) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same_rows(spark_df, duck_rows, duck_cols, name=""):
    assert list(spark_df.columns) == list(duck_cols), f"{name}: columns {spark_df.columns} != {duck_cols}"
    got = rows_of(spark_df.collect())
    want = rows_of(duck_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")
