"""Vector expressions over ARRAY<FLOAT> columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9


def l2_norm(v: Column) -> Column:
    """Euclidean length, accumulated in double."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def all_finite(v: Column) -> Column:
    """True when no element is NaN or infinite."""
    return F.forall(v, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def valid_vector(v: Column, dim: int) -> Column:
    """Non-null, exactly ``dim`` elements, all finite."""
    return F.coalesce(v.isNotNull() & (F.size(v) == F.lit(dim)) & all_finite(v), F.lit(False))
