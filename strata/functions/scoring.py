"""Derived enrolment measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def weighted_score(weights: list[tuple[str, float]]) -> Column:
    """Sum of ``column * weight`` in the given order, as DOUBLE; NULL or NaN
    parts count as 0.0. The weights are applied as given, not normalised."""
    total = None
    for name, weight in weights:
        term = _zero_if_missing(F.col(name).cast("double")) * F.lit(float(weight))
        total = term if total is None else total + term
    return total


def threshold_label(col: Column | str, limit: int, within: str, beyond: str) -> Column:
    """``within`` when the value is at most ``limit``, else ``beyond``
    (NULL counts as beyond)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c <= F.lit(limit), F.lit(within)).otherwise(F.lit(beyond))
