"""Keeping a caller's columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def held_back(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with all columns but the ``used`` ones under names that clash with nothing, and each column by its own name again."""
    hidden = {name: f"own_column_{i}" for i, name in enumerate(docs.columns) if name not in used}
    return docs.withColumnsRenamed(hidden), {name: F.col(hidden.get(name, name)).alias(name) for name in docs.columns}
