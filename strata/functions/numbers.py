"""Typing of CSV text cells the way a typed CSV read does: a cell that does
not fit its column type becomes NULL and never drops its row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strict_int(col: Column) -> Column:
    """Optional sign and digits within the 32-bit range, else NULL
    (so '16.0' and 'abc' are NULL)."""
    return F.when(col.rlike(INT_SHAPE), col.try_cast(T.IntegerType()))


def strict_double(col: Column) -> Column:
    """A decimal number (optionally with an exponent), else NULL."""
    return F.when(col.rlike(DECIMAL_SHAPE), col.try_cast(T.DoubleType()))


def type_text(col: Column, data_type: T.DataType) -> Column:
    """Convert one text cell to ``data_type`` by the rules above."""
    if isinstance(data_type, T.IntegerType):
        return strict_int(col)
    if isinstance(data_type, T.DoubleType):
        return strict_double(col)
    return col
