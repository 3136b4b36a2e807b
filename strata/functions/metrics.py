"""Reading merge counters out of a load record's metric map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def metric_lookup(map_col: Column | str, key: str) -> Column:
    """The map value under ``key`` as a 64-bit integer; 0 when the key is
    absent or its value is not decimal integer text."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    v = F.try_element_at(m, F.lit(key))
    return F.coalesce(F.when(v.rlike(_INTEGER_TEXT), v.try_cast(T.LongType())), F.lit(0).cast("long"))
