"""Business-date parsing and batch-date handling."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business date is month/day/year: 1-2 digit month, 1-2 digit day, 4 digit year.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def parse_mdy_date(col: Column | str) -> Column:
    """Parse month/day/year text strictly; any other text (or an impossible
    day such as 2/30) gives NULL instead of failing the job."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_FORMAT))


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` as INT (negative when reversed)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def coerce_batch_date(text: str) -> Column:
    """Validate an ISO ``yyyy-MM-dd`` batch date on the driver and return it
    as a DATE literal; an invalid calendar date raises ``ValueError`` before
    any data is read."""
    if not isinstance(text, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"batch date must be an ISO date yyyy-MM-dd, got {text!r}")
    try:
        day = _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"batch date {text!r} is not a calendar date") from exc
    return F.lit(day)


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO text and return a ``date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    coerce_batch_date(value)
    return _dt.date.fromisoformat(value)
