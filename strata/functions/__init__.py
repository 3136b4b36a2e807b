"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.dates import coerce_batch_date, duration_days, parse_mdy_date
from strata.functions.numbers import strict_double, strict_int
from strata.functions.scoring import threshold_label, weighted_score
from strata.functions.metrics import metric_lookup

__all__ = [
    "coerce_batch_date",
    "duration_days",
    "parse_mdy_date",
    "strict_double",
    "strict_int",
    "threshold_label",
    "weighted_score",
    "metric_lookup",
]
