"""The load audit: one record per merge into a table, with the merge's
counters in a string map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.metrics import metric_lookup


def metric_columns():
    return [metric_lookup("operationMetrics", key).alias(name) for name, key in schemas.METRIC_KEYS]


def load_counts(audit: DataFrame) -> DataFrame:
    """Every load record with its four merge counters as 64-bit integers."""
    return audit.select("run_seq", "table_name", "batch_date", *metric_columns())


def latest_load_audit(audit: DataFrame) -> DataFrame:
    """Each table's most recent load (greatest run_seq, whatever its batch
    date) and its counters."""
    last = audit.groupBy("table_name").agg(
        F.max_by(F.struct("run_seq", "batch_date", "operationMetrics"), "run_seq").alias("_last")
    )
    return last.select(
        "table_name",
        F.col("_last.run_seq").alias("run_seq"),
        F.col("_last.batch_date").alias("batch_date"),
        *[metric_lookup(F.col("_last.operationMetrics"), key).alias(name) for name, key in schemas.METRIC_KEYS],
    )


def loads_of_date(audit: DataFrame, batch_date) -> DataFrame:
    """Load records of one batch date (a DATE literal column)."""
    return audit.where(F.col("batch_date") == batch_date)
