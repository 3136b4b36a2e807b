"""Feed monitoring: late files, hot courses and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.upsert import keys_present


def late_arrivals_by_source(feed: DataFrame, day: str = schemas.BATCH_DATE, landed: str = "landed_at") -> DataFrame:
    """Per source file: rows, rows landed on a later calendar day than their
    batch day, and the largest and mean delay in days of those late rows."""
    delay = F.datediff(F.to_date(F.col(landed)), F.col(day))
    late = delay > 0
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
        F.avg(F.when(late, delay).cast("double")).alias("avg_delay_days"),
    )


def course_hotspots(feed: DataFrame, day: str = schemas.BATCH_DATE) -> DataFrame:
    """Per batch day and course: rows, distinct students and the course's
    share of the day's rows - the numbers that show a hot key before it
    skews a shuffle."""
    per = feed.groupBy(day, schemas.COURSE_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(schemas.STUDENT_KEY).cast("long").alias("students"),
    )
    # one row per (day, course): the per-day window covers the course list only
    total = F.sum("rows").over(Window.partitionBy(day))
    return per.withColumn("share_of_day", F.col("rows").cast("double") / total.cast("double"))


def status_transitions(feed: DataFrame, day: str = schemas.BATCH_DATE, landed: str = "landed_at") -> DataFrame:
    """How enrolments move between raw statuses from one batch day to the
    next: per (from_status, to_status), the number of key/day steps. Each
    key's status on a day is the one on its latest-landed row; NULL is its
    own status. Rows are first reduced to one per key and day, so the
    per-key ordering covers at most one row per batch day."""
    per_day = (
        feed.where(keys_present(schemas.ENROLMENT_KEY))
        .groupBy(*schemas.ENROLMENT_KEY, day)
        .agg(F.max_by(F.col("Status"), F.struct(F.col(landed), F.col("Status"))).alias("status"))
    )
    w = Window.partitionBy(*schemas.ENROLMENT_KEY).orderBy(day)
    steps = per_day.withColumn("from_status", F.lag("status").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    return (
        steps.where(~F.col("_first"))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).cast("long").alias("steps"))
    )
