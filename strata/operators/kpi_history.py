"""How the report's headline figures move from load to load, from what each load changes.

A merge replaces one row of an enrolment by another. Sums and counts therefore move by the difference of the
two rows, and a day's figures follow from those of the day before without reading the table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.enrolments import silver_states
from strata.operators.upsert import ACTION, COPY, merge_stored

DAY, KEY = schemas.BATCH_DATE, schemas.ENROLMENT_KEY
MEASURES = {"avg_score": "Performance_Score", "avg_completion_days": "Completion_Time_Days", "avg_quiz_score": "Quiz_Average_Score"}


def kpi_history(silver: DataFrame, feed: DataFrame) -> DataFrame:
    """The headline figures after each day of ``feed`` is merged into ``silver``, in ascending order.

    One row per ``Processing_Date`` of the feed, also if all its rows are rejected: ``enrolments``, ``total_students``,
    ``total_courses`` and the means of the card (NaN counts as 0)."""
    start = F.lit("0001-01-01").cast("date")  # stands for the table before the first day
    values = F.struct(*[F.nanvl(F.col(c).cast("double"), F.lit(0.0)).alias(name) for name, c in MEASURES.items()])
    by_day = Window.partitionBy(*KEY).orderBy("step")  # at most one row per key and day
    states = silver_states(silver, feed).select(*KEY, F.coalesce("step", start).alias("step"), values.alias("new"))
    states = states.withColumn("old", F.lag("new").over(by_day))
    moved = states.groupBy("step").agg(
        F.count_if(F.col("old").isNull()).alias("enrolments"),
        *[F.sum(F.col("new")[name] - F.coalesce(F.col("old")[name], F.lit(0.0))).alias(name) for name in MEASURES])
    first_seen = lambda key, name: states.groupBy(key).agg(F.min("step").alias("step")).groupBy("step").agg(F.count(F.lit(1)).alias(name))
    days = feed.select(F.col(DAY).alias("step")).distinct().union(feed.sparkSession.range(1).select(start))
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    joined = days.join(moved, "step", "left").join(first_seen(KEY[0], "students"), "step", "left").join(first_seen(KEY[1], "courses"), "step", "left")
    return joined.select(
        F.col("step").alias(DAY), total("enrolments").alias("enrolments"), total("students").alias("total_students"), total("courses").alias("total_courses"),
        *[F.try_divide(total(name), total("enrolments")).alias(name) for name in MEASURES]).where(F.col(DAY) > start)


def fact_totals(fact: DataFrame, by: list[str], sign: int = 1) -> DataFrame:
    """Rows and sums of the card's measures per group, to be stored and kept up to date."""
    return fact.groupBy(*by).agg((F.count(F.lit(1)) * sign).alias("rows"), *[(F.sum(F.nanvl(F.col(c).cast("double"), F.lit(0.0))) * sign).alias(c) for c in MEASURES.values()])


def updated_totals(totals: DataFrame, fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored ``fact_totals`` as they are after ``batch`` (one row per key) is merged into ``fact``.

    Only rows that the batch replaces or adds are aggregated. A ``fact`` stored in buckets of its key isn't shuffled."""
    measures = ["rows", *MEASURES.values()]
    by = [c for c in totals.columns if c not in measures]
    arrived = merge_stored(fact, batch, KEY).where(F.col(ACTION) != COPY)
    left = fact.join(batch.select(*KEY), KEY, "left_semi")
    parts = totals.unionByName(fact_totals(arrived, by)).unionByName(fact_totals(left, by, -1))
    return parts.groupBy(*by).agg(*[F.sum(c).alias(c) for c in measures]).where("rows > 0")
