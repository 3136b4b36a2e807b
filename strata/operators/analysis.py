"""Profiles of the feed, and figures that compare students, days and courses with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators.enrolments import latest_per_key

DAY, KEY, STUDENT, COURSE = schemas.BATCH_DATE, schemas.ENROLMENT_KEY, schemas.STUDENT_KEY, schemas.COURSE_KEY


def feed_profile(feed: DataFrame) -> DataFrame:
    """Each export column on each feed day: ``rows``, ``missing`` (NULL or NaN), ``distinct_values``, for numbers ``lowest``,
    ``highest`` and ``average``, and ``missing_share`` beside the day before's.

    Rows are counted per value first, so a value that fills a column costs one row per task."""
    def cell(field: T.StructField):
        number = F.lit(None).cast("double") if isinstance(field.dataType, T.StringType) else F.nullif(F.col(field.name).cast("double"), F.lit(float("nan")))
        text = F.col(field.name) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("string")
        return F.struct(F.lit(field.name).alias("column_name"), text.alias("text"), number.alias("number"))

    cells = feed.select(DAY, F.explode(F.array(*[cell(f) for f in schemas.EXPORT_SCHEMA.fields])).alias("c"))
    values = cells.groupBy(DAY, "c.column_name", "c.text", "c.number").agg(F.count(F.lit(1)).alias("n"))
    given = F.col("text").isNotNull() | F.col("number").isNotNull()
    days = values.groupBy(DAY, "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~given, F.col("n"))), F.lit(0)).alias("missing"), F.count_if(given).alias("distinct_values"),
        F.min("number").alias("lowest"), F.max("number").alias("highest"),
        (F.sum(F.col("number") * F.col("n")) / F.sum(F.when(F.col("number").isNotNull(), F.col("n")))).alias("average"))
    # One row per column and day.
    return days.withColumn("missing_share", F.col("missing") / F.col("rows")).withColumn(
        "share_before", F.lag("missing_share").over(Window.partitionBy("column_name").orderBy(DAY)))


def class_standing(fact: DataFrame) -> DataFrame:
    """Each enrolment's place in its course by score (equal scores share it), the share of the course below it, and the course's median.

    Equal scores are counted first. Running counts are taken within tenths of a point and added up over those, so a
    large course is spread over many tasks."""
    last = latest_per_key(fact, KEY).select(*KEY, F.nanvl("Performance_Score", F.lit(0.0)).alias("score"))
    scores = last.groupBy(COURSE, "score").agg(F.count(F.lit(1)).alias("equal")).withColumn("tenth", F.round("score", 1))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    summed = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    tenths = scores.groupBy(COURSE, "tenth").agg(F.sum("equal").alias("size"))
    tenths = tenths.select(COURSE, "tenth", summed("size", before(COURSE, "tenth")).alias("earlier"), F.sum("size").over(Window.partitionBy(COURSE)).alias("class_size"))
    ranked = scores.withColumn("within", summed("equal", before(COURSE, "tenth", "score"))).join(tenths, [COURSE, "tenth"]).withColumn("below", F.col("earlier") + F.col("within"))

    n, below, equal = F.col("class_size"), F.col("below"), F.col("equal")
    at = lambda place: F.max(F.when((below < place) & (place <= below + equal), F.col("score")))
    medians = ranked.groupBy(COURSE).agg(((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("course_median"))
    placed = ranked.select(COURSE, "score", n, (n - below - equal + 1).alias("place"), F.try_divide(below, n - 1).alias("share_below"))
    return last.join(placed, [COURSE, "score"]).join(medians, COURSE).select(*KEY, "score", "class_size", "place", "share_below", "course_median")


def active_students(feed: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Students with progress on each calendar day (``active_1d``) and in the days up to it, and those seen for the first time.

    An active day counts until the student's next one or until it leaves the window, whichever comes first. So each
    day of a student adds one and takes one away again, and running sums of those are the distinct counts."""
    by_day = Window.partitionBy(STUDENT).orderBy(DAY)  # at most one row per student and day
    seen = feed.where(F.col(STUDENT).isNotNull()).select(STUDENT, DAY).distinct().select(
        DAY, F.lead(DAY).over(by_day).alias("next"), F.lag(DAY).over(by_day).isNull().cast("long").alias("new"))
    names = [f"active_{days}d" for days in windows]
    event = lambda day, new, *changes: F.struct(day.alias("day"), new.cast("long").alias("new"), *[F.lit(c).cast("long").alias(n) for c, n in zip(changes, names)])
    leaves = [event(F.least("next", F.date_add(DAY, days)), F.lit(0), *[-int(i == j) for j in range(len(windows))]) for i, days in enumerate(windows)]
    events = seen.select(F.explode(F.array(event(F.col(DAY), F.col("new"), *[1] * len(windows)), *leaves)).alias("e")).select("e.*")
    changes = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["new", *names]])
    calendar = feed.agg(F.min(DAY).alias("a"), F.max(DAY).alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    filled = lambda c: F.coalesce(c, F.lit(0))
    return calendar.join(changes, "day", "left").select("day", *[filled(F.sum(n).over(so_far)).alias(n) for n in names], filled(F.col("new")).alias("new_students"))


def course_pairs(fact: DataFrame) -> DataFrame:
    """Pairs of courses with common students: the students of each, of both, and ``lift`` over what chance would give.

    Students who take the same courses are counted together before pairs are formed."""
    taken = fact.where(F.col(STUDENT).isNotNull() & F.col(COURSE).isNotNull())
    # A student's set is as long as the list of courses at most.
    alike = taken.groupBy(STUDENT).agg(F.array_sort(F.collect_set(COURSE)).alias("courses")).groupBy("courses").agg(F.count(F.lit(1)).alias("n"))
    each = alike.select("courses", "n", F.explode("courses").alias("course_a"))
    sizes = each.groupBy("course_a").agg(F.sum("n").alias("students_a"))
    pairs = each.select("course_a", "n", F.explode(F.filter("courses", lambda c: c > F.col("course_a"))).alias("course_b"))
    both = pairs.groupBy("course_a", "course_b").agg(F.sum("n").alias("students_both"))
    students = fact.agg(F.count_distinct(STUDENT)).first()[0]
    lift = F.col("students_both") * F.lit(students).cast("double") / (F.col("students_a").cast("double") * F.col("students_b"))
    return both.join(sizes, "course_a").join(sizes.toDF("course_b", "students_b"), "course_b").select(
        "course_a", "course_b", "students_a", "students_b", "students_both", lift.alias("lift"))
