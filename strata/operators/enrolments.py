"""What became of enrolments, students and rows over many loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators import cleaning
from strata.operators.dedupe import greatest_per_key

DAY, KEY = schemas.BATCH_DATE, schemas.ENROLMENT_KEY


def latest_per_key(df: DataFrame, keys: list[str], latest: list[str] = (DAY,)) -> DataFrame:
    """One row per key: the greatest ``latest`` columns first, then the greatest row."""
    return greatest_per_key(df, keys, [*latest, *[c for c in df.columns if c not in keys and c not in latest]])


def completion_curves(fact: DataFrame) -> DataFrame:
    """For each month's new enrolments, how many had completed after how many weeks.

    An enrolment counts once, by its latest row. Weeks without a completion are absent."""
    start, end = F.col("Enrollment_Date"), F.col("Completion_Date")
    completed = (F.lower(F.trim("Status")) == "completed") & (end >= start) & (end != F.to_date(F.lit(schemas.OPEN_END_ISO)))
    counts = (
        latest_per_key(fact, KEY)
        .groupBy(F.trunc(start, "month").alias("cohort"), F.when(completed, F.floor(F.datediff(end, start) / 7)).alias("weeks"))
        .agg(F.count(F.lit(1)).alias("completed"))
    )
    # At most one row per cohort and week.
    cohort = Window.partitionBy("cohort")
    so_far = cohort.orderBy(F.col("weeks").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.withColumn("enrolments", F.sum("completed").over(cohort))
        .withColumn("completed_so_far", F.sum("completed").over(so_far))
        .where("weeks is not null")
        .select("cohort", "weeks", "enrolments", "completed", "completed_so_far", (F.col("completed_so_far") / F.col("enrolments")).alias("share_so_far"))
    )


def row_fates(feed: DataFrame) -> DataFrame:
    """How many rows of each day became current, were superseded, or were rejected and why.

    Every row has one fate: ``duplicate``, its first failed silver rule, ``superseded_later`` by a later
    day, ``superseded_same_day``, or ``current``."""
    columns = schemas.BRONZE_SCHEMA.fieldNames()
    groups = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("rule", cleaning.first_failed_rule())
    rules = [cleaning.MISSING_REQUIRED, cleaning.BAD_DATE, cleaning.DATE_ORDER]
    per_day = groups.groupBy(*KEY, DAY).agg(
        F.sum(F.col("n") - 1).alias(cleaning.DUPLICATE),
        *[F.count_if(F.col("rule") == rule).alias(rule) for rule in rules],
        F.count_if(F.col("rule").isNull()).alias("passed"),
    )
    # At most one row per key and day.
    last = F.max(F.when(F.col("passed") > 0, F.col(DAY))).over(Window.partitionBy(*KEY))
    here = F.col(DAY) == F.col("last")
    fates = {name: F.col(name) for name in [cleaning.DUPLICATE, *rules]} | {
        "superseded_later": F.when(here, 0).otherwise(F.col("passed")),
        "superseded_same_day": F.when(here, F.col("passed") - 1).otherwise(0),
        "current": F.when(here, 1).otherwise(0),
    }
    counts = per_day.withColumn("last", last).groupBy(DAY).agg(*[F.sum(count).cast("long").alias(fate) for fate, count in fates.items()])
    return counts.unpivot(DAY, list(fates), "fate", "rows").where("rows > 0")


def drift(rebuilt: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Compare a table with its rebuilt form, which has one row per key: one row of counts.

    ``missing`` and ``extra`` keys stand only in the rebuilt or only in the stored table. Of the others,
    ``repeated`` ones are stored in several rows, ``changed`` ones once with another value."""
    row = F.struct(*[c for c in rebuilt.columns if c not in keys])
    new = rebuilt.select(*keys, row.alias("new"))
    old = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(row).alias("old"))
    is_new, is_old, once = F.col("new").isNotNull(), F.col("n").isNotNull(), F.col("n") == 1
    same = F.col("new").eqNullSafe(F.col("old"))
    count = lambda condition, name: F.count_if(condition).cast("long").alias(name)
    return new.join(old, keys, "full").agg(
        count(is_new, "rebuilt_keys"), count(is_new & ~is_old, "missing"), count(is_old & ~is_new, "extra"),
        count(is_new & is_old & ~once, "repeated"), count(is_new & once & ~same, "changed"), count(is_new & once & same, "unchanged"))


def _differs(field: T.StructField) -> Column:
    new, old = F.col(field.name), F.col("before")[field.name]
    other = ~new.eqNullSafe(old)
    if isinstance(field.dataType, T.NumericType):
        other = other & ~F.coalesce(F.abs(new - old) <= 1e-9, F.lit(False))
    return F.when(other, F.lit(field.name))


def silver_states(silver: DataFrame, feed: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Every row that an enrolment has in silver over time: as it is at the start (``step`` NULL), then after each day that changes it.

    Of a day's valid rows of a key the last landed counts, then the greatest; of several starting rows the latest."""
    changes = latest_per_key(cleaning.clean_rows(feed, dedupe=False, carry=(landed,)), [*KEY, DAY], [landed]).drop(landed)
    start = latest_per_key(silver.select(*schemas.SILVER_COLUMNS), KEY).withColumn("step", F.lit(None).cast("date"))
    # Dealt by key as the starting rows are, so that steps on the key after this don't shuffle both again.
    return start.unionByName(changes.repartition(*KEY).withColumn("step", F.col(DAY)))


def changed_values(silver: DataFrame, feed: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Every value that a feed day changes in silver, as (``Processing_Date``, key, ``column_name``).

    Days apply in ascending order; a key that is new to silver changes nothing."""
    values = [c for c in schemas.SILVER_COLUMNS if c not in KEY]
    # At most one row per key and day; the starting row comes first.
    by_day = Window.partitionBy(*KEY).orderBy(F.col("step").asc_nulls_first())
    compared = [_differs(f) for f in schemas.SILVER_SCHEMA.fields if f.name in values and f.name != DAY]
    return (
        silver_states(silver, feed, landed).withColumn("before", F.lag(F.struct(*values)).over(by_day))
        .where("step is not null and before is not null")
        .select(DAY, *KEY, F.explode(F.array_compact(F.array(*compared))).alias("column_name"))
    )


def student_history(feed: DataFrame, landed: str = "landed_at") -> DataFrame:
    """Every version of each student's profile with the dates from and to which it held.

    A day's value of an attribute is the last landed one, then the greatest; days without one keep the
    value before. The current version has no ``valid_to``."""
    student, attributes = schemas.STUDENT_KEY, [c for c in schemas.STUDENT_COLUMNS if c != schemas.STUDENT_KEY]
    last_value = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(landed, c)))[c].alias(c)
    days = feed.where(F.col(student).isNotNull()).groupBy(student, DAY).agg(*[last_value(c) for c in attributes])
    # At most one row per student and day.
    by_day = Window.partitionBy(student).orderBy(DAY)
    filled = days.select(student, DAY, *[F.last(c, ignorenulls=True).over(by_day).alias(c) for c in attributes])
    profile = F.struct(*attributes)
    versions = filled.withColumn("before", F.lag(profile).over(by_day)).where(F.col("before").isNull() | ~profile.eqNullSafe(F.col("before")))
    return versions.select(*schemas.STUDENT_COLUMNS, F.col(DAY).alias("valid_from"), F.date_sub(F.lead(DAY).over(by_day), 1).alias("valid_to"))


def unified_id(column: str) -> Column:
    """An id without surrounding spaces and in upper case."""
    return F.upper(F.trim(column))


def unify_ids(df: DataFrame, keys: list[str], latest: list[str] = ()) -> DataFrame:
    """``df`` with unified ids and one row per key."""
    return latest_per_key(df.withColumns({key: unified_id(key) for key in keys}), keys, latest)
