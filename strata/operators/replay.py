"""Replaying many feed days at once.

Applying ninety daily batches one merge at a time rewrites the table ninety
times. Because a merge treats every key independently, the outcome of the
whole sequence can be computed in one pass per key instead: what matters
for a key is on which days it appears, how many rows it has each day, and
whether it already existed. The only coupling between keys is a failed day
(one conflict blocks the whole day), and the days that fail are resolved
from a per-day summary whose size is bounded by the number of batch days,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.cleaning import clean_rows
from strata.operators.upsert import keys_present


def resolve_failed_days(days: list, forced: set, depends_on: dict) -> set:
    """Days whose merge fails when applied in ascending order.

    ``forced`` days conflict with the starting table itself. A day also
    fails when one of its repeated keys was inserted by an earlier day that
    was applied (``depends_on[day]`` lists those earlier days)."""
    failed: set = set()
    for d in sorted(days):
        if d in forced or any(e not in failed for e in depends_on.get(d, ())):
            failed.add(d)
    return failed


def daily_load_metrics(
    target: DataFrame,
    feed: DataFrame,
    keys: list[str] = schemas.ENROLMENT_KEY,
    day: str = schemas.BATCH_DATE,
) -> DataFrame:
    """Replay every feed day into ``target`` in ascending ``day`` order and
    report per day: inserted, updated (matched target rows), copied
    (unmatched target rows), total_rows after the day, and failed (a target
    row would be matched twice; the day is then not applied and its counts
    are 0)."""
    spark = feed.sparkSession
    present = keys_present(keys)
    kd = feed.where(present).groupBy(*keys, day).agg(F.count(F.lit(1)).alias("_n"))
    null_rows = feed.where(~present).groupBy(day).agg(F.count(F.lit(1)).alias("null_rows"))
    init = target.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_b"))

    # Per-day summaries for the failure test (sizes bounded by the calendar).
    repeated = kd.where(F.col("_n") > 1)
    forced = {r[0] for r in repeated.join(init, keys, "left_semi").select(day).distinct().collect()}
    earlier = kd.select(*keys, F.col(day).alias("_earlier"))
    edges = (
        repeated.join(earlier, keys, "inner")
        .where(F.col("_earlier") < F.col(day))
        .select(day, "_earlier")
        .distinct()
        .collect()
    )
    depends: dict = {}
    for d, e in edges:
        depends.setdefault(d, []).append(e)
    days = [r[0] for r in feed.select(day).distinct().collect()]
    failed = resolve_failed_days(days, forced, depends)

    applied = kd.where(~F.col(day).isin(list(failed))) if failed else kd
    first = applied.groupBy(*keys).agg(F.min(F.struct(F.col(day).alias("d"), F.col("_n").alias("n"))).alias("_first"))
    per_key = first.join(init, keys, "left").select(
        *keys,
        F.col("_first.d").alias("_first_day"),
        F.coalesce(F.col("_b"), F.col("_first.n")).alias("_rows"),
        F.col("_b").isNotNull().alias("_in_target"),
    )
    steps = applied.join(per_key, keys, "inner")
    existed = F.col("_in_target") | (F.col(day) > F.col("_first_day"))
    per_day = steps.groupBy(day).agg(
        F.sum(F.when(existed, F.lit(0)).otherwise(F.col("_n"))).cast("long").alias("_ins"),
        F.sum(F.when(existed, F.col("_rows")).otherwise(F.lit(0))).cast("long").alias("_upd"),
    )
    all_days = spark.createDataFrame([(d,) for d in days], f"{day} date") if days else feed.select(day).limit(0)
    start_total = target.count()
    is_failed = F.col(day).isin(list(failed)) if failed else F.lit(False)
    table = (
        all_days.join(per_day, day, "left")
        .join(null_rows, day, "left")
        .withColumn("failed", is_failed)
        .withColumn(
            "inserted",
            F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("_ins", F.lit(0)) + F.coalesce("null_rows", F.lit(0))).cast("long"),
        )
        .withColumn("updated", F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("_upd", F.lit(0))).cast("long"))
    )
    # The per-day table has one row per batch day; a running sum over it is tiny.
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.lit(start_total).cast("long") + F.sum("inserted").over(w)
    return table.select(
        day,
        "inserted",
        "updated",
        F.when(F.col("failed"), F.lit(0)).otherwise(after - F.col("inserted") - F.col("updated")).cast("long").alias("copied"),
        after.cast("long").alias("total_rows"),
        "failed",
    )


def latest_valid_rows(
    current: DataFrame,
    feed: DataFrame,
    keys: list[str] = schemas.ENROLMENT_KEY,
    day: str = schemas.BATCH_DATE,
    landed: str = "landed_at",
) -> DataFrame:
    """Silver after applying every feed day in ascending order: each feed
    row is cleaned by the silver rules, the latest valid row per key wins
    (latest day, then latest landing, then the greatest row), and rows of
    ``current`` whose key never received a valid row stay as they are.

    One aggregation per key (``max`` of a struct, reduced map-side) replaces
    the day-by-day merges."""
    with_time = clean_rows(feed, dedupe=False, carry=(landed,))
    cols = schemas.SILVER_COLUMNS
    others = [c for c in cols if c not in keys]
    winners = with_time.groupBy(*keys).agg(F.max(F.struct(F.col(day).alias("_d"), F.col(landed).alias("_t"), *others)).alias("_w"))
    winners = winners.select(*[F.col(c) if c in keys else F.col("_w").getField(c).alias(c) for c in cols])
    untouched = current.where(~keys_present(keys)).unionByName(
        current.where(keys_present(keys)).join(winners.select(*keys), keys, "left_anti")
    )
    return untouched.select(*cols).unionByName(winners)
