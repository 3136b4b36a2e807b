"""Many days loaded at once.

A merge treats every key by itself, so what a sequence of daily merges leaves is each key's last
change, and no table is rewritten once per day. Rows merged plus rows set aside equal the rows given.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import cleaning
from strata.operators.dedupe import greatest_per_key
from strata.operators.upsert import ACTION, keys_present, merge_stored
from strata.plans import stages
from strata.session import stored
from strata.sources.keyed_tables import read_keyed, stored_by_key

DAY, KEY = schemas.BATCH_DATE, schemas.ENROLMENT_KEY


def _quarantine(rows: DataFrame, path: str) -> int:
    """Write the rows set aside and return how many they are."""
    seen = Observation("set_aside")
    rows.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return int(seen.get["n"])


def _with_next_day(rows: DataFrame, landed: str) -> DataFrame:
    """Each row with the day of the next row of its key in ``_next``, by day, landing time and then the row itself:
    NULL after the key's last change, and the row's own day if it is set aside for another row of that day."""
    rest = [c for c in rows.columns if c not in (*KEY, DAY, landed)]
    latest_first = Window.partitionBy(*KEY).orderBy(*[F.col(c).desc_nulls_last() for c in (DAY, landed, *rest)])
    return rows.withColumn("_next", F.lag(DAY).over(latest_first))


def _last_change(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The greatest row of each key's last day."""
    return greatest_per_key(changes, keys, [DAY, *[c for c in changes.columns if c not in (*keys, DAY)]])


def load_days(layout: stages.Layout, feed: DataFrame, dates: list[_dt.date], landed: str = "landed_at") -> None:
    """Bring every table to the state that daily merges of ``dates`` in ascending order leave.

    Of rows that share a key and day the latest ``landed`` counts, then the greatest row. The
    rows set aside are written with their day.

    The feed is shuffled once, into the buckets that the tables have, and every later step on the enrolment key
    works within them. All rows that an enrolment has on ``dates`` are sorted by one task."""
    if not dates:
        return
    spark, end = feed.sparkSession, max(dates)
    # Compared with literals, so that the filter reaches the scans: tables are written sorted by day, and feeds arrive by day.
    on_dates = F.col(DAY).isin(dates)
    given = feed.select(*schemas.BRONZE_SCHEMA.fieldNames(), landed).where(on_dates)
    rows = stored_by_key(_with_next_day(given.where(keys_present(KEY)), landed), "feed-days", KEY)
    left_out = _quarantine(rows.where(F.col("_next") == F.col(DAY)).drop("_next"), layout.new_version("set_aside/bronze", end))

    def standing(table: str) -> DataFrame:
        return read_keyed(spark, getattr(layout, table), stages.SCHEMA_OF[table], KEY).where(on_dates)

    # A day's silver comes from all bronze rows of its date: its changes, and older rows whose key hasn't changed by then.
    # A valid change replaces those older rows, as in a merge.
    first = rows.groupBy(*KEY).agg(F.min(DAY).alias("_first"))
    older = standing("bronze").join(first, KEY, "left").where(F.col("_first").isNull() | (F.col(DAY) < F.col("_first")))
    changed = rows.where(F.col("_next").isNull() | (F.col("_next") != F.col(DAY)))
    older, changed = [_last_change(cleaning.clean_rows(some, dedupe=False), KEY) for some in (older, changed)]
    silver = stored_by_key(merge_stored(older, changed, KEY).drop(ACTION), "silver-changes", KEY)
    # Rows with a NULL key are added every day they come, others once.
    last, keyless = rows.where(F.col("_next").isNull()), given.where(~keys_present(KEY))
    records = [stages.merge_rows(layout, "bronze", last, end, left_out, keyless), stages.merge_rows(layout, "silver", silver, end)]
    gold = standing("silver")  # as merged: what bears a date of these days is the last that gold gets of its key
    # Few rows, and a merge into a plain table reads its batch several times.
    courses = stored(_last_change(gold.select(*schemas.COURSE_COLUMNS, DAY), [schemas.COURSE_KEY]), "course-changes")
    records += [
        stages.merge_rows(layout, "fact", _last_change(gold.select(*schemas.FACT_COLUMNS), KEY), end),
        stages.merge_rows(layout, "dim_student", _last_change(gold.select(*schemas.STUDENT_COLUMNS, DAY), [schemas.STUDENT_KEY]), end),
        stages.merge_rows(layout, "dim_course", courses, end),
    ]
    stages.append_audit(spark, layout, records)


def resume(spark: SparkSession, feed: DataFrame, layout: stages.Layout, at_once: int = 30, stop_after: int | None = None) -> list[_dt.date]:
    """Load every day of ``feed`` that the run log lacks, in ascending order, ``at_once`` days at a
    time. Days are logged once all their tables are written, so a restart continues after the last
    logged ones. ``stop_after`` ends the run after that many days. Returns the days loaded."""
    done = stages.restore_layout(spark, layout)
    pending = sorted(r[0] for r in feed.select(DAY).distinct().collect() if r[0] not in done)[:stop_after]
    for i in range(0, len(pending), at_once):
        dates = pending[i : i + at_once]
        load_days(layout, feed, dates)
        stages.record_completed(spark, layout, *dates)
    return pending
