import datetime as dt
import random

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators import cleaning, replay
from strata.operators.dedupe import greatest_per_key
from strata.operators.upsert import MergeConflictError, count_actions, keyed_upsert

from helpers import bronze_rows, sorted_rows

SCHEMA = "a string, b string, v int, d date"
DAYS = [dt.date(2024, 9, d) for d in (1, 2, 3, 4)]


def _random_tables(seed):
    rng = random.Random(seed)
    keys = [("x", "1"), ("x", "2"), ("y", "1"), (None, "1"), ("y", None), ("z", "9")]
    target = [(*rng.choice(keys[:4]), i, dt.date(2024, 8, 1)) for i in range(6)]
    feed = [(*rng.choice(keys), 100 + i, rng.choice(DAYS)) for i in range(14)]
    return target, feed


def _sequential(spark, target, feed):
    """Apply the feed day by day with the merge itself (the plain reading of a replay)."""
    t = spark.createDataFrame(target, SCHEMA)
    f = spark.createDataFrame(feed, SCHEMA)
    out = []
    for day in sorted({r[3] for r in feed}):
        src = f.where(F.col("d") == F.lit(day))
        try:
            merged = keyed_upsert(t, src, ["a", "b"], small_source=True)
            c = count_actions(merged).first()
            t = spark.createDataFrame(merged.drop("action").collect(), SCHEMA)
            out.append((day, c["inserted"], c["updated"], c["copied"], c["total_rows"], False))
        except MergeConflictError:
            out.append((day, 0, 0, 0, t.count(), True))
    return out


def test_daily_load_metrics_matches_sequential_merges(spark):
    for seed in range(4):
        target, feed = _random_tables(seed)
        expected = _sequential(spark, target, feed)
        got = replay.daily_load_metrics(
            spark.createDataFrame(target, SCHEMA), spark.createDataFrame(feed, SCHEMA), ["a", "b"], "d"
        ).orderBy("d")
        assert [tuple(r) for r in got.collect()] == expected, seed


def test_failed_day_depends_on_an_earlier_failure(spark):
    # day 1 fails (key x1 twice, already in the target); day 2 inserts y1;
    # day 3 repeats y1 twice, which conflicts only because day 2 was applied.
    target = [("x", "1", 0, dt.date(2024, 8, 1))]
    feed = [
        ("x", "1", 1, DAYS[0]),
        ("x", "1", 2, DAYS[0]),
        ("y", "1", 3, DAYS[1]),
        ("y", "1", 4, DAYS[2]),
        ("y", "1", 5, DAYS[2]),
    ]
    got = replay.daily_load_metrics(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(feed, SCHEMA), ["a", "b"], "d")
    assert [r["failed"] for r in got.orderBy("d").collect()] == [True, False, True]
    assert [tuple(r) for r in got.orderBy("d").collect()] == _sequential(spark, target, feed)


def _silver_sequential(spark, silver, feed):
    cols = schemas.SILVER_COLUMNS
    for day in sorted({r["Processing_Date"] for r in feed.collect()}):
        rows = cleaning.clean_rows(feed.where(F.col("Processing_Date") == F.lit(day)), dedupe=False, carry=("landed_at",))
        best = greatest_per_key(rows.select("Student_ID", "Course_ID", "landed_at", *[c for c in cols if c not in ("Student_ID", "Course_ID")]), ["Student_ID", "Course_ID"])
        best = best.select(*cols)
        kept = silver.join(best.select("Student_ID", "Course_ID"), ["Student_ID", "Course_ID"], "left_anti")
        silver = spark.createDataFrame(kept.select(*cols).unionByName(best).collect(), schemas.SILVER_SCHEMA)
    return silver


def test_latest_valid_rows_matches_day_by_day_application(spark):
    base = {"Enrollment_Date": "1/1/2024", "Completion_Date": "2/1/2024", "Status": "Completed"}
    t0 = dt.datetime(2024, 9, 1, 8)
    rows = [
        dict(base, Student_ID="S1", Course_ID="C1", Processing_Date=DAYS[0], Quiz_Average_Score=1.0),
        dict(base, Student_ID="S1", Course_ID="C1", Processing_Date=DAYS[1], Quiz_Average_Score=2.0),
        dict(base, Student_ID="S1", Course_ID="C1", Processing_Date=DAYS[1], Quiz_Average_Score=3.0),
        dict(base, Student_ID="S2", Course_ID="C1", Processing_Date=DAYS[0], Completion_Date="junk"),
        dict(base, Student_ID="S3", Course_ID="C1", Processing_Date=DAYS[2], Completion_Date=None),
        dict(base, Student_ID=None, Course_ID="C1", Processing_Date=DAYS[2]),
    ]
    feed_rows = bronze_rows(spark, rows)
    stamps = [(t0 + dt.timedelta(hours=i),) for i in range(len(rows))]
    feed = spark.createDataFrame(
        [tuple(r) + s for r, s in zip(feed_rows.collect(), stamps)], T.StructType(schemas.BRONZE_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])
    )
    silver = cleaning.clean_rows(bronze_rows(spark, [dict(base, Student_ID="S2", Course_ID="C1", Processing_Date=dt.date(2024, 8, 1)), dict(base, Student_ID="S9", Course_ID="C9", Processing_Date=dt.date(2024, 8, 1))]))
    expected = _silver_sequential(spark, silver, feed)
    got = replay.latest_valid_rows(silver, feed)
    assert sorted_rows(got) == sorted_rows(expected)
    s1 = [r for r in got.collect() if r["Student_ID"] == "S1"]
    assert len(s1) == 1 and s1[0]["Quiz_Average_Score"] == 3.0


def _python_replay(target_rows, feed_rows):
    """Day-by-day merges over plain Python rows: (key, count) bookkeeping
    for the counters; a day fails when a held key appears twice in it."""
    held = {}
    null_rows = 0
    for sid, cid in target_rows:
        if sid is None or cid is None:
            null_rows += 1
        else:
            held[(sid, cid)] = held.get((sid, cid), 0) + 1
    total = len(target_rows)
    by_day = {}
    for sid, cid, day in feed_rows:
        by_day.setdefault(day, []).append((sid, cid))
    out = []
    for day in sorted(by_day):
        counts = {}
        nulls = 0
        for sid, cid in by_day[day]:
            if sid is None or cid is None:
                nulls += 1
            else:
                counts[(sid, cid)] = counts.get((sid, cid), 0) + 1
        if any(n > 1 and k in held for k, n in counts.items()):
            out.append((day, 0, 0, 0, total, True))
            continue
        updated = sum(held[k] for k in counts if k in held)
        inserted = nulls + sum(n for k, n in counts.items() if k not in held)
        copied = total - updated
        for k, n in counts.items():
            if k not in held:
                held[k] = n
        total += inserted
        out.append((day, inserted, updated, copied, total, False))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_load_metrics_on_the_tables(spark, data_root, folder):
    import os

    root = os.path.join(data_root, folder)
    bronze = spark.read.parquet(f"{root}/bronze_enrolments.parquet")
    feed = spark.read.parquet(f"{root}/enrolment_rows.parquet")
    expected = _python_replay(
        [(r[0], r[1]) for r in bronze.select("Student_ID", "Course_ID").collect()],
        [(r[0], r[1], r[2]) for r in feed.select("Student_ID", "Course_ID", "Processing_Date").collect()],
    )
    got = replay.daily_load_metrics(bronze, feed).orderBy("Processing_Date")
    assert [tuple(r) for r in got.collect()] == expected
