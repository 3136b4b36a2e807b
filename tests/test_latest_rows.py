import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import cleaning
from strata.operators.dedupe import one_per_key, set_aside
from strata.plans import latest_rows, stages
from strata.sources import keyed_tables

from helpers import bronze_rows, plan_text, sorted_rows

DAYS = [dt.date(2024, 9, d) for d in (1, 2, 3)]


def test_rows_kept_and_set_aside_are_all_rows(spark):
    rows = [("a", 1, 5.0), ("a", 2, None), ("a", 2, 1.0), ("a", 2, 1.0), ("a", 2, float("nan")), ("b", 1, 0.0), (None, 1, 1.0), (None, 1, 1.0)]
    batch = spark.createDataFrame(rows, "k string, landed int, v double")
    kept, left = one_per_key(batch, ["k"], ["landed"]), set_aside(batch, ["k"], ["landed"])
    assert [str(r) for r in sorted_rows(kept)] == ["('a', 2, nan)", "('b', 1, 0.0)", "(None, 1, 1.0)", "(None, 1, 1.0)"]
    assert sorted_rows(left) == [("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 1.0), ("a", 2, None)]


def _tables(spark, folder, seed):
    """Made-up starting tables, whose dates overlap the feed's, and a feed that repeats keys."""
    rng = random.Random(seed)

    def row(day):
        return {"Student_ID": rng.choice(["S1", "S2", "S3", None]), "Course_ID": rng.choice(["C1", "C2"]), "Name": rng.choice("xyz"),
                "Enrollment_Date": rng.choice(["1/1/2024", "1/1/2024", "1/2/2024", "junk"]), "Quiz_Average_Score": float(rng.randrange(9)), "Processing_Date": day}

    bronze = bronze_rows(spark, [row(rng.choice([*DAYS, dt.date(2024, 8, 1)])) for _ in range(8)])
    silver = cleaning.clean_rows(bronze_rows(spark, [row(rng.choice(DAYS)) for _ in range(5)]))
    paths = {name: str(folder / name) for name in stages.TABLES}
    bronze.write.parquet(paths["bronze"])
    silver.write.parquet(paths["silver"])
    for name in ("fact", "dim_student", "dim_course"):
        silver.select(*stages.SCHEMA_OF[name].fieldNames()).limit(2).write.parquet(paths[name])
    feed = bronze_rows(spark, [row(rng.choice(DAYS)) for _ in range(16)]).withColumn("landed_at", F.expr("timestamp '2024-09-05'"))
    feed.write.parquet(str(folder / "feed"))
    return paths, spark.read.parquet(str(folder / "feed"))


@pytest.mark.parametrize("seed", [1, 2])
def test_many_days_at_once_equal_daily_merges(spark, tmp_path, seed):
    paths, feed = _tables(spark, tmp_path, seed)
    daily = stages.Layout(out_root=str(tmp_path / "daily"), **paths)
    for day in DAYS:
        given = stages.batch_slice(feed, day)
        counts = stages.load_batch(daily, "bronze", given, day, ["landed_at"]).counts
        assert counts["set_aside"] == given.count() - one_per_key(given, schemas.ENROLMENT_KEY, ["landed_at"]).count()
        stages.load_batch(daily, "silver", cleaning.clean_rows(stages.batch_slice(daily.read(spark, "bronze"), day)), day)
        stages.load_batch(daily, "fact", stages.batch_slice(daily.read(spark, "silver"), day).select(*schemas.FACT_COLUMNS), day)

    paused = stages.Layout(out_root=str(tmp_path / "paused"), **paths)
    assert latest_rows.resume(spark, feed, paused, stop_after=1) == DAYS[:1]
    restarted = stages.Layout(out_root=str(tmp_path / "paused"), **paths)
    assert latest_rows.resume(spark, feed, restarted) == DAYS[1:]
    assert latest_rows.resume(spark, feed, restarted) == []
    for name in ("bronze", "silver", "fact"):
        assert sorted_rows(restarted.read(spark, name)) == sorted_rows(daily.read(spark, name)), name


def test_days_are_merged_without_shuffling_them_again(spark, tmp_path, monkeypatch):
    paths, feed = _tables(spark, tmp_path, 1)
    load = stages.Layout(out_root=str(tmp_path / "out"), **paths)
    latest_rows.load_days(load, feed, DAYS[:1])
    plans, write = {}, stages.write_keyed
    monkeypatch.setattr(stages, "write_keyed", lambda rows, path, *rest: (plans.update({path: plan_text(rows)}), write(rows, path, *rest)))
    latest_rows.load_days(load, feed, DAYS[1:])
    for table in (load.bronze, load.silver, load.fact):
        assert "Exchange hashpartitioning" not in plans[table] and not re.search(r"^\(\d+\) Exchange", plans[table], re.M), plans[table]


def test_scans_skip_days_that_are_not_loaded(spark, tmp_path, monkeypatch):
    paths, feed = _tables(spark, tmp_path, 1)
    plans, write = [], keyed_tables.write_keyed
    for module in (keyed_tables, stages):
        monkeypatch.setattr(module, "write_keyed", lambda rows, *rest: (plans.append(plan_text(rows)), write(rows, *rest)))
    latest_rows.load_days(stages.Layout(out_root=str(tmp_path / "out"), **paths), feed, DAYS[1:])
    days, changes, _, _, fact, students = plans
    assert all("In(Processing_Date, [2024-09-02,2024-09-03])" in plan for plan in (days, changes, fact, students))


def test_a_day_between_the_loaded_ones_stays_out(spark, tmp_path):
    paths, feed = _tables(spark, tmp_path, 2)
    some, without = [stages.Layout(out_root=str(tmp_path / name), **paths) for name in ("some", "without")]
    latest_rows.load_days(some, feed, [DAYS[0], DAYS[2]])
    latest_rows.load_days(without, feed.where(F.col("Processing_Date") != DAYS[1]), [DAYS[0], DAYS[2]])
    for name in stages.TABLES:
        assert sorted_rows(some.read(spark, name)) == sorted_rows(without.read(spark, name)), name


def test_conflict_leaves_the_whole_star_as_it_was(spark, tmp_path):
    paths, _ = _tables(spark, tmp_path, 1)
    load = stages.Layout(out_root=str(tmp_path / "out"), **paths)
    fact = load.read(spark, "fact").first()
    twice = load.read(spark, "silver").limit(1).withColumns({"Student_ID": F.lit(fact["Student_ID"]), "Course_ID": F.lit(fact["Course_ID"]), "Processing_Date": F.lit(DAYS[0])})
    twice.union(twice).write.parquet(str(tmp_path / "twice"))
    load.silver = str(tmp_path / "twice")
    assert not stages.silver_to_gold(spark, load, DAYS[0], strict=True).ok
    assert [load.fact, load.dim_student, load.dim_course] == [paths["fact"], paths["dim_student"], paths["dim_course"]]


def test_rerun_without_data_rows_empties_the_landed_day(spark, tmp_path):
    header = ",".join(schemas.EXPORT_COLUMNS)
    schema, name, landing = "file_name string, line_no int, line string", "enrolments_2024-09-01.csv", str(tmp_path / "landing")
    day_rows = lambda: stages.typed_landing(spark, landing, DAYS[0]).count()
    stages.raw_to_landing(spark.createDataFrame([(name, 1, header), (name, 2, "S1,made up")], schema), landing, DAYS[0])
    assert day_rows() == 1
    stages.raw_to_landing(spark.createDataFrame([(name, 1, header)], schema), landing, DAYS[0])
    assert day_rows() == 0
