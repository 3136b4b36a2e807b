"""Dropout estimates on outcomes made up for the test, and export files taken back."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Observation, functions as F

from strata import schemas
from strata.operators import dropout, withdrawal

from helpers import bronze_rows


def _star(spark, outcome):
    """6000 enrolments with random columns; ``outcome`` is SQL for whether one was dropped."""
    n = lambda seed: F.rand(seed) * 100
    rows = spark.range(6600).withColumn("Quiz_Average_Score", n(1)).withColumn("style", F.element_at(F.array(*map(F.lit, "ABCD")), F.floor(n(2) / 25).cast("int") + 1))
    status = F.when(F.col("id") >= 6000, " in-Progress").when(F.expr(outcome), "Dropped").otherwise("completed ")
    rows = rows.withColumn("Status", status).withColumn("Student_ID", F.concat(F.lit("S"), F.col("id"))).withColumn("Course_ID", F.lit("C1"))
    other = {c: (n(10 + i) if c in dropout.NUMBERS else F.lit(None)) for i, c in enumerate(schemas.FACT_COLUMNS) if c not in rows.columns}
    fact = rows.withColumns(other).select(*[F.col(f.name).cast(f.dataType) for f in schemas.FACT_SCHEMA.fields])
    profile = {c: F.lit(None) for c in schemas.STUDENT_COLUMNS if c != "Student_ID"} | {"Preferred_Learning_Style": F.col("style")}
    students = rows.where("id % 50 > 0").withColumns(profile).select(*[F.col(f.name).cast(f.dataType) for f in schemas.DIM_STUDENT_SCHEMA.fields])
    return fact, students


@pytest.mark.parametrize("outcome", ["Quiz_Average_Score < 7", "style = 'C' and id % 50 > 0", "rand(5) < 0.2"])
def test_dropout_risk_ranks_what_decides_and_is_calm_otherwise(spark, outcome):
    fact, students = _star(spark, outcome)
    truth = {r.Student_ID: r.Status == "Dropped" for r in fact.collect()}
    found = dropout.dropout_risk(fact, students).collect()
    assert len(found) == 6600 and all(0 <= r.risk <= 1 for r in found)
    assert sum(r.part == "open" for r in found) == 600
    risk, dropped = (np.array(v) for v in zip(*[(r.risk, truth[r.Student_ID]) for r in found if r.part == "test"]))
    assert 1000 < len(risk) < 1400
    share = np.mean([truth[r.Student_ID] for r in found if r.part == "train"])
    loss = lambda p: -np.mean(np.where(dropped, np.log(p), np.log1p(-p)))
    assert loss(risk) <= 1.05 * loss(np.full(len(risk), share))
    if "rand" not in outcome:
        assert (risk[dropped][:, None] > risk[~dropped]).mean() > 0.95


def test_dropout_risk_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    fact, students = _star(spark, "Quiz_Average_Score < 30")
    assert dropout.dropout_risk(fact, students).where("risk between 0 and 1").count() == 6600


def test_dropout_risk_without_two_outcomes(spark):
    fact, students = _star(spark, "false")
    few = fact.where("Student_ID in ('S1', 'S2', 'S6001')")
    assert all(0 < r.risk < 0.5 for r in dropout.dropout_risk(few, students).collect())
    assert [r.risk for r in dropout.dropout_risk(fact.where("Student_ID = 'S6001'"), students).collect()] == [0.5]
    assert dropout.dropout_risk(fact.limit(0), students).collect() == []


def test_withdrawn_files_leave_no_trace(spark):
    days = [dt.date(2024, 9, d) for d in (1, 2, 3)]
    made = [("S1", days[0], "a"), ("S1", days[1], "bad"), ("S2", days[1], "bad"), ("S2", days[2], "c"), ("S3", days[2], "bad"), ("S4", days[2], "bad")]
    parts = [bronze_rows(spark, [{"Student_ID": s, "Course_ID": "C1", "Enrollment_Date": "9/1/2024", "Name": f, "Processing_Date": day}]).withColumn("source_file", F.lit(f))
             for s, day, f in [*made, made[1]]]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    feed = feed.withColumn("landed_at", F.lit(dt.datetime(2024, 9, 4)))
    silver = spark.createDataFrame([("S3", "C1", days[0]), ("S5", "C1", days[0])], "Student_ID string, Course_ID string, Processing_Date date")
    silver = silver.select(*[F.col(f.name) if f.name in silver.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SILVER_SCHEMA.fields])
    standing = withdrawal.standing_rows(feed, spark.createDataFrame([("bad",), ("bad",)], "source_file string"))
    assert sorted(tuple(r) for r in withdrawal.restored(silver, standing).collect()) == [
        ("S1", "C1", days[1], "a", days[0]), ("S3", "C1", days[2], None, days[0]), ("S4", "C1", days[2], None, None)]
    left = withdrawal.silver_without(silver, standing).collect()
    assert sorted((r.Student_ID, r.Name, r.Processing_Date) for r in left if r.Name) == [("S1", "a", days[0]), ("S2", "c", days[2])]
    assert sorted(r.Student_ID for r in left if not r.Name) == ["S3", "S5"]


def test_whole_feed_rows_are_sorted_only_once_dealt_by_key(spark):
    feed = bronze_rows(spark, [{"Student_ID": "S1", "Course_ID": "C1", "Enrollment_Date": "9/1/2024", "Processing_Date": dt.date(2024, 9, 1)}])
    feed = feed.withColumns({"source_file": F.lit("a"), "landed_at": F.lit(dt.datetime(2024, 9, 4))})
    standing = withdrawal.standing_rows(feed, spark.createDataFrame([("bad",)], "source_file string").hint("broadcast"))
    above, below = standing._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(Student_ID")
    assert "SortAggregate" in above and "Sort" not in below


def test_few_file_names_are_matched_without_dealing_the_feed_by_file(spark):
    feed = bronze_rows(spark, [{"Student_ID": s, "Course_ID": "C1", "Enrollment_Date": "9/1/2024", "Processing_Date": dt.date(2024, 9, 1)} for s in ("S1", "S2", None)])
    feed = feed.withColumns({"source_file": F.when(F.col("Student_ID") == "S1", "a"), "landed_at": F.lit(dt.datetime(2024, 9, 4))})
    standing = withdrawal.standing_rows(feed, spark.createDataFrame([("a",), ("a",), (None,)], "source_file string"))
    assert "hashpartitioning(source_file" not in standing._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.Student_ID, r.withdrawn, r.left is None) for r in standing.collect()) == [("S1", True, True), ("S2", False, False)]
    assert not withdrawal.standing_rows(feed, feed.select("source_file").limit(0)).where("withdrawn").count()
