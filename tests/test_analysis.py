"""Jobs over whole courses, students and days, against their SQL and values written by hand."""

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import analysis, cleaning, enrolments, kpi_history
from strata.plans import stages
from strata.queries import analysis as qa
from strata.sources import csv_files, keyed_tables

from helpers import bronze_rows

DAYS = [dt.date(2024, 9, d) for d in (1, 2, 3)]
PAIRS = {
    "selection_cube": (qa.selection_cube, qa.SELECTION_CUBE_SQL),
    "kpi_history": (qa.kpi_history, qa.KPI_HISTORY_SQL),
    "feed_profile": (qa.feed_profile, qa.FEED_PROFILE_SQL),
    "class_standing": (qa.class_standing, qa.CLASS_STANDING_SQL),
    "active_students": (qa.active_students, qa.ACTIVE_STUDENTS_SQL),
    "course_pairs": (qa.course_pairs, qa.COURSE_PAIRS_SQL),
}


def _by_key(rows, columns):
    """Rows by their values that aren't numbers with a fraction, which may differ in their last digits."""
    return {tuple(str(v) for v in row if not isinstance(v, float)): {c: v for c, v in zip(columns, row) if isinstance(v, float) and not math.isnan(v)} for row in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql(spark, data_root, folder, name):
    path, (job, sql) = os.path.join(data_root, folder), PAIRS[name]
    con = duckdb.connect()
    for table in ("enrolment_rows", "silver_enrolments", "fact_student_performance", "dim_student", "dim_course"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    got, want = job(spark, path), con.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    got, want = _by_key(got.collect(), got.columns), _by_key(want.fetchall(), got.columns)
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key], rel=1e-9, abs=1e-9) for key in want)


def test_cells_that_typing_loses(spark):
    # made-up export lines for the test
    width = len(schemas.EXPORT_COLUMNS)
    cells = {"Student_ID": "S1", "Name": '"Doe, ""JJ"""', "Age": "16.0", "Attendance_Rate": "nan", "Forum_Posts": " 7", "Quiz_Average_Score": "1e3", "Messages_Sent": "3000000000"}
    line = ",".join(cells.get(c, "") for c in schemas.EXPORT_COLUMNS)
    rows = [("f.csv", 1, line), ("f.csv", 2, line + ',,"x,""y"""\r'), ("f.csv", 3, "S2,name"), ("f.csv", 4, ""), ("f.csv", 5, ",,x")]
    got = csv_files.unreadable_cells(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    place = lambda c: schemas.EXPORT_COLUMNS.index(c) + 1
    assert sorted(tuple(r)[2:] for r in got.collect() if r.line_no < 5) == sorted(
        [(place(c), c, cells[c]) for c in ("Age", "Attendance_Rate", "Forum_Posts", "Messages_Sent")] + [(width + 2, None, 'x,"y"')], key=lambda t: t[0])
    assert [r.line_no for r in got.collect()].count(5) == 1


def test_lost_cells_are_the_ones_that_read_as_null(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/file_lines.parquet")
    lost = csv_files.unreadable_cells(lines).where("column_name is not null").groupBy("column_name").count()
    text = csv_files.csv_scan_typed_lines(lines, schemas.T.StructType([schemas.T.StructField(c, schemas.T.StringType()) for c in schemas.EXPORT_COLUMNS]))
    typed = csv_files.csv_scan_typed_lines(lines)
    given = lambda rows: rows.agg(*[F.count(F.when(F.col(c).cast("string") != "", 1)).alias(c) for c in schemas.EXPORT_COLUMNS]).first().asDict()
    before, after = given(text), given(typed)
    assert {r.column_name: r["count"] for r in lost.collect()} == {c: before[c] - after[c] for c in before if before[c] != after[c]}


def test_stored_totals_follow_three_days_of_merges(spark, tmp_path):
    """Only changed rows are added and taken away; the result equals a recount."""
    row = lambda s, c, grade, quiz, day: {"Student_ID": s, "Course_ID": c, "Final_Grade": grade, "Quiz_Average_Score": quiz, "Enrollment_Date": "1/1/2024", "Processing_Date": day}
    fact = lambda rows: cleaning.clean_rows(bronze_rows(spark, rows), dedupe=False).select(*schemas.FACT_COLUMNS)
    layout = stages.Layout(out_root=str(tmp_path), bronze="", silver="", dim_student="", dim_course="", fact=str(tmp_path / "fact"))
    start = [row("S1", "C1", "A", 10.0, DAYS[0]), row("S1", "C1", "A", 10.0, DAYS[0]), row("S2", "C1", "B", 20.0, DAYS[0])]
    fact(start).write.parquet(layout.fact)
    totals = kpi_history.fact_totals(layout.read(spark, "fact"), ["Final_Grade"])
    batches = [[row("S1", "C1", "B", 40.0, DAYS[0])], [row("S3", "C1", "C", 5.0, DAYS[1]), row("S2", "C1", "A", 30.0, DAYS[1])], [row("S3", "C1", "C", float("nan"), DAYS[2])]]
    for day, batch in zip(DAYS, batches):
        current = keyed_tables.read_keyed(spark, layout.fact, schemas.FACT_SCHEMA, schemas.ENROLMENT_KEY)
        totals = kpi_history.updated_totals(totals, current, fact(batch))
        stages.load_batch(layout, "fact", fact(batch), day)
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, kpi_history.fact_totals(layout.read(spark, "fact"), ["Final_Grade"]).collect()))


def test_standing_in_a_small_course(spark):
    facts = [("S1", "C1", 10.0), ("S2", "C1", 30.0), ("S3", "C1", 30.0), ("S4", "C1", float("nan")), ("S5", "C2", 1.0)]
    rows = spark.createDataFrame([(s, c, v, DAYS[0]) for s, c, v in facts], "Student_ID string, Course_ID string, Performance_Score double, Processing_Date date")
    got = {r.Student_ID: (r.place, r.share_below, r.course_median) for r in analysis.class_standing(rows).collect()}
    assert got == {"S1": (3, 1 / 3, 20.0), "S2": (1, 2 / 3, 20.0), "S3": (1, 2 / 3, 20.0), "S4": (4, 0.0, 20.0), "S5": (1, None, 1.0)}


def test_each_day_is_compared_with_the_row_before_without_shuffling_both_again(spark):
    def rows(*made):
        return bronze_rows(spark, [{"Student_ID": s, "Course_ID": "C1", "Enrollment_Date": "9/1/2024", "Name": name, "Quiz_Average_Score": quiz, "Processing_Date": day}
                                   for s, day, name, quiz in made])

    silver = cleaning.clean_rows(rows(("S1", dt.date(2024, 8, 1), "z", 0.0), ("S1", DAYS[0], "a", 0.0), ("S2", DAYS[0], "a", None)), dedupe=False)
    feed = rows(("S1", DAYS[1], "b", 0.0), ("S1", DAYS[1], "b", 0.0), ("S1", DAYS[2], "b", 5.0), ("S2", DAYS[1], "a", 0.0), ("S3", DAYS[1], "b", 0.0), ("S3", DAYS[2], None, 0.0), (None, DAYS[1], "a", 0.0))
    changed = enrolments.changed_values(silver, feed.withColumn("landed_at", F.lit(dt.datetime(2024, 9, 4))))
    above = changed._jdf.queryExecution().executedPlan().toString().split("Union")[0]
    assert "Window" in above and "Exchange" not in above
    assert sorted((r.Processing_Date, r.Student_ID, r.column_name) for r in changed.collect()) == [
        (DAYS[1], "S1", "Name"), (DAYS[2], "S1", "Performance_Score"), (DAYS[2], "S1", "Quiz_Average_Score"), (DAYS[2], "S3", "Name")]
