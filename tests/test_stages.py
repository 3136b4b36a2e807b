import datetime as dt

from pyspark.sql import functions as F

from strata import schemas
from strata.plans import stages
from strata.sources import csv_files

from helpers import sorted_rows

HEADER = ",".join(schemas.EXPORT_COLUMNS)
DAYS = ["2024-09-17", "2024-09-18", "2024-09-19"]


def _line(sid, cid, start="1/1/2024", end="2/1/2024", quiz="80"):
    vals = {c: "" for c in schemas.EXPORT_COLUMNS}
    vals.update(Student_ID=sid, Course_ID=cid, Name=f"name {sid}", Age="15", Enrollment_Date=start,
                Completion_Date=end, Status="Completed", Quiz_Average_Score=quiz, Course_Name=f"course {cid}")
    return ",".join(vals[c] for c in schemas.EXPORT_COLUMNS)


def _lines(spark):
    # made-up export files for the test
    files = {
        f"enrolments_{DAYS[0]}_a.csv": [HEADER, _line("S1", "C1"), _line("S2", "C1")],
        f"enrolments_{DAYS[1]}_a.csv": [HEADER, _line("S1", "C1", quiz="90"), _line("S3", "C2")],
        f"enrolments_{DAYS[1]}_b.csv": [HEADER],
        f"enrolments_{DAYS[2]}_a.csv": [HEADER, _line("S2", "C1", end="junk")],
    }
    rows = [(n, i + 1, l) for n, ls in files.items() for i, l in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _layout(tmp_path, name):
    base = tmp_path / name
    return stages.Layout(out_root=str(base), bronze=str(base / "b0"), silver=str(base / "s0"),
                         dim_student=str(base / "ds0"), dim_course=str(base / "dc0"), fact=str(base / "f0"))


def test_three_days_from_files_to_gold(spark, tmp_path):
    lines = _lines(spark)
    layout = _layout(tmp_path, "run")
    for day in DAYS:
        results = stages.daily_run(spark, lines, layout, day)
        assert all(r.ok for r in results)
    fact = layout.read(spark, "fact")
    got = {(r["Student_ID"], r["Course_ID"]): r for r in fact.collect()}
    assert set(got) == {("S1", "C1"), ("S2", "C1"), ("S3", "C2")}
    assert got[("S1", "C1")]["Quiz_Average_Score"] == 90.0
    # the day-3 update of S2 has a malformed end date: silver keeps the older valid row
    assert got[("S2", "C1")]["Processing_Date"] == dt.date(2024, 9, 17)
    assert layout.read(spark, "dim_student").count() == 3
    assert layout.read(spark, "dim_course").count() == 2
    audit = spark.read.parquet(layout.audit)
    assert audit.select("table_name").distinct().count() == 5
    seqs = [r["run_seq"] for r in audit.collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))
    bronze = layout.read(spark, "bronze")
    assert bronze.where(F.col("Student_ID") == "S2").first()["Processing_Date"] == dt.date(2024, 9, 19)


def test_rerun_of_a_day_changes_nothing(spark, tmp_path):
    lines = _lines(spark)
    layout = _layout(tmp_path, "rerun")
    for day in DAYS[:2]:
        stages.daily_run(spark, lines, layout, day)
    silver, fact = sorted_rows(layout.read(spark, "silver")), sorted_rows(layout.read(spark, "fact"))
    landed = csv_files.read_landing(spark, layout.landing).count()
    stages.daily_run(spark, lines, layout, DAYS[1])
    assert csv_files.read_landing(spark, layout.landing).count() == landed
    assert sorted_rows(layout.read(spark, "silver")) == silver
    assert sorted_rows(layout.read(spark, "fact")) == fact


def _feed(spark, lines):
    typed = csv_files.csv_scan_typed_lines(lines)
    day = F.to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    return typed.withColumn(schemas.BATCH_DATE, day)


def test_resume_after_a_stop_equals_one_run(spark, tmp_path):
    feed = _feed(spark, _lines(spark)).where(F.col(schemas.BATCH_DATE) != F.lit(dt.date(2024, 9, 17)))
    whole = _layout(tmp_path, "whole")
    stages.resume_daily_runs(spark, feed, whole)
    paused = _layout(tmp_path, "paused")
    stages.resume_daily_runs(spark, feed, paused, stop_after=1)
    restarted = _layout(tmp_path, "paused")
    results = stages.resume_daily_runs(spark, feed, restarted)
    assert {r.batch_date for r in results} == {dt.date(2024, 9, 19)}
    for t in stages.TABLES:
        assert sorted_rows(restarted.read(spark, t)) == sorted_rows(whole.read(spark, t)), t
    done = stages.completed_dates(spark, restarted).count()
    assert done == 2


def test_conflicting_day_stops_the_run(spark, tmp_path):
    lines = _lines(spark)
    layout = _layout(tmp_path, "conflict")
    stages.daily_run(spark, lines, layout, DAYS[0])
    extra = spark.createDataFrame(
        [(f"enrolments_{DAYS[1]}_c.csv", 1, HEADER), (f"enrolments_{DAYS[1]}_c.csv", 2, _line("S1", "C1")),
         (f"enrolments_{DAYS[1]}_c.csv", 3, _line("S1", "C1", quiz="10"))],
        "file_name string, line_no int, line string",
    )
    before = layout.bronze
    results = stages.daily_run(spark, extra, layout, DAYS[1], strict=True)
    assert results[-1].stage == "bronze" and not results[-1].ok
    assert layout.bronze == before


def test_restart_continues_from_the_tables_written_last(spark, tmp_path):
    layout = stages.Layout(out_root=str(tmp_path), bronze="", silver="", dim_student="", dim_course="", fact="")
    for day in (1, 3, 2):  # the second day arrives late
        for name in stages.TABLES:
            setattr(layout, name, f"{name}-after-{day}")
        stages.record_completed(spark, layout, dt.date(2025, 9, day))
    fresh = stages.Layout(out_root=str(tmp_path), bronze="", silver="", dim_student="", dim_course="", fact="")
    assert stages.restore_layout(spark, fresh) == {dt.date(2025, 9, d) for d in (1, 2, 3)}
    assert fresh.bronze == "bronze-after-2"
