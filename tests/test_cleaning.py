import datetime as dt

from pyspark.sql import functions as F

from strata import schemas
from strata.functions.dates import parse_mdy_date
from strata.operators import cleaning

from helpers import bronze_rows

# (case, enrolment text, completion text, quiz, assignment, project, expected or None when dropped)
SILVER_CASES = [
    ("same day", "1/1/2024", "1/1/2024", 100.0, 100.0, 100.0, (0, 50.0, "On-Time")),
    ("on the threshold", "1/1/2024", "3/31/2024", 80.0, 90.0, 70.0, (90, 41.0, "On-Time")),
    ("past the threshold", "01/01/2024", "04/01/2024", 80.0, None, 70.0, (91, 23.0, "Delayed")),
    ("still open", "1/1/2024", None, None, None, None, (2913173, 0.0, "Delayed")),
    ("nan score", "1/1/2024", "1/2/2024", float("nan"), 50.0, 50.0, (1, 15.0, "On-Time")),
    ("ends before it starts", "1/2/2024", "1/1/2024", 1.0, 1.0, 1.0, None),
    ("no start", None, "1/1/2024", 1.0, 1.0, 1.0, None),
    ("iso start", "2024-01-01", "2/1/2024", 1.0, 1.0, 1.0, None),
    ("two-digit year", "1/1/24", "2/1/2024", 1.0, 1.0, 1.0, None),
    ("impossible end", "1/1/2024", "2/30/2024", 1.0, 1.0, 1.0, None),
]


def test_silver_rules_edge_cases(spark):
    rows = [
        {
            "Student_ID": f"S{i}",
            "Course_ID": "C1",
            "Enrollment_Date": s,
            "Completion_Date": e,
            "Quiz_Average_Score": q,
            "Assignment_Average_Score": a,
            "Project_Score": p,
            "Completion_Time_Days": -1,
            "Performance_Score": -1.0,
            "Course_Completion_Rate": -1.0,
            "Processing_Date": dt.date(2024, 9, 17),
        }
        for i, (_, s, e, q, a, p, _) in enumerate(SILVER_CASES)
    ]
    out = cleaning.clean_rows(bronze_rows(spark, rows))
    got = {r["Student_ID"]: (r["Completion_Time_Days"], round(r["Performance_Score"], 6), r["Course_Completion_Rate"]) for r in out.collect()}
    for i, case in enumerate(SILVER_CASES):
        assert got.get(f"S{i}") == case[-1], case[0]
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schemas.SILVER_SCHEMA]


def test_strict_date_parse(spark):
    texts = ["1/5/2025", "01/05/2025", "2025-01-05", "1/5/25", "2/30/2025", " 1/5/2025", "unknown", "", "12/31/9999", "001/5/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_mdy_date(F.col("t")).alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    assert got["1/5/2025"] == got["01/05/2025"] == dt.date(2025, 1, 5)
    assert got["12/31/9999"] == dt.date(9999, 12, 31)
    for bad in ["2025-01-05", "1/5/25", "2/30/2025", " 1/5/2025", "unknown", "", "001/5/2025"]:
        assert got[bad] is None, bad


def test_dedupe_happens_before_filling(spark):
    base = {"Student_ID": "S1", "Course_ID": "C1", "Enrollment_Date": "1/1/2024", "Completion_Date": "1/2/2024"}
    rows = [dict(base, Age=None), dict(base, Age=0), dict(base, Age=0)]
    out = cleaning.clean_rows(bronze_rows(spark, rows))
    assert out.count() == 2


def test_fill_defaults_replaces_nan_and_keeps_empty_text(spark):
    rows = [{"Student_ID": "S1", "Attendance_Rate": float("nan"), "Gender": "", "Status": None}]
    r = cleaning.fill_defaults(bronze_rows(spark, rows)).first()
    assert r["Attendance_Rate"] == 0.0 and r["Gender"] == "" and r["Status"] == "In-progress"
    assert r["Final_Grade"] == "N/A" and r["Age"] == 0 and r["Parent_Involvement"] == "Unknown"


def test_enforce_not_null_names_the_column(spark):
    import pytest

    df = spark.createDataFrame([("a", None), ("b", 1.0)], "x string, y double")
    with pytest.raises(Exception) as info:
        cleaning.enforce_not_null(df, ["y"]).collect()
    assert "NOT NULL column y" in str(info.value)
    ok = spark.createDataFrame([("a", float("nan"))], "x string, y double")
    assert cleaning.enforce_not_null(ok, ["y"]).count() == 1


def test_silver_rejects_matches_a_row_by_row_reading(spark):
    base = {"Student_ID": "S1", "Course_ID": "C1", "Enrollment_Date": "1/1/2024", "Completion_Date": "1/2/2024"}
    rows = [
        base,
        base,
        base,  # three copies: two rejected as repeats
        dict(base, Student_ID=None),
        dict(base, Student_ID="S2", Enrollment_Date="2024-01-01"),
        dict(base, Student_ID="S3", Completion_Date="1/1/2023"),
        dict(base, Student_ID="S4", Completion_Date=None),
        dict(base, Student_ID="S5", Completion_Date="junk"),
    ]
    out = cleaning.silver_rejects(bronze_rows(spark, rows))
    reasons = sorted((r["Student_ID"] or "", r["reject_reason"]) for r in out.collect())
    assert reasons == [
        ("", "missing_required"),
        ("S1", "duplicate"),
        ("S1", "duplicate"),
        ("S2", "bad_date"),
        ("S3", "date_order"),
        ("S5", "bad_date"),
    ]


def test_replicate_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "x string, n long")
    out = cleaning.replicate(df, "n", chunk=3)
    assert sorted(r["x"] for r in out.collect()) == ["a"] * 7 + ["b"]


def test_cleaning_funnel_never_increases(spark, sf_small):
    bronze = spark.read.parquet(f"{sf_small}/bronze_enrolments.parquet")
    for r in cleaning.cleaning_funnel(bronze).collect():
        assert r["rows_in"] >= r["after_dedupe"] >= r["after_required"] >= r["after_dates"]


def test_funnel_unparsable_count_matches_its_own_report(spark, sf_small):
    bronze = spark.read.parquet(f"{sf_small}/bronze_enrolments.parquet")
    funnel = {r["Processing_Date"]: r["unparsable_date_rows"] for r in cleaning.cleaning_funnel(bronze, with_unparsable=True).collect()}
    report = {r["Processing_Date"]: r["rows_dropped"] for r in cleaning.unparsable_dates(bronze).collect()}
    assert {d: n for d, n in funnel.items() if n} == report
