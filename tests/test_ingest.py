import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import stages
from strata.queries import ingest
from strata.queries.ingest import create_gold_tables
from strata.sources import csv_files

HEADER = ",".join(schemas.EXPORT_COLUMNS)


def _row(**over):
    vals = {c: "" for c in schemas.EXPORT_COLUMNS}
    vals.update(Student_ID="S1", Course_ID="C1", Age="15", Enrollment_Date="1/1/2024")
    vals.update(over)
    return ",".join(vals[c] for c in schemas.EXPORT_COLUMNS)


def _lines(spark, files: dict):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_typed_lines_bind_by_position(spark):
    # made-up export lines for the test
    quoted = _row(Name='"Doe, ""JJ"""', Assignment_Scores='"[80, 91]"', Age="abc")
    short = ",".join(_row().split(",")[:31])
    extra = _row(Age="16.0") + ",,"
    lines = _lines(spark, {"f_2024-09-17.csv": ["﻿" + HEADER, quoted, short + "\r", extra, ""]})
    rows = {r["line_no"]: r for r in csv_files.csv_scan_typed_lines(lines).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2]["Name"] == 'Doe, "JJ"' and rows[2]["Assignment_Scores"] == "[80, 91]" and rows[2]["Age"] is None
    assert rows[3]["Completion_Time_Days"] is None and rows[3]["Student_ID"] == "S1"
    assert rows[4]["Age"] is None and rows[4]["Course_ID"] == "C1"


def test_header_binding_follows_names(spark):
    cols = list(schemas.EXPORT_COLUMNS)
    cols[3], cols[4] = cols[4], cols[3]
    header = ",".join(c.lower() for c in cols)
    vals = {c: "" for c in schemas.EXPORT_COLUMNS}
    vals.update(Student_ID="007", Gender="Female", Grade_Level="Grade 9")
    line = ",".join(vals[c] for c in cols)
    rows = csv_files.bind_by_header(_lines(spark, {"f.csv": [header, line]})).collect()
    assert rows[0]["Student_ID"] == "007" and rows[0]["Gender"] == "Female" and rows[0]["Grade_Level"] == "Grade 9"


def test_header_check(spark):
    cols = list(schemas.EXPORT_COLUMNS)
    swapped = cols[:]
    swapped[5], swapped[6] = swapped[6], swapped[5]
    lines = _lines(
        spark,
        {
            "ok.csv": ["﻿" + HEADER.lower() + "\r"],
            "swapped.csv": [",".join(swapped)],
            "short.csv": [",".join(cols[:-1])],
            "long.csv": [HEADER + ",x"],
        },
    )
    got = {r["file_name"]: (r["n_fields"], r["header_ok"], r["first_mismatch"]) for r in csv_files.header_check(lines).collect()}
    assert got == {"ok.csv": (34, True, None), "swapped.csv": (34, False, 6), "short.csv": (33, False, 35), "long.csv": (35, False, 35)}


def test_min_rows_gate(spark):
    lines = _lines(spark, {"empty.csv": [HEADER], "one.csv": [HEADER, _row()], "two.csv": [HEADER, _row(), "", _row()]})
    g1 = {r["file_name"]: (r["data_rows"], r["landed"]) for r in csv_files.min_rows_gate(lines, 1).collect()}
    g2 = {r["file_name"]: r["landed"] for r in csv_files.min_rows_gate(lines, 2).collect()}
    assert g1 == {"empty.csv": (0, False), "one.csv": (1, True), "two.csv": (2, True)}
    assert g2 == {"empty.csv": False, "one.csv": False, "two.csv": True}


def test_landing_append_doubles_and_replace_does_not(spark, tmp_path):
    day = dt.date(2024, 9, 17)
    lines = _lines(spark, {"f_2024-09-17.csv": [HEADER, _row(Student_ID="007"), _row(Student_ID=" S2")], "g_2024-09-18.csv": [HEADER, _row()]})
    root = str(tmp_path / "landing")
    stages.raw_to_landing(lines, root, day, mode="append")
    stages.raw_to_landing(lines, root, day, mode="append")
    assert csv_files.read_landing(spark, root).count() == 4
    stages.raw_to_landing(lines, root, day, mode="replace_partition")
    back = csv_files.read_landing(spark, root)
    assert back.count() == 2
    assert sorted(r["Student_ID"] for r in back.collect()) == [" S2", "007"]
    assert back.where(F.col("Processing_Date") == F.lit(day)).count() == 2


def test_partition_scan_of_missing_day_fails(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        csv_files.partition_scan(spark, str(tmp_path / "nowhere"), dt.date(2024, 1, 1), schemas.EXPORT_SCHEMA).collect()


def test_batch_date_must_be_a_calendar_date():
    import pytest

    from strata.functions.dates import coerce_batch_date

    for bad in ["9999-99-99", "2025-02-30", "", "2025-2-3"]:
        with pytest.raises(ValueError):
            coerce_batch_date(bad)
    coerce_batch_date("2024-02-29")


def test_partitioned_csv_round_trip(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/enrolment_rows.parquet").select(*schemas.EXPORT_COLUMNS, "Processing_Date")
    root = str(tmp_path / "append")
    csv_files.write_landing(feed, root, mode="append")
    back = csv_files.read_landing(spark, root)
    typed = back.select(
        *[
            (F.col(f.name) if f.dataType == schemas.S else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schemas.EXPORT_SCHEMA.fields
        ],
        "Processing_Date",
    )
    # an empty string may read back as NULL; compare with that normalisation
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == schemas.S else F.col(c) for c, t in schemas.EXPORT_FIELDS]
    left = feed.select(*norm, "Processing_Date")
    assert typed.exceptAll(left).count() == 0 and left.exceptAll(typed).count() == 0
    csv_files.write_landing(feed, root, mode="append")
    assert csv_files.read_landing(spark, root).count() == 2 * feed.count()


def test_view_sql_exposes_frames(spark):
    from strata.sources.tables import view_sql

    batch = spark.createDataFrame([("S1", "C1"), ("S2", "C1")], "Student_ID string, Course_ID string")
    out = view_sql(spark, "SELECT Course_ID, count(*) AS n FROM new_data GROUP BY Course_ID", new_data=batch)
    assert [tuple(r) for r in out.collect()] == [("C1", 2)]


def test_create_if_absent_and_read_or_create(spark, tmp_path):
    from strata.sources.tables import create_if_absent, read_or_create

    path = str(tmp_path / "dim_course")
    assert read_or_create(spark, path, schemas.DIM_COURSE_SCHEMA).count() == 0
    create_if_absent(spark, path, schemas.DIM_COURSE_SCHEMA)
    created = spark.read.parquet(path)
    assert created.columns == schemas.COURSE_COLUMNS and created.count() == 0
    spark.createDataFrame([("C1", "a", "9")], schemas.DIM_COURSE_SCHEMA).write.mode("append").parquet(path)
    create_if_absent(spark, path, schemas.DIM_COURSE_SCHEMA)
    assert spark.read.parquet(path).count() == 1


def test_wide_and_quoted_headers_bind(spark):
    names = HEADER.split(",")
    wide = [f"extra{i}" for i in range(60)] + ['"' + n + '"' for n in names]
    values = ["x"] * 60 + [f"v{i}" for i in range(len(names))]
    lines = _lines(spark, {"wide.csv": [",".join(wide), ",".join(values)]})
    row = csv_files.bind_by_header(lines).first().asDict()
    assert [row[n] for n in names] == values[60:]


def test_missing_gold_table_is_created_empty(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/dim_course.parquet").write.parquet(f"{tmp_path}/dim_course.parquet")
    got = {r["table_name"]: r["row_count"] for r in create_gold_tables(spark, str(tmp_path)).collect()}
    assert got["dim_course"] > 0 and got["dim_student"] == got["fact_student_performance"] == 0


def _folder(tmp_path, **tables):
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_day_without_data_rows_lands_nothing(spark, tmp_path):
    lines = _lines(spark, {"enrolments_2024-09-17.csv": [HEADER]})
    assert ingest.raw_to_landing(spark, _folder(tmp_path, file_lines=lines)).count() == 0


def test_landed_texts_keep_their_line_breaks(spark, tmp_path):
    names = ["one\ntwo", 'a "b", c', " x ", None]
    feed = spark.createDataFrame([(n, dt.date(2024, 9, 17)) for n in names], "Name string, Processing_Date date")
    feed = feed.select(*[F.col(c) if c == "Name" else F.lit("1").alias(c) for c in schemas.EXPORT_COLUMNS], "Processing_Date")
    got = ingest.csv_partitioned_append(spark, _folder(tmp_path, enrolment_rows=feed))
    assert sorted(str(r.Name) for r in got.collect()) == sorted(map(str, names))


def test_other_tables_are_not_opened_as_bronze(spark, tmp_path):
    folder = _folder(tmp_path, bronze_enrolments=spark.createDataFrame([("S1", 1)], "Student_ID string, Age long"))
    with pytest.raises(ValueError, match="no column"):
        ingest.read_or_create_bronze(spark, folder)


@pytest.mark.parametrize("text", ["", "2025-W01-1", "20250101", "2025-02-30", "9999-99-99"])
def test_texts_that_are_no_iso_dates_fail(spark, sf_small, text):
    with pytest.raises(ValueError):
        ingest.coerce_batch_date_loads(spark, sf_small, text)
    with pytest.raises(ValueError):
        ingest.stamp_batch_date(spark, sf_small, text)


def test_quoted_header_names_differ(spark):
    quoted = HEADER.replace("Student_ID", '"Student_ID"', 1)
    row = csv_files.header_check(_lines(spark, {"f.csv": [quoted]})).first()
    assert (row["n_fields"], row["header_ok"], row["first_mismatch"]) == (34, False, 1)
