"""Jobs over export files, the landing area and table access."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata import schemas
from strata.functions.dates import coerce_batch_date
from strata.operators.audit import loads_of_date
from strata.plans import stages
from strata.queries.common import AUDIT, BRONZE, DIM_COURSE, DIM_STUDENT, FACT, FEED, LINES, latest_date, table
from strata.session import scratch_path
from strata.sources import csv_files
from strata.sources.tables import create_if_absent, is_missing_path_error, model_import, read_or_create, table_path, table_scan

def csv_scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed read of every export file, fields bound by position."""
    return csv_files.csv_scan_typed_lines(table(spark, root, LINES))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header differs from the 34 export column names."""
    return csv_files.header_check(table(spark, root, LINES))



_WANT = "[" + ", ".join("'" + c.lower() + "'" for c in schemas.EXPORT_COLUMNS) + "]"
HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT file_name, string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ',') AS names
  FROM file_lines WHERE line_no = 1
), m AS (
  SELECT file_name, names,
         list_min(list_filter(range(1, least(len(names), 34) + 1),
                  lambda i: NOT coalesce(lower(names[i]) = {_WANT}[i], false))) AS first_bad
  FROM h
)
SELECT file_name, CAST(len(names) AS INTEGER) AS n_fields, first_bad IS NULL AND len(names) = 34 AS header_ok,
       CAST(CASE WHEN first_bad IS NOT NULL THEN first_bad WHEN len(names) <> 34 THEN 35 END AS INTEGER) AS first_mismatch
FROM m
"""


def min_rows_gate(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Per export file: data rows and whether it lands."""
    return csv_files.min_rows_gate(table(spark, root, LINES), min_rows)


FILE_DATA_ROWS_SQL = """
SELECT f.file_name,
       CAST(count(d.line_no) AS BIGINT) AS data_rows,
       count(d.line_no) >= 1 AS landed
FROM (SELECT DISTINCT file_name FROM file_lines) f
LEFT JOIN (SELECT file_name, line_no FROM file_lines
           WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') d
  ON f.file_name = d.file_name
GROUP BY f.file_name
"""


def partition_scan(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Landed rows of one batch date (default: the latest), without the date
    or landing columns; a date never landed raises an error."""
    feed = table(spark, root, FEED)
    day = batch_date or latest_date(feed)
    rows = feed.where(F.col(schemas.BATCH_DATE) == F.lit(day)).select(*schemas.EXPORT_COLUMNS)
    if rows.isEmpty():
        raise FileNotFoundError(f"no landed rows for batch date {day}")
    return rows


LATEST_LANDED_DAY_SQL = f"""
SELECT {", ".join(schemas.EXPORT_COLUMNS)}
FROM enrolment_rows
WHERE Processing_Date = (SELECT max(Processing_Date) FROM enrolment_rows)
"""


def table_scan_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze read by path with its declared schema (reading the same path
    registered as a catalog table gives the same rows)."""
    return table_scan(spark, table_path(root, BRONZE), schemas.BRONZE_SCHEMA)


BRONZE_AS_STORED_SQL = f"SELECT {', '.join(schemas.BRONZE_SCHEMA.fieldNames())} FROM bronze_enrolments"


def read_or_create_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Open bronze at its path, or an empty bronze table if it is absent."""
    return read_or_create(spark, table_path(root, BRONZE), schemas.BRONZE_SCHEMA)


def create_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the gold tables that ``root`` lacks, empty and with their declared
    schemas, in a fresh folder, then report the column and row count of all
    three. Existing tables are read where they are."""
    gold, reports = scratch_path(spark, "gold"), []
    for name, schema in schemas.GOLD_SCHEMAS.items():
        try:
            df = table(spark, root, name)
        except AnalysisException as exc:
            if not is_missing_path_error(exc):
                raise
            create_if_absent(spark, f"{gold}/{name}", schema)
            df = spark.read.parquet(f"{gold}/{name}")
        reports.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
            )
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


GOLD_TABLE_SIZES_SQL = """
SELECT 'dim_student' AS table_name, 10 AS column_count, CAST(count(*) AS BIGINT) AS row_count FROM dim_student
UNION ALL SELECT 'dim_course', 3, CAST(count(*) AS BIGINT) FROM dim_course
UNION ALL SELECT 'fact_student_performance', 23, CAST(count(*) AS BIGINT) FROM fact_student_performance
"""


def model_import_fact(spark: SparkSession, root: str) -> DataFrame:
    """The star as the report model imports it (integers widened), written to
    a new folder; the fact table."""
    model = scratch_path(spark, "report-model")
    for name, df in zip((FACT, DIM_STUDENT, DIM_COURSE), model_import(*[table(spark, root, t) for t in (FACT, DIM_STUDENT, DIM_COURSE)])):
        df.write.parquet(f"{model}/{name}")
    return spark.read.parquet(f"{model}/{FACT}")


def _widened(cols):
    out = []
    for c in cols:
        if c in ("Assignments_Completed", "Quizzes_Completed", "Forum_Posts", "Messages_Sent", "Completion_Time_Days"):
            out.append(f"CAST({c} AS BIGINT) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


IMPORTED_FACT_SQL = f"SELECT {_widened(schemas.FACT_COLUMNS)} FROM fact_student_performance"


def stamp_batch_date(spark: SparkSession, root: str, batch_date: str = "2025-09-01") -> DataFrame:
    """Bronze rows restamped with a batch date given as ISO text."""
    bronze = table(spark, root, BRONZE).select(*schemas.EXPORT_COLUMNS)
    return stages.stamp_batch_date(bronze, batch_date)


STAMPED_BRONZE_SQL = f"""
SELECT {", ".join(schemas.EXPORT_COLUMNS)}, DATE '2025-09-01' AS Processing_Date
FROM bronze_enrolments
"""


def batch_slice(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Bronze rows last written on one batch date (default: the latest)."""
    bronze = table(spark, root, BRONZE)
    day = batch_date or latest_date(bronze)
    return stages.batch_slice(bronze, day)


LATEST_BRONZE_SLICE_SQL = """
SELECT * FROM bronze_enrolments
WHERE Processing_Date = (SELECT max(Processing_Date) FROM bronze_enrolments)
"""


def coerce_batch_date_loads(spark: SparkSession, root: str, batch_date: str | None = None) -> DataFrame:
    """Load records of one batch date given as ISO text (default: the
    latest batch date recorded, as text); invalid text fails before reading."""
    audit = table(spark, root, AUDIT)
    text = latest_date(audit, "batch_date").isoformat() if batch_date is None else batch_date
    return loads_of_date(audit, coerce_batch_date(text))


LATEST_AUDIT_DATE_SQL = """
SELECT table_name, run_seq, batch_date, operationMetrics FROM load_audit
WHERE batch_date = (SELECT max(batch_date) FROM load_audit)
"""


def raw_to_landing(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Land one day's export files (default: the latest date named by a
    file) into a new landing folder and read the day's partition back. How many files
    landed and how many were skipped is written beside it."""
    lines = table(spark, root, LINES)
    day = batch_date or _latest_file_date(lines)
    folder = scratch_path(spark, "landing")
    stages.record_results(spark, folder, [stages.raw_to_landing(lines, f"{folder}/landing", day)])
    return csv_files.read_landing(spark, f"{folder}/landing").where(F.col(schemas.BATCH_DATE) == F.lit(day))


def _latest_file_date(lines: DataFrame) -> _dt.date:
    found = F.regexp_extract(F.col("file_name"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    value = lines.select(F.try_to_date(found, "yyyy-MM-dd").alias("d")).agg(F.max("d")).first()[0]
    if value is None:
        raise ValueError("no export file name carries a date")
    return value


def csv_partitioned_append(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows appended once to an empty CSV folder partitioned by
    batch date, read back with every export column as text."""
    feed = table(spark, root, FEED).select(*schemas.EXPORT_COLUMNS, schemas.BATCH_DATE)
    folder = scratch_path(spark, "landing-append")
    csv_files.write_landing(feed, folder, mode="append")
    return csv_files.read_landing(spark, folder)
