"""Jobs for the silver cleaning rules, each applied to the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators import cleaning
from strata.queries.common import BRONZE, SILVER, table
from strata.session import scratch_path

BRONZE_COLUMNS = schemas.BRONZE_SCHEMA.fieldNames()


def _bronze(spark, root):
    return table(spark, root, BRONZE).select(*BRONZE_COLUMNS)


def _mdy(col: str) -> str:
    """DuckDB expression: strict month/day/year parse of a text column."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


def _replace(cols: list[str], replaced: dict[str, str]) -> str:
    return ", ".join(f"{replaced[c]} AS {c}" if c in replaced else c for c in cols)


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_exact_duplicates(_bronze(spark, root))


DISTINCT_BRONZE_ROWS_SQL = f"SELECT DISTINCT {', '.join(BRONZE_COLUMNS)} FROM bronze_enrolments"


def drop_missing_required(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_missing_required(_bronze(spark, root))


BRONZE_WITH_REQUIRED_SQL = f"""
SELECT {', '.join(BRONZE_COLUMNS)} FROM bronze_enrolments
WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL
"""


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_defaults(_bronze(spark, root))


def _filled() -> dict[str, str]:
    out = {}
    for c in schemas.INT_ZERO_COLUMNS:
        out[c] = f"coalesce({c}, 0)"
    for c in schemas.DOUBLE_ZERO_COLUMNS:
        out[c] = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
    for c in schemas.UNKNOWN_COLUMNS:
        out[c] = f"coalesce({c}, 'Unknown')"
    out["Status"] = "coalesce(Status, 'In-progress')"
    out["Final_Grade"] = "coalesce(Final_Grade, 'N/A')"
    return out


FILLED_BRONZE_SQL = f"SELECT {_replace(BRONZE_COLUMNS, _filled())} FROM bronze_enrolments"


def fill_open_end_date(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_open_end_date(_bronze(spark, root))


OPEN_END_FILLED_SQL = f"""
SELECT {_replace(BRONZE_COLUMNS, {"Completion_Date": "coalesce(Completion_Date, '12/31/9999')"})}
FROM bronze_enrolments
"""


def parse_enrolment_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_dates(_bronze(spark, root))


PARSED_DATES_SQL = f"""
SELECT {_replace(BRONZE_COLUMNS, {"Enrollment_Date": _mdy("Enrollment_Date"), "Completion_Date": _mdy("Completion_Date")})}
FROM bronze_enrolments
"""


def date_order_filter(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.date_order_filter(cleaning.parse_dates(_bronze(spark, root)))


ORDERED_DATES_SQL = f"""
SELECT * FROM ({PARSED_DATES_SQL}) p
WHERE Completion_Date >= Enrollment_Date
"""


def _open_parsed(spark, root) -> DataFrame:
    return cleaning.parse_dates(cleaning.fill_open_end_date(_bronze(spark, root)))


def duration_days(spark: SparkSession, root: str) -> DataFrame:
    from strata.functions.dates import duration_days as days

    df = _open_parsed(spark, root)
    return df.select(
        "Student_ID",
        "Course_ID",
        "Enrollment_Date",
        "Completion_Date",
        days("Enrollment_Date", "Completion_Date").alias("Completion_Time_Days"),
    )


_OPEN_PARSED = f"""
SELECT Student_ID, Course_ID, {_mdy("Enrollment_Date")} AS Enrollment_Date,
       {_mdy("coalesce(Completion_Date, '12/31/9999')")} AS Completion_Date
FROM bronze_enrolments
"""

DURATIONS_SQL = f"""
SELECT Student_ID, Course_ID, Enrollment_Date, Completion_Date,
       CAST(date_diff('day', Enrollment_Date, Completion_Date) AS INTEGER) AS Completion_Time_Days
FROM ({_OPEN_PARSED}) p
"""


def weighted_score(spark: SparkSession, root: str) -> DataFrame:
    from strata.functions.scoring import weighted_score as score

    return _bronze(spark, root).select("Student_ID", "Course_ID", score(schemas.SCORE_WEIGHTS).alias("Performance_Score"))


def _zero(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END)"


WEIGHTED_SCORES_SQL = f"""
SELECT Student_ID, Course_ID,
       {_zero("Quiz_Average_Score")} * 0.2::DOUBLE + {_zero("Assignment_Average_Score")} * 0.2::DOUBLE
       + {_zero("Project_Score")} * 0.1::DOUBLE AS Performance_Score
FROM bronze_enrolments
"""


def completion_label(spark: SparkSession, root: str) -> DataFrame:
    from strata.functions.dates import duration_days as days
    from strata.functions.scoring import threshold_label

    d = days("Enrollment_Date", "Completion_Date")
    return _open_parsed(spark, root).select(
        "Student_ID",
        "Course_ID",
        d.alias("Completion_Time_Days"),
        threshold_label(d, schemas.ON_TIME_DAYS, schemas.ON_TIME, schemas.DELAYED).alias("Course_Completion_Rate"),
    )


COMPLETION_LABELS_SQL = f"""
SELECT Student_ID, Course_ID, Completion_Time_Days,
       CASE WHEN Completion_Time_Days <= 90 THEN 'On-Time' ELSE 'Delayed' END AS Course_Completion_Rate
FROM ({DURATIONS_SQL}) d
"""


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.enforce_not_null(table(spark, root, SILVER).select(*schemas.SILVER_COLUMNS), schemas.SILVER_NOT_NULL)


SILVER_AS_STORED_SQL = f"SELECT {', '.join(schemas.SILVER_COLUMNS)} FROM silver_enrolments"


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of bronze rows the silver rules reject, written as a
    table and read back."""
    path = scratch_path(spark, "quarantine")
    cleaning.silver_rejects(_bronze(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unparsable_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.unparsable_dates(_bronze(spark, root))


UNPARSABLE_DATES_SQL = f"""
WITH rows AS (
  SELECT DISTINCT {', '.join(BRONZE_COLUMNS)} FROM bronze_enrolments
), kept AS (
  SELECT Processing_Date,
         {_mdy("Enrollment_Date")} IS NULL AS bad_start,
         Completion_Date IS NOT NULL AND {_mdy("Completion_Date")} IS NULL AS bad_end
  FROM rows
  WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL
)
SELECT Processing_Date,
       CAST(count(*) FILTER (WHERE bad_start) AS BIGINT) AS bad_enrollment_date,
       CAST(count(*) FILTER (WHERE bad_end) AS BIGINT) AS bad_completion_date,
       CAST(count(*) FILTER (WHERE bad_start OR bad_end) AS BIGINT) AS rows_dropped
FROM kept GROUP BY Processing_Date
HAVING count(*) FILTER (WHERE bad_start OR bad_end) > 0
"""


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(_bronze(spark, root))


CLEANING_FUNNEL_SQL = f"""
WITH g AS (
  SELECT {', '.join(BRONZE_COLUMNS)}, count(*) AS n FROM bronze_enrolments GROUP BY ALL
), f AS (
  SELECT Processing_Date, n,
         Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL AS req,
         {_mdy("Enrollment_Date")} AS s, {_mdy("coalesce(Completion_Date, '12/31/9999')")} AS e
  FROM g
)
SELECT Processing_Date,
       CAST(sum(n) AS BIGINT) AS rows_in,
       CAST(count(*) AS BIGINT) AS after_dedupe,
       CAST(count(*) FILTER (WHERE req) AS BIGINT) AS after_required,
       CAST(count(*) FILTER (WHERE req AND s IS NOT NULL AND e IS NOT NULL AND e >= s) AS BIGINT) AS after_dates
FROM f GROUP BY Processing_Date
"""


def silver_clean_sql(relation: str, dedupe: bool = True, carry: tuple[str, ...] = ()) -> str:
    """DuckDB statement of the silver rules over bronze-shaped rows of
    ``relation`` (a table name or a parenthesised query), in silver order,
    plus the ``carry`` columns unchanged."""
    cols = BRONZE_COLUMNS + list(carry)
    source = f"SELECT {'DISTINCT ' if dedupe else ''}{', '.join(cols)} FROM {relation}"
    filled = _filled()
    filled["Completion_Date"] = "coalesce(Completion_Date, '12/31/9999')"
    parsed = {"Enrollment_Date": _mdy("Enrollment_Date"), "Completion_Date": _mdy("Completion_Date")}
    days = "CAST(date_diff('day', Enrollment_Date, Completion_Date) AS INTEGER)"
    derived = {
        "Completion_Time_Days": days,
        "Performance_Score": "Quiz_Average_Score * 0.2::DOUBLE + Assignment_Average_Score * 0.2::DOUBLE + Project_Score * 0.1::DOUBLE",
        "Course_Completion_Rate": f"CASE WHEN {days} <= 90 THEN 'On-Time' ELSE 'Delayed' END",
    }
    return f"""(
SELECT {_replace(schemas.SILVER_COLUMNS + list(carry), derived)} FROM (
  SELECT {_replace(cols, parsed)} FROM (
    SELECT {_replace(cols, filled)} FROM ({source}) s0
    WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL AND Enrollment_Date IS NOT NULL) s1) s2
WHERE Completion_Date >= Enrollment_Date)"""


def _reason_sql() -> str:
    start, end = _mdy("Enrollment_Date"), _mdy("Completion_Date")
    return f"""CASE
  WHEN Student_ID IS NULL OR Course_ID IS NULL OR Enrollment_Date IS NULL THEN 'missing_required'
  WHEN {start} IS NULL OR (Completion_Date IS NOT NULL AND {end} IS NULL) THEN 'bad_date'
  WHEN coalesce({end}, DATE '9999-12-31') < {start} THEN 'date_order'
END"""


QUARANTINE_SQL = f"""
WITH g AS (SELECT {', '.join(BRONZE_COLUMNS)}, count(*) AS n FROM bronze_enrolments GROUP BY ALL)
SELECT {', '.join(BRONZE_COLUMNS)}, reject_reason FROM (
  SELECT {', '.join(BRONZE_COLUMNS)}, 'duplicate' AS reject_reason, unnest(range(n - 1)) AS copy FROM g)
UNION ALL
SELECT * FROM (SELECT {', '.join(BRONZE_COLUMNS)}, {_reason_sql()} AS reject_reason FROM g)
WHERE reject_reason IS NOT NULL
"""
