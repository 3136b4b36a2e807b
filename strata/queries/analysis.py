"""Jobs that answer questions about whole courses, students and days beyond the report page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators import analysis, kpi_history as history, selection_cube as cube
from strata.queries.cleaning import silver_clean_sql
from strata.queries.common import FACT, FEED, LINES, SILVER, star, table
from strata.sources import csv_files

KEY, DAY = schemas.ENROLMENT_KEY, schemas.BATCH_DATE


def selection_cube(spark: SparkSession, root: str) -> DataFrame:
    """The card, charts and tree for every selection of slicer values and tree node."""
    return cube.selection_cube(star(spark, root))


def _choice_sql(columns: list[str], relation: str) -> str:
    """Every row of ``relation`` under each subset of ``columns``, the others NULL."""
    arms = []
    for mask in range(1 << len(columns)):
        chosen = ", ".join(f"{c if mask >> i & 1 else 'NULL::VARCHAR'} AS s_{c}" for i, c in enumerate(columns))
        arms.append(f"SELECT *, {chosen} FROM {relation}")
    return "\nUNION ALL\n".join(arms)


_P, _R = cube.PROFILE, cube.RESULT
_S_P, _S_R = [f"s_{c}" for c in _P], [f"s_{c}" for c in _R]
SELECTION_CUBE_SQL = f"""
WITH chosen_students AS (
  SELECT DISTINCT Student_ID, {', '.join(_S_P)} FROM ({_choice_sql(_P, 'dim_student')})
), chosen_facts AS ({_choice_sql(_R, '(SELECT *, row_number() OVER () AS n FROM fact_student_performance)')}),
remaining AS (
  SELECT f.*, {', '.join('s.' + c for c in _S_P)}, true AS known FROM chosen_facts f JOIN chosen_students s ON f.Student_ID = s.Student_ID
  UNION ALL
  SELECT f.*, {', '.join('NULL' for _ in _P)}, false FROM chosen_facts f WHERE NOT EXISTS (SELECT 1 FROM dim_student d WHERE d.Student_ID = f.Student_ID)
), facts AS (
  SELECT {', '.join(_S_P + _S_R)}, count(DISTINCT Student_ID) AS fact_students, count(DISTINCT CASE WHEN known THEN Student_ID END) AS known_students,
         avg(Performance_Score) AS avg_score, avg(Completion_Time_Days) AS avg_completion_days, avg(Quiz_Average_Score) AS avg_quiz_score
  FROM remaining GROUP BY ALL
), students AS (SELECT {', '.join(_S_P)}, count(DISTINCT Student_ID) AS students FROM chosen_students GROUP BY ALL)
SELECT {', '.join(f'f.s_{c} AS {c}' for c in _P + _R)},
       CASE WHEN f.s_Final_Grade IS NULL AND f.s_Status IS NULL THEN coalesce(s.students, 0) ELSE known_students END AS total_students,
       (SELECT count(DISTINCT Course_ID) FROM dim_course) AS total_courses, fact_students, avg_score, avg_completion_days, avg_quiz_score
FROM facts f LEFT JOIN students s ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}' for c in _S_P)}
"""


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The report's headline figures as they stood after each feed day's load."""
    return history.kpi_history(table(spark, root, SILVER), table(spark, root, FEED))


_ALL_SILVER = ", ".join(schemas.SILVER_COLUMNS)
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.SILVER_COLUMNS if c not in KEY)
KPI_HISTORY_SQL = f"""
WITH states AS (
  SELECT {_ALL_SILVER}, DATE '0001-01-01' AS step FROM (
    SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date DESC, {_GREATEST}) AS rn FROM silver_enrolments) WHERE rn = 1
  UNION ALL
  SELECT {_ALL_SILVER}, Processing_Date FROM (
    SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID, Processing_Date ORDER BY landed_at DESC, {_GREATEST}) AS rn
    FROM ({silver_clean_sql('enrolment_rows', dedupe=False, carry=('landed_at',))})) WHERE rn = 1
), standing AS (
  SELECT d.day, s.*, row_number() OVER (PARTITION BY d.day, Student_ID, Course_ID ORDER BY step DESC) AS nth
  FROM (SELECT DISTINCT Processing_Date AS day FROM enrolment_rows) d JOIN states s ON s.step <= d.day)
SELECT day AS Processing_Date, count(*) AS enrolments, count(DISTINCT Student_ID) AS total_students, count(DISTINCT Course_ID) AS total_courses,
       avg(CASE WHEN isnan(Performance_Score) THEN 0 ELSE Performance_Score END) AS avg_score, avg(Completion_Time_Days) AS avg_completion_days,
       avg(CASE WHEN isnan(Quiz_Average_Score) THEN 0 ELSE Quiz_Average_Score END) AS avg_quiz_score
FROM standing WHERE nth = 1 GROUP BY day
"""


def unreadable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every exported cell that typed reading loses, with its place and text."""
    return csv_files.unreadable_cells(table(spark, root, LINES))


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct and extreme values of every column of each feed day."""
    return analysis.feed_profile(table(spark, root, FEED))


def _profile_sql(field) -> str:
    number = field.dataType.simpleString() != "string"
    value = f"CAST({field.name} AS DOUBLE)" if number else field.name
    present = f"CASE WHEN {value} IS NOT NULL" + (f" AND NOT isnan({value})" if number else "") + f" THEN {value} END"
    extremes = [f"{f}({present})" if number else "NULL::DOUBLE" for f in ("min", "max", "avg")]
    distinct = f"count(DISTINCT {present}{' + 0' if number else ''})"
    return f"""SELECT Processing_Date, '{field.name}' AS column_name, count(*) AS rows, count(*) - count({present}) AS missing, {distinct} AS distinct_values,
  {extremes[0]} AS lowest, {extremes[1]} AS highest, {extremes[2]} AS average FROM enrolment_rows GROUP BY ALL"""


FEED_PROFILE_SQL = f"""
WITH p AS ({chr(10).join(['UNION ALL ' * (i > 0) + _profile_sql(f) for i, f in enumerate(schemas.EXPORT_SCHEMA.fields)])})
SELECT *, missing / rows AS missing_share, lag(missing / rows) OVER (PARTITION BY column_name ORDER BY Processing_Date) AS share_before FROM p
"""


def class_standing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every student among the others of each course."""
    return analysis.class_standing(table(spark, root, FACT).select(*schemas.FACT_COLUMNS))


_LAST_FACT = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date DESC,
  {', '.join(f'{c} DESC NULLS LAST' for c in schemas.FACT_COLUMNS if c not in KEY)}) AS rn FROM fact_student_performance) WHERE rn = 1"""
CLASS_STANDING_SQL = f"""
WITH last AS (SELECT Student_ID, Course_ID, CASE WHEN isnan(Performance_Score) THEN 0 ELSE Performance_Score END AS score FROM ({_LAST_FACT})),
courses AS (SELECT Course_ID, count(*) AS class_size, median(score) AS course_median FROM last GROUP BY ALL)
SELECT Student_ID, l.Course_ID, score, class_size, rank() OVER higher AS place,
       (rank() OVER lower - 1) / nullif(class_size - 1, 0) AS share_below, course_median
FROM last l JOIN courses c ON l.Course_ID = c.Course_ID
WINDOW higher AS (PARTITION BY l.Course_ID ORDER BY score DESC), lower AS (PARTITION BY l.Course_ID ORDER BY score)
"""


def active_students(spark: SparkSession, root: str) -> DataFrame:
    """How many students had progress reported each day, and in the week and four weeks up to it."""
    return analysis.active_students(table(spark, root, FEED))


ACTIVE_STUDENTS_SQL = """
WITH seen AS (SELECT DISTINCT Student_ID, Processing_Date AS d FROM enrolment_rows WHERE Student_ID IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(Processing_Date), max(Processing_Date), INTERVAL 1 DAY)) AS DATE) AS day FROM enrolment_rows),
first AS (SELECT d, count(*) AS n FROM (SELECT min(d) AS d FROM seen GROUP BY Student_ID) GROUP BY d)
SELECT day, count(DISTINCT CASE WHEN s.d = day THEN Student_ID END) AS active_1d, count(DISTINCT CASE WHEN s.d > day - 7 THEN Student_ID END) AS active_7d,
       count(DISTINCT Student_ID) AS active_28d, coalesce((SELECT n FROM first WHERE first.d = day), 0) AS new_students
FROM days LEFT JOIN seen s ON s.d <= day AND s.d > day - 28 GROUP BY day
"""


def course_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which courses the same students take, and how much more often than by chance."""
    return analysis.course_pairs(table(spark, root, FACT))


COURSE_PAIRS_SQL = """
WITH taken AS (SELECT DISTINCT Student_ID, Course_ID FROM fact_student_performance), sizes AS (SELECT Course_ID, count(*) AS n FROM taken GROUP BY ALL)
SELECT a.Course_ID AS course_a, b.Course_ID AS course_b, any_value(x.n) AS students_a, any_value(y.n) AS students_b, count(*) AS students_both,
       count(*) * (SELECT count(DISTINCT Student_ID) FROM taken) / (any_value(x.n) * any_value(y.n)) AS lift
FROM taken a JOIN taken b ON a.Student_ID = b.Student_ID AND a.Course_ID < b.Course_ID
JOIN sizes x ON x.Course_ID = a.Course_ID JOIN sizes y ON y.Course_ID = b.Course_ID GROUP BY ALL
"""
