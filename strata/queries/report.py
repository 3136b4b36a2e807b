"""Jobs answering the report's visuals from the gold star, and the
data-quality reports over the star and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators import quality, star as st, tree
from strata.queries.common import (
    BRONZE,
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    FEED,
    SAMPLE_EXCLUDED_GRADES,
    SAMPLE_LANGUAGES,
    SAMPLE_STATUSES,
    SILVER,
    star,
    table,
)

FACT_COLS = ", ".join(schemas.FACT_COLUMNS)


def _in(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# DuckDB form of the sample selection crossing the star: s = students, c =
# courses, f = facts, s2 = students restricted by the remaining facts.
SAMPLE_STAR_CTES = f"""
s AS (SELECT * FROM dim_student WHERE coalesce(Language_Proficiency IN ({_in(SAMPLE_LANGUAGES)}), false)),
c AS (SELECT * FROM dim_course),
f AS (SELECT * FROM fact_student_performance
      WHERE NOT coalesce(Final_Grade IN ({_in(SAMPLE_EXCLUDED_GRADES)}), false)
        AND coalesce(Status IN ({_in(SAMPLE_STATUSES)}), false)
        AND Student_ID IN (SELECT Student_ID FROM s)),
s2 AS (SELECT * FROM s WHERE Student_ID IN (SELECT Student_ID FROM f))
"""

# The star with no selection, under the same names.
WHOLE_STAR_CTES = """
s AS (SELECT * FROM dim_student),
c AS (SELECT * FROM dim_course),
f AS (SELECT * FROM fact_student_performance),
s2 AS (SELECT * FROM s)
"""


def under_sample_selection(sql: str) -> str:
    """SQL written for the whole star, under the sample selection instead."""
    return sql.replace(WHOLE_STAR_CTES, SAMPLE_STAR_CTES)


_UNIQUE = {
    "dim_student": f"""SELECT {', '.join(schemas.STUDENT_COLUMNS)} FROM (
      SELECT *, row_number() OVER (PARTITION BY Student_ID ORDER BY
        {', '.join(c + ' DESC NULLS LAST' for c in schemas.STUDENT_COLUMNS[1:])}) AS rn
      FROM dim_student) WHERE rn = 1""",
    "dim_course": """SELECT Course_ID, Course_Name, Grade_Level FROM (
      SELECT *, row_number() OVER (PARTITION BY Course_ID ORDER BY
        Course_Name DESC NULLS LAST, Grade_Level DESC NULLS LAST) AS rn
      FROM dim_course) WHERE rn = 1""",
}


# -- lookups and summaries -----------------------------------------------------


def join_fact_course(spark: SparkSession, root: str) -> DataFrame:
    return st.join_fact_course(table(spark, root, FACT), table(spark, root, DIM_COURSE))


FACTS_WITH_COURSE_SQL = f"""
SELECT {', '.join('f.' + c for c in schemas.FACT_COLUMNS)}, u.Course_Name, u.Grade_Level
FROM fact_student_performance f LEFT JOIN ({_UNIQUE['dim_course']}) u ON f.Course_ID = u.Course_ID
"""


def join_fact_student(spark: SparkSession, root: str) -> DataFrame:
    return st.join_fact_student(table(spark, root, FACT), table(spark, root, DIM_STUDENT))


FACTS_WITH_STUDENT_SQL = f"""
SELECT {', '.join('f.' + c for c in schemas.FACT_COLUMNS)}, {', '.join('u.' + c for c in schemas.STUDENT_COLUMNS[1:])}
FROM fact_student_performance f LEFT JOIN ({_UNIQUE['dim_student']}) u ON f.Student_ID = u.Student_ID
"""


def default_summaries(spark: SparkSession, root: str) -> DataFrame:
    return st.default_summaries(table(spark, root, FACT), ["Status"])


def _sum_sql(c: str) -> str:
    if c in ("Assignments_Completed", "Quizzes_Completed", "Forum_Posts", "Messages_Sent", "Completion_Time_Days"):
        return f"CAST(sum({c}) AS BIGINT) AS {c}"
    return f"sum({c}) AS {c}"


STATUS_SUMMARIES_SQL = f"""
SELECT Status, {', '.join(_sum_sql(c) for c in schemas.ADDITIVE_FACT_COLUMNS)}
FROM fact_student_performance GROUP BY Status
"""


# -- filters -----------------------------------------------------------------------


def slicer_filter(spark: SparkSession, root: str) -> DataFrame:
    """Facts kept by the grade slicer with F excluded (missing grades kept)."""
    return st.slicer_filter(table(spark, root, FACT), "Final_Grade", SAMPLE_EXCLUDED_GRADES, exclude=True)


GRADE_SLICED_FACTS_SQL = f"""
SELECT {FACT_COLS} FROM fact_student_performance
WHERE NOT coalesce(Final_Grade IN ({_in(SAMPLE_EXCLUDED_GRADES)}), false)
"""

# The decomposition tree's saved drill node.
SAVED_DRILL = (("Preferred_Learning_Style", "Auditory"),)


def drill_path_filter(spark: SparkSession, root: str) -> DataFrame:
    """Facts under the saved tree node: students whose style is Auditory."""
    fact, students = table(spark, root, FACT), table(spark, root, DIM_STUDENT)
    return st.filter_dim_to_fact(fact, students, schemas.STUDENT_KEY, st.path_predicate(SAVED_DRILL))


AUDITORY_FACTS_SQL = f"""
SELECT {FACT_COLS} FROM fact_student_performance
WHERE Student_ID IN (SELECT Student_ID FROM dim_student WHERE Preferred_Learning_Style = 'Auditory')
"""


def filter_dim_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Facts of students whose language proficiency is Advanced or Native."""
    fact, students = table(spark, root, FACT), table(spark, root, DIM_STUDENT)
    pred = st.slicer_predicate(F.col("Language_Proficiency"), SAMPLE_LANGUAGES)
    return st.filter_dim_to_fact(fact, students, schemas.STUDENT_KEY, pred)


LANGUAGE_FILTERED_FACTS_SQL = f"""
SELECT {FACT_COLS} FROM fact_student_performance
WHERE Student_ID IN (SELECT Student_ID FROM dim_student WHERE Language_Proficiency IN ({_in(SAMPLE_LANGUAGES)}))
"""

# Grades whose students the fact-to-student filter keeps.
SAMPLE_TOP_GRADES = ["A", "B"]


def filter_fact_to_student(spark: SparkSession, root: str) -> DataFrame:
    """Students with at least one enrolment graded A or B."""
    fact, students = table(spark, root, FACT), table(spark, root, DIM_STUDENT)
    graded = st.slicer_filter(fact, "Final_Grade", SAMPLE_TOP_GRADES)
    return st.filter_fact_to_dim(students, graded, schemas.STUDENT_KEY)


TOP_GRADE_STUDENTS_SQL = f"""
SELECT {', '.join(schemas.STUDENT_COLUMNS)} FROM dim_student
WHERE Student_ID IN (SELECT Student_ID FROM fact_student_performance WHERE Final_Grade IN ({_in(SAMPLE_TOP_GRADES)}))
"""

def cross_filter(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    """Sizes of the three tables under the given slicers and courses; whole without any."""
    return st.table_sizes(st.cross_filter(star(spark, root), selection))


CROSS_FILTERED_SIZES_SQL = f"""WITH {WHOLE_STAR_CTES}
SELECT 'fact_student_performance' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM f
UNION ALL SELECT 'dim_student', CAST(count(*) AS BIGINT) FROM s2
UNION ALL SELECT 'dim_course', CAST(count(*) AS BIGINT) FROM c
"""


def slicer_values(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    """The values each slicer offers, narrowed by the selections in the others."""
    return st.slicer_values(star(spark, root), selection)


SLICER_VALUES_SQL = """
SELECT DISTINCT 'Language_Proficiency' AS slicer, Language_Proficiency AS value FROM dim_student
UNION ALL SELECT DISTINCT 'Final_Grade', Final_Grade FROM fact_student_performance
UNION ALL SELECT DISTINCT 'Status', Status FROM fact_student_performance
"""


# -- measures under slicer selections ------------------------------------------------


def _filtered(spark, root, selection) -> st.Star:
    return st.cross_filter(star(spark, root), selection)


def total_students(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.total_students(_filtered(spark, root, selection))


TOTAL_STUDENTS_SQL = f"WITH {WHOLE_STAR_CTES} SELECT CAST(count(DISTINCT Student_ID) AS BIGINT) AS total_students FROM s2"


def total_courses(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.total_courses(_filtered(spark, root, selection))


TOTAL_COURSES_SQL = "SELECT CAST(count(DISTINCT Course_ID) AS BIGINT) AS total_courses FROM dim_course"


def avg_score(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.avg_score(_filtered(spark, root, selection))


AVG_SCORE_SQL = f"WITH {WHOLE_STAR_CTES} SELECT avg(Performance_Score) AS avg_score FROM f"


def avg_completion_days(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.avg_completion_days(_filtered(spark, root, selection))


AVG_COMPLETION_DAYS_SQL = f"WITH {WHOLE_STAR_CTES} SELECT avg(Completion_Time_Days) AS avg_completion_days FROM f"


def avg_completion_days_closed(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.avg_completion_days(_filtered(spark, root, selection), exclude_open=True)


AVG_CLOSED_DAYS_SQL = f"""WITH {WHOLE_STAR_CTES}
SELECT avg(Completion_Time_Days) AS avg_completion_days FROM f WHERE Completion_Date <> DATE '9999-12-31'
"""


def avg_quiz_score(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.avg_quiz_score(_filtered(spark, root, selection))


AVG_QUIZ_SCORE_SQL = f"WITH {WHOLE_STAR_CTES} SELECT avg(Quiz_Average_Score) AS avg_quiz_score FROM f"


def kpi_card(spark: SparkSession, root: str) -> DataFrame:
    """The headline card with no selection."""
    return st.kpi_card(star(spark, root))


KPI_CARD_SQL = """
SELECT (SELECT CAST(count(DISTINCT Student_ID) AS BIGINT) FROM dim_student) AS total_students,
       (SELECT CAST(count(DISTINCT Course_ID) AS BIGINT) FROM dim_course) AS total_courses,
       avg(Performance_Score) AS avg_score,
       avg(Completion_Time_Days) AS avg_completion_days,
       avg(Quiz_Average_Score) AS avg_quiz_score
FROM fact_student_performance
"""


def kpi_card_filtered(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    """The headline card under slicer selections."""
    return st.kpi_card(_filtered(spark, root, selection))


KPI_CARD_FILTERED_SQL = f"""WITH {WHOLE_STAR_CTES}
SELECT (SELECT CAST(count(DISTINCT Student_ID) AS BIGINT) FROM s2) AS total_students,
       (SELECT CAST(count(DISTINCT Course_ID) AS BIGINT) FROM c) AS total_courses,
       avg(Performance_Score) AS avg_score,
       avg(Completion_Time_Days) AS avg_completion_days,
       avg(Quiz_Average_Score) AS avg_quiz_score
FROM f
"""


def students_by_grade(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.distinct_students_by(_filtered(spark, root, selection).fact, "Final_Grade")


STUDENTS_BY_GRADE_SQL = f"""WITH {WHOLE_STAR_CTES}
SELECT Final_Grade, CAST(count(DISTINCT Student_ID) AS BIGINT) AS students FROM f GROUP BY Final_Grade
"""


def students_by_status(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return st.distinct_students_by(_filtered(spark, root, selection).fact, "Status")


STUDENTS_BY_STATUS_SQL = f"""WITH {WHOLE_STAR_CTES}
SELECT Status, CAST(count(DISTINCT Student_ID) AS BIGINT) AS students FROM f GROUP BY Status
"""


def percent_of_total(spark: SparkSession, root: str) -> DataFrame:
    """The unfiltered status donut with each slice's share."""
    return st.with_share(st.distinct_students_by(table(spark, root, FACT), "Status"))


STATUS_SHARES_SQL = """
SELECT Status, students, students / sum(students) OVER () AS share FROM (
  SELECT Status, CAST(count(DISTINCT Student_ID) AS BIGINT) AS students
  FROM fact_student_performance GROUP BY Status)
"""


def _pie(spark, root, col, selection):
    by = st.distinct_students_by(_filtered(spark, root, selection).fact, col)
    return st.with_rank(st.with_share(by), "students", col)


def grade_pie_shares(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return _pie(spark, root, "Final_Grade", selection)


def _pie_sql(col: str) -> str:
    return f"""WITH {WHOLE_STAR_CTES}
SELECT {col}, students, students / sum(students) OVER () AS share,
       CAST(row_number() OVER (ORDER BY students DESC, {col} ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {col}, CAST(count(DISTINCT Student_ID) AS BIGINT) AS students FROM f GROUP BY {col})
"""


GRADE_PIE_SQL = _pie_sql("Final_Grade")


def status_donut_shares(spark: SparkSession, root: str, selection: st.Selections = st.Selections()) -> DataFrame:
    return _pie(spark, root, "Status", selection)


STATUS_DONUT_SQL = _pie_sql("Status")


def approx_total_students(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students of the dimension and of the fact
    (HyperLogLog++, 1% relative standard deviation)."""
    s = star(spark, root)
    dim = s.dim_student.agg(F.approx_count_distinct(schemas.STUDENT_KEY, 0.01).cast("long").alias("students_dim"))
    fact = s.fact.agg(F.approx_count_distinct(schemas.STUDENT_KEY, 0.01).cast("long").alias("students_fact"))
    return st._one_row([("students_dim", dim, T.LongType()), ("students_fact", fact, T.LongType())])


def approx_students_by_status(spark: SparkSession, root: str) -> DataFrame:
    return st.approx_distinct_students_by(table(spark, root, FACT), "Status")


# -- charts over the student dimension ----------------------------------------------


def time_spent_by_age(spark: SparkSession, root: str) -> DataFrame:
    return st.time_spent_by_age(star(spark, root))


_FACT_WITH_UNIQUE_STUDENT = f"""
SELECT f.*, {', '.join('u.' + c for c in schemas.STUDENT_COLUMNS[1:])}
FROM fact_student_performance f LEFT JOIN ({_UNIQUE['dim_student']}) u ON f.Student_ID = u.Student_ID
"""

HOURS_BY_AGE_SQL = f"SELECT Age, sum(Time_Spent_on_Course_hrs) AS hours FROM ({_FACT_WITH_UNIQUE_STUDENT}) GROUP BY Age"


def age_chart_order(spark: SparkSession, root: str) -> DataFrame:
    return st.age_chart_order(star(spark, root))


AGE_CHART_ORDER_SQL = f"""
WITH chart AS ({HOURS_BY_AGE_SQL}),
k AS (SELECT Age, CAST(sum(Age) AS BIGINT) AS sort_key FROM dim_student WHERE Age IS NOT NULL GROUP BY Age)
SELECT chart.Age, hours, sort_key,
       CAST(row_number() OVER (ORDER BY sort_key DESC NULLS LAST, chart.Age ASC NULLS LAST) AS INTEGER) AS rank
FROM chart LEFT JOIN k ON chart.Age = k.Age
"""

TREE_LEVELS = ["Preferred_Learning_Style", "Parent_Involvement"]


def decomposition_tree(spark: SparkSession, root: str) -> DataFrame:
    return tree.decomposition_tree(star(spark, root), TREE_LEVELS)


DECOMPOSITION_TREE_SQL = f"""
WITH j AS ({_FACT_WITH_UNIQUE_STUDENT})
SELECT 0 AS level, NULL::VARCHAR AS Preferred_Learning_Style, NULL::VARCHAR AS Parent_Involvement,
       avg(Completion_Time_Days) AS avg_days, CAST(count(*) AS BIGINT) AS fact_rows FROM j
UNION ALL
SELECT 1, Preferred_Learning_Style, NULL, avg(Completion_Time_Days), CAST(count(*) AS BIGINT) FROM j
GROUP BY Preferred_Learning_Style
UNION ALL
SELECT 2, Preferred_Learning_Style, Parent_Involvement, avg(Completion_Time_Days), CAST(count(*) AS BIGINT) FROM j
GROUP BY Preferred_Learning_Style, Parent_Involvement
"""


def decomposition_drill(spark: SparkSession, root: str) -> DataFrame:
    return tree.decomposition_drill(star(spark, root), SAVED_DRILL, "Parent_Involvement")


DECOMPOSITION_DRILL_SQL = f"""
SELECT u.Parent_Involvement, avg(f.Completion_Time_Days) AS avg_days, CAST(count(*) AS BIGINT) AS fact_rows
FROM fact_student_performance f JOIN ({_UNIQUE['dim_student']}) u ON f.Student_ID = u.Student_ID
WHERE u.Preferred_Learning_Style = 'Auditory'
GROUP BY u.Parent_Involvement
"""


def top_children(spark: SparkSession, root: str) -> DataFrame:
    return tree.top_children(tree.decomposition_tree(star(spark, root), TREE_LEVELS), TREE_LEVELS, 3)


TOP_CHILDREN_SQL = f"""
WITH t AS ({DECOMPOSITION_TREE_SQL}),
nodes AS (
  SELECT 1 AS level, NULL::VARCHAR AS parent, Preferred_Learning_Style AS member, avg_days FROM t WHERE level = 1
  UNION ALL
  SELECT 2, Preferred_Learning_Style, Parent_Involvement, avg_days FROM t WHERE level = 2
)
SELECT level, parent, member, avg_days, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY level, parent ORDER BY avg_days DESC, member ASC NULLS LAST) AS position
  FROM nodes) WHERE position <= 3
"""


def max_split(spark: SparkSession, root: str) -> DataFrame:
    return tree.max_split(star(spark, root), schemas.TREE_CANDIDATES)


def _split_sql(where: str = "TRUE") -> str:
    arms = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS member, Completion_Time_Days AS m FROM j WHERE {where}"
        for c in schemas.TREE_CANDIDATES
    )
    return f"""
WITH j AS ({_FACT_WITH_UNIQUE_STUDENT}), u AS ({arms})
SELECT "column", member, avg(m) AS avg_days, CAST(count(*) AS BIGINT) AS fact_rows
FROM u WHERE member IS NOT NULL GROUP BY "column", member
ORDER BY avg_days DESC, "column", member LIMIT 1
"""


MAX_SPLIT_SQL = _split_sql()


def max_split_path(spark: SparkSession, root: str) -> DataFrame:
    steps = tree.max_split_path(star(spark, root), schemas.TREE_CANDIDATES)
    return spark.createDataFrame(
        [(s["step"], s["column"], s["member"], s["avg_days"], s["fact_rows"]) for s in steps],
        "step int, column string, member string, avg_days double, fact_rows long",
    )


def order_by_measure(spark: SparkSession, root: str) -> DataFrame:
    return tree.order_by_measure(star(spark, root), "Preferred_Learning_Style")


STYLE_RANKING_SQL = f"""
SELECT Preferred_Learning_Style, avg_days,
       CAST(row_number() OVER (ORDER BY avg_days DESC, Preferred_Learning_Style ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT Preferred_Learning_Style, avg(Completion_Time_Days) AS avg_days
      FROM ({_FACT_WITH_UNIQUE_STUDENT}) GROUP BY Preferred_Learning_Style)
"""


# -- data quality -------------------------------------------------------------------


def row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_counts(
        {
            "enrolment_rows": table(spark, root, FEED),
            "dim_student": table(spark, root, DIM_STUDENT),
            "dim_course": table(spark, root, DIM_COURSE),
            "fact_student_performance": table(spark, root, FACT),
        }
    )


ROW_COUNTS_SQL = """
SELECT 'enrolment_rows' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM enrolment_rows
UNION ALL SELECT 'dim_student', CAST(count(*) AS BIGINT) FROM dim_student
UNION ALL SELECT 'dim_course', CAST(count(*) AS BIGINT) FROM dim_course
UNION ALL SELECT 'fact_student_performance', CAST(count(*) AS BIGINT) FROM fact_student_performance
"""


def null_key_pileup(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_key_pileup(table(spark, root, BRONZE))


NULL_KEY_PILEUP_SQL = """
SELECT Processing_Date,
       CAST(count(*) FILTER (WHERE Student_ID IS NULL) AS BIGINT) AS null_student,
       CAST(count(*) FILTER (WHERE Course_ID IS NULL) AS BIGINT) AS null_course,
       CAST(count(*) FILTER (WHERE Student_ID IS NULL OR Course_ID IS NULL) AS BIGINT) AS null_key_rows
FROM bronze_enrolments GROUP BY Processing_Date
HAVING count(*) FILTER (WHERE Student_ID IS NULL OR Course_ID IS NULL) > 0
"""


def stale_batch_replays(spark: SparkSession, root: str) -> DataFrame:
    feed = table(spark, root, FEED)
    return quality.stale_batch_replays(feed.withColumn("landed_at", F.col("landed_at").cast("timestamp")))


STALE_REPLAYS_SQL = """
SELECT r.Student_ID, r.Course_ID, r.Processing_Date, r.landed_at, r.source_file,
       (SELECT max(o.Processing_Date) FROM enrolment_rows o
        WHERE o.Student_ID = r.Student_ID AND o.Course_ID = r.Course_ID
          AND o.Processing_Date > r.Processing_Date AND o.landed_at < r.landed_at) AS newest_date
FROM enrolment_rows r
WHERE r.Student_ID IS NOT NULL AND r.Course_ID IS NOT NULL AND EXISTS (
  SELECT 1 FROM enrolment_rows o
  WHERE o.Student_ID = r.Student_ID AND o.Course_ID = r.Course_ID
    AND o.Processing_Date > r.Processing_Date AND o.landed_at < r.landed_at)
"""


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_facts(table(spark, root, FACT), table(spark, root, DIM_STUDENT), table(spark, root, DIM_COURSE))


ORPHAN_FACTS_SQL = """
SELECT Student_ID, Course_ID, Processing_Date, missing_student, missing_course FROM (
  SELECT f.Student_ID, f.Course_ID, f.Processing_Date,
         f.Student_ID NOT IN (SELECT Student_ID FROM dim_student WHERE Student_ID IS NOT NULL) AS missing_student,
         f.Course_ID NOT IN (SELECT Course_ID FROM dim_course WHERE Course_ID IS NOT NULL) AS missing_course
  FROM fact_student_performance f)
WHERE missing_student OR missing_course
"""


def dimension_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_changes(table(spark, root, FEED))


def _attr_arm(a: str) -> str:
    return (
        f"SELECT Student_ID, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, Processing_Date, landed_at "
        f"FROM enrolment_rows WHERE Student_ID IS NOT NULL AND {a} IS NOT NULL"
    )


DIMENSION_CHANGES_SQL = f"""
WITH v AS ({' UNION ALL '.join(_attr_arm(a) for a in quality.PROFILE_ATTRIBUTES)})
SELECT Student_ID, attribute, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       arg_max(value, (Processing_Date, landed_at, value)) AS latest_value
FROM v GROUP BY Student_ID, attribute HAVING count(DISTINCT value) >= 2
"""


def preview(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` silver rows in key order (a top-n report)."""
    silver = table(spark, root, SILVER).select(*schemas.SILVER_COLUMNS)
    order = [F.col(c).asc_nulls_first() for c in ["Student_ID", "Course_ID", schemas.BATCH_DATE]]
    order += [F.col(c).asc_nulls_first() for c in schemas.SILVER_COLUMNS if c not in ("Student_ID", "Course_ID", schemas.BATCH_DATE)]
    return silver.orderBy(*order).limit(n)


PREVIEW_SQL = f"""
SELECT {', '.join(schemas.SILVER_COLUMNS)} FROM silver_enrolments
ORDER BY Student_ID NULLS FIRST, Course_ID NULLS FIRST, Processing_Date NULLS FIRST,
  {', '.join(c + ' NULLS FIRST' for c in schemas.SILVER_COLUMNS if c not in ('Student_ID', 'Course_ID', schemas.BATCH_DATE))}
LIMIT 1000
"""
