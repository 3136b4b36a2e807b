"""Jobs that follow enrolments, students and rows over many loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import dropout, enrolments, withdrawal
from strata.queries.cleaning import _reason_sql, silver_clean_sql
from strata.queries.common import DIM_COURSE, DIM_STUDENT, FACT, FEED, SILVER, table
from strata.session import scratch_path, stored
from strata.sources import tables

DAY, KEY = schemas.BATCH_DATE, schemas.ENROLMENT_KEY
_COLUMNS = {DIM_STUDENT: schemas.STUDENT_COLUMNS, DIM_COURSE: schemas.COURSE_COLUMNS, FACT: schemas.FACT_COLUMNS}
_KEYS = schemas.GOLD_KEYS


def _greatest_first(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


def completion_curves(spark: SparkSession, root: str) -> DataFrame:
    """What share of each month's new enrolments had completed after how many weeks."""
    return enrolments.completion_curves(table(spark, root, FACT).select(*schemas.FACT_COLUMNS))


COMPLETION_CURVES_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID
    ORDER BY Processing_Date DESC, {_greatest_first([c for c in schemas.FACT_COLUMNS if c not in KEY])}) AS rn FROM fact_student_performance)
  WHERE rn = 1
), e AS (
  SELECT CAST(date_trunc('month', Enrollment_Date) AS DATE) AS cohort,
         CASE WHEN lower(trim(Status)) = 'completed' AND Completion_Date >= Enrollment_Date AND Completion_Date <> DATE '9999-12-31'
              THEN (Completion_Date - Enrollment_Date) // 7 END AS weeks
  FROM last
), w AS (SELECT DISTINCT cohort, weeks FROM e WHERE weeks IS NOT NULL)
SELECT w.cohort, CAST(w.weeks AS BIGINT) AS weeks, count(*) AS enrolments,
       count(*) FILTER (WHERE e.weeks = w.weeks) AS completed, count(*) FILTER (WHERE e.weeks <= w.weeks) AS completed_so_far,
       count(*) FILTER (WHERE e.weeks <= w.weeks) / count(*) AS share_so_far
FROM w JOIN e ON e.cohort = w.cohort GROUP BY ALL
"""


def feed_row_fates(spark: SparkSession, root: str) -> DataFrame:
    """How many exported rows of each day became current, were superseded, or were rejected and why."""
    return enrolments.row_fates(table(spark, root, FEED))


_EXPORTED = ", ".join(schemas.BRONZE_SCHEMA.fieldNames())
ROW_FATES_SQL = f"""
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY {_EXPORTED}) AS copy FROM enrolment_rows
), judged AS (
  SELECT Student_ID, Course_ID, Processing_Date, CASE WHEN copy > 1 THEN 'duplicate' ELSE {_reason_sql()} END AS fate FROM copies
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID, Processing_Date) AS place,
         max(Processing_Date) OVER (PARTITION BY Student_ID, Course_ID) AS last_day
  FROM judged WHERE fate IS NULL
)
SELECT Processing_Date, fate, count(*) AS rows FROM (
  SELECT Processing_Date, fate FROM judged WHERE fate IS NOT NULL
  UNION ALL
  SELECT Processing_Date, CASE WHEN Processing_Date < last_day THEN 'superseded_later' WHEN place > 1 THEN 'superseded_same_day' ELSE 'current' END
  FROM ranked)
GROUP BY ALL
"""


def _write_gold(silver: DataFrame, out: str) -> None:
    """Write every gold table anew under ``out``, with the latest row of each key."""
    for name, columns in _COLUMNS.items():
        enrolments.latest_per_key(silver.select(*dict.fromkeys([*columns, DAY])), _KEYS[name]).select(*columns).write.parquet(f"{out}/{name}")


def rebuild_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write all gold tables anew from the whole of silver, and count how far the stored ones have drifted."""
    out, reports = scratch_path(spark, "gold-rebuilt"), []
    _write_gold(table(spark, root, SILVER), out)
    for name, columns in _COLUMNS.items():
        counts = enrolments.drift(spark.read.parquet(f"{out}/{name}"), table(spark, root, name).select(*columns), _KEYS[name])
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _drift_sql(name: str) -> str:
    keys, values = ", ".join(_KEYS[name]), [c for c in _COLUMNS[name] if c not in _KEYS[name]]
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in values)
    on = " AND ".join(f"s.{k} = r.{k}" for k in _KEYS[name])
    return f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE rebuilt) AS rebuilt_keys, count(*) FILTER (WHERE rebuilt AND n IS NULL) AS missing,
       count(*) FILTER (WHERE rebuilt IS NULL) AS extra, count(*) FILTER (WHERE rebuilt AND n > 1) AS repeated,
       count(*) FILTER (WHERE rebuilt AND n = 1 AND NOT same) AS changed, count(*) FILTER (WHERE rebuilt AND n = 1 AND same) AS unchanged
FROM (
  SELECT r.rebuilt, s.n, {same} AS same
  FROM (SELECT *, true AS rebuilt, row_number() OVER (PARTITION BY {keys} ORDER BY Processing_Date DESC, {_greatest_first(values)}) AS rn
        FROM silver_enrolments QUALIFY rn = 1) r
  FULL JOIN (SELECT *, count(*) OVER (PARTITION BY {keys}) AS n FROM {name} QUALIFY row_number() OVER (PARTITION BY {keys}) = 1) s ON {on})
"""


GOLD_DRIFT_SQL = "UNION ALL".join(_drift_sql(name) for name in _COLUMNS)


def silver_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day, how many enrolments changed against the day before, by changed column."""
    changed = stored(enrolments.changed_values(table(spark, root, SILVER), table(spark, root, FEED)), "changed-values")
    return changed.groupBy(DAY, "column_name").agg(F.count(F.lit(1)).alias("changed_keys"))


_VALUES = [c for c in schemas.SILVER_COLUMNS if c not in KEY]


def _changed_sql(column: str) -> str:
    numeric = schemas.SILVER_SCHEMA[column].dataType.typeName() in ("integer", "double")
    near = f" AND NOT coalesce(abs({column} - b_{column}) <= 1e-9, false)" if numeric else ""
    return f"SELECT Processing_Date, '{column}' AS column_name, count(*) AS changed_keys FROM steps WHERE {column} IS DISTINCT FROM b_{column}{near} GROUP BY ALL"


SILVER_DRIFT_SQL = f"""
WITH states AS (
  SELECT *, Processing_Date AS step FROM {silver_clean_sql("enrolment_rows", dedupe=False, carry=("landed_at",))}
  QUALIFY row_number() OVER (PARTITION BY Student_ID, Course_ID, Processing_Date ORDER BY landed_at DESC, {_greatest_first(_VALUES)}) = 1
  UNION ALL BY NAME
  SELECT *, DATE '0001-01-01' AS step FROM silver_enrolments
  QUALIFY row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date DESC, {_greatest_first(_VALUES)}) = 1
), steps AS (
  SELECT *, {', '.join(f'lag({c}) OVER w AS b_{c}' for c in _VALUES)} FROM states
  WINDOW w AS (PARTITION BY Student_ID, Course_ID ORDER BY step) QUALIFY row_number() OVER w > 1
)
{' UNION ALL '.join(_changed_sql(c) for c in _VALUES if c != DAY)}
"""


def student_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every student's profile with its validity dates."""
    return enrolments.student_history(table(spark, root, FEED))


_ATTRIBUTES = schemas.STUDENT_COLUMNS[1:]
STUDENT_HISTORY_SQL = f"""
WITH days AS (
  SELECT Student_ID, Processing_Date,
         {', '.join(f'first({c} ORDER BY landed_at DESC, {c} DESC) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in _ATTRIBUTES)}
  FROM enrolment_rows WHERE Student_ID IS NOT NULL GROUP BY ALL
), filled AS (
  SELECT Student_ID, Processing_Date, {', '.join(f'last_value({c} IGNORE NULLS) OVER w AS {c}' for c in _ATTRIBUTES)}
  FROM days WINDOW w AS (PARTITION BY Student_ID ORDER BY Processing_Date)
), starts AS (
  SELECT * FROM filled WINDOW w AS (PARTITION BY Student_ID ORDER BY Processing_Date)
  QUALIFY row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _ATTRIBUTES)}
)
SELECT {', '.join(schemas.STUDENT_COLUMNS)}, Processing_Date AS valid_from,
       CAST(lead(Processing_Date) OVER (PARTITION BY Student_ID ORDER BY Processing_Date) - 1 AS DATE) AS valid_to
FROM starts
"""


def unify_split_ids(spark: SparkSession, root: str) -> DataFrame:
    """Repair the star where ids differ only in case or surrounding spaces; the repaired fact table.

    All three repaired tables and the list of replaced ids are written to a new folder."""
    out, replaced = scratch_path(spark, "unified-star"), []
    for name, columns in _COLUMNS.items():
        rows = table(spark, root, name).select(*columns)
        enrolments.unify_ids(rows, _KEYS[name], [DAY] if name == FACT else []).write.parquet(f"{out}/{name}")
        replaced += [rows.select(F.lit(key).alias("id_column"), F.col(key).alias("id"), enrolments.unified_id(key).alias("unified_id")) for key in _KEYS[name]]
    reduce(DataFrame.unionByName, replaced).where("id <> unified_id").distinct().write.parquet(f"{out}/replaced_ids")
    return spark.read.parquet(f"{out}/{FACT}")


UNIFIED_FACT_SQL = f"""
SELECT {', '.join(schemas.FACT_COLUMNS)}
FROM (SELECT * REPLACE (upper(trim(Student_ID)) AS Student_ID, upper(trim(Course_ID)) AS Course_ID) FROM fact_student_performance)
QUALIFY row_number() OVER (PARTITION BY Student_ID, Course_ID
  ORDER BY Processing_Date DESC, {_greatest_first([c for c in schemas.FACT_COLUMNS if c not in KEY])}) = 1
"""

COURSE_SCORECARD_SQL = """
SELECT f.Course_ID, c.course_name, f.enrolments, f.students, f.completed, f.dropped, f.avg_score
FROM (SELECT Course_ID, count(*) AS enrolments, count(DISTINCT Student_ID) AS students,
             count(*) FILTER (WHERE Status = 'Completed') AS completed, count(*) FILTER (WHERE Status = 'Dropped') AS dropped,
             avg(Performance_Score) AS avg_score
      FROM fact_student_performance GROUP BY Course_ID) f
LEFT JOIN (SELECT Course_ID, max(Course_Name) AS course_name FROM dim_course GROUP BY Course_ID) c ON f.Course_ID = c.Course_ID
"""


def view_sql(spark: SparkSession, root: str, query: str = COURSE_SCORECARD_SQL) -> DataFrame:
    """Answer one SQL query over the gold tables by name; by default a scorecard of every course."""
    return tables.view_sql(spark, query, **{name: table(spark, root, name) for name in _COLUMNS})


def withdraw_files(spark: SparkSession, root: str, files: list[str] | None = None, out: str | None = None) -> DataFrame:
    """Undo export files after they were loaded; each enrolment that they wrote last, and what it returns to.

    ``files`` are their names, by default all with rows of the latest day. Silver and gold as they would be
    without them are written to new folders under ``out``."""
    feed, silver, out = table(spark, root, FEED), table(spark, root, SILVER), out or scratch_path(spark, "files-withdrawn")
    if files is None:
        withdrawn = feed.join(feed.agg(F.max(DAY).alias(DAY)), DAY, "left_semi").select("source_file")
    else:
        withdrawn = spark.createDataFrame([(name,) for name in files], "source_file string")
    standing = stored(withdrawal.standing_rows(feed, withdrawn), "standing-rows")
    withdrawal.silver_without(silver, standing).write.parquet(f"{out}/{SILVER}")
    _write_gold(spark.read.parquet(f"{out}/{SILVER}"), out)
    return withdrawal.restored(silver, standing)


_LAST_FIRST = "PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date DESC, landed_at DESC NULLS LAST, source_file DESC NULLS LAST"
RESTORED_ENROLMENTS_SQL = f"""
WITH valid AS (
  SELECT Student_ID, Course_ID, Processing_Date, landed_at, source_file,
         coalesce(source_file IN (SELECT source_file FROM enrolment_rows
           WHERE Processing_Date = (SELECT max(Processing_Date) FROM enrolment_rows) AND source_file IS NOT NULL), false) AS bad
  FROM enrolment_rows WHERE ({_reason_sql()}) IS NULL
), current AS (SELECT * FROM valid QUALIFY row_number() OVER ({_LAST_FIRST}) = 1),
others AS (SELECT * FROM valid WHERE NOT bad QUALIFY row_number() OVER ({_LAST_FIRST}) = 1),
before AS (SELECT Student_ID, Course_ID, max(Processing_Date) AS day FROM silver_enrolments GROUP BY ALL)
SELECT c.Student_ID, c.Course_ID, c.Processing_Date AS withdrawn_date, o.source_file AS restored_file,
       CASE WHEN o.Student_ID IS NULL THEN b.day ELSE o.Processing_Date END AS restored_date
FROM current c LEFT JOIN others o USING (Student_ID, Course_ID) LEFT JOIN before b USING (Student_ID, Course_ID)
WHERE c.bad
"""


def dropout_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each open enrolment is to be dropped, learned from those that have ended."""
    return dropout.dropout_risk(table(spark, root, FACT), table(spark, root, DIM_STUDENT))
