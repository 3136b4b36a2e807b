"""Jobs for the keyed upserts of every layer, their conflict test and
counters, the load audit and the many-day replays.

A single-day merge takes a batch date, by default the latest there is, and merges the
latest row of every key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import audit, cleaning, replay
from strata.operators.dedupe import greatest_per_key, one_per_key
from strata.operators.upsert import count_actions, keyed_upsert, keys_present
from strata.plans import stages
from strata.queries.cleaning import silver_clean_sql
from strata.queries.common import (
    AUDIT,
    BRONZE,
    DIM_COURSE,
    DIM_STUDENT,
    FACT,
    FEED,
    SILVER,
    latest_date,
    layout,
    table,
)
from strata.session import scratch_path

KEY = schemas.ENROLMENT_KEY
BRONZE_COLUMNS = schemas.BRONZE_SCHEMA.fieldNames()
LANDED = "landed_at"


def _bronze(spark, root):
    return table(spark, root, BRONZE).select(*BRONZE_COLUMNS)


def _feed(spark, root):
    return table(spark, root, FEED)


def _day(df: DataFrame, batch_date: _dt.date | None) -> tuple[DataFrame, _dt.date]:
    """The rows of a batch date (default: the latest), and that date."""
    day = batch_date or latest_date(df)
    return stages.batch_slice(df, day), day


def _loaded(spark: SparkSession, root: str, name: str, batch: DataFrame, day: _dt.date, latest: list[str] = ()) -> DataFrame:
    load = layout(spark, root, f"{name}-load")
    stages.load_batch(load, name, batch, day, latest)
    return load.read(spark, name)


def keyed_upsert_rows(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """One feed day merged into bronze, every output row tagged with its action."""
    rows, _ = _day(_feed(spark, root), batch_date)
    source = one_per_key(rows.select(*BRONZE_COLUMNS, LANDED), KEY, [LANDED])
    return keyed_upsert(_bronze(spark, root), source, KEY, check=False)


def upsert_bronze(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """The new bronze table after one feed day's merge. What the merge sets aside is
    written beside it, and the counts to the load audit."""
    rows, day = _day(_feed(spark, root), batch_date)
    return _loaded(spark, root, "bronze", rows.select(*BRONZE_COLUMNS, LANDED), day, [LANDED])


def landing_to_bronze(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Type one landed day by the export schema and merge it into bronze, dated that day; the new bronze table."""
    rows, day = _day(_feed(spark, root), batch_date)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.EXPORT_SCHEMA.fields], LANDED)
    return _loaded(spark, root, "bronze", stages.stamp_batch_date(typed, day), day, [LANDED])


def merge_metrics(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Counters of one feed day's merge into bronze."""
    return count_actions(keyed_upsert_rows(spark, root, batch_date))


def merge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """For every feed day, the bronze keys the day's rows would match more
    than once: source_rows (the day's rows) and target_rows (bronze's)."""
    feed, bronze = _feed(spark, root), _bronze(spark, root)
    day = schemas.BATCH_DATE
    dup = (
        feed.where(keys_present(KEY))
        .groupBy(day, *KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    hits = bronze.where(keys_present(KEY)).join(dup.select(*KEY).distinct(), KEY, "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("target_rows")
    )
    return dup.join(hits, KEY, "inner").select(day, *KEY, "source_rows", "target_rows")


MERGE_CONFLICTS_SQL = """
WITH dup AS (
  SELECT Processing_Date, Student_ID, Course_ID, CAST(count(*) AS BIGINT) AS source_rows
  FROM enrolment_rows WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1
), hits AS (
  SELECT Student_ID, Course_ID, CAST(count(*) AS BIGINT) AS target_rows
  FROM bronze_enrolments WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL
  GROUP BY ALL
)
SELECT d.Processing_Date, d.Student_ID, d.Course_ID, d.source_rows, h.target_rows
FROM dup d JOIN hits h ON d.Student_ID = h.Student_ID AND d.Course_ID = h.Course_ID
"""


def upsert_silver(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """The new silver table after one cleaned feed day's merge."""
    rows, day = _day(_feed(spark, root), batch_date)
    return _loaded(spark, root, "silver", cleaning.clean_rows(rows, dedupe=False, carry=(LANDED,)), day, [LANDED])


def bronze_to_silver(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Clean one bronze day and merge it into silver; the new silver table.

    The rows before and after each cleaning step, with those dropped for unparsable
    dates, are written beside it, as are the rejected rows with their reasons."""
    rows, day = _day(_bronze(spark, root), batch_date)
    load = layout(spark, root, "silver-load")
    cleaning.cleaning_funnel(rows, with_unparsable=True).write.parquet(f"{load.out_root}/cleaning_funnel")
    cleaning.silver_rejects(rows).write.parquet(f"{load.out_root}/rejected")
    stages.load_batch(load, "silver", cleaning.clean_rows(rows), day)
    return load.read(spark, "silver")


def upsert_fact(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """One silver day merged into the fact table; the new fact table."""
    rows, day = _day(table(spark, root, SILVER), batch_date)
    return _loaded(spark, root, "fact", rows.select(*schemas.FACT_COLUMNS), day)


def _dimension(spark: SparkSession, root: str, name: str, columns: list[str], key: str, batch_date: _dt.date | None) -> DataFrame:
    """Merge a silver day into a dimension, and add the counts to the load audit."""
    rows, day = _day(table(spark, root, SILVER), batch_date)
    load = layout(spark, root, f"{name}-load")
    stages.append_audit(spark, load, [stages.merge_rows(load, name, stages.dimension_batch(rows, columns, key), day)])
    return load.read(spark, name)


def upsert_dim_student(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Type-1 update of dim_student from one silver day; the new dimension."""
    return _dimension(spark, root, DIM_STUDENT, schemas.STUDENT_COLUMNS, schemas.STUDENT_KEY, batch_date)


def upsert_dim_course(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Type-1 update of dim_course from one silver day; the new dimension."""
    return _dimension(spark, root, DIM_COURSE, schemas.COURSE_COLUMNS, schemas.COURSE_KEY, batch_date)


def silver_to_gold(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Split one silver day into the star, upserting all three gold tables
    with a load-audit record each; the new fact table. The source rows set aside are written beside it."""
    load = layout(spark, root, "gold-load")
    stages.silver_to_gold(spark, load, batch_date or latest_date(table(spark, root, SILVER)))
    return load.read(spark, "fact")


def dedupe_dimension(spark: SparkSession, root: str) -> DataFrame:
    """dim_student with one row per Student_ID (greatest by the other columns)."""
    return greatest_per_key(table(spark, root, DIM_STUDENT).select(*schemas.STUDENT_COLUMNS), [schemas.STUDENT_KEY])


def _desc_first(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


UNIQUE_STUDENTS_SQL = f"""
SELECT {', '.join(schemas.STUDENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID
                               ORDER BY {_desc_first(schemas.STUDENT_COLUMNS[1:])}) AS rn
  FROM dim_student) WHERE rn = 1
"""


def latest_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.latest_load_audit(table(spark, root, AUDIT))


def _metric_sql(key: str, alias: str, m: str = "operationMetrics") -> str:
    v = f"element_at({m}, '{key}')[1]"
    return f"coalesce(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END, 0) AS {alias}"


LATEST_LOADS_SQL = f"""
SELECT table_name, run_seq, batch_date,
       {', '.join(_metric_sql(k, n) for n, k in schemas.METRIC_KEYS)}
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_seq DESC) AS rn FROM load_audit)
WHERE rn = 1
"""


def metric_lookup(spark: SparkSession, root: str) -> DataFrame:
    return audit.load_counts(table(spark, root, AUDIT))


LOAD_COUNTS_SQL = f"""
SELECT run_seq, table_name, batch_date, {', '.join(_metric_sql(k, n) for n, k in schemas.METRIC_KEYS)}
FROM load_audit
"""


def daily_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every feed day replayed into bronze in date order, with its counters."""
    return replay.daily_load_metrics(_bronze(spark, root), _feed(spark, root))


def latest_valid_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Silver after every feed day: the latest valid cleaned row per key."""
    return replay.latest_valid_rows(table(spark, root, SILVER).select(*schemas.SILVER_COLUMNS), _feed(spark, root))


# -- SQL statements of the single-day merges -----------------------------------------


_KEYS_EQ = "t.Student_ID = s.Student_ID AND t.Course_ID = s.Course_ID"


def merge_sql(target: str, source: str, cols: list[str], action: bool) -> str:
    tag = (lambda a: f", '{a}' AS action") if action else (lambda a: "")
    sel_s = ", ".join(f"s.{c}" for c in cols)
    sel_t = ", ".join(f"t.{c}" for c in cols)
    return f"""
SELECT {sel_s}{tag('update')} FROM {target} t JOIN {source} s ON {_KEYS_EQ}
UNION ALL
SELECT {sel_t}{tag('copy')} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE {_KEYS_EQ})
UNION ALL
SELECT {sel_s}{tag('insert')} FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {_KEYS_EQ})
"""


def _latest_day_sql(relation: str, table: str) -> str:
    return f"(SELECT * FROM {relation} d WHERE Processing_Date = (SELECT max(Processing_Date) FROM {table}))"


def one_per_enrolment_sql(relation: str, cols: list[str], latest: list[str] = ()) -> str:
    """The rows of ``relation`` that count: the greatest of each enrolment, and all with a NULL key."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in [*latest, *[c for c in cols if c not in KEY and c not in latest]])
    return f"""(SELECT {', '.join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY {order}) AS rn FROM {relation} r)
WHERE rn = 1 OR Student_ID IS NULL OR Course_ID IS NULL)"""


_B = ", ".join(BRONZE_COLUMNS)
_FEED_DAY = _latest_day_sql("enrolment_rows", "enrolment_rows")
_BRONZE_DAY = one_per_enrolment_sql(_FEED_DAY, BRONZE_COLUMNS, [LANDED])

BRONZE_MERGE_ACTIONS_SQL = merge_sql(f"(SELECT {_B} FROM bronze_enrolments)", _BRONZE_DAY, BRONZE_COLUMNS, True)
NEW_BRONZE_SQL = merge_sql(f"(SELECT {_B} FROM bronze_enrolments)", _BRONZE_DAY, BRONZE_COLUMNS, False)
BRONZE_MERGE_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE action = 'insert') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE action = 'update') AS BIGINT) AS updated,
       CAST(0 AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE action = 'copy') AS BIGINT) AS copied,
       CAST(count(*) FILTER (WHERE action IN ('insert', 'update')) AS BIGINT) AS affected,
       CAST(count(*) AS BIGINT) AS total_rows
FROM ({BRONZE_MERGE_ACTIONS_SQL})
"""

_S = ", ".join(schemas.SILVER_COLUMNS)
_SILVER_FROM_FEED_DAY = one_per_enrolment_sql(silver_clean_sql(_FEED_DAY, dedupe=False, carry=(LANDED,)), schemas.SILVER_COLUMNS, [LANDED])
NEW_SILVER_FROM_FEED_SQL = merge_sql(f"(SELECT {_S} FROM silver_enrolments)", _SILVER_FROM_FEED_DAY, schemas.SILVER_COLUMNS, False)

_SILVER_FROM_BRONZE_DAY = one_per_enrolment_sql(silver_clean_sql(_latest_day_sql("bronze_enrolments", "bronze_enrolments")), schemas.SILVER_COLUMNS)
NEW_SILVER_FROM_BRONZE_SQL = merge_sql(f"(SELECT {_S} FROM silver_enrolments)", _SILVER_FROM_BRONZE_DAY, schemas.SILVER_COLUMNS, False)

_F = ", ".join(schemas.FACT_COLUMNS)
_SILVER_DAY = _latest_day_sql("silver_enrolments", "silver_enrolments")
_FACT_DAY = one_per_enrolment_sql(_SILVER_DAY, schemas.FACT_COLUMNS)
LATEST_FACT_SQL = merge_sql(f"(SELECT {_F} FROM fact_student_performance)", _FACT_DAY, schemas.FACT_COLUMNS, False)


def _one_per_key_sql(cols: list[str], key: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != key)
    return f"""(SELECT {', '.join(cols)} FROM (
  SELECT {', '.join(cols)}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM {_SILVER_DAY} g) WHERE rn = 1)"""


def _dim_merge_sql(table: str, cols: list[str], key: str) -> str:
    src = _one_per_key_sql(cols, key)
    sel_s = ", ".join(f"s.{c}" for c in cols)
    sel_t = ", ".join(f"t.{c}" for c in cols)
    eq = f"t.{key} = s.{key}"
    return f"""
SELECT {sel_s} FROM {table} t JOIN {src} s ON {eq}
UNION ALL
SELECT {sel_t} FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {src} s WHERE {eq})
UNION ALL
SELECT {sel_s} FROM {src} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {eq})
"""


NEW_DIM_STUDENT_SQL = _dim_merge_sql("dim_student", schemas.STUDENT_COLUMNS, "Student_ID")
NEW_DIM_COURSE_SQL = _dim_merge_sql("dim_course", schemas.COURSE_COLUMNS, "Course_ID")


_OTHER_SILVER = [c for c in schemas.SILVER_COLUMNS if c not in KEY]
LATEST_VALID_ROWS_SQL = f"""
WITH c AS {silver_clean_sql("enrolment_rows", dedupe=False, carry=("landed_at",))},
w AS (
  SELECT *, row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date DESC, landed_at DESC,
    {', '.join(c + ' DESC NULLS LAST' for c in _OTHER_SILVER)}) AS rn
  FROM c)
SELECT {_S} FROM silver_enrolments s
WHERE Student_ID IS NULL OR Course_ID IS NULL
   OR NOT EXISTS (SELECT 1 FROM w WHERE w.Student_ID = s.Student_ID AND w.Course_ID = s.Course_ID)
UNION ALL
SELECT {_S} FROM w WHERE rn = 1
"""
