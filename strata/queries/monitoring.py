"""Jobs watching the feed itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import monitoring
from strata.queries.common import FEED, table


def late_arrivals_by_source(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrivals_by_source(table(spark, root, FEED))


LATE_ARRIVALS_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('day', Processing_Date, CAST(landed_at AS DATE)) > 0) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', Processing_Date, CAST(landed_at AS DATE)))
            FILTER (WHERE date_diff('day', Processing_Date, CAST(landed_at AS DATE)) > 0) AS INTEGER) AS max_delay_days,
       avg(date_diff('day', Processing_Date, CAST(landed_at AS DATE)))
            FILTER (WHERE date_diff('day', Processing_Date, CAST(landed_at AS DATE)) > 0) AS avg_delay_days
FROM enrolment_rows GROUP BY source_file
"""


def course_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.course_hotspots(table(spark, root, FEED))


COURSE_HOTSPOTS_SQL = """
SELECT Processing_Date, Course_ID, rows, students, rows / sum(rows) OVER (PARTITION BY Processing_Date) AS share_of_day
FROM (SELECT Processing_Date, Course_ID, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT Student_ID) AS BIGINT) AS students
      FROM enrolment_rows GROUP BY Processing_Date, Course_ID)
"""


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.status_transitions(table(spark, root, FEED))


STATUS_TRANSITIONS_SQL = """
WITH d AS (
  SELECT Student_ID, Course_ID, Processing_Date, arg_max_null(Status, (landed_at, Status IS NOT NULL, Status)) AS status
  FROM enrolment_rows WHERE Student_ID IS NOT NULL AND Course_ID IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT status, lag(status) OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date) AS from_status,
         row_number() OVER (PARTITION BY Student_ID, Course_ID ORDER BY Processing_Date) AS rn
  FROM d
)
SELECT from_status, status AS to_status, CAST(count(*) AS BIGINT) AS steps FROM s WHERE rn > 1 GROUP BY ALL
"""
