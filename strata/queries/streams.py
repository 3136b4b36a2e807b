"""Jobs that read the landed rows as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.queries.common import BRONZE, FEED
from strata.queries.merges import merge_sql, one_per_enrolment_sql
from strata.session import scratch_path
from strata.sources.tables import table_path
from strata.streaming.bronze_stream import merge_stream_into_bronze
from strata.streaming.status_counts import stream_status_counts


def _source(spark: SparkSession, root: str):
    """The landed rows' location and schema. A stream takes a single file only as a pattern."""
    path = table_path(root, FEED)
    return f"{path[:-1]}[{path[-1]}]", spark.read.parquet(path).schema


def stream_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after every landed row has streamed in."""
    source, schema = _source(spark, root)
    out = scratch_path(spark, "bronze-stream")
    start = table_path(root, BRONZE)
    return spark.read.parquet(merge_stream_into_bronze(spark, source, out, start, f"{out}/_checkpoint", schema, max_files_per_trigger=1000))


def stream_daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct students per batch date and raw status, counted as landed rows stream in."""
    source, schema = _source(spark, root)
    out = scratch_path(spark, "status-stream")
    return stream_status_counts(spark, source, out, f"{out}/_checkpoint", schema, max_files_per_trigger=1000)


STATUS_COUNTS_SQL = """
SELECT Processing_Date, Status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT Student_ID) AS BIGINT) AS students
FROM enrolment_rows GROUP BY Processing_Date, Status
"""

_LAST_LANDED = one_per_enrolment_sql("enrolment_rows", schemas.BRONZE_SCHEMA.fieldNames(), ["landed_at", schemas.BATCH_DATE])
STREAMED_BRONZE_SQL = merge_sql(
    f"(SELECT {', '.join(schemas.BRONZE_SCHEMA.fieldNames())} FROM bronze_enrolments)", _LAST_LANDED, schemas.BRONZE_SCHEMA.fieldNames(), False
)
