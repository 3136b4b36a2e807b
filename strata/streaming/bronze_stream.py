"""Landed rows merged into bronze as they arrive.

A file stream over the landing area feeds ``foreachBatch``. The stream keeps the last
row of every key it has seen: the latest landed, then the latest batch date, then
the greatest row. Each micro-batch updates those rows and writes bronze anew from them,
so the result doesn't depend on how rows are grouped or how late they come.

Both tables are recorded in a version log under the micro-batch's id once they are
written. A micro-batch that is in the log (a replay after a restart) is skipped,
so no row is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators.dedupe import one_per_key
from strata.operators.upsert import keyed_upsert, write_merged
from strata.sources.tables import read_or_create

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("last_rows", T.StringType(), False),
        T.StructField("bronze", T.StringType(), False),
    ]
)


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per applied micro-batch: its id, the last rows seen so far and the bronze version."""
    return read_or_create(spark, f"{root}/versions", _LOG_SCHEMA)


def _last_version(spark: SparkSession, root: str):
    return version_log(spark, root).orderBy(F.col("batch_id").desc()).first()


def current_bronze(spark: SparkSession, root: str, start: str) -> str:
    """Location of the latest bronze version (``start`` before any micro-batch)."""
    last = _last_version(spark, root)
    return last["bronze"] if last else start


def apply_micro_batch(spark: SparkSession, root: str, start: str, batch: DataFrame, batch_id: int, landed: str = "landed_at") -> None:
    """Merge one micro-batch into bronze and log it; one that is logged already is skipped."""
    last = _last_version(spark, root)
    if last and last["batch_id"] >= batch_id:
        return
    columns = schemas.BRONZE_SCHEMA.fieldNames()
    rows = batch.select(*columns, landed)
    if last:
        rows = rows.unionByName(spark.read.parquet(last["last_rows"]))
    version = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"
    last_rows, bronze = f"{root}/last_rows/{version}", f"{root}/bronze/{version}"
    one_per_key(rows, schemas.ENROLMENT_KEY, [landed, schemas.BATCH_DATE]).write.parquet(last_rows)
    target = read_or_create(spark, start, schemas.BRONZE_SCHEMA).select(*columns)
    write_merged(keyed_upsert(target, spark.read.parquet(last_rows), schemas.ENROLMENT_KEY, check=False), bronze)
    spark.createDataFrame([(int(batch_id), last_rows, bronze)], _LOG_SCHEMA).write.mode("append").parquet(f"{root}/versions")


def merge_stream_into_bronze(
    spark: SparkSession,
    source: str,
    root: str,
    start: str,
    checkpoint: str,
    schema: T.StructType,
    max_files_per_trigger: int = 1,
) -> str:
    """Stream the Parquet files under ``source`` into bronze until every
    file present has been read; returns the location of the final bronze.
    ``checkpoint`` records the files read, so a rerun resumes after them."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_micro_batch(spark, root, start, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_bronze(spark, root, start)
