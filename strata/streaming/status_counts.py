"""Running counts of feed rows and distinct students per batch date and
raw status, kept up to date as landed rows stream in.

Each micro-batch writes its partial result - rows per (date, status) and
the distinct (date, status, student) triples it saw - into a partition
named after the micro-batch id, replacing that partition. A micro-batch
replayed after a restart therefore rewrites the same partition instead of
adding to it, so nothing is lost or counted twice. The current counts are
an aggregation over all partitions; late rows simply add to their own
batch date, nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas

GROUP = [schemas.BATCH_DATE, "Status"]


def write_partials(batch: DataFrame, batch_id: int, root: str) -> None:
    """Record one micro-batch's partial counts (idempotent per batch id)."""
    rows = batch.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("long").alias("rows")).withColumn("batch_id", F.lit(int(batch_id)))
    seen = (
        batch.where(F.col(schemas.STUDENT_KEY).isNotNull())
        .select(*GROUP, schemas.STUDENT_KEY)
        .distinct()
        .withColumn("batch_id", F.lit(int(batch_id)))
    )
    for df, name in ((rows, "rows"), (seen, "students")):
        (
            df.write.partitionBy("batch_id")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{root}/{name}")
        )


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts over everything recorded so far: Processing_Date, Status,
    rows (all rows) and students (distinct non-NULL Student_ID)."""
    rows = spark.read.parquet(f"{root}/rows").groupBy(*GROUP).agg(F.sum("rows").cast("long").alias("rows"))
    students = (
        spark.read.parquet(f"{root}/students")
        .groupBy(*GROUP)
        .agg(F.count_distinct(schemas.STUDENT_KEY).cast("long").alias("students"))
    )
    joined = rows.join(
        students,
        [rows[c].eqNullSafe(students[c]) for c in GROUP],
        "left",
    )
    return joined.select(
        rows[schemas.BATCH_DATE], rows["Status"], rows["rows"], F.coalesce(students["students"], F.lit(0)).cast("long").alias("students")
    )


def stream_status_counts(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    schema: T.StructType,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Stream the Parquet files under ``source`` until every present file
    is read, then return the running counts."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: write_partials(df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_counts(spark, root)
