"""Data-quality reports over the feed and the tables a load keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.upsert import keys_present


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and rows (every row counted)."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_key_pileup(bronze: DataFrame, keys: list[str] = schemas.ENROLMENT_KEY, by: str = schemas.BATCH_DATE) -> DataFrame:
    """Per batch date with any NULL-key row: rows with a NULL Student_ID,
    with a NULL Course_ID, and with either (empty text is not NULL)."""
    sid, cid = (F.col(k).isNull() for k in keys)
    return (
        bronze.groupBy(by)
        .agg(
            F.count_if(sid).cast("long").alias("null_student"),
            F.count_if(cid).cast("long").alias("null_course"),
            F.count_if(sid | cid).cast("long").alias("null_key_rows"),
        )
        .where(F.col("null_key_rows") > 0)
    )


def stale_batch_replays(
    feed: DataFrame,
    keys: list[str] = schemas.ENROLMENT_KEY,
    day: str = schemas.BATCH_DATE,
    landed: str = "landed_at",
) -> DataFrame:
    """Feed rows that landed after a newer batch of the same key: another
    row of the key has a later batch date and an earlier landing time.
    ``newest_date`` is the latest batch date among those rows.

    Each key's batches are first reduced to (date, earliest landing) - at
    most one entry per batch date, so the per-key list is bounded by the
    calendar - and every row is tested against its key's list with array
    functions. No pairs of rows are formed, and a key with very many rows
    only repeats its short list."""
    rows = feed.where(keys_present(keys))
    batches = rows.groupBy(*keys, day).agg(F.min(landed).alias("_first"))
    per_key = batches.groupBy(*keys).agg(F.collect_list(F.struct(F.col(day).alias("d"), F.col("_first").alias("t"))).alias("_b"))
    joined = rows.join(per_key, keys, "inner")
    newer = F.filter(F.col("_b"), lambda b: (b["d"] > F.col(day)) & (b["t"] < F.col(landed)))
    newest = F.array_max(F.transform(newer, lambda b: b["d"]))
    return (
        joined.withColumn("newest_date", newest)
        .where(F.col("newest_date").isNotNull())
        .select(*keys, day, landed, "source_file", "newest_date")
    )


def orphan_facts(fact: DataFrame, dim_student: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Fact rows (repeats kept) whose student or course has no dimension
    row, with which side is missing."""
    s = dim_student.select(schemas.STUDENT_KEY).distinct().withColumn("_has_s", F.lit(True))
    c = dim_course.select(schemas.COURSE_KEY).distinct().withColumn("_has_c", F.lit(True))
    joined = fact.select(*schemas.ENROLMENT_KEY, schemas.BATCH_DATE).join(s, schemas.STUDENT_KEY, "left").join(
        c, schemas.COURSE_KEY, "left"
    )
    missing_s = F.col("_has_s").isNull()
    missing_c = F.col("_has_c").isNull()
    return joined.where(missing_s | missing_c).select(
        schemas.STUDENT_KEY,
        schemas.COURSE_KEY,
        schemas.BATCH_DATE,
        missing_s.alias("missing_student"),
        missing_c.alias("missing_course"),
    )


PROFILE_ATTRIBUTES = [c for c in schemas.STUDENT_COLUMNS if c != schemas.STUDENT_KEY]


def dimension_changes(feed: DataFrame, attributes: list[str] = PROFILE_ATTRIBUTES) -> DataFrame:
    """Per (student, attribute) taking two or more distinct non-NULL values
    across feed rows: distinct_values and latest_value (the value on the row
    with the greatest batch date, then landing time, then the greatest value)."""
    rows = feed.where(F.col(schemas.STUDENT_KEY).isNotNull()).select(
        schemas.STUDENT_KEY,
        schemas.BATCH_DATE,
        "landed_at",
        *[F.col(a).cast("string").alias(a) for a in attributes],
    )
    long = rows.unpivot([schemas.STUDENT_KEY, schemas.BATCH_DATE, "landed_at"], attributes, "attribute", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(schemas.STUDENT_KEY, "attribute")
        .agg(
            F.count_distinct("value").cast("long").alias("distinct_values"),
            F.max(F.struct(schemas.BATCH_DATE, "landed_at", "value")).getField("value").alias("latest_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )
