"""Taking back export files that turned out to be bad after they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import cleaning
from strata.session import stored

DAY, KEY = schemas.BATCH_DATE, schemas.ENROLMENT_KEY


def standing_rows(feed: DataFrame, files: DataFrame, landed: str = "landed_at", source: str = "source_file") -> DataFrame:
    """For each enrolment with a valid row in ``feed``: what is ``current``, and what is ``left`` without the ``files``.

    The row of the latest day counts, then the last landed, then that of the greatest file. ``files`` has a column
    ``source``. ``current`` holds day, landing time and file; ``left`` the whole row, NULL if all came from ``files``;
    ``withdrawn`` tells whether the current row did."""
    # Stored, so that their size is known before the feed is read: it isn't shuffled to match a short list.
    named = stored(files.select(source).distinct(), "withdrawn-files").withColumn("_bad", F.lit(True))
    place = [DAY, landed, source]
    row = F.struct(*place, *[c for c in schemas.BRONZE_SCHEMA.fieldNames() if c not in (*KEY, DAY)])
    # Dealt by key first: whole rows are then sorted in small parts, and not once more in each part of the feed.
    valid = feed.where(cleaning.first_failed_rule().isNull()).join(named, source, "left").repartition(*KEY)
    return (
        valid.groupBy(*KEY).agg(F.max(F.struct(*place, "_bad")).alias("current"), F.max(F.when(F.col("_bad").isNull(), row)).alias("left"))
        .withColumn("withdrawn", F.col("current._bad").isNotNull())
    )


def silver_without(silver: DataFrame, standing: DataFrame) -> DataFrame:
    """Silver as if the files had never arrived: what is left in the feed, over what was in ``silver`` before it."""
    left = standing.where("left is not null")
    rows = left.select(*[F.col(c) if c in KEY else F.col("left")[c].alias(c) for c in schemas.BRONZE_SCHEMA.fieldNames()])
    return silver.select(*schemas.SILVER_COLUMNS).join(left.select(*KEY), KEY, "left_anti").unionByName(cleaning.clean_rows(rows, dedupe=False))


def restored(silver: DataFrame, standing: DataFrame, source: str = "source_file") -> DataFrame:
    """Each enrolment that the files wrote last, and the file and day that it returns to.

    Without any other valid row it returns to ``silver``, which has no file; the day is NULL if it isn't there either."""
    before = silver.groupBy(*KEY).agg(F.max(DAY).alias("_before"))
    return standing.where("withdrawn").join(before, KEY, "left").select(
        *KEY, F.col("current")[DAY].alias("withdrawn_date"), F.col("left")[source].alias("restored_file"),
        F.when(F.col("left").isNull(), F.col("_before")).otherwise(F.col("left")[DAY]).alias("restored_date"))
