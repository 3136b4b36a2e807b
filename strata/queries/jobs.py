"""Jobs for the gold projections, the composite daily load and the
dashboard refresh."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.star import Selections
from strata.plans import dashboard, latest_rows, stages
from strata.queries.common import FEED, LINES, SILVER, layout, star, table
from strata.queries.ingest import _latest_file_date
from strata.sources import csv_files


def _silver(spark, root):
    return table(spark, root, SILVER).select(*schemas.SILVER_COLUMNS)


def project_dim_student(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows projected to the ten student columns (repeats kept)."""
    return _silver(spark, root).select(*schemas.STUDENT_COLUMNS)


SILVER_STUDENT_COLUMNS_SQL = f"SELECT {', '.join(schemas.STUDENT_COLUMNS)} FROM silver_enrolments"


def project_dim_course(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows projected to the three course columns (repeats kept)."""
    return _silver(spark, root).select(*schemas.COURSE_COLUMNS)


SILVER_COURSE_COLUMNS_SQL = f"SELECT {', '.join(schemas.COURSE_COLUMNS)} FROM silver_enrolments"


def project_fact(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows projected to the 23 fact columns (repeats kept)."""
    return _silver(spark, root).select(*schemas.FACT_COLUMNS)


SILVER_FACT_COLUMNS_SQL = f"SELECT {', '.join(schemas.FACT_COLUMNS)} FROM silver_enrolments"


def daily_run(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Run the latest export day (default) from its files through landing,
    bronze, silver and gold; the fact table after the run."""
    lines = table(spark, root, LINES)
    day = batch_date or _latest_file_date(lines)
    load = layout(spark, root, "daily-run")
    stages.daily_run(spark, lines, load, day)
    return load.read(spark, "fact")


def resume_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load every feed day in date order, pausing after the first day and
    resuming from the run log, which gives the same tables as one
    uninterrupted run; the final fact table."""
    feed = table(spark, root, FEED)
    first = layout(spark, root, "backfill")
    latest_rows.resume(spark, feed, first, stop_after=1)
    second = replace(layout(spark, root, "backfill"), out_root=first.out_root, landing="", audit="", run_log="")
    latest_rows.resume(spark, feed, second)
    return second.read(spark, "fact")


def rerun_landed_day(spark: SparkSession, root: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Load the latest export day, then reprocess it: its landing partition
    is replaced (never appended) and bronze, silver and gold run again. The
    landing rows of the day after the rerun."""
    lines = table(spark, root, LINES)
    day = batch_date or _latest_file_date(lines)
    load = layout(spark, root, "rerun")
    stages.daily_run(spark, lines, load, day)
    stages.daily_run(spark, lines, load, day)
    return csv_files.read_landing(spark, load.landing).where(F.col(schemas.BATCH_DATE) == F.lit(day))


def dashboard_refresh(spark: SparkSession, root: str, selection: Selections = Selections()) -> DataFrame:
    """All eight report visuals under a viewer's slicer and drill selections (default: none),
    as one long table (visual, member, measure, value)."""
    return dashboard.refresh(star(spark, root), selection)
