"""Shared helpers for the report jobs: loading the tables of a data folder,
choosing a batch date, and the sample slicer selection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.star import Star, selections
from strata.plans.stages import Layout
from strata.session import scratch_path
from strata.sources.tables import read_table, table_path

FEED = "enrolment_rows"
BRONZE = "bronze_enrolments"
SILVER = "silver_enrolments"
FACT = "fact_student_performance"
DIM_STUDENT = "dim_student"
DIM_COURSE = "dim_course"
AUDIT = "load_audit"
LINES = "file_lines"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def layout(spark: SparkSession, root: str, label: str) -> Layout:
    """A load that starts from the tables under ``root`` and writes to a new folder."""
    return Layout(
        out_root=scratch_path(spark, label),
        bronze=table_path(root, BRONZE),
        silver=table_path(root, SILVER),
        dim_student=table_path(root, DIM_STUDENT),
        dim_course=table_path(root, DIM_COURSE),
        fact=table_path(root, FACT),
        earlier_audit=table_path(root, AUDIT),
    )


def star(spark: SparkSession, root: str) -> Star:
    return Star(table(spark, root, FACT), table(spark, root, DIM_STUDENT), table(spark, root, DIM_COURSE))


# The slicer selection the report jobs answer under: students whose language
# proficiency is Advanced or Native, every final grade except F (missing
# grades kept), and Completed or Dropped enrolments.
SAMPLE_LANGUAGES = ["Advanced", "Native"]
SAMPLE_EXCLUDED_GRADES = ["F"]
SAMPLE_STATUSES = ["Completed", "Dropped"]


def sample_selection():
    return selections(
        language=SAMPLE_LANGUAGES,
        grade=SAMPLE_EXCLUDED_GRADES,
        grade_exclude=True,
        status=SAMPLE_STATUSES,
    )


def latest_date(df: DataFrame, col: str = schemas.BATCH_DATE) -> _dt.date | None:
    """The greatest value of a date column (one scalar)."""
    return df.agg(F.max(col)).first()[0]


def earliest_date(df: DataFrame, col: str = schemas.BATCH_DATE) -> _dt.date | None:
    return df.agg(F.min(col)).first()[0]
