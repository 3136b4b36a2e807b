"""Tables stored in buckets of their key: merges equal the plain upsert and don't shuffle the table."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.upsert import COPY, keyed_upsert, merge_stored
from strata.plans import stages
from strata.sources import keyed_tables

from helpers import bronze_rows, plan_text, sorted_rows

DAY = dt.date(2024, 9, 1)
KEY = schemas.ENROLMENT_KEY


def _rows(*keys, name="old"):
    return [{"Student_ID": s, "Course_ID": c, "Name": name, "Processing_Date": DAY} for s, c in keys]


@pytest.fixture
def layout(spark, tmp_path):
    """A bronze table with repeated and missing keys."""
    bronze_rows(spark, _rows(("S1", "C1"), ("S1", "C1"), ("S2", "C1"), (None, "C1"), (None, None), ("S4", None))).write.parquet(str(tmp_path / "b0"))
    return stages.Layout(out_root=str(tmp_path), bronze=str(tmp_path / "b0"), silver="", dim_student="", dim_course="", fact="")


def test_merges_into_buckets_equal_plain_upserts(spark, layout):
    batches = [_rows(("S1", "C1"), ("S3", "C1"), (None, "C1"), name="new"), _rows(("S3", "C1"), ("S2", "C2"), ("S4", None), name="newer")]
    expected = layout.read(spark, "bronze")
    for batch in batches:
        rows = bronze_rows(spark, batch)
        expected = keyed_upsert(expected, rows, KEY).drop("action")
        result = stages.load_batch(layout, "bronze", rows, DAY)
        assert sorted_rows(layout.read(spark, "bronze")) == sorted_rows(expected)
    assert (result.counts["inserted"], result.counts["updated"], result.counts["copied"]) == (2, 1, 7)
    assert spark.catalog.listTables() == [] or all(t.isTemporary for t in spark.catalog.listTables())


def test_merge_shuffles_the_batch_only(spark, layout):
    batch = bronze_rows(spark, _rows(("S1", "C1"), name="new"))
    stages.load_batch(layout, "bronze", batch, DAY)
    table = keyed_tables.read_keyed(spark, layout.bronze, schemas.BRONZE_SCHEMA, KEY)
    plan = plan_text(merge_stored(table, batch, KEY))
    assert plan.count("Bucketed: true") == 1 and len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    # the one exchange is on the side of the batch, which isn't read from files
    assert plan.count("Scan parquet") == 2


def test_tables_of_a_version_read_as_plain_parquet(spark, layout):
    stages.load_batch(layout, "bronze", bronze_rows(spark, _rows(("S9", "C9"))), DAY)
    keyed = spark.read.parquet(layout.bronze)
    assert keyed.where(F.col("Student_ID").isNull()).isEmpty() and keyed.count() == 4
    assert spark.read.parquet(keyed_tables.keyless_path(layout.bronze)).count() == 3


def test_first_batch_makes_the_table(spark, tmp_path):
    layout = stages.Layout(out_root=str(tmp_path), bronze=str(tmp_path / "none"), silver="", dim_student="", dim_course="", fact="")
    stages.load_batch(layout, "bronze", bronze_rows(spark, _rows(("S1", "C1"), ("S1", "C1"))), DAY)
    assert layout.read(spark, "bronze").count() == 1
    assert merge_stored(layout.read(spark, "bronze"), bronze_rows(spark, []), KEY).where(F.col("action") != COPY).isEmpty()
