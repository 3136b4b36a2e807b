"""Builders for small hand-written tables used by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas


def bronze_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Bronze-shaped rows; columns not given are NULL."""
    names = schemas.BRONZE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.BRONZE_SCHEMA)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan of ``df`` as text."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
