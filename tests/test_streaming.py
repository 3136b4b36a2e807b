import datetime as dt

from pyspark.sql import types as T

from strata import schemas
from strata.streaming.bronze_stream import merge_stream_into_bronze
from strata.streaming.status_counts import stream_status_counts

from helpers import sorted_rows

FEED = "Student_ID string, Status string, Processing_Date date, landed_at timestamp"


def test_status_counts_restart_neither_loses_nor_doubles(spark, tmp_path):
    t = dt.datetime(2024, 9, 1, 8)
    rows = [("S1", "Completed", dt.date(2024, 9, 1), t), ("S1", "Completed", dt.date(2024, 9, 1), t),
            (None, "Dropped", dt.date(2024, 9, 1), t), ("S2", None, dt.date(2024, 9, 2), t)]
    src = tmp_path / "src"
    spark.createDataFrame(rows[:2], FEED).write.parquet(str(src / "a"))
    schema = spark.createDataFrame([], FEED).schema
    root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream_status_counts(spark, str(src / "*"), root, ckpt, schema)
    # late and new rows arrive; the stream restarts from its checkpoint
    spark.createDataFrame(rows[2:], FEED).write.parquet(str(src / "b"))
    out = stream_status_counts(spark, str(src / "*"), root, ckpt, schema)
    got = sorted_rows(out)
    assert got == sorted_rows(
        spark.createDataFrame(
            [(dt.date(2024, 9, 1), "Completed", 2, 1), (dt.date(2024, 9, 1), "Dropped", 1, 0), (dt.date(2024, 9, 2), None, 1, 1)],
            "Processing_Date date, Status string, rows long, students long",
        )
    )
    again = stream_status_counts(spark, str(src / "*"), root, ckpt, schema)
    assert sorted_rows(again) == got


def test_bronze_stream_applies_each_group_once(spark, tmp_path):
    names = schemas.BRONZE_SCHEMA.fieldNames()
    schema = T.StructType(schemas.BRONZE_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])

    def row(sid, day, hour, name):
        vals = {n: None for n in names}
        vals.update(Student_ID=sid, Course_ID="C1", Name=name, Processing_Date=day)
        return tuple(vals[n] for n in names) + (dt.datetime(2024, 9, 1, hour),)

    d1, d2 = dt.date(2024, 9, 1), dt.date(2024, 9, 2)
    start = str(tmp_path / "bronze0")
    spark.createDataFrame([row("S0", dt.date(2024, 8, 1), 0, "old")], schema).drop("landed_at").write.parquet(start)
    src = tmp_path / "landed"
    spark.createDataFrame([row("S1", d1, 1, "a"), row("S0", d1, 2, "b")], schema).write.parquet(str(src / "1"))
    root, ckpt = str(tmp_path / "root"), str(tmp_path / "ckpt")
    merge_stream_into_bronze(spark, str(src / "*"), root, start, ckpt, schema)
    spark.createDataFrame([row("S1", d2, 3, "c")], schema).write.parquet(str(src / "2"))
    final = merge_stream_into_bronze(spark, str(src / "*"), root, start, ckpt, schema)
    got = {r["Student_ID"]: (r["Name"], r["Processing_Date"]) for r in spark.read.parquet(final).collect()}
    assert got == {"S0": ("b", d1), "S1": ("c", d2)}
    assert spark.read.parquet(final).count() == 2
