"""Columnar tables: scans by path or name, open-or-create, gold table
creation and the report model's import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException



def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as stored."""
    return spark.read.parquet(table_path(root, name))


def table_scan(spark: SparkSession, path_or_name: str, schema: T.StructType | None = None) -> DataFrame:
    """Current contents of a table, by catalog name or by Parquet path, with
    the declared column order when ``schema`` is given."""
    if "/" in path_or_name or ":" in path_or_name:
        df = spark.read.schema(schema).parquet(path_or_name) if schema else spark.read.parquet(path_or_name)
    else:
        df = spark.table(path_or_name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def read_or_create(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Open the table at ``path``; when nothing exists there yet, an empty
    table with ``schema``. Any other failure propagates: unreadable files, and a
    ``ValueError`` for a table that lacks a column or has it with another type."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        if is_missing_path_error(exc):
            return spark.createDataFrame([], schema)
        raise
    types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    wrong = [f.name for f in schema.fields if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"the table at {path} has no column {wrong[0]} of type {schema[wrong[0]].dataType.simpleString()}")
    return stored.select(*schema.fieldNames())


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` unless one exists. Existing
    rows and schema are left as they are, so running twice changes nothing."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def widen_integers(df: DataFrame) -> DataFrame:
    """Import step of the report model: 32-bit integer columns become 64-bit
    (a value that cannot convert becomes NULL); other columns are unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            cols.append(F.col(f.name).try_cast(T.LongType()).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def model_import(fact: DataFrame, dim_student: DataFrame, dim_course: DataFrame):
    """The three gold tables as the report model loads them."""
    return widen_integers(fact), widen_integers(dim_student), widen_integers(dim_course)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default refuse to replace existing data,
    because every job writes to a new location rather than the one it reads."""
    df.write.mode(mode).parquet(path)


def is_missing_path_error(exc: Exception) -> bool:
    return isinstance(exc, AnalysisException) and "PATH_NOT_FOUND" in str(exc)


def view_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as session temp views under
    the given names (a day's batch as ``new_data``, a table as ``bronze``)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
