"""Tables stored by key, so that a merge shuffles its batch and not the table.

A version of such a table is a folder of Parquet files, one for each hash bucket of the key, and its name ends in the
number of buckets. Spark learns of the buckets through a catalog entry that exists only while the
folder is opened or written; nothing stays in the catalog, and the folder reads like any other Parquet table.

Rows that lack a part of their key never match and would pile up in a few buckets. They lie in a
plain folder beside the buckets, which ``read_table_version`` adds.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.upsert import keys_present
from strata.session import scratch_path
from strata.sources.tables import read_or_create

_BUCKETS = re.compile(r"-in-(\d+)-buckets$")


def bucketed_path(spark: SparkSession, folder: str) -> str:
    """The path of a version with as many buckets as the session has shuffle partitions."""
    return f"{folder}-in-{spark.conf.get('spark.sql.shuffle.partitions')}-buckets"


def keyless_path(path: str) -> str:
    """Where the rows without a whole key of a version lie."""
    return f"{path}-without-key"


def _quoted(names: list[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows with a whole key, in their buckets if the version has them."""
    buckets = _BUCKETS.search(path)
    if not buckets:
        return read_or_create(spark, path, schema).where(keys_present(keys))
    name, location = f"opened_{uuid.uuid4().hex}", path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({_quoted(keys)}) INTO {buckets[1]} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def read_keyless(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The rows that lack a part of their key."""
    if _BUCKETS.search(path):
        return read_or_create(spark, keyless_path(path), schema)
    return read_or_create(spark, path, schema).where(~keys_present(keys))


def read_table_version(spark: SparkSession, path: str, schema: T.StructType, keyless: bool) -> DataFrame:
    """All rows of a version, stored in buckets or not; ``keyless`` if it may have rows without a key."""
    rows = read_or_create(spark, path, schema)
    return rows.unionByName(read_or_create(spark, keyless_path(path), schema)) if keyless and _BUCKETS.search(path) else rows


def write_keyed(rows: DataFrame, path: str, keys: list[str], sort_by: list[str]) -> None:
    """Write rows into the buckets that ``path`` names, each sorted by ``sort_by`` so that a filter on it skips row groups.

    Rows that come from a join on the keys lie in their buckets' tasks already, so each task writes one file."""
    name = f"written_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").bucketBy(int(_BUCKETS.search(path)[1]), *keys).option("path", path).option("compression", "zstd")
    (writer.sortBy(*sort_by) if sort_by else writer).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")


def stored_by_key(rows: DataFrame, label: str, keys: list[str]) -> DataFrame:
    """``rows``, all with a whole key, written to a new folder in buckets and read back, so that later steps on the keys don't shuffle them."""
    spark = rows.sparkSession
    path = bucketed_path(spark, scratch_path(spark, label))
    write_keyed(rows, path, keys, [])
    return read_keyed(spark, path, rows.schema, keys)
