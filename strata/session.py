"""Where jobs keep intermediate tables.

Intermediate results that cut a long lineage are written under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting (tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary folder only
    when the session is local and has none."""
    value = spark.conf.get(_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; point it at a folder every executor can reach"
        )
    value = tempfile.mkdtemp(prefix="strata-checkpoints-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set(_CONF, value)
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that later steps read it instead of computing it again."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
