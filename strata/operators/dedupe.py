"""One row per key by a fixed, data-only tie-break, and what is set aside for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import replicate
from strata.operators.upsert import keys_present


def greatest_per_key(df: DataFrame, keys: list[str], order_cols: list[str] | None = None) -> DataFrame:
    """Keep, for each key, the row that is greatest when ``order_cols``
    (default: the non-key columns in schema order) are compared left to
    right with NULL below every value - equivalently, the first row when
    they are sorted descending with NULLs last. Exact repeats collapse.

    Planned as ``max(struct(...))`` per key: a partial aggregation runs
    before the shuffle, so a key holding a large share of the rows is
    reduced map-side instead of landing whole in one task."""
    others = order_cols if order_cols is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in df.columns if c not in keys and c not in others]
    top = df.groupBy(*keys).agg(F.max(F.struct(*others, *carried)).alias("_top"))
    return top.select(*[F.col(c) if c in keys else F.col("_top").getField(c).alias(c) for c in df.columns])


def _order(batch: DataFrame, keys: list[str], latest: list[str]) -> list[str]:
    return [*latest, *[c for c in batch.columns if c not in keys and c not in latest]]


def one_per_key(batch: DataFrame, keys: list[str], latest: list[str] = ()) -> DataFrame:
    """Keep one row of each key: the one with the greatest ``latest`` columns,
    then the greatest row (columns in schema order, NULL lowest, NaN highest).
    Rows with a NULL in their key equal no other key and all stay."""
    present = keys_present(keys)
    return greatest_per_key(batch.where(present), keys, _order(batch, keys, latest)).unionByName(batch.where(~present))


def set_aside(batch: DataFrame, keys: list[str], latest: list[str] = ()) -> DataFrame:
    """The rows that ``one_per_key`` leaves out, further copies of a kept row included."""
    row = F.struct(*_order(batch, keys, latest))
    counted = batch.where(keys_present(keys)).groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("_n"))
    kept = counted.groupBy(*keys).agg(F.max(row).alias("_kept"), F.sum("_n").alias("_all")).where("_all > 1").drop("_all")
    left = counted.join(kept, keys).withColumn("_n", F.col("_n") - F.when(row.eqNullSafe(F.col("_kept")), 1).otherwise(0))
    return replicate(left.select(*batch.columns, "_n"), "_n").select(*batch.columns)
