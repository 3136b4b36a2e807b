"""Keyed upsert: merge a batch into a table by key columns.

Semantics (the same for every layer):

* keys match by exact equality; a NULL key never matches;
* every target row whose key matches a source row is replaced by that
  source row (``update``) - two target rows with one key both become it;
* unmatched source rows are added, repeats included (``insert``);
* unmatched target rows stay (``copy``);
* a target row matched by two or more source rows is a conflict and the
  merge must not be applied (``MergeConflictError``).

Plan shape. The target is the large side and is never shuffled whole:

1. the batch is aggregated to one row per key (``n`` = rows per key);
2. the target's key columns are semi-joined with those keys, giving the
   matched keys (at most one per batch key) and the conflict test;
3. the target is left-joined with the batch rows of matched keys (an
   outer join on the target side lets adaptive execution split a hot key),
   and the batch rows of unmatched keys are appended.

Rows with a NULL key bypass the joins entirely - they can never match, and
left in a shuffle they would all hash to one partition. Adaptive execution
broadcasts the batch side where its measured size allows; the target is then
read without any exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ACTION = "action"
INSERT, UPDATE, COPY = "insert", "update", "copy"


class MergeConflictError(RuntimeError):
    """A target row is matched by more than one source row."""


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    deleted: int
    copied: int
    set_aside: int = 0

    def __add__(self, other: MergeCounts) -> MergeCounts:
        return MergeCounts(*[a + b for a, b in zip(astuple(self), astuple(other))])

    @property
    def affected(self) -> int:
        return self.inserted + self.updated + self.deleted

    @property
    def total_rows(self) -> int:
        return self.inserted + self.updated + self.copied

    def as_metrics(self) -> dict[str, str]:
        """The counters as a load-audit metric map."""
        return {
            "numTargetRowsInserted": str(self.inserted),
            "numTargetRowsUpdated": str(self.updated),
            "numTargetRowsDeleted": str(self.deleted),
            "numTargetRowsCopied": str(self.copied),
            "numOutputRows": str(self.total_rows),
            "numSourceRowsSetAside": str(self.set_aside),
        }


def keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def source_key_counts(source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per non-NULL key of the batch (``n``)."""
    return source.where(keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def merge_conflicts(target: DataFrame, source: DataFrame, keys: list[str], small_source: bool = False) -> DataFrame:
    """Keys that the batch holds two or more times and the target holds at
    least once: ``keys``, ``source_rows``, ``target_rows``."""
    dup = source_key_counts(source, keys).where(F.col("n") > 1).withColumnRenamed("n", "source_rows")
    hits = (
        target.where(keys_present(keys))
        .select(*keys)
        .join(_maybe_broadcast(dup.select(*keys), small_source), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    return dup.join(hits, keys, "inner").select(
        *keys, F.col("source_rows").cast("long"), F.col("target_rows").cast("long")
    )


def check_no_conflicts(target: DataFrame, source: DataFrame, keys: list[str], small_source: bool = False) -> None:
    """Raise ``MergeConflictError`` when a target row would be matched twice."""
    bad = merge_conflicts(target, source, keys, small_source).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        shown = ", ".join(f"{k}={row[k]!r}" for k in keys)
        raise MergeConflictError(
            f"merge conflict: target key ({shown}) is matched by {row['source_rows']} source rows"
        )


def keyed_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    *,
    check: bool = True,
    small_source: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; returns the target's
    columns plus ``action`` (``insert``, ``update`` or ``copy``).

    ``source`` must have the target's columns (extra columns are ignored).
    With ``check`` the conflict test runs first and raises before anything
    is produced. ``small_source`` broadcasts the batch whatever its size: for
    callers that know a bound."""
    cols = target.columns
    source = source.select(*cols)
    if check:
        check_no_conflicts(target, source, keys, small_source)

    present = keys_present(keys)
    tgt_k, tgt_null = target.where(present), target.where(~present)
    src_k, src_null = source.where(present), source.where(~present)

    src_keys = src_k.select(*keys).distinct()
    matched = tgt_k.select(*keys).join(_maybe_broadcast(src_keys, small_source), keys, "left_semi").distinct()

    payload = [c for c in cols if c not in keys]
    src_side = src_k.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in payload], F.lit(True).alias("_src_hit"))
    src_side = src_side.join(_maybe_broadcast(matched, small_source), keys, "left_semi")
    joined = tgt_k.join(_maybe_broadcast(src_side, small_source), keys, "left")
    hit = F.coalesce(F.col("_src_hit"), F.lit(False))
    updated_or_copied = joined.select(
        *[
            (F.col(c) if c in keys else F.when(hit, F.col(f"_src_{c}")).otherwise(F.col(c))).alias(c)
            for c in cols
        ],
        F.when(hit, F.lit(UPDATE)).otherwise(F.lit(COPY)).alias(ACTION),
    )
    inserted = src_k.join(_maybe_broadcast(matched, small_source), keys, "left_anti").select(
        *cols, F.lit(INSERT).alias(ACTION)
    )
    return (
        updated_or_copied.unionByName(inserted)
        .unionByName(tgt_null.select(*cols, F.lit(COPY).alias(ACTION)))
        .unionByName(src_null.select(*cols, F.lit(INSERT).alias(ACTION)))
    )


def merge_stored(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``keyed_upsert`` by one full outer join, for a target stored in hash buckets of ``keys``: it is read once and
    not shuffled. No target row may be matched twice; ``check_no_conflicts`` or one source row per key sees to that."""
    payload = [c for c in target.columns if c not in keys]
    theirs = source.select(*keys, F.struct(*payload).alias("_src"))
    joined = target.withColumn("_known", F.lit(True)).join(theirs, keys, "full_outer")
    hit = F.col("_src").isNotNull()
    return joined.select(
        *[F.col(c) if c in keys else F.when(hit, F.col("_src")[c]).otherwise(F.col(c)).alias(c) for c in target.columns],
        F.when(~hit, COPY).when(F.col("_known"), UPDATE).otherwise(INSERT).alias(ACTION),
    )


def count_actions(tagged: DataFrame) -> DataFrame:
    """One row of merge counters over an ``action``-tagged merge result:
    inserted, updated, deleted (always 0: merges never delete), copied,
    affected (inserted + updated + deleted) and total_rows."""
    a = F.col(ACTION)
    ins = F.count_if(a == INSERT).cast("long")
    upd = F.count_if(a == UPDATE).cast("long")
    cpy = F.count_if(a == COPY).cast("long")
    return tagged.agg(
        ins.alias("inserted"),
        upd.alias("updated"),
        F.lit(0).cast("long").alias("deleted"),
        cpy.alias("copied"),
        (ins + upd).alias("affected"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )


def write_merged(
    tagged: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    write: Callable[[DataFrame], None] | None = None,
) -> MergeCounts:
    """Write a merge result (without its ``action`` column) as a new Parquet
    table at ``path`` and return the counters, gathered by an observation
    in the same pass as the write.

    ``cluster_by`` sorts each task's rows by those columns before writing
    (a local sort, no shuffle), so every file's row groups are clustered and
    Parquet statistics let a later filter on them skip most row groups - the
    daily slice of a table read by the next stage. ``write`` replaces the way of writing."""
    obs = Observation("merge_counts")
    a = F.col(ACTION)
    observed = tagged.observe(
        obs,
        F.count_if(a == INSERT).alias("inserted"),
        F.count_if(a == UPDATE).alias("updated"),
        F.count_if(a == COPY).alias("copied"),
    ).drop(ACTION)
    if write:
        write(observed)
    else:
        if cluster_by:
            observed = observed.sortWithinPartitions(*cluster_by)
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    m = obs.get
    return MergeCounts(int(m["inserted"]), int(m["updated"]), 0, int(m["copied"]))
