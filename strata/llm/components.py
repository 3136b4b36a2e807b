"""Connected components of a large graph, with Spark shuffles and small forests inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, functions as F

from strata.session import scratch_path

_LINKS = "a long, b long"


def _saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which ends its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that reaches a smaller one over the links, and the smallest node that it reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    label, (a, b) = np.arange(len(nodes)), np.split(places, 2)
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != label[label]).any():
            label = label[label]
    below = label != np.arange(len(nodes))
    return nodes[below], nodes[label[below]]


def _forests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as a forest, which has at most one row per node of the task."""
    a = b = np.empty(0, np.int64)
    for part in parts:
        a, b = forest(*(np.concatenate([old, new.to_numpy()]) for old, new in zip((a, b), part.columns)))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (first two columns, integers) with the smallest node they reach.

    Returns ``node``, ``component`` for every node that has a link to another
    node; links of a node to itself and links with NULL are ignored.

    Tasks reduce their links to forests, so that even a node with a third of all links has one row per task before
    anything is shuffled. Each round then points every node past its parent, and
    brings all parents of a node together. It ends when nothing moves.
    """
    a, b = (F.col(name).cast("long") for name in links.columns[:2])
    trees = links.select(a.alias("a"), b.alias("b")).where("a <> b").mapInArrow(_forests, _LINKS)
    before = None
    while True:
        # A node has as many parents as tasks at most. The others are linked to the least one, which may give them a second row.
        parents = trees.groupBy("a").agg(F.array_sort(F.collect_set("b")).alias("parents"))
        merged = parents.select(F.posexplode("parents").alias("i", "b"), "a", F.col("parents")[0].alias("least"))
        first = F.col("i") == 0
        merged = merged.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"), first.alias("own"))
        seen = Observation()
        trees = _saved(merged.observe(seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")), "trees")
        after = tuple(seen.get.values())
        if after == before:  # nothing moved: every component is a star around its smallest node
            return trees.select(F.col("a").alias("node"), F.col("b").alias("component")).union(trees.select("b", F.col("b").alias("component")).distinct())
        before = after
        # Read from storage on both sides, so that the join can split the rows that point to one node. Each node has one row of its own.
        trees = trees.alias("t").join(trees.where("own").alias("p"), F.col("t.b") == F.col("p.a"), "left").select("t.a", F.coalesce("p.b", "t.b").alias("b"))
