"""The decomposition tree: a measure broken down level by level over
student attributes, with drill-down, the top children the tree shows and
the greedy "highest value" split.

The facts are joined to their students once and reduced to sums and row counts per combination of
attributes (``profile_sums``). Every level, node and split is read from that table: means are quotients of
sums, never averages of averages, and the table grows with the attributes' values and not with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators.star import Star, path_predicate, unique_dimension, with_rank
from strata.session import stored

MEASURE = "Completion_Time_Days"


def profile_sums(star: Star, attributes: list[str], measure: str = MEASURE) -> DataFrame:
    """One row per combination of student ``attributes``: ``known`` (facts of students missing from the
    dimension have NULL attributes), ``total`` and ``measured`` (sum and count of the measure) and ``fact_rows``."""
    students = unique_dimension(star.dim_student, schemas.STUDENT_KEY).select(schemas.STUDENT_KEY, *attributes, F.lit(True).alias("known"))
    whole = isinstance(star.fact.schema[measure].dataType, T.IntegralType)
    value = F.col(measure).cast("long" if whole else "double")
    return (
        star.fact.select(schemas.STUDENT_KEY, measure)
        .join(students, schemas.STUDENT_KEY, "left")
        .groupBy(F.coalesce("known", F.lit(False)).alias("known"), *attributes)
        .agg(F.sum(value).alias("total"), F.count(value).alias("measured"), F.count(F.lit(1)).alias("fact_rows"))
    )


def _measures() -> list:
    return [F.try_divide(F.sum("total"), F.sum("measured")).cast("double").alias("avg_days"), F.sum("fact_rows").cast("long").alias("fact_rows")]


def tree_levels(sums: DataFrame, levels: list[str]) -> DataFrame:
    """Mean measure at every prefix of ``levels``: ``level`` 0 is the
    whole fact, level ``i`` groups by the first ``i`` attributes. A NULL
    attribute is its own member; rollup NULLs are told apart by ``level``.
    Also ``fact_rows`` behind each value."""
    # grouping_id has one bit per level, set when that level is rolled up.
    level = F.lit(len(levels)) - F.bit_count(F.grouping_id(*levels))
    return sums.rollup(*levels).agg(*_measures(), level.cast("int").alias("level")).select("level", *levels, "avg_days", "fact_rows")


def node_children(sums: DataFrame, path, split: str) -> DataFrame:
    """Children of one tree node: facts whose (known) student matches every
    (column, value) of ``path``, grouped by the student's ``split`` value."""
    return sums.where(F.col("known") & path_predicate(path)).groupBy(split).agg(*_measures())


def best_split(sums: DataFrame, candidates: list[str], path=()) -> DataFrame:
    """The candidate column that ``path`` doesn't use, and its non-NULL member, with the greatest mean
    measure among facts under ``path``; ties by column, then member.
    One row (column, member, avg_days, fact_rows), none when no fact matches."""
    used = {c for c, _ in path}
    free = [c for c in candidates if c not in used]
    node = sums.where(path_predicate(path))
    if not free:
        node, free = node.limit(0), candidates[:1]
    members = node.select("total", "measured", "fact_rows", *[F.col(c).cast("string").alias(c) for c in free]).unpivot(
        ["total", "measured", "fact_rows"], free, "column", "member"
    )
    splits = members.where(F.col("member").isNotNull()).groupBy("column", "member").agg(*_measures())
    return splits.orderBy(F.col("avg_days").desc_nulls_last(), "column", "member").limit(1)


def decomposition_tree(star: Star, levels: list[str], measure: str = MEASURE) -> DataFrame:
    """``tree_levels`` of a star."""
    return tree_levels(profile_sums(star, levels, measure), levels)


def decomposition_drill(star: Star, path, split: str, measure: str = MEASURE) -> DataFrame:
    """``node_children`` of a star."""
    return node_children(profile_sums(star, list(dict.fromkeys([*[c for c, _ in path], split])), measure), path, split)


def top_children(tree: DataFrame, levels: list[str], n: int = 3) -> DataFrame:
    """The ``n`` children with the greatest ``avg_days`` under each parent,
    ties by member ascending, NULLs last: level, parent, member, avg_days,
    position. The input is the (small) aggregated tree."""
    parts = []
    for i in range(1, len(levels) + 1):
        member = levels[i - 1]
        parent = F.col(levels[i - 2]) if i > 1 else F.lit(None).cast("string")
        rows = tree.where(F.col("level") == i).select(
            F.lit(i).cast("int").alias("level"),
            parent.cast("string").alias("parent"),
            F.col(member).cast("string").alias("member"),
            "avg_days",
        )
        parts.append(rows)
    nodes = parts[0]
    for p in parts[1:]:
        nodes = nodes.unionByName(p)
    w = Window.partitionBy("level", "parent").orderBy(F.col("avg_days").desc_nulls_last(), F.col("member").asc_nulls_last())
    return nodes.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


def max_split(star: Star, candidates: list[str], path=(), measure: str = MEASURE) -> DataFrame:
    """``best_split`` of a star."""
    return best_split(profile_sums(star, list(dict.fromkeys([*[c for c, _ in path], *candidates])), measure), candidates, path)


def max_split_path(star: Star, candidates: list[str], measure: str = MEASURE) -> list[dict]:
    """Greedy drill path: take the best split, descend into it, and repeat
    until every candidate is used or no fact remains. The facts are read once, for
    the stored sums that every step reads. Returns one dict per step."""
    sums = stored(profile_sums(star, candidates, measure), "profile-sums")
    sums = sums.withColumns({c: F.col(c).cast("string") for c in candidates})
    steps: list[dict] = []
    while len(steps) < len(candidates):
        best = best_split(sums, candidates, [(s["column"], s["member"]) for s in steps]).first()
        if best is None:
            break
        steps.append({"step": len(steps) + 1} | best.asDict())
    return steps


def order_by_measure(star: Star, category: str, measure: str = MEASURE) -> DataFrame:
    """Mean ``measure`` per student ``category`` with ``rank`` 1 for the
    largest, ties by category ascending, NULLs last."""
    means = profile_sums(star, [category], measure).groupBy(category).agg(*_measures())
    return with_rank(means.drop("fact_rows"), "avg_days", category)
