"""The report's answers to every selection a viewer can make, worked out in advance.

Students with the same profiles and the same set of results count alike in every selection. So students are first counted
by those two sets, and facts summed by profiles and result. Only these small tables are expanded into
selections; the number of rows to expand depends on the columns' values and not on the number of facts.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.star import Star

PROFILE = ["Language_Proficiency", "Preferred_Learning_Style", "Parent_Involvement"]
RESULT = ["Final_Grade", "Status"]
_MEANS = {"avg_score": "Performance_Score", "avg_completion_days": "Completion_Time_Days", "avg_quiz_score": "Quiz_Average_Score"}


def _choices(members: Column, columns: list[str]) -> Column:
    """Every selection of ``columns``, NULL for all, that one of ``members`` meets; the empty selection even without members."""
    def chosen(member: Column) -> Column:
        return F.array(*[F.struct(*[(member[c] if used else F.lit(None).cast("string")).alias(c) for c, used in zip(columns, mask)])
                         for mask in product([True, False], repeat=len(columns))])

    everything = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in columns]))
    return F.array_distinct(F.concat(everything, F.coalesce(F.flatten(F.transform(members, chosen)), F.array().cast(f"array<struct<{','.join(f'{c}:string' for c in columns)}>>"))))


def selection_cube(star: Star) -> DataFrame:
    """One row per selection of one value, or NULL for all, in each of the five slicer and tree columns, if it leaves a fact.

    Student columns filter facts through any row of the student; result columns filter students through their
    remaining facts; courses are never filtered. Returns the columns, ``total_students``, ``total_courses``, ``fact_students``
    and the means of the card over the facts left."""
    key = schemas.STUDENT_KEY
    students = star.dim_student.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(*PROFILE))).alias("profiles"))
    sums = [F.sum(F.col(c).cast("double")).alias(name) for name, c in _MEANS.items()]
    counts = [F.count(c).alias(f"n_{name}") for name, c in _MEANS.items()]
    facts = star.fact.groupBy(key, *RESULT).agg(*sums, *counts)
    results = facts.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(*RESULT))).alias("results"))

    alike = students.join(results, key, "full_outer").groupBy("profiles", "results").agg(F.count(F.lit(1)).alias("n"))
    known, has_facts = F.col("profiles").isNotNull(), F.col("results").isNotNull()
    expanded = lambda rows, results: rows.withColumn("p", F.explode(_choices(F.col("profiles"), PROFILE))).withColumn("r", F.explode(_choices(results, RESULT)))
    heads = expanded(alike, F.col("results")).groupBy("p", "r").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("total_students"), F.sum(F.when(has_facts, F.col("n")).otherwise(0)).alias("fact_students"))

    totals = [F.sum(name).alias(name) for name in [*_MEANS, *[f"n_{name}" for name in _MEANS]]]
    by_result = facts.join(students, key, "left").groupBy("profiles", *RESULT).agg(*totals)
    measures = expanded(by_result, F.array(F.struct(*RESULT))).groupBy("p", "r").agg(*totals)

    same = reduce(lambda a, b: a & b, [F.col(f"h.{side}").eqNullSafe(F.col(f"m.{side}")) for side in "pr"])
    courses = star.dim_course.agg(F.count_distinct(schemas.COURSE_KEY)).first()[0]
    return heads.alias("h").join(measures.alias("m"), same).select(
        "h.p.*", "h.r.*", F.col("total_students").cast("long"), F.lit(courses).cast("long").alias("total_courses"), F.col("fact_students").cast("long"),
        *[F.try_divide(name, f"n_{name}").alias(name) for name in _MEANS])
