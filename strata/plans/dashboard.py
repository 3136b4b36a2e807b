"""The whole report page under one set of selections.

The page has three slicers and five result visuals: the headline card,
the decomposition tree, the grade pie, the age column chart and the status
donut. Every fact is marked once with the selections that it meets. One aggregation over
grouping sets then answers all visuals of the facts, another those of the students, so a page reads the facts
once, and a second time only if a grade, status or course selection decides which students remain.

A visual isn't narrowed by the choice made in itself: a slicer offers the values that the other selections leave, and
the tree keeps its other nodes when one of them is drilled into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import star as st
from strata.session import stored

TREE_LEVELS = ["Preferred_Learning_Style", "Parent_Involvement"]
_STUDENT, _COURSE = schemas.STUDENT_KEY, schemas.COURSE_KEY


def _predicate(slicer: st.Slicer | None):
    return slicer.predicate() if slicer else F.lit(True)


def _grouped(rows: DataFrame, sets: dict[str, list[str]], measures: list) -> DataFrame:
    """Aggregate by several sets of columns in one pass; ``part`` names the set of each row."""
    columns = list(dict.fromkeys(c for columns in sets.values() for c in columns))
    # One bit per column, set where the column isn't grouped by.
    bits = {name: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in chosen) for name, chosen in sets.items()}
    number = F.grouping_id(*columns)
    part = reduce(lambda rest, name: F.when(number == bits[name], name).otherwise(rest), sets, F.lit(None))
    return rows.groupingSets(list(sets.values()), *columns).agg(part.alias("part"), *measures)


def fact_page(star: st.Star, sel: st.Selections) -> DataFrame:
    """All numbers that visuals take from facts, a row per ``part`` and member."""
    language, drill = _predicate(sel.language), st.path_predicate(sel.drill)
    others = [c for c in star.dim_student.columns if c != _STUDENT]
    # A repeated student passes if any of their rows does; their greatest row gives the attributes.
    students = star.dim_student.groupBy(_STUDENT).agg(
        F.max(F.struct(*others)).alias("profile"), F.max(language).alias("in_language"), F.max(language & drill).alias("in_all"))
    facts = star.fact.join(students, _STUDENT, "left").withColumns({c: F.col("profile")[c] for c in ["Age", *TREE_LEVELS]})
    if sel.courses is not None:
        chosen = star.dim_course.where(st.slicer_predicate(F.col(_COURSE), list(sel.courses)))
        facts = facts.join(chosen.select(_COURSE), _COURSE, "left_semi")
    grade, status = _predicate(sel.grade), _predicate(sel.status)
    student = F.coalesce("in_all", F.lit(not sel.student_filter_active))
    # The tree heeds the slicers and not its own drill; facts of unknown students stay as long as no slicer is set.
    tree = F.coalesce("in_language", F.lit(sel.language is None)) & grade & status
    facts = facts.withColumns({"_all": student & grade & status, "_tree": tree, "_grade": student & status, "_status": student & grade})
    kept = lambda column: F.when(F.col("_all"), F.col(column).cast("double"))
    days = F.when(F.col("_tree"), F.col("Completion_Time_Days").cast("double"))
    return _grouped(
        facts.where("_all or _tree or _grade or _status"),
        {"card": [], "grade": ["Final_Grade"], "status": ["Status"], "age": ["Age"], "style": TREE_LEVELS[:1], "involvement": TREE_LEVELS},
        [F.count_distinct(F.when(F.col("_all"), F.col(_STUDENT))).alias("students"), F.count_if("_all").alias("rows"),
         F.avg(kept("Performance_Score")).alias("avg_score"), F.avg(kept("Completion_Time_Days")).alias("avg_completion_days"),
         F.avg(kept("Quiz_Average_Score")).alias("avg_quiz_score"), F.sum(kept("Time_Spent_on_Course_hrs")).alias("hours"),
         F.avg(days).alias("avg_days"), F.count_if("_tree").alias("fact_rows"), F.max("_grade").alias("offers_grade"), F.max("_status").alias("offers_status")])


def student_page(star: st.Star, sel: st.Selections) -> DataFrame:
    """All numbers that visuals take from students, a row per ``part`` and member."""
    students = st.cross_filter(star, sel.without("language")).dim_student.withColumn("_all", _predicate(sel.language))
    chosen = lambda column: F.when(F.col("_all"), F.col(column))
    return _grouped(students, {"card": [], "language": ["Language_Proficiency"], "age": ["Age"]},
                    [F.count_distinct(chosen(_STUDENT)).alias("total_students"), F.sum(chosen("Age").cast("long")).alias("sort_key")])


def _long(df: DataFrame, visual: str, member, measures: list[str]) -> DataFrame:
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return df.select(F.lit(visual).alias("visual"), member.cast("string").alias("member"), values.alias("_m")).select("visual", "member", "_m.*")


def refresh(star: st.Star, sel: st.Selections = st.Selections()) -> DataFrame:
    """Every visual as rows of (visual, member, measure, value).

    ``sel.drill`` filters all visuals but the tree. If it names a node of the tree's first level, that node's
    children are listed as ``decomposition_drill``."""
    facts, students = stored(fact_page(star, sel), "fact-page"), stored(student_page(star, sel), "student-page")
    part = lambda page, name: page.where(F.col("part") == name)
    # One row even if the selections leave nothing.
    card, means = lambda page, *values: part(page, "card").agg(*values), ["avg_score", "avg_completion_days", "avg_quiz_score"]
    offered = lambda rows, column: rows.select(F.lit(f"slicer:{column}").alias("visual"), F.col(column).alias("member"), F.lit("available").alias("measure"), F.lit(1.0).alias("value"))
    pie = lambda name, column: st.with_rank(st.with_share(part(facts, name).where("rows > 0")), "students", column)
    ages = part(facts, "age").where("rows > 0").join(part(students, "age").select("Age", "sort_key"), "Age", "left")
    courses = st.total_courses(st.cross_filter(st.Star(star.fact, star.dim_student, star.dim_course), st.Selections(courses=sel.courses)))
    tree = facts.where("part in ('style', 'involvement') or part = 'card'").where("fact_rows > 0").withColumn(
        "level", F.expr("case part when 'card' then 0 when 'style' then 1 else 2 end"))
    name = lambda column: F.coalesce(F.col(column), F.lit("(blank)"))
    parts = [
        offered(part(students, "language"), "Language_Proficiency"),
        offered(part(facts, "grade").where("offers_grade"), "Final_Grade"),
        offered(part(facts, "status").where("offers_status"), "Status"),
        _long(card(students, F.coalesce(F.max("total_students"), F.lit(0)).alias("total_students")), "kpi_card", F.lit(None), ["total_students"]),
        _long(courses, "kpi_card", F.lit(None), ["total_courses"]),
        _long(card(facts, *[F.max(c).alias(c) for c in means]), "kpi_card", F.lit(None), means),
        _long(tree, "decomposition_tree", F.concat_ws(" / ", F.col("level").cast("string"), *[F.when(F.col("level") > i, name(c)) for i, c in enumerate(TREE_LEVELS)]), ["avg_days", "fact_rows"]),
        _long(pie("grade", "Final_Grade"), "grade_pie", F.col("Final_Grade"), ["students", "share", "rank"]),
        _long(st.with_rank(ages, "sort_key", "Age"), "age_chart", F.col("Age"), ["hours", "sort_key", "rank"]),
        _long(pie("status", "Status"), "status_donut", F.col("Status"), ["students", "share", "rank"]),
    ]
    if [c for c, _ in sel.drill] == TREE_LEVELS[:1]:
        children = part(facts, "involvement").where(st.path_predicate(sel.drill)).where("fact_rows > 0")
        parts.append(_long(children, "decomposition_drill", F.col(TREE_LEVELS[1]), ["avg_days", "fact_rows"]))
    return reduce(DataFrame.unionByName, parts)
