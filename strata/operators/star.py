"""The gold star as the report sees it: slicers, filter directions across
the two relationships, and the report's measures.

Relationships: fact -> dim_course on Course_ID (single direction: a course
filter restricts facts, facts never restrict courses) and fact ->
dim_student on Student_ID (both directions: a student filter restricts
facts, and a fact filter restricts students). Filters are applied as
semi-joins, so a dimension row never multiplies a fact, and each measure is
aggregated on its own table.

Joins are left to the optimizer: the dimensions grow with the data (only
the course list is small), so nothing is forced into a broadcast; adaptive
execution converts a join to a broadcast when the measured side is small
and splits skewed partitions (a hot course, a pile of orphan facts) on
the fact side.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators.dedupe import greatest_per_key


@dataclass(frozen=True)
class Slicer:
    """A multi-select on one column: keep listed values, or with
    ``exclude`` keep everything else including NULL."""

    column: str
    values: tuple = ()
    exclude: bool = False

    def predicate(self) -> Column:
        return slicer_predicate(F.col(self.column), list(self.values), self.exclude)


@dataclass(frozen=True)
class Selections:
    """The report's selections: the language slicer (on students), the
    grade and status slicers (on facts), an optional course selection and a
    drill path of (student column, value) pairs."""

    language: Slicer | None = None
    grade: Slicer | None = None
    status: Slicer | None = None
    courses: tuple | None = None
    drill: tuple = field(default_factory=tuple)

    def without(self, name: str) -> "Selections":
        return replace(self, **{name: None})

    @property
    def fact_filter_active(self) -> bool:
        return self.grade is not None or self.status is not None or self.courses is not None

    @property
    def student_filter_active(self) -> bool:
        return self.language is not None or bool(self.drill)


def selections(
    language=None,
    language_exclude=False,
    grade=None,
    grade_exclude=False,
    status=None,
    status_exclude=False,
    courses=None,
    drill=(),
) -> Selections:
    """Build ``Selections`` from plain lists (``None`` means no filter)."""

    def mk(col, values, exclude):
        return None if values is None else Slicer(col, tuple(values), exclude)

    return Selections(
        language=mk("Language_Proficiency", language, language_exclude),
        grade=mk("Final_Grade", grade, grade_exclude),
        status=mk("Status", status, status_exclude),
        courses=None if courses is None else tuple(courses),
        drill=tuple(drill),
    )


def slicer_predicate(col: Column, values: list, exclude: bool = False) -> Column:
    """``col IN values``; inverted, ``col NOT IN values`` keeping NULLs."""
    if exclude:
        if not values:
            return F.lit(True)
        return ~F.coalesce(col.isin(values), F.lit(False))
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(values), F.lit(False))


def slicer_filter(df: DataFrame, col: str, values: list, exclude: bool = False) -> DataFrame:
    """Rows kept by a multi-select slicer on ``col``."""
    return df.where(slicer_predicate(F.col(col), values, exclude))


def path_predicate(path) -> Column:
    """AND of ``column <=> value`` over a drill path (NULL matches NULL only)."""
    pred = F.lit(True)
    for col, value in path:
        pred = pred & F.col(col).eqNullSafe(F.lit(value))
    return pred


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    dim_student: DataFrame
    dim_course: DataFrame


def filter_dim_to_fact(fact: DataFrame, dim: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Facts having at least one ``dim`` row with the same ``key`` that
    satisfies ``predicate``; facts never multiply, orphans are dropped."""
    return fact.join(dim.where(predicate).select(key), key, "left_semi")


def filter_fact_to_dim(dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Dimension rows (repeats kept) whose ``key`` has at least one fact."""
    return dim.join(fact.select(key), key, "left_semi")


def cross_filter(star: Star, sel: Selections) -> Star:
    """Apply every selection with the report's filter directions:

    * student slicers and the drill path filter students, then facts by semi-join;
    * the course selection filters courses, then facts by semi-join;
    * fact slicers filter facts;
    * when any fact or course filter is active, students are restricted to
      those with a remaining fact;
    * courses are never restricted by facts."""
    students = star.dim_student
    for s in (sel.language,):
        if s is not None:
            students = students.where(s.predicate())
    if sel.drill:
        students = students.where(path_predicate(sel.drill))
    courses = star.dim_course
    if sel.courses is not None:
        courses = courses.where(slicer_predicate(F.col(schemas.COURSE_KEY), list(sel.courses)))
    fact = star.fact
    for s in (sel.grade, sel.status):
        if s is not None:
            fact = fact.where(s.predicate())
    if sel.student_filter_active:
        fact = fact.join(students.select(schemas.STUDENT_KEY), schemas.STUDENT_KEY, "left_semi")
    if sel.courses is not None:
        fact = fact.join(courses.select(schemas.COURSE_KEY), schemas.COURSE_KEY, "left_semi")
    if sel.fact_filter_active:
        students = filter_fact_to_dim(students, fact, schemas.STUDENT_KEY)
    return Star(fact, students, courses)


def table_sizes(star: Star) -> DataFrame:
    """Row counts of the three (filtered) tables: table_name, rows."""
    parts = [
        star.fact.agg(F.lit("fact_student_performance").alias("table_name"), F.count(F.lit(1)).alias("rows")),
        star.dim_student.agg(F.lit("dim_student").alias("table_name"), F.count(F.lit(1)).alias("rows")),
        star.dim_course.agg(F.lit("dim_course").alias("table_name"), F.count(F.lit(1)).alias("rows")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", F.col("rows").cast("long"))


# -- dimension lookups --------------------------------------------------------


def unique_dimension(dim: DataFrame, key: str) -> DataFrame:
    """One row per key: the greatest by the other columns in schema order,
    NULLs lowest (the first when sorted descending, NULLs last)."""
    return greatest_per_key(dim, [key])


def join_fact_course(fact: DataFrame, dim_course: DataFrame) -> DataFrame:
    """Each fact row with its course's name and grade level (NULL for an
    unknown course). The course list is made unique first, so no fact row
    is dropped or multiplied."""
    courses = unique_dimension(dim_course, schemas.COURSE_KEY)
    return fact.join(courses, schemas.COURSE_KEY, "left").select(
        *fact.columns, *[c for c in schemas.COURSE_COLUMNS if c != schemas.COURSE_KEY]
    )


def join_fact_student(fact: DataFrame, dim_student: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Each fact row with its student's attributes (NULL for an unknown
    student), the student list made unique first."""
    attrs = attributes if attributes is not None else [c for c in schemas.STUDENT_COLUMNS if c != schemas.STUDENT_KEY]
    students = unique_dimension(dim_student, schemas.STUDENT_KEY).select(schemas.STUDENT_KEY, *attrs)
    return fact.join(students, schemas.STUDENT_KEY, "left").select(*fact.columns, *attrs)


# -- measures -----------------------------------------------------------------


def _one_row(parts: list[tuple[str, DataFrame, T.DataType]]) -> DataFrame:
    """Combine single-row, single-column aggregates into one row without a
    cartesian product: the rows are stacked, each in its own column, and
    folded with one global aggregate."""
    names = [n for n, _, _ in parts]
    stacked = None
    for name, frame, dtype in parts:
        row = frame.select(*[(F.col(name) if n == name else F.lit(None)).cast(t).alias(n) for n, _, t in parts])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def total_students(star: Star) -> DataFrame:
    return star.dim_student.agg(F.count_distinct(schemas.STUDENT_KEY).cast("long").alias("total_students"))


def total_courses(star: Star) -> DataFrame:
    return star.dim_course.agg(F.count_distinct(schemas.COURSE_KEY).cast("long").alias("total_courses"))


def fact_mean(star: Star, col: str, name: str, where: Column | None = None) -> DataFrame:
    fact = star.fact if where is None else star.fact.where(where)
    return fact.agg(F.avg(F.col(col).cast("double")).alias(name))


def avg_score(star: Star) -> DataFrame:
    return fact_mean(star, "Performance_Score", "avg_score")


def avg_completion_days(star: Star, exclude_open: bool = False) -> DataFrame:
    """Mean Completion_Time_Days; open enrolments (ending 9999-12-31) are
    included unless ``exclude_open``."""
    where = None
    if exclude_open:
        where = F.col("Completion_Date") != F.lit(schemas.OPEN_END_ISO).cast("date")
    return fact_mean(star, "Completion_Time_Days", "avg_completion_days", where)


def avg_quiz_score(star: Star) -> DataFrame:
    return fact_mean(star, "Quiz_Average_Score", "avg_quiz_score")


def kpi_card(star: Star) -> DataFrame:
    """The headline card as one row: total_students, total_courses,
    avg_score, avg_completion_days, avg_quiz_score - each from its own table."""
    return _one_row(
        [
            ("total_students", total_students(star), T.LongType()),
            ("total_courses", total_courses(star), T.LongType()),
            ("avg_score", avg_score(star), T.DoubleType()),
            ("avg_completion_days", avg_completion_days(star), T.DoubleType()),
            ("avg_quiz_score", avg_quiz_score(star), T.DoubleType()),
        ]
    )


def distinct_students_by(fact: DataFrame, col: str) -> DataFrame:
    """Distinct Student_ID per value of ``col`` (a student in several groups
    counts in each). Planned as an aggregation by (col, student) first, so
    a dominant group is spread over the shuffle."""
    return fact.groupBy(col).agg(F.count_distinct(schemas.STUDENT_KEY).cast("long").alias("students"))


def approx_distinct_students_by(fact: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """As ``distinct_students_by`` with a HyperLogLog++ sketch (relative
    standard deviation ``rsd``): constant memory per group."""
    return fact.groupBy(col).agg(F.approx_count_distinct(schemas.STUDENT_KEY, rsd).cast("long").alias("students"))


def with_share(df: DataFrame, value: str = "students") -> DataFrame:
    """Add ``share``: the value over the sum of all rows' values (NULL when
    the total is 0). The input is an already aggregated, small result."""
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return df.withColumn("share", F.try_divide(F.col(value).cast("double"), total.cast("double")))


def with_rank(df: DataFrame, measure: str, category: str, name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank``: largest ``measure`` first, ties by category
    ascending with NULLs last. The input is an aggregated, small result."""
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(category).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def default_summaries(fact: DataFrame, by: list[str]) -> DataFrame:
    """Sum of the 14 additive fact columns per ``by`` (integer sums 64-bit)."""
    aggs = []
    for c in schemas.ADDITIVE_FACT_COLUMNS:
        dtype = fact.schema[c].dataType
        if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
            aggs.append(F.sum(F.col(c).cast("long")).alias(c))
        else:
            aggs.append(F.sum(F.col(c).cast("double")).alias(c))
    return fact.groupBy(*by).agg(*aggs)


def slicer_values(star: Star, sel: Selections) -> DataFrame:
    """Values each of the three slicers offers (slicer, value), each
    narrowed by the other slicers' selections only; NULL appears once."""
    parts = []
    for name, column, table in (
        ("language", "Language_Proficiency", "dim_student"),
        ("grade", "Final_Grade", "fact"),
        ("status", "Status", "fact"),
    ):
        narrowed = cross_filter(star, sel.without(name))
        source = narrowed.dim_student if table == "dim_student" else narrowed.fact
        parts.append(
            source.select(F.lit(column).alias("slicer"), F.col(column).cast("string").alias("value")).distinct()
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def time_spent_by_age(star: Star) -> DataFrame:
    """Sum of Time_Spent_on_Course_hrs per student Age (facts of unknown
    students under a NULL age)."""
    joined = join_fact_student(star.fact, star.dim_student, ["Age"])
    return joined.groupBy("Age").agg(F.sum(F.col("Time_Spent_on_Course_hrs").cast("double")).alias("hours"))


def age_chart_order(star: Star) -> DataFrame:
    """The age chart with its sort measure: ``sort_key`` is the sum of Age
    over all student rows of that age (repeats included), and ``rank`` is 1
    for the greatest, ties by Age ascending, NULLs last."""
    chart = time_spent_by_age(star)
    sort_key = star.dim_student.where(F.col("Age").isNotNull()).groupBy("Age").agg(
        F.sum(F.col("Age").cast("long")).alias("sort_key")
    )
    ordered = chart.join(sort_key, "Age", "left").select("Age", "hours", "sort_key")
    return with_rank(ordered, "sort_key", "Age")
