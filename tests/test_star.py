import pytest

from strata.operators import star as st
from strata.operators import tree

STUDENTS = "Student_ID string, Name string, Age int, Gender string, Demographic_Group string, Internet_Access string, Learning_Disabilities string, Preferred_Learning_Style string, Language_Proficiency string, Parent_Involvement string"
COURSES = "Course_ID string, Course_Name string, Grade_Level string"
FACTS = "Student_ID string, Course_ID string, Final_Grade string, Status string, Performance_Score double, Completion_Time_Days int, Quiz_Average_Score double, Completion_Date date"


def _star(spark):
    students = spark.createDataFrame(
        [
            ("S1", "n1", 15, "F", "g", "Yes", "No", "Visual", "Beginner", "High"),
            ("S2", "n2", 16, "M", "g", "Yes", "No", "Auditory", "Advanced", "Low"),
            ("S3", "n3", 15, "F", "g", "Yes", "No", "Visual", "Beginner", "Low"),
        ],
        STUDENTS,
    )
    courses = spark.createDataFrame([("C1", "a", "9"), ("C2", "b", "9"), ("C3", "c", "9")], COURSES)
    facts = spark.createDataFrame(
        [
            ("S1", "C1", "A", "Completed", 40.0, 10, 1.0, None),
            ("S1", "C2", "B", "Completed", 30.0, 20, 2.0, None),
            ("S2", "C1", "A", "Dropped", 20.0, 30, 3.0, None),
        ],
        FACTS,
    )
    return st.Star(facts, students, courses)


# (selection, total students, total courses, average score)
DIRECTION_CASES = [
    ("none", {}, 3, 3, 30.0),
    ("grade is B", {"grade": ["B"]}, 1, 3, 30.0),
    ("language is Beginner", {"language": ["Beginner"]}, 2, 3, 35.0),
    ("course is C2", {"courses": ["C2"]}, 1, 1, 30.0),
    ("grade B and language Advanced", {"grade": ["B"], "language": ["Advanced"]}, 0, 3, None),
]


@pytest.mark.parametrize("name,sel,students,courses,score", DIRECTION_CASES, ids=[c[0] for c in DIRECTION_CASES])
def test_filter_directions(spark, name, sel, students, courses, score):
    filtered = st.cross_filter(_star(spark), st.selections(**sel))
    card = st.kpi_card(filtered).first()
    assert card["total_students"] == students
    assert card["total_courses"] == courses
    assert card["avg_score"] == score


def test_students_by_grade_shares(spark):
    by = st.with_rank(st.with_share(st.distinct_students_by(_star(spark).fact, "Final_Grade")), "students", "Final_Grade")
    got = {r["Final_Grade"]: (r["students"], round(r["share"], 6), r["rank"]) for r in by.collect()}
    assert got == {"A": (2, round(2 / 3, 6), 1), "B": (1, round(1 / 3, 6), 2)}


def test_inverted_slicer_keeps_nulls(spark):
    df = spark.createDataFrame([("A",), ("F",), (None,)], "Final_Grade string")
    kept = st.slicer_filter(df, "Final_Grade", ["F"], exclude=True)
    assert sorted(r[0] or "" for r in kept.collect()) == ["", "A"]
    assert st.slicer_filter(df, "Final_Grade", [], exclude=True).count() == 3
    assert st.slicer_filter(df, "Final_Grade", ["F"]).count() == 1


def test_dimension_lookup_never_multiplies_facts(spark):
    s = _star(spark)
    students = s.dim_student.unionByName(s.dim_student)  # every student twice
    joined = st.join_fact_student(s.fact, students)
    assert joined.count() == s.fact.count()


def test_max_split_path_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    cands = ["Preferred_Learning_Style", "Parent_Involvement", "Gender"]
    students = [
        (f"S{i}", "n", 15, rng.choice(["F", "M"]), "g", "Yes", "No", rng.choice(["Visual", "Auditory"]), "x", rng.choice(["High", "Low", None]))
        for i in range(12)
    ]
    facts = [(f"S{rng.randrange(14)}", "C1", "A", "Completed", 1.0, rng.randrange(100), 1.0, None) for _ in range(60)]
    s = st.Star(spark.createDataFrame(facts, FACTS), spark.createDataFrame(students, STUDENTS), spark.createDataFrame([], COURSES))
    steps = tree.max_split_path(s, cands)

    attrs = {r[0]: dict(zip(["Gender", "Preferred_Learning_Style", "Parent_Involvement"], [r[3], r[7], r[9]])) for r in students}
    rows = [(attrs.get(f[0], {}), f[5]) for f in facts]
    free, expect = list(cands), []
    while free and rows:
        best = None
        for c, m in sorted({(c, a.get(c)) for a, _ in rows for c in free if a.get(c) is not None}):
            vals = [d for a, d in rows if a.get(c) == m]
            key = (-sum(vals) / len(vals), c, m)
            if best is None or key < best[0]:
                best = (key, c, m, len(vals))
        if best is None:
            break
        expect.append((best[1], best[2], best[3]))
        rows = [(a, d) for a, d in rows if a.get(best[1]) == best[2]]
        free.remove(best[1])
    assert [(x["column"], x["member"], x["fact_rows"]) for x in steps] == expect


def test_decomposition_levels_are_weighted_by_rows(spark):
    t = tree.decomposition_tree(_star(spark), ["Preferred_Learning_Style", "Parent_Involvement"])
    root = [r for r in t.collect() if r["level"] == 0][0]
    assert root["avg_days"] == 20.0 and root["fact_rows"] == 3


def test_approximate_distinct_students_within_two_percent(spark, data_root):
    import os

    fact = spark.read.parquet(os.path.join(data_root, "sf0.01", "fact_student_performance.parquet"))
    exact = {r["Status"]: r["students"] for r in st.distinct_students_by(fact, "Status").collect()}
    approx = {r["Status"]: r["students"] for r in st.approx_distinct_students_by(fact, "Status").collect()}
    assert set(exact) == set(approx)
    for status, n in exact.items():
        assert abs(approx[status] - n) <= max(1, 0.02 * n), status


def _python_split_path(students, facts, cands):
    """Greedy best split over plain rows: students reduced to the greatest
    row per id (NULLs lowest), unknown students with no attributes."""
    best_row = {}
    for r in students:
        key = tuple((v is not None, v) for v in r[1:])
        if r[0] not in best_row or key > best_row[r[0]][0]:
            best_row[r[0]] = (key, r)
    attrs = {sid: dict(zip(STUDENT_ATTRS, row[1:])) for sid, (_, row) in best_row.items()}
    rows = [(attrs.get(sid, {}), days) for sid, days in facts]
    free, out = list(cands), []
    while free and rows:
        best = None
        members = {(c, a.get(c)) for a, _ in rows for c in free if a.get(c) is not None}
        for c, m in members:
            vals = [d for a, d in rows if a.get(c) == m]
            key = (-sum(vals) / len(vals), c, m)
            if best is None or key < best[0]:
                best = (key, c, m, len(vals))
        if best is None:
            break
        out.append((best[1], best[2], best[3]))
        rows = [(a, d) for a, d in rows if a.get(best[1]) == best[2]]
        free.remove(best[1])
    return out


STUDENT_ATTRS = ["Name", "Age", "Gender", "Demographic_Group", "Internet_Access", "Learning_Disabilities",
                 "Preferred_Learning_Style", "Language_Proficiency", "Parent_Involvement"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_max_split_path_on_the_tables(spark, data_root, folder):
    import os

    from strata import schemas

    root = os.path.join(data_root, folder)
    fact = spark.read.parquet(f"{root}/fact_student_performance.parquet")
    dim = spark.read.parquet(f"{root}/dim_student.parquet").select(*schemas.STUDENT_COLUMNS)
    steps = tree.max_split_path(st.Star(fact, dim, spark.createDataFrame([], COURSES)), schemas.TREE_CANDIDATES)
    expected = _python_split_path(
        [tuple(r) for r in dim.collect()],
        [(r[0], r[1]) for r in fact.select("Student_ID", "Completion_Time_Days").collect()],
        schemas.TREE_CANDIDATES,
    )
    assert [(s["column"], s["member"], s["fact_rows"]) for s in steps] == expected
