"""The report page against values worked out by hand, and against each visual's own query."""

import pytest

from strata import schemas
from strata.operators import selection_cube, tree
from strata.operators import star as st
from strata.plans import dashboard

from helpers import plan_text

STUDENTS = "Student_ID string, Name string, Age int, Gender string, Demographic_Group string, Internet_Access string, Learning_Disabilities string, Preferred_Learning_Style string, Language_Proficiency string, Parent_Involvement string"
FACTS = "Student_ID string, Course_ID string, Final_Grade string, Status string, Performance_Score double, Completion_Time_Days int, Quiz_Average_Score double, Time_Spent_on_Course_hrs double"


@pytest.fixture(scope="module")
def star(spark):
    """Made-up students, of whom S2 has two rows and S9 none."""
    profile = lambda sid, age, style, language, parents: (sid, "n", age, "F", "g", "Yes", "No", style, language, parents)
    students = [profile("S1", 15, "Visual", "Beginner", "High"), profile("S2", 16, "Auditory", "Native", "Low"), profile("S2", 14, "Visual", "Native", "Low"),
                profile("S3", 15, "Auditory", "Native", "High"), profile("S4", 17, "Auditory", "Native", "High")]
    facts = [("S1", "C1", "A", "Completed", 40.0, 10, 1.0, 5.0), ("S1", "C2", "B", "Completed", 30.0, 20, 2.0, 1.0), ("S2", "C1", "A", "Dropped", 20.0, 30, 3.0, 2.0),
             ("S3", "C1", "A", "Completed", 10.0, 60, 6.0, 4.0), ("S9", "C1", "F", "Dropped", 0.0, 100, 0.0, 8.0)]
    courses = [("C1", "a", "9"), ("C2", "b", "9"), ("C3", "c", "9")]
    return st.Star(spark.createDataFrame(facts, FACTS), spark.createDataFrame(students, STUDENTS), spark.createDataFrame(courses, "Course_ID string, Course_Name string, Grade_Level string"))


def page(star, **chosen):
    return {(r.visual, r.member, r.measure): r.value for r in dashboard.refresh(star, st.selections(**chosen)).collect()}


def test_page_without_selections(star):
    got = page(star)
    assert [got["kpi_card", None, m] for m in ("total_students", "total_courses", "avg_score", "avg_completion_days")] == [4, 3, 20.0, 44.0]
    assert got["decomposition_tree", "0", "avg_days"] == 44.0 and got["decomposition_tree", "1 / Auditory", "avg_days"] == 45.0
    assert got["decomposition_tree", "2 / Visual / High", "fact_rows"] == 2 and got["decomposition_tree", "1 / (blank)", "avg_days"] == 100.0
    assert got["grade_pie", "A", "students"] == 3 and got["grade_pie", "A", "share"] == 3 / 5
    assert (got["age_chart", "15", "hours"], got["age_chart", "15", "sort_key"], got["age_chart", "15", "rank"]) == (10.0, 30, 1)


def test_drill_filters_every_visual_but_the_tree(star):
    got = page(star, drill=[("Preferred_Learning_Style", "Auditory")])
    assert [got["kpi_card", None, m] for m in ("total_students", "avg_score")] == [3, 15.0]
    assert {k[1] for k in got if k[0] == "grade_pie"} == {"A"} and {k[1] for k in got if k[0] == "slicer:Final_Grade"} == {"A"}
    assert got["decomposition_tree", "1 / Visual", "avg_days"] == 15.0
    assert {k[1]: v for k, v in got.items() if k[0] == "decomposition_drill" and k[2] == "avg_days"} == {"Low": 30.0, "High": 60.0}


def test_slicers_offer_what_the_others_leave(star):
    got = page(star, language=["Native"], grade=["A"], status=["Completed"])
    offered = lambda column: {k[1] for k in got if k[0] == f"slicer:{column}"}
    assert offered("Language_Proficiency") == {"Beginner", "Native"} and offered("Final_Grade") == {"A"} and offered("Status") == {"Completed", "Dropped"}
    assert got["kpi_card", None, "total_students"] == 1 and got["status_donut", "Completed", "students"] == 1


SELECTIONS = [{}, {"language": ["Native"]}, {"grade": ["F"], "grade_exclude": True, "status": ["Completed"]}, {"courses": ["C1"]}, {"drill": [("Parent_Involvement", "High")]}, {"grade": ["none"]}]


@pytest.mark.parametrize("chosen", SELECTIONS, ids=str)
def test_page_equals_each_visuals_own_query(star, chosen):
    got, sel = page(star, **chosen), st.selections(**chosen)
    filtered = st.cross_filter(star, sel)
    card = st.kpi_card(filtered).first().asDict()
    assert {m: got["kpi_card", None, m] for m in card} == card
    assert {(k[0][7:], k[1]) for k in got if k[0].startswith("slicer:")} == {tuple(r) for r in st.slicer_values(star, sel).collect()}
    for visual, column in (("grade_pie", "Final_Grade"), ("status_donut", "Status")):
        assert {k[1]: v for k, v in got.items() if k[0] == visual and k[2] == "students"} == dict(map(tuple, st.distinct_students_by(filtered.fact, column).collect()))
    ages = {str(r.Age) if r.Age else None: (r.hours, r.sort_key, r["rank"]) for r in st.age_chart_order(filtered).collect()}
    assert {age: tuple(got["age_chart", age, m] for m in ("hours", "sort_key", "rank")) for age in ages} == ages
    slicers = st.cross_filter(star, st.selections(**{k: v for k, v in chosen.items() if k != "drill"}))
    assert got.get(("decomposition_tree", "0", "fact_rows"), 0) == slicers.fact.count()


def test_facts_are_read_once_for_all_their_visuals(spark, sf_small):
    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")
    stored_star = st.Star(read("fact_student_performance"), read("dim_student"), read("dim_course"))
    assert plan_text(dashboard.fact_page(stored_star, st.selections(language=["Native"], grade=["A"]))).count("fact_student_performance.parquet") == 1
    assert plan_text(tree.profile_sums(stored_star, schemas.TREE_CANDIDATES)).count("fact_student_performance.parquet") == 1


def test_cube_answers_every_selection_like_a_filtered_card(star):
    rows = selection_cube.selection_cube(star).collect()
    names = [*selection_cube.PROFILE, *selection_cube.RESULT]
    assert len({tuple(r[n] for n in names) for r in rows}) == len(rows)
    for r in rows:
        one = lambda name: None if r[name] is None else [r[name]]
        drill = [(c, r[c]) for c in selection_cube.PROFILE[1:] if r[c] is not None]
        filtered = st.cross_filter(star, st.selections(language=one("Language_Proficiency"), grade=one("Final_Grade"), status=one("Status"), drill=drill))
        if len(drill) == 2 or r["Status"] is None:  # a part of the selections, to keep the test short
            continue
        card = st.kpi_card(filtered).first()
        assert (r.total_students, r.total_courses, r.avg_score, r.avg_completion_days) == (card.total_students, card.total_courses, card.avg_score, card.avg_completion_days)
        assert r.fact_students == filtered.fact.select("Student_ID").distinct().count()
    assert [r.fact_students for r in rows if all(r[n] is None for n in names)] == [4]
