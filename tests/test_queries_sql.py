"""Each job with a SQL statement of its result is compared with DuckDB
running that statement over the same tables."""

import datetime as dt
import math

import pytest

from strata.queries import cleaning as qc
from strata.queries import enrolments as qe
from strata.queries import ingest as qi
from strata.queries import jobs as qj
from strata.queries import merges as qm
from strata.queries import monitoring as qmon
from strata.queries import report as qr
from strata.queries import streams as qs
from strata.queries.common import sample_selection

PAIRS = {
    "row_count": (qr.row_count, qr.ROW_COUNTS_SQL),
    "null_key_pileup": (qr.null_key_pileup, qr.NULL_KEY_PILEUP_SQL),
    "stale_batch_replays": (qr.stale_batch_replays, qr.STALE_REPLAYS_SQL),
    "orphan_facts": (qr.orphan_facts, qr.ORPHAN_FACTS_SQL),
    "dimension_changes": (qr.dimension_changes, qr.DIMENSION_CHANGES_SQL),
    "preview": (qr.preview, qr.PREVIEW_SQL),
    "default_summaries": (qr.default_summaries, qr.STATUS_SUMMARIES_SQL),
    "join_fact_course": (qr.join_fact_course, qr.FACTS_WITH_COURSE_SQL),
    "join_fact_student": (qr.join_fact_student, qr.FACTS_WITH_STUDENT_SQL),
    "stamp_batch_date": (qi.stamp_batch_date, qi.STAMPED_BRONZE_SQL),
    "batch_slice": (qi.batch_slice, qi.LATEST_BRONZE_SLICE_SQL),
    "drop_exact_duplicates": (qc.drop_exact_duplicates, qc.DISTINCT_BRONZE_ROWS_SQL),
    "drop_missing_required": (qc.drop_missing_required, qc.BRONZE_WITH_REQUIRED_SQL),
    "fill_defaults": (qc.fill_defaults, qc.FILLED_BRONZE_SQL),
    "fill_open_end_date": (qc.fill_open_end_date, qc.OPEN_END_FILLED_SQL),
    "parse_enrolment_dates": (qc.parse_enrolment_dates, qc.PARSED_DATES_SQL),
    "date_order_filter": (qc.date_order_filter, qc.ORDERED_DATES_SQL),
    "duration_days": (qc.duration_days, qc.DURATIONS_SQL),
    "weighted_score": (qc.weighted_score, qc.WEIGHTED_SCORES_SQL),
    "completion_label": (qc.completion_label, qc.COMPLETION_LABELS_SQL),
    "coerce_batch_date": (qi.coerce_batch_date_loads, qi.LATEST_AUDIT_DATE_SQL),
    "enforce_not_null": (qc.enforce_not_null, qc.SILVER_AS_STORED_SQL),
    "unparsable_dates": (qc.unparsable_dates, qc.UNPARSABLE_DATES_SQL),
    "cleaning_funnel": (qc.cleaning_funnel, qc.CLEANING_FUNNEL_SQL),
    "project_dim_student": (qj.project_dim_student, qj.SILVER_STUDENT_COLUMNS_SQL),
    "project_dim_course": (qj.project_dim_course, qj.SILVER_COURSE_COLUMNS_SQL),
    "project_fact": (qj.project_fact, qj.SILVER_FACT_COLUMNS_SQL),
    "dedupe_dimension": (qm.dedupe_dimension, qm.UNIQUE_STUDENTS_SQL),
    "withdraw_files": (qe.withdraw_files, qe.RESTORED_ENROLMENTS_SQL),
    "slicer_filter": (qr.slicer_filter, qr.GRADE_SLICED_FACTS_SQL),
    "drill_path_filter": (qr.drill_path_filter, qr.AUDITORY_FACTS_SQL),
    "filter_dim_to_fact": (qr.filter_dim_to_fact, qr.LANGUAGE_FILTERED_FACTS_SQL),
    "filter_fact_to_student": (qr.filter_fact_to_student, qr.TOP_GRADE_STUDENTS_SQL),
    "cross_filter": (qr.cross_filter, qr.CROSS_FILTERED_SIZES_SQL),
    "slicer_values": (qr.slicer_values, qr.SLICER_VALUES_SQL),
    "total_students": (qr.total_students, qr.TOTAL_STUDENTS_SQL),
    "total_courses": (qr.total_courses, qr.TOTAL_COURSES_SQL),
    "avg_score": (qr.avg_score, qr.AVG_SCORE_SQL),
    "avg_completion_days": (qr.avg_completion_days, qr.AVG_COMPLETION_DAYS_SQL),
    "merge_conflicts": (qm.merge_conflicts, qm.MERGE_CONFLICTS_SQL),
    "latest_load_audit": (qm.latest_load_audit, qm.LATEST_LOADS_SQL),
    "metric_lookup": (qm.metric_lookup, qm.LOAD_COUNTS_SQL),
    "partition_scan": (qi.partition_scan, qi.LATEST_LANDED_DAY_SQL),
    "table_scan": (qi.table_scan_bronze, qi.BRONZE_AS_STORED_SQL),
    "read_or_create": (qi.read_or_create_bronze, qi.BRONZE_AS_STORED_SQL),
    "create_gold_tables": (qi.create_gold_tables, qi.GOLD_TABLE_SIZES_SQL),
    "model_import": (qi.model_import_fact, qi.IMPORTED_FACT_SQL),
    "min_rows_gate": (qi.min_rows_gate, qi.FILE_DATA_ROWS_SQL),
    "time_spent_by_age": (qr.time_spent_by_age, qr.HOURS_BY_AGE_SQL),
    "age_chart_order": (qr.age_chart_order, qr.AGE_CHART_ORDER_SQL),
    "decomposition_tree": (qr.decomposition_tree, qr.DECOMPOSITION_TREE_SQL),
    "decomposition_drill": (qr.decomposition_drill, qr.DECOMPOSITION_DRILL_SQL),
    "top_children": (qr.top_children, qr.TOP_CHILDREN_SQL),
    "max_split": (qr.max_split, qr.MAX_SPLIT_SQL),
    "avg_quiz_score": (qr.avg_quiz_score, qr.AVG_QUIZ_SCORE_SQL),
    "avg_completion_days_closed": (qr.avg_completion_days_closed, qr.AVG_CLOSED_DAYS_SQL),
    "kpi_card": (qr.kpi_card, qr.KPI_CARD_SQL),
    "kpi_card_filtered": (qr.kpi_card_filtered, qr.KPI_CARD_FILTERED_SQL),
    "students_by_grade": (qr.students_by_grade, qr.STUDENTS_BY_GRADE_SQL),
    "students_by_status": (qr.students_by_status, qr.STUDENTS_BY_STATUS_SQL),
    "percent_of_total": (qr.percent_of_total, qr.STATUS_SHARES_SQL),
    "grade_pie_shares": (qr.grade_pie_shares, qr.GRADE_PIE_SQL),
    "status_donut_shares": (qr.status_donut_shares, qr.STATUS_DONUT_SQL),
    "order_by_measure": (qr.order_by_measure, qr.STYLE_RANKING_SQL),
    "keyed_upsert": (qm.keyed_upsert_rows, qm.BRONZE_MERGE_ACTIONS_SQL),
    "upsert_bronze": (qm.upsert_bronze, qm.NEW_BRONZE_SQL),
    "landing_to_bronze": (qm.landing_to_bronze, qm.NEW_BRONZE_SQL),
    "merge_metrics": (qm.merge_metrics, qm.BRONZE_MERGE_COUNTS_SQL),
    "upsert_silver": (qm.upsert_silver, qm.NEW_SILVER_FROM_FEED_SQL),
    "bronze_to_silver": (qm.bronze_to_silver, qm.NEW_SILVER_FROM_BRONZE_SQL),
    "upsert_fact": (qm.upsert_fact, qm.LATEST_FACT_SQL),
    "silver_to_gold": (qm.silver_to_gold, qm.LATEST_FACT_SQL),
    "upsert_dim_student": (qm.upsert_dim_student, qm.NEW_DIM_STUDENT_SQL),
    "upsert_dim_course": (qm.upsert_dim_course, qm.NEW_DIM_COURSE_SQL),
    "latest_valid_enrolment": (qm.latest_valid_enrolment, qm.LATEST_VALID_ROWS_SQL),
    "silver_rejects": (qc.silver_rejects, qc.QUARANTINE_SQL),
    "csv_header_check": (qi.csv_header_check, qi.HEADER_CHECK_SQL),
    "late_arrivals_by_source": (qmon.late_arrivals_by_source, qmon.LATE_ARRIVALS_SQL),
    "course_hotspots": (qmon.course_hotspots, qmon.COURSE_HOTSPOTS_SQL),
    "completion_curves": (qe.completion_curves, qe.COMPLETION_CURVES_SQL),
    "feed_row_fates": (qe.feed_row_fates, qe.ROW_FATES_SQL),
    "rebuild_gold": (qe.rebuild_gold, qe.GOLD_DRIFT_SQL),
    "silver_drift": (qe.silver_drift, qe.SILVER_DRIFT_SQL),
    "student_history": (qe.student_history, qe.STUDENT_HISTORY_SQL),
    "unify_split_ids": (qe.unify_split_ids, qe.UNIFIED_FACT_SQL),
    "stream_landing_files": (qs.stream_landing_files, qs.STREAMED_BRONZE_SQL),
    "stream_daily_status_counts": (qs.stream_daily_status_counts, qs.STATUS_COUNTS_SQL),
    "status_transitions": (qmon.status_transitions, qmon.STATUS_TRANSITIONS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _bag(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _check(spark, folder, con, name):
    job, sql = PAIRS[name]
    df = job(spark, folder)
    result = con.execute(sql)
    assert list(df.columns) == [d[0] for d in result.description]
    assert _bag(df.collect()) == _bag(result.fetchall())


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql(spark, sf_small, duck, name):
    _check(spark, sf_small, duck, name)


def test_course_scorecard_and_any_other_statement(spark, sf_small, duck):
    key = lambda row: str(row[0])
    got = sorted(map(tuple, qe.view_sql(spark, sf_small).collect()), key=key)
    want = sorted(duck.execute(qe.COURSE_SCORECARD_SQL).fetchall(), key=key)
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want])
    assert qe.view_sql(spark, sf_small, "SELECT count(*) AS n FROM dim_student").first()["n"] > 0


SELECTABLE = [name for name, (_, sql) in PAIRS.items() if qr.WHOLE_STAR_CTES in sql]


@pytest.mark.parametrize("name", sorted(SELECTABLE))
def test_job_under_a_selection_matches_its_sql(spark, sf_small, duck, name):
    job, sql = PAIRS[name]
    assert _bag(job(spark, sf_small, selection=sample_selection()).collect()) == _bag(duck.execute(qr.under_sample_selection(sql)).fetchall())


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    import os

    import duckdb

    con = duckdb.connect()
    for f in os.listdir(odd_root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{odd_root}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    _check(spark, odd_root, odd_duck, name)
