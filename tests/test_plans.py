"""Plan shape: built-in expressions only, no cartesian products, filters
reaching the scan, and per-key reductions aggregated before the shuffle."""

import re

import pytest

from strata.operators.dedupe import greatest_per_key
from strata.queries import cleaning as qc
from strata.queries import ingest as qi
from strata.queries import merges as qm
from strata.queries import monitoring as qmon
from strata.queries import report as qr

from helpers import plan_text

LAZY_JOBS = {
    "stale_batch_replays": qr.stale_batch_replays,
    "dimension_changes": qr.dimension_changes,
    "kpi_card_filtered": qr.kpi_card_filtered,
    "slicer_values": qr.slicer_values,
    "decomposition_tree": qr.decomposition_tree,
    "top_children": qr.top_children,
    "age_chart_order": qr.age_chart_order,
    "orphan_facts": qr.orphan_facts,
    "join_fact_student": qr.join_fact_student,
    "cleaning_funnel": qc.cleaning_funnel,
    "silver_rejects": qc.silver_rejects,
    "unparsable_dates": qc.unparsable_dates,
    "latest_valid_enrolment": qm.latest_valid_enrolment,
    "daily_load_metrics": qm.daily_load_metrics,
    "merge_conflicts": qm.merge_conflicts,
    "keyed_upsert": qm.keyed_upsert_rows,
    "csv_scan_typed": qi.csv_scan_typed,
    "csv_header_check": qi.csv_header_check,
    "course_hotspots": qmon.course_hotspots,
    "status_transitions": qmon.status_transitions,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_or_cartesian_operators(spark, sf_small, name):
    plan = plan_text(LAZY_JOBS[name](spark, sf_small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_batch_slice_filter_reaches_the_scan(spark, sf_small):
    plan = plan_text(qi.batch_slice(spark, sf_small))
    assert re.search(r"PushedFilters: \[.*EqualTo\(Processing_Date", plan)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(qr.avg_score(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("Name:" not in s and "Assignment_Scores" not in s for s in schemas)


def test_greatest_per_key_reduces_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("cast(id % 3 as string) as k", "id as v", "cast(id as string) as w")
    plan = plan_text(greatest_per_key(df, ["k"]))
    assert "Window" not in plan
    # the max is computed partially in every map task before the exchange
    assert "partial_max" in plan


def test_header_binding_does_not_shuffle_lines(spark, sf_small):
    from strata.sources import csv_files

    lines = spark.read.parquet(f"{sf_small}/file_lines.parquet")
    plan = plan_text(csv_files.bind_by_header(lines))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
