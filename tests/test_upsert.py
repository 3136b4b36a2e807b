import pytest
from strata.operators.upsert import MergeConflictError, count_actions, keyed_upsert, write_merged

from helpers import plan_text, sorted_rows

KV = "k string, v string"


def _merge(spark, target, source, **kw):
    t = spark.createDataFrame(target, KV)
    s = spark.createDataFrame(source, KV)
    return keyed_upsert(t, s, ["k"], **kw)


def _counts(df):
    c = count_actions(df).first()
    return c["inserted"], c["updated"], c["copied"]


CASES = [
    ("first load", [], [("1", "a")], [("1", "a")], (1, 0, 0)),
    ("mixed", [("1", "a"), ("2", "b")], [("2", "x"), ("3", "y")], [("1", "a"), ("2", "x"), ("3", "y")], (1, 1, 1)),
    ("unchanged row still counts", [("1", "a")], [("1", "a")], [("1", "a")], (0, 1, 0)),
    ("null overwrites", [("1", "a")], [("1", None)], [("1", None)], (0, 1, 0)),
    ("null key never matches", [(None, "a")], [(None, "b")], [(None, "a"), (None, "b")], (1, 0, 1)),
    ("unmatched duplicates", [], [("1", "a"), ("1", "b")], [("1", "a"), ("1", "b")], (2, 0, 0)),
    ("duplicates in the target", [("1", "a"), ("1", "b")], [("1", "x")], [("1", "x"), ("1", "x")], (0, 2, 0)),
    ("empty batch", [("1", "a")], [], [("1", "a")], (0, 0, 1)),
]


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("name,target,source,expected,counts", CASES, ids=[c[0] for c in CASES])
def test_upsert_cases(spark, small, name, target, source, expected, counts):
    out = _merge(spark, target, source, small_source=small)
    assert sorted_rows(out.drop("action")) == sorted(expected, key=lambda t: tuple((x is None, str(x)) for x in t))
    assert _counts(out) == counts


def test_matched_duplicates_fail_before_output(spark):
    with pytest.raises(MergeConflictError):
        _merge(spark, [("1", "a")], [("1", "x"), ("1", "x")])


def test_case_and_spaces_count_in_keys(spark):
    out = _merge(spark, [("S1", "a")], [("s1", "b"), (" S1", "c")])
    assert _counts(out) == (2, 0, 1)


def test_written_merge_reports_counts(spark, tmp_path):
    out = _merge(spark, [("1", "a"), ("2", "b")], [("2", "x"), ("3", "y")])
    counts = write_merged(out, str(tmp_path / "t"))
    assert (counts.inserted, counts.updated, counts.copied, counts.deleted) == (1, 1, 1, 0)
    assert counts.affected == 2 and counts.total_rows == 3
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_laws_on_random_tables(spark):
    import random

    rng = random.Random(7)
    target = [(rng.choice(["1", "2", "3", "4", None]), str(i)) for i in range(30)]
    source_keys = rng.sample(["2", "3", "5", "6", "7"], 4) + [None, None]
    source = [(k, f"s{i}") for i, k in enumerate(source_keys)]
    out = _merge(spark, target, source)
    ins, upd, cpy = _counts(out)
    assert upd + cpy == len(target)
    keys_out = {r[0] for r in out.collect()}
    assert keys_out == {k for k, _ in target} | {k for k, _ in source}
    # idempotent for unique non-null keys
    uniq_t = [("a", "1"), ("b", "2")]
    uniq_s = [("b", "9"), ("c", "3")]
    once = _merge(spark, uniq_t, uniq_s).drop("action")
    twice = keyed_upsert(once, spark.createDataFrame(uniq_s, KV), ["k"]).drop("action")
    assert sorted_rows(once) == sorted_rows(twice)


def test_null_keys_bypass_the_join(spark):
    out = _merge(spark, [(None, "a"), ("1", "b")], [("1", "c")], small_source=False)
    plan = plan_text(out)
    assert "isnotnull(k" in plan and "isnull(k" in plan


def test_small_batch_is_broadcast_and_target_not_shuffled(spark):
    t = spark.range(1000).selectExpr("cast(id as string) as k", "'t' as v")
    s = spark.createDataFrame([("5", "x"), ("2000", "y")], KV)
    plan = plan_text(keyed_upsert(t, s, ["k"], small_source=True))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
