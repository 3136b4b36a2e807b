"""How likely students with an open enrolment are to drop the course.

A random forest learns from enrolments that have ended, and a logistic curve, fitted to ended enrolments
that the forest hasn't seen, turns its votes into probabilities. Where the columns tell nothing about the
outcome, the curve is flat and everybody gets the general share of dropped enrolments.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.dedupe import greatest_per_key
from strata.operators.enrolments import latest_per_key
from strata.session import scratch_path, stored

KEY = schemas.ENROLMENT_KEY
#: Number columns of the facts that are known while an enrolment is open.
NUMBERS = [c for c in schemas.ADDITIVE_FACT_COLUMNS if c != "Completion_Time_Days"]
PROFILE = schemas.TREE_CANDIDATES
#: Of each profile column, so many of the most frequent values are told apart.
PROFILE_VALUES = 50
#: Stands for a missing number; no column has values below 0.
MISSING = -1.0


def _part() -> Column:
    """``open``, or for ended enrolments a part that depends on the key alone; NULL for any other status."""
    status, fold = F.lower(F.trim("Status")), F.pmod(F.xxhash64(*KEY), F.lit(5))
    ended = status.isin("completed", "dropped")
    return F.when(status == "in-progress", "open").when(ended & (fold == 0), "test").when(ended, "train")


def enrolments_with_profile(fact: DataFrame, students: DataFrame) -> DataFrame:
    """The latest row of each enrolment with its student's profile, its ``part`` and whether it was ``dropped``."""
    latest = latest_per_key(fact.select(*schemas.FACT_COLUMNS), KEY).withColumn("part", _part()).where("part is not null")
    profiles = greatest_per_key(students.select(schemas.STUDENT_KEY, "Age", *PROFILE), [schemas.STUDENT_KEY])
    dropped = (F.lower(F.trim("Status")) == "dropped").cast("double").alias("dropped")
    return latest.join(profiles, schemas.STUDENT_KEY, "left").select(*KEY, "part", dropped, *NUMBERS, "Age", *PROFILE)


def _features(rows: DataFrame) -> Column:
    """All numbers, and a 0 or 1 for each frequent value of the profile."""
    values = rows.where("part = 'train'").unpivot([], PROFILE, "column", "value").where("value is not null").groupBy("column", "value").count()
    ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy("column").orderBy(F.desc("count"), "value")))
    frequent = sorted((r["column"], r["value"]) for r in ranked.where(F.col("rank") <= PROFILE_VALUES).collect())
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING))
    return array_to_vector(F.array(*[number(c) for c in [*NUMBERS, "Age"]], *[F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v in frequent]))


def _reloaded(spark: SparkSession, model: RandomForestClassificationModel | LogisticRegressionModel) -> RandomForestClassificationModel | LogisticRegressionModel:
    """``model`` saved and loaded. A fitted one also holds its training summary and with it the session, which
    can't be sent to tasks once any query of the session has been observed."""
    path = scratch_path(spark, "dropout-model")
    model.save(path)
    return type(model).load(path)


def dropout_risk(fact: DataFrame, students: DataFrame) -> DataFrame:
    """The probability that an enrolment ends as dropped: key, ``part`` and ``risk``.

    ``part`` is ``open``, ``train`` or ``test``, the fifth of the ended enrolments that nothing is learned from. If
    the outcomes to learn from are all the same, the risk is their share, drawn towards a half by two more rows."""
    rows = stored(enrolments_with_profile(fact, students), "enrolments-with-profile")
    # A fifth of the rows to learn from is for the curve.
    for_curve = F.pmod(F.xxhash64(F.lit("curve"), *KEY), F.lit(5)) == 0
    learned = rows.where("part = 'train'").withColumn("for_curve", for_curve)
    counts = {(r.for_curve, r.dropped): r["count"] for r in learned.groupBy("for_curve", "dropped").count().collect()}
    if len(counts) < 4:
        dropped = sum(n for (_, outcome), n in counts.items() if outcome)
        return rows.select(*KEY, "part", F.lit((dropped + 1) / (sum(counts.values()) + 2)).alias("risk"))
    features = _features(rows)
    forest = RandomForestClassifier(labelCol="dropped", numTrees=30, maxDepth=5, maxBins=256, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=1)
    votes = _reloaded(rows.sparkSession, forest.fit(learned.where("not for_curve").select("dropped", features.alias("features"))))

    def voted(part: DataFrame) -> DataFrame:
        share = F.greatest(F.lit(0.001), F.least(F.lit(0.999), vector_to_array("probability")[1]))
        return votes.transform(part.withColumn("features", features)).select(*KEY, "part", "dropped", array_to_vector(F.array(F.log(share / (1 - share)))).alias("features"))

    curve = _reloaded(rows.sparkSession, LogisticRegression(labelCol="dropped", regParam=0.001).fit(voted(learned.where("for_curve"))))
    return curve.transform(voted(rows)).select(*KEY, "part", vector_to_array("probability")[1].alias("risk"))
