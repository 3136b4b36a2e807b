"""The daily load, stage by stage, and the runners that chain the stages.

Each stage reads its inputs from one set of locations and writes its
result as a new table at another; nothing is overwritten while it is being
read. A run keeps a ``Layout``: the current location of every table. A
stage that succeeds moves the layout's pointer to its new output; one that
fails stops the run and leaves the earlier pointers (and their tables)
as they were.

A day's export may hold a key several times. The greatest of its rows is merged and
the others are set aside and counted, so that an ordinary day gets through all stages.

Stages:

* ``raw_to_landing``: export lines of one day -> CSV landing partition;
* ``landing_to_bronze``: typed landing partition -> bronze upsert;
* ``bronze_to_silver``: cleaned bronze slice -> silver upsert;
* ``silver_to_gold``: silver slice -> two dimensions and the fact, with
  one load-audit record per table.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field, asdict, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.dates import as_date
from strata.functions.numbers import type_text
from strata.operators import cleaning
from strata.operators.dedupe import greatest_per_key, one_per_key, set_aside
from strata.operators.upsert import ACTION, COPY, INSERT, MergeConflictError, MergeCounts, check_no_conflicts, keyed_upsert, keys_present, merge_stored, write_merged
from strata.session import stored
from strata.sources import csv_files
from strata.sources.keyed_tables import bucketed_path, keyless_path, read_keyed, read_keyless, read_table_version, write_keyed
from strata.sources.tables import read_or_create

TABLES = ("bronze", "silver", "dim_student", "dim_course", "fact")
SCHEMA_OF = {
    "bronze": schemas.BRONZE_SCHEMA,
    "silver": schemas.SILVER_SCHEMA,
    "dim_student": schemas.DIM_STUDENT_SCHEMA,
    "dim_course": schemas.DIM_COURSE_SCHEMA,
    "fact": schemas.FACT_SCHEMA,
}
KEY_OF = {
    "bronze": schemas.ENROLMENT_KEY,
    "silver": schemas.ENROLMENT_KEY,
    "dim_student": [schemas.STUDENT_KEY],
    "dim_course": [schemas.COURSE_KEY],
    "fact": schemas.ENROLMENT_KEY,
}
NOT_NULL = {"silver": schemas.SILVER_NOT_NULL, "fact": schemas.FACT_NOT_NULL}
# Tables that keep rows without a whole key.
KEYLESS = ("bronze",)
# Tables whose next stage reads one batch date: written clustered by it.
CLUSTERED = ("bronze", "silver", "fact")
AUDIT_NAME = {
    "bronze": "bronze_data",
    "silver": "silver_data",
    "dim_student": "dim_student",
    "dim_course": "dim_course",
    "fact": "fact_student_performance",
}


@dataclass
class Layout:
    """Current location of each table of a load, plus where new versions,
    the landing area, the load audit and the run log are written."""

    out_root: str
    bronze: str
    silver: str
    dim_student: str
    dim_course: str
    fact: str
    landing: str = ""
    audit: str = ""
    run_log: str = ""
    earlier_audit: str = ""  # an existing load audit, whose numbering is continued
    last_run_seq: int | None = field(default=None, repr=False)

    def __post_init__(self):
        base = self.out_root.rstrip("/")
        self.landing = self.landing or f"{base}/landing"
        self.audit = self.audit or f"{base}/load_audit"
        self.run_log = self.run_log or f"{base}/run_log"

    def new_version(self, table: str, batch_date: _dt.date) -> str:
        return f"{self.out_root.rstrip('/')}/{table}/{batch_date.isoformat()}-{uuid.uuid4().hex[:8]}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table_version(spark, getattr(self, table), SCHEMA_OF[table], table in KEYLESS)


@dataclass
class StageResult:
    stage: str
    batch_date: _dt.date
    ok: bool
    counts: dict = field(default_factory=dict)
    detail: str = ""


# -- landing ------------------------------------------------------------------


def raw_to_landing(lines: DataFrame, landing_root: str, batch_date, min_rows: int = 1, mode: str = "replace_partition") -> StageResult:
    """Land one day's export files: the files whose name carries the date,
    with at least ``min_rows`` data rows, as text rows stamped with
    ``Processing_Date``. ``replace_partition`` (the default) replaces the
    day's partition, so a rerun never doubles it; ``append`` adds to it."""
    day = as_date(batch_date)
    files = csv_files.files_for_date(lines, day)
    gate = csv_files.min_rows_gate(files, min_rows).agg(
        F.count_if("landed").alias("landed"), F.count_if(~F.col("landed")).alias("skipped")
    ).first()
    landed, skipped = int(gate["landed"] or 0), int(gate["skipped"] or 0)
    if landed:
        csv_files.write_landing(csv_files.land_lines(files, day, min_rows), landing_root, mode=mode)
    elif mode == "replace_partition":
        csv_files.empty_partition(lines.sparkSession, landing_root, day)
    return StageResult("landing", day, True, {"files_landed": landed, "files_skipped": skipped})


def typed_landing(spark: SparkSession, landing_root: str, batch_date) -> DataFrame:
    """One landed day typed by the export schema (a cell that does not fit
    its type is NULL), without the date column."""
    day = as_date(batch_date)
    text = csv_files.partition_scan(
        spark, landing_root, day, csv_files.read_landing(spark, landing_root).drop(schemas.BATCH_DATE).schema
    )
    return text.select(*[type_text(F.col(f.name), f.dataType).alias(f.name) for f in schemas.EXPORT_SCHEMA.fields])


def stamp_batch_date(df: DataFrame, batch_date, col: str = schemas.BATCH_DATE) -> DataFrame:
    """Every row with ``col`` set to the batch date (validated ISO text or a date)."""
    return df.withColumn(col, F.lit(as_date(batch_date)))


# -- merges -------------------------------------------------------------------


def dimension_batch(silver_slice: DataFrame, columns: list[str], key: str) -> DataFrame:
    """One source row per key for a type-1 dimension update: the greatest by
    the other columns in schema order (NULLs lowest)."""
    return greatest_per_key(silver_slice.select(*columns), [key])


def batch_slice(df: DataFrame, batch_date, col: str = schemas.BATCH_DATE) -> DataFrame:
    """Rows last written on ``batch_date``: the incremental selection of the
    refine stages. Compared with a DATE literal, so the filter reaches the
    Parquet scan (and prunes partitions of a date-partitioned table)."""
    return df.where(F.col(col) == F.lit(as_date(batch_date)))


# -- audit --------------------------------------------------------------------


def append_audit(spark: SparkSession, layout: Layout, records: list[tuple[str, _dt.date, MergeCounts]]) -> None:
    """Append one load record per merge. ``run_seq`` continues after the
    greatest already recorded, in write order; the audit is read once per
    layout, later records count on from there."""
    if layout.last_run_seq is None:
        known = [read_or_create(spark, path, schemas.AUDIT_SCHEMA) for path in (layout.audit, layout.earlier_audit) if path]
        layout.last_run_seq = max(audit.agg(F.max("run_seq")).first()[0] or 0 for audit in known)
    rows = []
    for name, day, counts in records:
        layout.last_run_seq += 1
        rows.append((name, layout.last_run_seq, day, counts.as_metrics()))
    spark.createDataFrame(rows, schemas.AUDIT_SCHEMA).write.mode("append").parquet(layout.audit)


# -- stages over a layout ------------------------------------------------------


def merge_rows(layout: Layout, table: str, batch: DataFrame, batch_date: _dt.date, left_out: int = 0, keyless: DataFrame | None = None) -> tuple[str, _dt.date, MergeCounts]:
    """Merge a batch, of which no two rows match one target row, into ``table``, and move the layout to the new version.

    All tables but the short course list are stored in buckets of their key. ``keyless`` has the batch's rows without a
    whole key if ``batch`` has none of them. Returns the record for the audit."""
    spark, keys, schema = batch.sparkSession, KEY_OF[table], SCHEMA_OF[table]
    current, path, batch = getattr(layout, table), layout.new_version(table, batch_date), batch.select(*schema.fieldNames())
    dated = [schemas.BATCH_DATE] if table in CLUSTERED else []
    if table == "dim_course":
        counts = write_merged(keyed_upsert(layout.read(spark, table), batch, keys, check=False), path)
    else:
        path = bucketed_path(spark, path)
        keyed = batch.where(keys_present(keys)) if table in KEYLESS and keyless is None else batch
        merged = merge_stored(read_keyed(spark, current, schema, keys), keyed, keys)
        counts = write_merged(cleaning.enforce_not_null(merged, NOT_NULL.get(table, [])), path, write=lambda rows: write_keyed(rows, path, keys, dated))
        if table in KEYLESS:
            kept = read_keyless(spark, current, schema, keys).withColumn(ACTION, F.lit(COPY))
            added = batch.where(~keys_present(keys)) if keyless is None else keyless.select(*batch.columns)
            counts += write_merged(kept.unionByName(added.withColumn(ACTION, F.lit(INSERT))), keyless_path(path), cluster_by=dated)
    setattr(layout, table, path)
    return AUDIT_NAME[table], batch_date, replace(counts, set_aside=left_out)


def load_batch(layout: Layout, table: str, batch: DataFrame, batch_date, latest: list[str] = (), strict: bool = False) -> StageResult:
    """Merge one batch into ``table`` and add its counts to the load audit.

    Of rows that share a key the one with the greatest ``latest`` columns (a landing time; not stored) counts, then
    the greatest row. The others go to ``<out_root>/set_aside/<table version>`` and are counted. With ``strict`` a
    target row matched twice fails the stage instead, and the layout stays as it is."""
    spark, day = batch.sparkSession, as_date(batch_date)
    keys, columns = KEY_OF[table], SCHEMA_OF[table].fieldNames()
    left_out = 0
    if strict:
        try:
            check_no_conflicts(layout.read(spark, table), batch, keys)
        except MergeConflictError as exc:
            return StageResult(table, day, False, {}, str(exc))
    else:
        batch = stored(batch.select(*columns, *latest), f"{table}-batch")
        rows = Observation("set_aside")
        set_aside(batch, keys, latest).observe(rows, F.count(F.lit(1)).alias("n")).write.parquet(layout.new_version(f"set_aside/{table}", day))
        left_out, batch = int(rows.get["n"]), one_per_key(batch, keys, latest)
    record = merge_rows(layout, table, batch, day, left_out)
    append_audit(spark, layout, [record])
    return StageResult(table, day, True, asdict(record[2]))


def merge_into_bronze(spark: SparkSession, layout: Layout, batch: DataFrame, batch_date, strict: bool = False) -> StageResult:
    """Upsert one day's typed rows (the 34 export columns) into bronze, dated that day."""
    return load_batch(layout, "bronze", stamp_batch_date(batch.select(*schemas.EXPORT_COLUMNS), batch_date), batch_date, strict=strict)


def landing_to_bronze(spark: SparkSession, layout: Layout, batch_date, strict: bool = False) -> StageResult:
    """Type one landed day by the export schema and upsert it into bronze."""
    return merge_into_bronze(spark, layout, typed_landing(spark, layout.landing, batch_date), batch_date, strict)


def bronze_to_silver(spark: SparkSession, layout: Layout, batch_date, quarantine: str | None = None, strict: bool = False) -> StageResult:
    """Clean one bronze day and upsert it into silver. The result records the
    rows before and after each cleaning step and the rows dropped only for an
    unparsable date; with ``quarantine``, the rejected rows are also written
    there with their reason."""
    bronze_day = batch_slice(layout.read(spark, "bronze"), batch_date)
    funnel = cleaning.cleaning_funnel(bronze_day, with_unparsable=True).drop(schemas.BATCH_DATE).first()
    if quarantine:
        cleaning.silver_rejects(bronze_day).write.mode("errorifexists").parquet(quarantine)
    res = load_batch(layout, "silver", cleaning.clean_rows(bronze_day), batch_date, strict=strict)
    if funnel is not None:
        res.counts.update({f"funnel_{k}": v for k, v in funnel.asDict().items()})
    return res


def silver_to_gold(spark: SparkSession, layout: Layout, batch_date, strict: bool = False) -> StageResult:
    """Split one silver day into the star and upsert the three gold tables, recording
    one audit row per table. The fact goes first: only it can fail, and then the
    dimensions stay as they are too."""
    day = as_date(batch_date)
    silver_day = batch_slice(layout.read(spark, "silver"), day)
    fact = load_batch(layout, "fact", silver_day.select(*schemas.FACT_COLUMNS), day, strict=strict)
    if not fact.ok:
        return StageResult("gold", day, False, {"fact": fact.counts}, fact.detail)
    records = [
        merge_rows(layout, "dim_student", dimension_batch(silver_day, schemas.STUDENT_COLUMNS, schemas.STUDENT_KEY), day),
        merge_rows(layout, "dim_course", dimension_batch(silver_day, schemas.COURSE_COLUMNS, schemas.COURSE_KEY), day),
    ]
    append_audit(spark, layout, records)
    return StageResult("gold", day, True, {"fact": fact.counts} | {name: asdict(counts) for name, _, counts in records})


# -- runners ------------------------------------------------------------------


def record_results(spark: SparkSession, out_root: str, results: list[StageResult]) -> None:
    """Append what each stage of a run did to ``<out_root>/stage_results``; ``counts`` is JSON."""
    rows = [(r.stage, r.batch_date, r.ok, json.dumps(r.counts), r.detail) for r in results]
    schema = "stage string, batch_date date, ok boolean, counts string, detail string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/stage_results")


def refine_day(spark: SparkSession, layout: Layout, batch_date, results: list, strict: bool = False) -> bool:
    """Silver then gold for one day already in bronze; False on a failure."""
    for stage in (bronze_to_silver, silver_to_gold):
        res = stage(spark, layout, batch_date, strict=strict)
        results.append(res)
        if not res.ok:
            return False
    return True


def run_day_from_landing(spark: SparkSession, layout: Layout, batch_date, strict: bool = False) -> list[StageResult]:
    """Bronze, silver and gold for one landed day, stopping at the first
    failing stage (earlier stages stay written)."""
    results = [landing_to_bronze(spark, layout, batch_date, strict)]
    if results[0].ok:
        refine_day(spark, layout, batch_date, results, strict)
    return results


def daily_run(spark: SparkSession, lines: DataFrame, layout: Layout, batch_date, min_rows: int = 1, strict: bool = False) -> list[StageResult]:
    """Land one day's files, then run bronze, silver and gold for it. ``strict`` stops at a
    stage whose batch matches a target row twice. The results are recorded too."""
    results = [raw_to_landing(lines, layout.landing, batch_date, min_rows)]
    if results[0].counts.get("files_landed", 0):
        results += run_day_from_landing(spark, layout, batch_date, strict)
    record_results(spark, layout.out_root, results)
    return results


def _log_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("batch_date", T.DateType(), False)]
        + [T.StructField(t, T.StringType(), False) for t in TABLES]
        + [T.StructField("completed_at", T.TimestampType(), False)]
    )


def completed_dates(spark: SparkSession, layout: Layout) -> DataFrame:
    """The run log: one row per fully loaded date with the table locations
    it produced."""
    return read_or_create(spark, layout.run_log, _log_schema())


def record_completed(spark: SparkSession, layout: Layout, *batch_dates: _dt.date) -> None:
    """Log dates as loaded, together, with the tables they led to."""
    now = _dt.datetime.now()
    rows = [(day, *[getattr(layout, t) for t in TABLES], now) for day in batch_dates]
    spark.createDataFrame(rows, _log_schema()).coalesce(1).write.mode("append").parquet(layout.run_log)


def restore_layout(spark: SparkSession, layout: Layout) -> set:
    """Point ``layout`` at the tables written last, whatever their date, and
    return the completed dates."""
    log = completed_dates(spark, layout)
    last = log.orderBy(F.col("completed_at").desc(), F.col("batch_date").desc()).limit(1).collect()
    if last:
        for t in TABLES:
            setattr(layout, t, last[0][t])
    return {r[0] for r in log.select("batch_date").distinct().collect()}


def resume_daily_runs(spark: SparkSession, feed: DataFrame, layout: Layout, stop_after: int | None = None) -> list[StageResult]:
    """Run every pending batch date of ``feed`` in ascending order through
    bronze, silver and gold. A date is recorded as done only after all its
    stages are written; a restart continues from the first date not done,
    so no day is applied twice. A batch that matches a target row twice stops the run at its date.
    ``stop_after`` ends the run after that many dates (to pause a backfill)."""
    done = restore_layout(spark, layout)
    pending = sorted(
        d for d in (r[0] for r in feed.select(schemas.BATCH_DATE).distinct().collect()) if d not in done
    )
    results: list[StageResult] = []
    for i, day in enumerate(pending):
        if stop_after is not None and i >= stop_after:
            break
        rows = feed.where(F.col(schemas.BATCH_DATE) == F.lit(day)).select(*schemas.EXPORT_COLUMNS)
        day_results = [merge_into_bronze(spark, layout, rows, day, strict=True)]
        if day_results[0].ok:
            refine_day(spark, layout, day, day_results, strict=True)
        results.extend(day_results)
        if not all(r.ok for r in day_results):
            break
        record_completed(spark, layout, day)
    return results
