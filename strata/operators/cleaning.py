"""The silver cleaning rules and their bookkeeping.

The rules run in a fixed order, and the order is part of their meaning:
exact repeats are removed before defaults are filled (so two rows that
differ only by NULL versus its default both survive), and the open-end
sentinel is filled before the dates are parsed (so a missing completion
date is kept while a malformed one is dropped).

1. drop rows equal in every column, keeping one copy;
2. drop rows missing a student id, course id or enrolment date;
3. fill missing values with the silver defaults;
4. give open enrolments the end text 12/31/9999;
5. parse both dates strictly as month/day/year (else NULL);
6. keep rows whose completion is on or after their enrolment;
7. derive duration, weighted score and the on-time label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.dates import duration_days, parse_mdy_date
from strata.functions.scoring import threshold_label, weighted_score

# Reasons a row is quarantined, in the order the rules apply.
DUPLICATE, MISSING_REQUIRED, BAD_DATE, DATE_ORDER = "duplicate", "missing_required", "bad_date", "date_order"
# Copies emitted per generated row when a counted group is expanded back to rows.
REPLICATE_CHUNK = 100_000


def silver_defaults() -> dict[str, object]:
    """Column -> replacement for missing values in silver."""
    out: dict[str, object] = {}
    out.update({c: 0 for c in schemas.INT_ZERO_COLUMNS})
    out.update({c: 0.0 for c in schemas.DOUBLE_ZERO_COLUMNS})
    out.update({c: schemas.UNKNOWN for c in schemas.UNKNOWN_COLUMNS})
    out["Status"] = schemas.OPEN_STATUS
    out["Final_Grade"] = schemas.NO_GRADE
    return out


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal, NaNs equal,
    text compared exactly). Rows sharing only a key all stay. Planned as a
    partial-then-final aggregation, so large groups of copies collapse
    before the shuffle."""
    return df.dropDuplicates()


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def drop_missing_required(df: DataFrame, cols: list[str] = schemas.REQUIRED_COLUMNS) -> DataFrame:
    """Rows whose ``cols`` are all non-NULL (empty text is kept)."""
    return df.dropna(how="any", subset=cols)


def fill_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Replace NULL (and NaN, in floating columns) with the defaults."""
    return df.fillna(defaults if defaults is not None else silver_defaults())


def fill_open_end_date(df: DataFrame, col: str = "Completion_Date", sentinel: str = schemas.OPEN_END_TEXT) -> DataFrame:
    """A NULL end date becomes the open-end sentinel text; other text stays."""
    return df.fillna({col: sentinel})


def parse_dates(df: DataFrame, cols: tuple[str, ...] = ("Enrollment_Date", "Completion_Date")) -> DataFrame:
    """Both business dates parsed strictly as month/day/year; anything else
    is NULL and never fails the job."""
    return df.withColumns({c: parse_mdy_date(F.col(c)) for c in cols})


def date_order_filter(df: DataFrame, start: str = "Enrollment_Date", end: str = "Completion_Date") -> DataFrame:
    """Rows whose end is on or after their start; a NULL on either side drops the row."""
    return df.where(F.col(end) >= F.col(start))


def derive_measures(df: DataFrame) -> DataFrame:
    """Completion_Time_Days, Performance_Score and Course_Completion_Rate."""
    days = duration_days("Enrollment_Date", "Completion_Date")
    return df.withColumns(
        {
            "Completion_Time_Days": days,
            "Performance_Score": weighted_score(schemas.SCORE_WEIGHTS),
            "Course_Completion_Rate": threshold_label(days, schemas.ON_TIME_DAYS, schemas.ON_TIME, schemas.DELAYED),
        }
    )


def to_silver_types(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.SILVER_SCHEMA.fields], *carry)


def clean_rows(df: DataFrame, dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Steps 2-7 (and step 1 when ``dedupe``) over bronze-shaped rows,
    returning silver-typed rows in silver column order, plus the ``carry``
    columns unchanged."""
    df = df.select(*schemas.BRONZE_SCHEMA.fieldNames(), *carry)
    if dedupe:
        df = drop_exact_duplicates(df)
    df = drop_missing_required(df)
    df = fill_defaults(df)
    df = fill_open_end_date(df)
    df = parse_dates(df)
    df = date_order_filter(df)
    df = derive_measures(df)
    return to_silver_types(df, carry)


def enforce_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass rows through unchanged, failing the job as soon as a NULL
    reaches one of ``cols`` (checked in schema order, so a row with several
    NULLs names its first such column). The check runs inside the same
    stage that writes, so no extra pass is made; a failed write commits
    nothing. NaN is not NULL."""
    checked = set(cols)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in checked:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NOT NULL column {f.name} holds a NULL")).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Expand each row into ``count_col`` identical rows. Large counts are
    first cut into chunks of at most ``chunk`` copies and the chunks are
    spread over tasks, so one huge group is never expanded by one task."""
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    sized = chunks.withColumn("_copies", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)))
    spread = sized.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns])
    return spread.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_chunk", "_copies", "_one"
    )


def first_failed_rule() -> Column:
    """The first silver rule that a row fails by itself, or NULL: ``missing_required``, ``bad_date``
    (an enrolment date, or a present completion date, that does not parse) or ``date_order``
    (completion before enrolment)."""
    start, end = parse_mdy_date(F.col("Enrollment_Date")), parse_mdy_date(F.col("Completion_Date"))
    return (
        F.when(~all_present(schemas.REQUIRED_COLUMNS), F.lit(MISSING_REQUIRED))
        .when(start.isNull() | (F.col("Completion_Date").isNotNull() & end.isNull()), F.lit(BAD_DATE))
        .when(end < start, F.lit(DATE_ORDER))
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row the silver rules reject, unchanged, with
    ``reject_reason``: ``duplicate`` for a further copy of a row (one copy of
    each group goes on), else its first failed rule."""
    cols = bronze.columns
    groups = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    extra = replicate(groups.withColumn("_n", F.col("_n") - 1), "_n").drop("_n").withColumn(
        "reject_reason", F.lit(DUPLICATE)
    )
    first_copies = groups.drop("_n").withColumn("reject_reason", first_failed_rule()).where(F.col("reject_reason").isNotNull())
    return extra.select(*cols, "reject_reason").unionByName(first_copies.select(*cols, "reject_reason"))


def _stage_flags(df: DataFrame) -> tuple[Column, Column]:
    required = all_present(schemas.REQUIRED_COLUMNS)
    start = parse_mdy_date(F.col("Enrollment_Date"))
    end = parse_mdy_date(F.coalesce(F.col("Completion_Date"), F.lit(schemas.OPEN_END_TEXT)))
    dates_ok = start.isNotNull() & end.isNotNull() & (end >= start)
    return required, required & dates_ok


def cleaning_funnel(bronze: DataFrame, by: str = schemas.BATCH_DATE, with_unparsable: bool = False) -> DataFrame:
    """Rows per ``by`` before and after each cleaning step: rows_in,
    after_dedupe, after_required and after_dates (and, with
    ``with_unparsable``, unparsable_date_rows: rows with the required values
    dropped only because a date text does not parse). One pass: rows are
    first counted per distinct row, then summed per date."""
    groups = bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_n"))
    required, dates_ok = _stage_flags(groups)
    aggs = [
        F.sum("_n").cast("long").alias("rows_in"),
        F.count(F.lit(1)).cast("long").alias("after_dedupe"),
        F.count_if(required).cast("long").alias("after_required"),
        F.count_if(dates_ok).cast("long").alias("after_dates"),
    ]
    if with_unparsable:
        bad_start = parse_mdy_date(F.col("Enrollment_Date")).isNull()
        bad_end = F.col("Completion_Date").isNotNull() & parse_mdy_date(F.col("Completion_Date")).isNull()
        aggs.append(F.count_if(required & (bad_start | bad_end)).cast("long").alias("unparsable_date_rows"))
    return groups.groupBy(by).agg(*aggs)


def unparsable_dates(bronze: DataFrame, by: str = schemas.BATCH_DATE) -> DataFrame:
    """Per ``by``, among distinct rows with the required values, the rows
    dropped only because a date text is malformed: bad_enrollment_date,
    bad_completion_date (present but unparsable) and rows_dropped (either).
    Dates without such rows are absent."""
    rows = drop_missing_required(drop_exact_duplicates(bronze))
    bad_start = parse_mdy_date(F.col("Enrollment_Date")).isNull()
    bad_end = F.col("Completion_Date").isNotNull() & parse_mdy_date(F.col("Completion_Date")).isNull()
    return (
        rows.groupBy(by)
        .agg(
            F.count_if(bad_start).cast("long").alias("bad_enrollment_date"),
            F.count_if(bad_end).cast("long").alias("bad_completion_date"),
            F.count_if(bad_start | bad_end).cast("long").alias("rows_dropped"),
        )
        .where(F.col("rows_dropped") > 0)
    )
