"""Daily export files: reading them as CSV, checking their headers, the
row-count gate, and the partitioned CSV landing area.

Export files can arrive two ways: as files Spark reads directly
(``csv_scan_inferred``, ``read_landing``), or as a table of text lines with
the file name and line number (one row per line). The line table is parsed
with ``from_csv`` so that quoting follows the CSV rules (double-quote
quoting, a doubled quote inside quotes) while every step stays a built-in
expression evaluated in the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata import schemas
from strata.functions.numbers import type_text
from strata.sources.tables import is_missing_path_error

_BOM = "\ufeff"
_CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ","}
# Writing options that keep text exactly as stored (no trimming of spaces).
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A quoted text may hold line breaks.
_CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def clean_line(line: Column) -> Column:
    """A line without its trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _parsed_fields(df: DataFrame, width: int, name: str = "_f") -> DataFrame:
    """``df`` with ``line`` parsed once per row into an array of ``width``
    text fields (missing fields NULL, extra fields dropped). The parse is a
    struct column of its own, so extracting the fields reads that struct
    instead of repeating the parse for every field."""
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = df.withColumn("_r", F.from_csv(F.col("line"), schema, _CSV_OPTIONS))
    return parsed.withColumn(name, F.array(*[F.col("_r").getField(f"f{i}") for i in range(width)])).drop("_r")


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of each file: every line after the first that is not
    empty once its carriage return is removed."""
    return lines.where(F.col("line_no") > 1).withColumn("line", clean_line(F.col("line"))).where(
        F.col("line") != ""
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and its header text, without a
    byte-order mark or carriage return."""
    text = F.regexp_replace(clean_line(F.col("line")), f"^{_BOM}", "")
    return lines.where(F.col("line_no") == 1).select("file_name", text.alias("header"))


def csv_scan_typed_lines(lines: DataFrame, schema: T.StructType = schemas.EXPORT_SCHEMA) -> DataFrame:
    """Typed read of export lines: field ``i`` goes to schema column ``i``
    whatever the header says; missing trailing fields are NULL, extra fields
    are ignored, and a cell that does not fit its type is NULL (the row is
    kept). Keeps ``file_name`` and ``line_no``."""
    width = len(schema.fields)
    names = ", ".join(f"{f.name} STRING" for f in schema.fields)
    parsed = F.from_csv(F.col("line"), names, _CSV_OPTIONS)
    rows = data_lines(lines).select("file_name", "line_no", parsed.alias("r"))
    typed = [type_text(F.col("r").getField(f.name), f.dataType).alias(f.name) for f in schema.fields]
    assert width == len(typed)
    return rows.select("file_name", F.col("line_no").cast("int").alias("line_no"), *typed)


def unreadable_cells(lines: DataFrame, schema: T.StructType = schemas.EXPORT_SCHEMA) -> DataFrame:
    """Every non-empty cell that the typed read by position loses: numbers that don't fit their column's type, and
    cells beyond the last column. One row per cell: ``file_name``, ``line_no``, ``position`` (from 1), ``column_name`` and
    the ``cell`` without its quotes."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    rows = data_lines(lines).select("file_name", F.col("line_no").cast("int").alias("line_no"), F.posexplode(F.regexp_extract_all("line", F.lit(f"({quoted}|[^,]*+)(?:,|$)"), F.lit(1))).alias("at", "raw"))
    text = F.when(F.col("raw").rlike(f"^{quoted}$"), F.replace(F.expr("substring(raw, 2, length(raw) - 2)"), F.lit('""'), F.lit('"'))).otherwise(F.col("raw"))
    names, types = F.array(*[F.lit(f.name) for f in schema.fields]), [f.dataType for f in schema.fields]
    of_type = lambda kind: F.col("at").isin([i for i, t in enumerate(types) if isinstance(t, kind)])
    misfit = lambda kind: of_type(kind) & type_text(F.col("cell"), kind()).isNull()
    lost = (F.col("at") >= len(types)) | misfit(T.IntegerType) | misfit(T.DoubleType)
    return rows.withColumn("cell", text).where((F.col("cell") != "") & lost).select(
        "file_name", "line_no", (F.col("at") + 1).alias("position"), F.get(names, F.col("at")).alias("column_name"), "cell")


def header_names(lines: DataFrame) -> tuple[DataFrame, int]:
    """Each file's header as an array ``names`` of lower-case column names, without
    their CSV quotes, and the width of the widest header."""
    parts = F.split("header", r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)  # commas outside quotes
    names = F.transform(parts, lambda n: F.lower(F.regexp_replace(F.regexp_replace(n, '^"(.*)"$', "$1"), '""', '"')))
    headers = header_lines(lines).select("file_name", names.alias("names"))
    return headers, headers.agg(F.max(F.size("names"))).first()[0] or 1


def header_check(lines: DataFrame, expected: list[str] = schemas.EXPORT_COLUMNS) -> DataFrame:
    """Compare each file's header, split on commas, with the expected column names, position
    by position and ignoring letter case. Quoted names differ. One row per file: ``n_fields``,
    ``header_ok`` and ``first_mismatch`` (1-based; one past the expected
    width when only the count differs; NULL when the header is right)."""
    names, want = F.split(F.lower("header"), ",", -1), F.array(*[F.lit(n.lower()) for n in expected])
    shared = F.least(F.size(names), F.lit(len(expected)))
    first = F.array_min(F.filter(F.sequence(F.lit(1), shared), lambda i: F.element_at(names, i) != F.element_at(want, i)))
    ok = names == want
    return header_lines(lines).select(
        "file_name",
        F.size(names).alias("n_fields"),
        ok.alias("header_ok"),
        F.when(~ok, F.coalesce(first, F.lit(len(expected) + 1))).cast("int").alias("first_mismatch"),
    )


def min_rows_gate(lines: DataFrame, min_rows: int = 1) -> DataFrame:
    """Per file: ``data_rows`` and ``landed`` (at least ``min_rows`` data rows).
    A header-only file never lands; ``min_rows=2`` also skips one-row files."""
    if min_rows < 1:
        raise ValueError("min_rows must be at least 1")
    files = lines.select("file_name").distinct()
    counts = data_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
        )
        .withColumn("landed", F.col("data_rows") >= F.lit(min_rows))
    )


def bind_by_header(lines: DataFrame, columns: list[str] = schemas.EXPORT_COLUMNS) -> DataFrame:
    """Text rows of export lines with fields bound to their header's names
    (matched ignoring case; a byte-order mark is not part of the name). A
    row with fewer fields gets NULLs, extra fields are dropped, every value
    stays text. Keeps ``file_name`` and ``line_no``.

    Each file's header is turned once into the field position of every
    wanted column (NULL when absent); a data row then only looks its fields
    up by those positions."""
    names, width = header_names(lines)
    positions = F.array(*[F.nullif(F.array_position("names", F.lit(c.lower())), F.lit(0)).cast("int") for c in columns])
    headers = names.select("file_name", positions.alias("_pos"))
    rows = _parsed_fields(data_lines(lines), width).select("file_name", "line_no", "_f")
    bound = rows.join(headers, "file_name", "inner")
    return bound.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.try_element_at(F.col("_f"), F.col("_pos").getItem(i)).alias(c) for i, c in enumerate(columns)],
    )


def files_for_date(lines: DataFrame, batch_date: _dt.date) -> DataFrame:
    """Lines of the files whose name carries ``batch_date`` as yyyy-MM-dd."""
    return lines.where(F.col("file_name").contains(batch_date.isoformat()))


def land_lines(lines: DataFrame, batch_date: _dt.date, min_rows: int = 1) -> DataFrame:
    """Landing rows of one day: the files of that date with at least
    ``min_rows`` data rows, fields bound by header, all text, stamped with
    ``Processing_Date``."""
    day = files_for_date(lines, batch_date)
    landed = min_rows_gate(day, min_rows).where("landed").select("file_name")
    rows = bind_by_header(day.join(landed, "file_name", "left_semi"))
    return rows.select(*schemas.EXPORT_COLUMNS, F.lit(batch_date).alias(schemas.BATCH_DATE))


def write_landing(df: DataFrame, root: str, mode: str = "append", by: str = schemas.BATCH_DATE) -> None:
    """Write rows as CSV with a header per file, one sub-folder per value of
    ``by``. ``mode='append'`` adds files (landing the same rows twice doubles
    them); ``mode='replace_partition'`` replaces only the partitions present
    in ``df``, so a rerun of a day never doubles it."""
    writer = df.write.partitionBy(by).options(**_CSV_WRITE_OPTIONS)
    if mode == "append":
        writer.mode("append").csv(root)
    elif mode == "replace_partition":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(root)
    else:
        raise ValueError(f"unknown landing mode {mode!r}")


def empty_partition(spark: SparkSession, root: str, batch_date: _dt.date) -> None:
    """Replace the rows landed for ``batch_date``, if there are any, with none."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in schemas.EXPORT_COLUMNS])
    try:
        landed = partition_scan(spark, root, batch_date, text)
    except AnalysisException as exc:
        if is_missing_path_error(exc):
            return
        raise
    if not landed.isEmpty():
        path = f"{root.rstrip('/')}/{schemas.BATCH_DATE}={batch_date.isoformat()}"
        spark.createDataFrame([], text).write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def read_landing(spark: SparkSession, root: str, columns: list[str] = schemas.EXPORT_COLUMNS) -> DataFrame:
    """Read a partitioned CSV landing folder with every export column as
    text; ``Processing_Date`` comes from the sub-folder names. A folder that nothing
    was landed in yet has no rows."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField(schemas.BATCH_DATE, T.DateType())]
    )
    try:
        return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(root)
    except AnalysisException as exc:
        if is_missing_path_error(exc):
            return spark.createDataFrame([], schema)
        raise


def partition_scan(spark: SparkSession, root: str, batch_date: _dt.date, schema: T.StructType) -> DataFrame:
    """Read one ``Processing_Date=<d>`` folder of a landing area with a fixed
    schema, binding fields by position. The date itself is not a column, and
    a date that was never landed raises an error."""
    path = f"{root.rstrip('/')}/{schemas.BATCH_DATE}={batch_date.isoformat()}"
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read export files with their header, letting Spark infer the column
    types from the values. Inference is lossy: ids like '007' lose their
    zeros, which is why landing keeps every field as text."""
    return spark.read.options(header="true", inferSchema="true", escape='"').csv(path)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType = schemas.EXPORT_SCHEMA) -> DataFrame:
    """Read export files by a fixed schema, binding fields by position;
    cells that do not fit their type are NULL."""
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
