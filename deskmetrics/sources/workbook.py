"""Typed ticket rows from the cells of exported workbooks.

The input is one row per stored cell (file, sheet, row, column, cell type,
stored text, date system), as a workbook reader emits them. Only the first
sheet of each workbook is ticket data; row 1 holds the headers, which are
matched to ticket columns by name (spaces trimmed, case ignored), so column
order may differ per file. Each data row becomes one typed ticket row, or a
quarantine row naming why it could not be read.

Cells are joined to their file's headers on (file, column) and folded into
rows by a grouped aggregate on (file, row); both spread a large workbook over
many tasks, and adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_FIELDS = ["id_request", "moderator"]
TIME_FIELDS = ["request_time", "start_time", "finish_time"]
FIELDS = ["id_request", "moderator", "team", *TIME_FIELDS]

INGESTED_COLUMNS = ["source_file", "row_num", *FIELDS]

# Day 0 of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"
MILLIS_PER_DAY = 86_400_000.0
# Text timestamps some exports carry instead of serial numbers: DD.MM.YYYY HH:MM
TEXT_TIME_PATTERN = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"


def _is_text(cell_type: Column) -> Column:
    return cell_type.isin("s", "inlineStr")


def _whole_number(cell_type: Column, value: Column) -> Column:
    """An id from a number cell holding a whole number, or from a text cell
    holding only digits (surrounding spaces allowed)."""
    num = F.expr("try_cast(value AS DOUBLE)")
    digits = F.trim(value)
    # Long ids would lose digits as DOUBLE, which only forms such as 1.2E5 need.
    whole = F.when((num == F.floor(num)) & (F.abs(num) < F.lit(2.0**63)), num.cast("bigint"))
    from_number = F.coalesce(F.expr("try_cast(trim(value) AS BIGINT)"), whole)
    from_text = F.when(digits.rlike(r"^[0-9]+$"), F.expr("try_cast(trim(value) AS BIGINT)"))
    return F.when(cell_type == "n", from_number).when(_is_text(cell_type), from_text)


def _timestamp(cell_type: Column, value: Column, date1904: Column) -> Column:
    """A serial day number in the file's date system, rounded to the
    millisecond, or a ``DD.MM.YYYY HH:MM`` text."""
    days = F.expr("try_cast(value AS DOUBLE)")
    epoch = F.when(date1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    from_serial = F.timestamp_add("MILLISECOND", F.round(days * F.lit(MILLIS_PER_DAY)).cast("bigint"), epoch)
    parts = [F.regexp_extract(value, TEXT_TIME_PATTERN, i).cast("int") for i in range(1, 6)]
    from_text = F.when(
        value.rlike(TEXT_TIME_PATTERN),
        F.try_make_timestamp_ntz(parts[2], parts[1], parts[0], parts[3], parts[4], F.lit(0)),
    )
    return F.when(cell_type == "n", from_serial).when(_is_text(cell_type), from_text)


def parse_first_sheets(cells: DataFrame) -> DataFrame:
    """One row per data row that has a non-empty cell in a named column, with
    the typed fields and ``problems``: the names of present but unreadable
    fields, plus ``missing id_request`` when there is no id."""
    sheet = cells.where(F.col("sheet_index") == 0)
    headers = (
        sheet.where(F.col("row_num") == 1)
        .select("file_name", "col_ref", F.lower(F.trim("value")).alias("field"))
        .where(F.col("field").isin(*FIELDS))
        .groupBy("file_name", "field")
        .agg(F.min("col_ref").alias("col_ref"))
    )
    data = sheet.where(F.col("row_num") >= 2).join(headers, ["file_name", "col_ref"])
    value, ctype = F.col("value"), F.col("cell_type")
    empty = value.isNull() | (F.trim(value) == "")
    field = F.col("field")
    parsed_id = _whole_number(ctype, value)
    parsed_ts = _timestamp(ctype, value, F.col("date1904"))
    typed = data.select(
        "file_name",
        "row_num",
        "field",
        empty.alias("empty"),
        F.when(~empty & field.isin(*ID_FIELDS), parsed_id).alias("as_id"),
        F.when(~empty & field.isin(*TIME_FIELDS), parsed_ts).alias("as_ts"),
        F.when(~empty & (field == "team"), value).alias("as_text"),
    ).withColumn(
        "unreadable",
        ~F.col("empty")
        & (
            (F.col("field").isin(*ID_FIELDS) & F.col("as_id").isNull())
            | (F.col("field").isin(*TIME_FIELDS) & F.col("as_ts").isNull())
        ),
    )
    picks = []
    for f in ID_FIELDS:
        picks.append(F.max(F.when(F.col("field") == f, F.col("as_id"))).alias(f))
    picks.append(F.max(F.when(F.col("field") == "team", F.col("as_text"))).alias("team"))
    for f in TIME_FIELDS:
        picks.append(F.max(F.when(F.col("field") == f, F.col("as_ts"))).alias(f))
    rows = typed.groupBy(F.col("file_name").alias("source_file"), "row_num").agg(
        F.bool_or(~F.col("empty")).alias("has_content"),
        F.array_sort(F.collect_list(F.when(F.col("unreadable"), F.col("field")))).alias("unreadable"),
        *picks,
    )
    missing_id = F.col("id_request").isNull() & ~F.array_contains("unreadable", "id_request")
    problems = F.when(
        missing_id, F.array_union(F.col("unreadable"), F.array(F.lit("missing id_request")))
    ).otherwise(F.col("unreadable"))
    return rows.where("has_content").select(*INGESTED_COLUMNS, problems.alias("problems"))


def workbook_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ticket rows, quarantined rows with file, row and reason)."""
    parsed = parse_first_sheets(cells)
    good = parsed.where(F.size("problems") == 0).select(*INGESTED_COLUMNS)
    bad = parsed.where(F.size("problems") > 0).select(
        "source_file", "row_num", F.concat_ws(", ", "problems").alias("reason"), *FIELDS
    )
    return good, bad


def skip_leading_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """Drop the ``n`` rows with the smallest row numbers of each source file.

    The rows to drop are found with ``row_number() <= n``, which Spark limits
    per task before the shuffle, so even one huge workbook only sends n rows
    per task to the ranking; the rest are removed with an anti-join.
    """
    order = Window.partitionBy("source_file").orderBy("row_num")
    leading = (
        rows.select("source_file", "row_num")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )
    return rows.join(leading, ["source_file", "row_num"], "left_anti")
