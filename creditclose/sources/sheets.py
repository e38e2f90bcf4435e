"""Parse and write the review teams' CSV sheets.

Spark's CSV reader is not used because it repairs malformed quoting and requires the same header
in all files. Here each sheet has its own header, and malformed lines must be rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from creditclose.operators.conform import project
from creditclose.sources.folders import Folder
from creditclose.sources.schemas import (
    RATIO_TYPE,
    REVIEW_FIELDS,
    REVIEW_LISTS,
    ReviewList,
)

# A quoted or unquoted cell. Possessive quantifiers avoid backtracking, so cells can be any length.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Regex and data type of each numeric field, in validation order.
_NUMERIC_FORMATS = {
    "orig_ltv": (r"\A[0-9]{1,5}(\.[0-9]{1,4})?\z", RATIO_TYPE),
    "orig_fico": (r"\A[0-9]{1,4}\z", "int"),
    "curr_fico": (r"\A[0-9]{1,4}\z", "int"),
}

EMPTY_SHEET = "empty_sheet"

# Lines of sheets above this size are repartitioned; smaller sheets are parsed without a shuffle.
LONG_SHEET_BYTES = 256 * 1024


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse sheets into one row per non-empty data line.

    A null or empty sheet yields a single row with ``line_no`` 0. ``content`` is replaced by
    ``line_no``, ``reason``, ``raw_line`` and the typed review fields. ``reason`` is null for
    accepted lines; ``raw_line`` is populated only for rejected lines.
    """
    passthrough_columns = [name for name in sheets.columns if name != "content"]
    is_long = zeroifnull(octet_length("content")) > LONG_SHEET_BYTES
    long_sheet_lines = _split_lines(
        sheets.filter(is_long), passthrough_columns
    ).repartition(*passthrough_columns, "index")
    field_exprs = {
        field: _parse_cell(get("cells", f"{field}_at")) for field in REVIEW_FIELDS
    }
    lines = (
        _split_lines(sheets.filter(~is_long), passthrough_columns)
        .union(long_sheet_lines)
        .withColumn("cells", _split_cells(col("line")))
        .withColumns(field_exprs)
        .withColumn("reason", _rejection_reason())
    )
    casts = {
        field: col(field).try_cast(dtype)
        for field, (_, dtype) in _NUMERIC_FORMATS.items()
    }
    return project(
        lines,
        *passthrough_columns,
        line_no=when(col("is_empty"), 0).otherwise(col("index") + 1),
        reason="reason",
        raw_line=when(col("reason") != EMPTY_SHEET, col("line")),
        **{field: casts.get(field, field) for field in REVIEW_FIELDS},
    )


def write_sheet(reviews: DataFrame, review_list: ReviewList, folder: Folder) -> None:
    """Write reviews as CSV with the list's headers, in the format ``parse_sheets`` accepts."""
    field_by_header: dict[str, str] = {}
    for field, header in review_list.headers.items():
        field_by_header.setdefault(header, field)
    project(reviews, **field_by_header).write.csv(
        folder.path,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _split_lines(sheets: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Explode sheets into lines with their ``index``, header ``width`` and field positions."""
    text = regexp_replace(coalesce("content", lit("")), "^\N{BYTE ORDER MARK}", "")
    headers = transform(
        _split_cells(get("lines", 0)), lambda cell: upper(_parse_cell(cell))
    )
    field_positions = {
        f"{field}_at": array_position("titles", _expected_header(field)).cast("int") - 1
        for field in REVIEW_FIELDS
    }
    is_empty = zeroifnull(octet_length("content")) == 0
    return (
        project(
            sheets, *passthrough_columns, is_empty=is_empty, lines=split(text, r"\r?\n")
        )
        .withColumn("titles", headers)
        .withColumns({**field_positions, "width": array_size("titles")})
        .select("*", posexplode("lines").alias("index", "line"))
        .drop("lines", "titles")
        .filter(col("is_empty") | ((col("index") > 0) & (col("line") != "")))
    )


def _expected_header(field: str) -> Column:
    """Return the field's uppercase header for the sheet's list, or null if the list is unknown."""
    headers = [
        when(col("list_code") == review_list.code, review_list.headers[field].upper())
        for review_list in REVIEW_LISTS
    ]
    return coalesce(*headers)


def _split_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    cells = regexp_extract_all(terminated, lit(rf"\G({_CELL_PATTERN}),"), 1)
    has_valid_quoting = terminated.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)*+\z")
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, cells)


def _parse_cell(cell: Column) -> Column:
    """Return the unquoted cell value, or null if it is empty."""
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _rejection_reason() -> Column:
    has_headers = reduce(and_, (col(f"{field}_at") >= 0 for field in REVIEW_FIELDS))
    reason = (
        when(col("is_empty"), EMPTY_SHEET)
        .when(~coalesce(has_headers, lit(False)), "header")
        .when(~array_size("cells").eqNullSafe(col("width")), "cells")
        .when(isnull("account_id"), "account")
    )
    for field, (pattern, _) in _NUMERIC_FORMATS.items():
        reason = reason.when(~col(field).rlike(pattern), field)
    return reason
