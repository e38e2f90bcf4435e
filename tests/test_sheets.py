"""Tests for parsing, importing and exporting review sheets, using synthetic valid and malformed data."""

from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import spark_partition_id

from creditclose.jobs import sheets
from creditclose.sources.folders import resolve_output_folder
from creditclose.sources.schemas import REVIEW_FIELDS, SCHEMAS
from creditclose.sources.sheets import parse_sheets
from creditclose.sources.tables import Table
from tests.building import make_dataframe, make_loan, make_sheet, write_tables
from tests.comparing import as_multiset

HEADER = "Account #,Original LTV Used,Original FICO,Current FICO,CHECKED"


def collect_parsed_lines(spark, *input_sheets):
    lines_df = parse_sheets(
        make_dataframe(spark, list(input_sheets), **SCHEMAS["review_sheets"])
    )
    return sorted(lines_df.collect(), key=lambda row: (row.sheet_id, row.line_no))


def test_reject_reason_is_first_failed_validation(spark):
    expected = {
        "007,80.1234,0700,,Y": None,
        '" ",,,"",': None,
        "1,80,700,700": "cells",
        "1,80,700,700,Y,": "cells",
        '1,80,700,700,"open': "cells",
        '1,80,700,700,"a"b': "cells",
        '1,80,700,700,a"b': "cells",
        " ": "cells",
        '"",x,x,x,Y': "account",
        "1,80%,x,x,Y": "orig_ltv",
        "1,80.,700,700,Y": "orig_ltv",
        "1,100000,700,700,Y": "orig_ltv",
        "1,80, 700,x,Y": "orig_fico",
        "1,80,700,\N{ARABIC-INDIC DIGIT SEVEN},Y": "curr_fico",
    }
    lines = collect_parsed_lines(spark, make_sheet(1, "\r\n".join([HEADER, *expected])))
    assert [line.reason for line in lines] == list(expected.values())
    assert [line.raw_line for line in lines if line.reason] == list(expected)[2:]


def test_header_matching_ignores_case_and_order_and_uses_leftmost_duplicate(spark):
    header = '"Notes, if any",checked,"ACCOUNT #",Account #,current fico,Original FICO,'
    content = f'\N{BYTE ORDER MARK}{header}Original LTV Used\n\nn,"a ""b"", c",007 ,x,1,2,3.5\n'
    (line,) = collect_parsed_lines(spark, make_sheet(1, content))
    assert line.line_no == 3
    assert [line[f] for f in REVIEW_FIELDS] == [
        "007 ",
        "007 ",
        Decimal("3.5"),
        2,
        1,
        'a "b", c',
    ]


def test_rejects_empty_sheets_and_invalid_headers(spark):
    lines = collect_parsed_lines(
        spark,
        make_sheet(1, None),
        make_sheet(2, ""),
        make_sheet(3, HEADER + "\n"),
        make_sheet(4, HEADER + "\n1,,,,", "AFS"),
        make_sheet(5, HEADER + "\n1,,,,", "XX"),
    )
    assert [(line.sheet_id, line.line_no, line.reason) for line in lines] == [
        (1, 0, "empty_sheet"),
        (2, 0, "empty_sheet"),
        (4, 2, "header"),
        (5, 2, "header"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    (line,) = collect_parsed_lines(
        spark, make_sheet(1, f'{HEADER}\n1,,,,"' + 'a"",' * 100_000 + '"')
    )
    assert line.check_status == 'a",' * 100_000


def test_large_sheet_is_parsed_across_multiple_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    large_sheet = make_sheet(
        1, "\n".join([HEADER, *(f"{line_no},,,," for line_no in range(2, 50_000))])
    )
    lines_df = parse_sheets(
        make_dataframe(spark, [large_sheet], **SCHEMAS["review_sheets"])
    )
    counts_df = (
        lines_df.filter("line_no = account_id").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 49_998 and max(partition_sizes) < 10_000


def test_reimport_replaces_sheet_lines_across_partitions_and_quarantine(
    spark, tmp_path
):
    def import_sheets(dir_name, *input_sheets):
        data_dir = write_tables(tmp_path / dir_name, review_sheets=list(input_sheets))
        imported_df = sheets.import_review_sheets(
            spark, data_dir, output=tmp_path / "out"
        )
        return as_multiset(
            imported_df.select("sheet_id", "period_suffix", "account_id")
        )

    import_sheets(
        "first",
        *(make_sheet(sheet_id, f"{HEADER}\nold,,,,\nbad") for sheet_id in (1, 2, 3)),
    )
    actual = import_sheets(
        "again",
        make_sheet(1, f"{HEADER}\nnew,,,,", period_suffix=""),
        make_sheet(2, HEADER),
    )
    assert actual == Counter([(1, "", "new"), (3, "013118", "old")])
    quarantine_df = Table(
        resolve_output_folder(spark, tmp_path / "out") / "sheet_quarantine"
    ).read()
    assert as_multiset(quarantine_df.select("sheet_id", "raw_line")) == Counter(
        [(3, "bad")]
    )


def test_exported_worklists_round_trip_through_parser(spark, tmp_path):
    loans = [
        make_loan(' 0,"7', "01-1", source_code="AFS"),
        make_loan("B", "007", curr_fico=0),
    ]
    data_dir = write_tables(
        tmp_path / "data", loans=loans, loan_facts=[("007", Decimal("80.5"), None)]
    )
    sheets.next_review_lists(spark, data_dir, output=tmp_path / "out")

    files = sorted(tmp_path.glob("out/worklists/data/*/*/*.csv"))
    assert {file.parent.name for file in files} == {"AFS", "ML", "IL"}
    lines = collect_parsed_lines(
        spark,
        *(make_sheet(n, f.read_text(), f.parent.name) for n, f in enumerate(files)),
    )
    assert [
        [line[f] for f in ("list_code", "reason", *REVIEW_FIELDS)] for line in lines
    ] == [
        ["AFS", None, ' 0,"7', "01-1", None, None, 700, None],
        ["ML", None, "007", "007", Decimal("80.5"), None, 0, None],
    ]


def test_rejects_preserve_line_numbers_and_raw_text(rows_of):
    content = f"{HEADER}\r\n1,80,700,700,Y\r\n\r\n,80%,,,\r\n2,80%,N/A,,\r\n"
    input_sheets = [
        make_sheet(1, content),
        make_sheet(2, None),
        make_sheet(3, f"{HEADER}\n1,,,,", "IL"),
    ]
    assert rows_of("review_sheet_rejects", review_sheets=input_sheets) == [
        (1, 4, "ML", "account", ",80%,,,"),
        (1, 5, "ML", "orig_ltv", "2,80%,N/A,,"),
        (2, 0, "ML", "empty_sheet", None),
        (3, 2, "IL", "header", "1,,,,"),
    ]
