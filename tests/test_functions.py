"""Tests for key formats, text normalization, month-end dates and credit bands."""

import calendar
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from creditclose import Settings, TextMatch
from creditclose.functions import credit, keys, periods
from creditclose.functions.text import normalize_text
from tests.awkward import NBSP
from tests.building import make_dataframe


def evaluate(spark, data_type, values, *expressions):
    """Evaluate the expressions on column ``x`` and map each input value to its result(s)."""
    rows = (
        make_dataframe(spark, [(value,) for value in values], x=data_type)
        .select("x", *expressions)
        .collect()
    )
    return {row[0]: row[1:] if len(expressions) > 1 else row[1] for row in rows}


def test_join_keys_are_derived_from_untrimmed_id(spark):
    expected = {
        "01-10000001": ("10000001", "01-10000001", "10000001"),
        "01-712345-9": ("07123459", "01-07123459", "712345-9"),
        "01-7123459": ("07123459", "01-07123459", "-7123459"),
        "01-71234589": ("07123459", "01-07123459", "71234589"),
        "01-07123459": ("07123459", "01-07123459", "07123459"),
        "01-712345-9 ": ("0712345 ", "01-0712345 ", "12345-9 "),
        "01-7": ("077", "01-077", "01-7"),
        "123": ("123", "123", "123"),
        "": ("", "", ""),
        None: (None, None, None),
    }
    key_exprs = keys.customer_key("x"), keys.loan_key("x"), keys.collateral_key("x")
    assert evaluate(spark, "string", expected, *key_exprs) == expected


def test_id_format_must_match_entire_id(spark):
    expected = {
        None: "missing",
        "": "missing",
        "00-00000000": "stand_in",
        "00-00000000 ": "padded",
        "01-712345-x": "seven_dashed",
        "01-71234567": "seven_other",
        "01-10000001": "standard",
        "01-10000001\n": "other",
        "01-1000000\N{ARABIC-INDIC DIGIT ONE}": "other",
    }
    assert evaluate(spark, "string", expected, keys.classify_id_format("x")) == expected


def test_normalize_text_uppercases_and_trims_only_trailing_spaces(spark):
    expected = {
        "ab  ": "AB",
        " ab": " AB",
        "ab\t": "AB\t",
        f"é{NBSP}": f"É{NBSP}",
        " ": "",
    }
    assert evaluate(spark, "string", expected, normalize_text("x")) == expected
    assert {text: TextMatch.FOLDED.literal(text) for text in expected} == expected


def test_month_end_functions_match_calendar(spark):
    month_ends = [
        date(year, month, calendar.monthrange(year, month)[1])
        for year in range(2000, 2101)
        for month in range(1, 13)
    ]
    suffix = periods.date_key_to_suffix("x")
    actual_df = (
        spark.range(19_990_000, 21_010_000)
        .select(col("id").cast("int").alias("x"))
        .filter(periods.is_month_end("x"))
        .filter(periods.suffix_to_month_end(suffix) == col("x"))
        .select(
            periods.month_index("x"),
            periods.month_end_date("x"),
            periods.next_month_end("x"),
        )
    )
    expected = [
        (n, month_ends[n], periods.to_date_key(month_ends[n + 1])) for n in range(1200)
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_invalid_period_suffixes_parse_to_null(spark):
    invalid_suffixes = [
        "",
        "022917",
        "123017",
        "13117",
        "123117 ",
        "123117\n",
        "+23117",
        "abcdef",
        None,
    ]
    assert set(
        evaluate(
            spark, "string", invalid_suffixes, periods.suffix_to_month_end("x")
        ).values()
    ) == {None}


def test_score_and_ratio_band_boundaries(spark):
    scores = {
        299: "unknown",
        300: "300-619",
        620: "620-679",
        850: "740-850",
        None: "unknown",
    }
    assert evaluate(spark, "int", scores, credit.score_band("x")) == scores
    ratios = {
        0: "unknown",
        60: "0-60",
        Decimal("60.0001"): "60-80",
        100: "90-100",
        101: "over 100",
    }
    assert evaluate(spark, "decimal(9,4)", ratios, credit.ratio_band("x")) == ratios


@pytest.mark.parametrize(
    "day", [date(2017, 12, 30), date(1999, 12, 31), date(2016, 2, 28)]
)
def test_settings_reject_invalid_as_of_date(day):
    with pytest.raises(ValueError, match="last day of a month"):
        Settings(as_of=day)
