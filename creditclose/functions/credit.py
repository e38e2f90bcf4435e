"""Credit rules: source precedence and valid ranges for credit scores and LTV ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nvl2, when

from creditclose.functions import ColumnOrName, as_column

# The three fields reconciled by the month-end close.
CREDIT_FIELDS = ("orig_ltv", "orig_fico", "curr_fico")

# Represents any score or ratio without loss of precision.
CREDIT_VALUE_TYPE = "decimal(14,4)"

# Valid ranges (inclusive) for scores and loan-to-value percentages.
SCORE_RANGE = (300, 850)
RATIO_RANGE = (2, 200)

# Reporting bands. Score bands include both bounds; ratio bands include only the upper bound.
SCORE_BANDS = ((300, 619), (620, 679), (680, 739), (740, 850))
RATIO_BANDS = ((0, 60), (60, 80), (80, 90), (90, 100))
UNKNOWN_BAND = "unknown"
SCORE_BAND_NAMES = (*(f"{low}-{high}" for low, high in SCORE_BANDS), UNKNOWN_BAND)


def orig_fico(
    is_commercial: Column, guarantor_score: ColumnOrName, min_score: ColumnOrName
) -> Column:
    """Return a commercial loan's guarantor score if present, else the lowest borrower score."""
    return coalesce(when(is_commercial, as_column(guarantor_score)), min_score)


def orig_ltv(
    is_commercial: Column,
    lien: ColumnOrName,
    final_ltv: ColumnOrName,
    ltv: Column,
    cltv: Column,
) -> Column:
    """Return the collateral LTV for commercial loans (no fallback), else LTV or CLTV by lien."""
    return when(is_commercial, as_column(final_ltv)).otherwise(
        select_by_lien(lien, ltv, cltv)
    )


def select_by_lien(
    lien: ColumnOrName, standalone: ColumnOrName, combined: ColumnOrName
) -> Column:
    """Return ``standalone`` for a first lien and ``combined`` for any other or unknown position."""
    return when(as_column(lien) == 1, as_column(standalone)).otherwise(
        as_column(combined)
    )


def matched_or_fallback(
    match_marker: ColumnOrName, value: ColumnOrName, fallback: ColumnOrName
) -> Column:
    """Return ``value``, even if null, when the lookup matched; otherwise return ``fallback``."""
    return nvl2(match_marker, value, fallback)


def match_flag(match_marker: ColumnOrName) -> Column:
    """Return ``Y`` if a lookup row matched, else ``N``."""
    return nvl2(match_marker, lit("Y"), lit("N"))


def valid_score_or_null(score: ColumnOrName) -> Column:
    """Return the score if it is within ``SCORE_RANGE``, else null."""
    return _null_if_out_of_range(as_column(score), SCORE_RANGE)


def valid_ratio_or_null(ratio: ColumnOrName) -> Column:
    """Return the ratio if it is within ``RATIO_RANGE``, else null."""
    return _null_if_out_of_range(as_column(ratio), RATIO_RANGE)


def clean_credit_columns() -> dict[str, Column]:
    """Return a ``DataFrame.withColumns`` mapping that nulls out-of-range ``CREDIT_FIELDS``."""
    return {
        "orig_ltv": valid_ratio_or_null("orig_ltv"),
        "orig_fico": valid_score_or_null("orig_fico"),
        "curr_fico": valid_score_or_null("curr_fico"),
    }


def score_band(score: ColumnOrName) -> Column:
    """Return the reporting band label for a score."""
    value = as_column(score)
    bands = [
        when(value.between(low, high), f"{low}-{high}") for low, high in SCORE_BANDS
    ]
    return coalesce(*bands, lit(UNKNOWN_BAND))


def ratio_band(ratio: ColumnOrName) -> Column:
    """Return the reporting band label for a ratio."""
    value = as_column(ratio)
    upper_bound = RATIO_BANDS[-1][1]
    bands = [when(value > low, f"{low}-{high}") for low, high in reversed(RATIO_BANDS)]
    return coalesce(
        when(value > upper_bound, f"over {upper_bound}"), *bands, lit(UNKNOWN_BAND)
    )


def _null_if_out_of_range(value: Column, bounds: tuple[int, int]) -> Column:
    return when(value.between(*bounds), value)
