"""String normalization and comparison rules that match the source systems."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, rtrim, upper, when

from creditclose.functions import ColumnOrName, as_column


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase and trim trailing spaces, preserving leading spaces and other whitespace."""
    return upper(rtrim(text))


def normalize_columns(*column_names: str) -> dict[str, Column]:
    """Return a ``DataFrame.withColumns`` mapping that normalizes the given columns."""
    return {name: normalize_text(name) for name in column_names}


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in mapping order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


class TextMatch(Enum):
    """Comparison mode for codes, names and keys.

    ``FOLDED`` ignores case and trailing spaces, as the source systems do. ``EXACT`` suits data
    that is already clean, and lets Parquet readers skip row groups on string filters.
    """

    FOLDED = "folded"
    EXACT = "exact"

    def key(self, text: ColumnOrName) -> Column:
        """Return the column's comparison key under this mode."""
        return normalize_text(text) if self is TextMatch.FOLDED else as_column(text)

    def literal(self, value: str) -> str:
        """Return a Python string's comparison key under this mode."""
        return value.rstrip(" ").upper() if self is TextMatch.FOLDED else value

    def is_one_of(self, text: ColumnOrName, values: Iterable[str]) -> Column:
        """Check whether the text matches any of the values. Null input returns null."""
        return self.key(text).isin([self.literal(value) for value in values])
