"""Settings for a close run: the month-end, the loan population and the text matching rule."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, datetime, time, timedelta

from creditclose.functions.periods import FIRST_YEAR, LAST_YEAR, to_date_key, to_suffix
from creditclose.functions.text import TextMatch

# Source systems included in the report: commercial, mortgage and instalment loans.
REPORT_SOURCES = ("AFS", "ML", "IL")

# Balance-sheet categories whose credit values are stored in the collateral system.
COMMERCIAL_CATEGORIES = ("Commercial Real Estate Mtgs", "Multifamily Mtgs 5+ Units")

# Balance-sheet categories that are secured by real estate.
REAL_ESTATE_CATEGORIES = (
    "Commercial Real Estate Mtgs",
    "Construction Loans",
    "Home Equity Lines of Credit",
    "Investor",
    "Loans Held for Sale",
    "MF / Comm'l Construction",
    "Multifamily Mtgs 5+ Units",
    "SFR Construction Loans",
    "Single Family Mtgs 1-4 Units",
)

FIRST_CLOSE_AFTER = timedelta(days=10)


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        as_of: The month-end to close.
        sources: Source systems whose loans are reported.
        status: The ledger status a loan must have to be reported.
        commercial_categories: Categories that take their values from the collateral system.
        categories: Report only these categories; ``None`` reports all of them.
        include_balance: Add ``orig_balance`` to the snapshot.
        text_match: How codes, names and keys are compared.
    """

    as_of: date = date(2017, 12, 31)
    sources: tuple[str, ...] = REPORT_SOURCES
    status: str = "OPEN"
    commercial_categories: tuple[str, ...] = COMMERCIAL_CATEGORIES
    categories: tuple[str, ...] | None = None
    include_balance: bool = False
    text_match: TextMatch = TextMatch.FOLDED

    def __post_init__(self) -> None:
        is_month_end = (self.as_of + timedelta(days=1)).day == 1
        if not (is_month_end and FIRST_YEAR <= self.as_of.year <= LAST_YEAR):
            raise ValueError(
                f"as_of must be the last day of a month in {FIRST_YEAR} to {LAST_YEAR}, "
                f"got {self.as_of}"
            )
        if not self.sources:
            raise ValueError("sources must name at least one source system")

    def as_note(self) -> dict:
        """Return the settings as a dict that round-trips through JSON, for use as table metadata."""
        serialized = {
            name: list(x) if isinstance(x, tuple) else x
            for name, x in asdict(self).items()
        }
        return serialized | {
            "as_of": self.as_of.isoformat(),
            "text_match": self.text_match.value,
        }

    @property
    def date_key(self) -> int:
        """The month-end in the ledger's date key format."""
        return to_date_key(self.as_of)

    @property
    def period_suffix(self) -> str:
        """The month-end in the MMddyy format used by the review lists."""
        return to_suffix(self.as_of)

    @property
    def previous_month_end(self) -> date:
        return self.as_of.replace(day=1) - timedelta(days=1)

    @property
    def first_close(self) -> datetime:
        """The time of the initial close run. Rows loaded at or after it are late-arriving."""
        return datetime.combine(self.as_of + FIRST_CLOSE_AFTER, time.min)


DEFAULT_SETTINGS = Settings()
