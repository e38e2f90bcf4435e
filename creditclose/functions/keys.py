"""Join keys for looking up a loan in other systems.

Keys are derived from the untrimmed servicing id. The id is not validated: a malformed id produces
a key that matches nothing. Use ``classify_id_format`` to find such ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from creditclose.functions import ColumnOrName, as_column
from creditclose.functions.text import TextMatch

# The ledger's placeholder id for loans without a servicing record, and its customer key.
PLACEHOLDER_ID = "00-00000000"
PLACEHOLDER_KEY = "00000000"

# The source system whose reviews are keyed by account id rather than servicing id.
ACCOUNT_KEYED_SOURCE = "AFS"

KEY_LENGTH = 8
KEY_NAMES = ("customer_key", "loan_key", "collateral_key", "review_key")


def is_seven_form(formatted_id: ColumnOrName) -> Column:
    """Check whether the id is in the ``PP-7DDDDD-C`` family, which other systems normalize."""
    return substring(formatted_id, 4, 1) == "7"


def collateral_key(formatted_id: ColumnOrName) -> Column:
    """Return the last eight characters, regardless of format: ``01-712345-9`` -> ``712345-9``."""
    return substring(formatted_id, -KEY_LENGTH, KEY_LENGTH)


def customer_key(formatted_id: ColumnOrName) -> Column:
    """Return the normalized id without its prefix: ``01-712345-9`` -> ``07123459``."""
    return when(
        is_seven_form(formatted_id), _normalize_seven_form_id(formatted_id)
    ).otherwise(collateral_key(formatted_id))


def loan_key(formatted_id: ColumnOrName) -> Column:
    """Return the id in the standard format: ``01-712345-9`` -> ``01-07123459``."""
    prefix = substring(formatted_id, 1, 2)
    normalized_id = concat(prefix, lit("-"), _normalize_seven_form_id(formatted_id))
    return when(is_seven_form(formatted_id), normalized_id).otherwise(
        as_column(formatted_id)
    )


def review_key(
    source_code: ColumnOrName,
    account_id: ColumnOrName,
    formatted_id: ColumnOrName,
    text_match: TextMatch = TextMatch.FOLDED,
) -> Column:
    """Return the key that joins a loan to the review lists."""
    is_account_keyed = text_match.is_one_of(source_code, [ACCOUNT_KEYED_SOURCE])
    return when(is_account_keyed, as_column(account_id)).otherwise(
        as_column(formatted_id)
    )


def ledger_key(key_name: str, text_match: TextMatch = TextMatch.FOLDED) -> Column:
    """Derive one of ``KEY_NAMES`` from the ledger's id columns, without case folding or trimming."""
    if key_name == "review_key":
        return review_key("source_code", "account_id", "formatted_id", text_match)
    key_builders = {
        "customer_key": customer_key,
        "loan_key": loan_key,
        "collateral_key": collateral_key,
    }
    return key_builders[key_name]("formatted_id")


def classify_id_format(formatted_id: ColumnOrName) -> Column:
    """Return the label of the first format that matches the full id."""
    id_col = as_column(formatted_id)
    return (
        when(id_col.isNull() | (id_col == ""), "missing")
        .when(id_col == PLACEHOLDER_ID, "stand_in")
        .when(id_col.startswith(" ") | id_col.endswith(" "), "padded")
        .when(id_col.rlike(r"\A[0-9]{2}-7[0-9]{5}-[0-9A-Za-z]\z"), "seven_dashed")
        .when(is_seven_form(id_col), "seven_other")
        .when(id_col.rlike(r"\A[0-9]{2}-[0-9]{8}\z"), "standard")
        .otherwise("other")
    )


def _normalize_seven_form_id(formatted_id: ColumnOrName) -> Column:
    serial = substring(formatted_id, 4, 6)
    check_character = substring(formatted_id, -1, 1)
    return concat(lit("0"), serial, check_character)
