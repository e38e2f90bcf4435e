"""Month-end snapshot of open loans with their origination FICO score, LTV ratio and review status.

Lookup keys are not unique and the report does not deduplicate matches: a ledger row appears once
for every combination of matching lookup rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, right

from creditclose.functions import credit
from creditclose.functions.credit import CREDIT_FIELDS
from creditclose.functions.keys import KEY_LENGTH
from creditclose.functions.text import TextMatch
from creditclose.operators.joins import (
    Join,
    salted_join,
    colocate_by_first_key,
    fits_broadcast,
    copartition_joins,
)
from creditclose.operators.lookup import as_lookup, fill_missing, join_first_donor
from creditclose.plans.reviews import (
    REVIEW_JOIN_KEYS,
    REVIEW_PRECEDENCE,
    read_review_entries,
    build_review_join,
    review_join_keys,
)
from creditclose.plans.scope import (
    in_month_ends,
    normalized_keys,
    is_commercial,
    is_reported,
    join_loans,
    filter_open_loans,
    with_join_keys,
)
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import Inputs
from creditclose.sources.schemas import LOOKUP_KEYS, lookup_value_columns
from creditclose.sources.staging import materialize

_COLUMNS = (
    "date_key",
    "source_code",
    "account_id",
    "formatted_id",
    "category",
    "orig_balance",
    "curr_fico",
    "lien_position",
    "orig_date",
    "orig_fico",
    "orig_ltv",
    "check_status",
    "included",
)

# Status assigned during a refresh to loans with no matching review.
NOT_REVIEWED = "NA"

# Column that co-partitions the ledger with all four lookups. Holds the ledger row's customer key.
_COPARTITION_KEY = "lookup_home"


def snapshot_columns(settings: Settings) -> list[str]:
    return [
        name for name in _COLUMNS if settings.include_balance or name != "orig_balance"
    ]


def build_lookup_join(
    inputs: Inputs, name: str, match: TextMatch, how: str = "left"
) -> Join:
    """Build the join that adds a lookup's values to keyed ledger rows as ``<name>_*`` columns."""
    key = LOOKUP_KEYS[name]
    lookup_df = as_lookup(
        inputs[name], {key: match.key(key)}, lookup_value_columns(name), name
    )
    return Join(lookup_df, [key], how)


def resolve_ltv_ratio(ratio: str) -> Column:
    """Resolve ``ltv`` or ``cltv``, preferring a matched employee record even if its value is null."""
    return credit.matched_or_fallback(
        "employee_facts_found", f"employee_facts_{ratio}", f"loan_facts_{ratio}"
    )


def build_lookup_joins(inputs: Inputs, match: TextMatch) -> list[Join]:
    return [build_lookup_join(inputs, name, match) for name in LOOKUP_KEYS]


def build_copartitioned_lookups(
    inputs: Inputs, settings: Settings, month_ends: Sequence[date] = ()
) -> list[Join]:
    """Build lookup joins reusable by any full or partial close of the given month-ends."""
    loans = _read_reported_loans(inputs, settings, month_ends or [settings.as_of])
    return _copartition_lookups(
        loans, build_lookup_joins(inputs, settings.text_match), settings.text_match
    )


def _read_reported_loans(
    inputs: Inputs, settings: Settings, month_ends: Sequence[date]
) -> DataFrame:
    return (
        inputs.open()["loans"]
        .filter(in_month_ends(*month_ends))
        .filter(is_reported(settings))
    )


def _copartition_lookups(
    loans: DataFrame, lookups: Sequence[Join], match: TextMatch
) -> list[Join]:
    """Co-partition the lookup joins so the ledger is shuffled once instead of once per join key.

    A loan's other keys usually end with its customer key, so that is used as the partition key.
    """
    shuffle_keys = {join.on[0] for join in lookups if not fits_broadcast(join.rows)}
    if len(shuffle_keys) < 2 or fits_broadcast(loans):
        return list(lookups)
    rekeyed_joins = [
        (
            Join(
                join.rows.withColumnRenamed("customer_key", _COPARTITION_KEY),
                [_COPARTITION_KEY],
                join.how,
            )
            if "customer_key" in join.on
            else join
        )
        for join in lookups
    ]
    key_suffixes = {
        key: right(key, lit(KEY_LENGTH)) for key in ("loan_key", "collateral_key")
    }
    return copartition_joins(
        loans.withColumns(_join_keys(match)),
        rekeyed_joins,
        _COPARTITION_KEY,
        key_suffixes,
    )


def _join_keys(match: TextMatch) -> dict[str, Column]:
    keys = normalized_keys(match)
    return keys | {_COPARTITION_KEY: keys["customer_key"]}


def with_system_values(
    loans: DataFrame, inputs: Inputs, settings: Settings, *extra_joins: Join
) -> DataFrame:
    """Apply the four lookup joins and any extra joins, and resolve ``orig_fico`` and ``orig_ltv``."""
    return _resolve_system_values(
        loans, build_lookup_joins(inputs, settings.text_match), extra_joins, settings
    )


def _resolve_system_values(
    loans: DataFrame,
    lookups: Sequence[Join],
    extra_joins: Sequence[Join],
    settings: Settings,
) -> DataFrame:
    commercial = is_commercial(settings)
    score = credit.orig_fico(
        commercial, "collateral_guarantor_fico", "origination_min_fico"
    )
    ratio = credit.orig_ltv(
        commercial,
        "lien_position",
        "collateral_final_ltv",
        resolve_ltv_ratio("ltv"),
        resolve_ltv_ratio("cltv"),
    )
    *other_lookups, last_lookup = lookups
    joins = [
        *other_lookups,
        replace(last_lookup, then={"orig_fico": score, "orig_ltv": ratio}),
        *extra_joins,
    ]
    ordered_joins = sorted(joins, key=lambda join: join.how == "left")
    return join_loans(loans, *ordered_joins, keys=_join_keys(settings.text_match)).drop(
        _COPARTITION_KEY
    )


def match_loans(
    loans: DataFrame,
    entries: DataFrame,
    inputs: Inputs,
    settings: Settings,
    *,
    history: bool = False,
    paired: bool = False,
    lookups: Sequence[Join] = (),
) -> DataFrame:
    """Enrich ledger rows with system values, the review flag and the columns they derive from.

    ``paired`` colocates a loan's rows from two month-ends in the review join.
    ``lookups`` lets several closes share joins from ``build_copartitioned_lookups``, which must
    cover these rows.
    """
    *base_lookups, review_join = build_close_joins(entries, inputs, settings.text_match)
    lookups = (
        base_lookups
        if history
        else lookups or _copartition_lookups(loans, base_lookups, settings.text_match)
    )
    if paired:
        review_join = colocate_by_first_key(review_join)
    return apply_close_joins(loans, [*lookups, review_join], settings, history=history)


def build_close_joins(
    entries: DataFrame, inputs: Inputs, match: TextMatch
) -> list[Join]:
    """Build the five joins for a close: the four lookups, then the deduplicated review entries."""
    return [*build_lookup_joins(inputs, match), build_review_join(entries, match)]


def apply_close_joins(
    loans: DataFrame,
    joins: Sequence[Join],
    settings: Settings,
    *,
    history: bool = False,
) -> DataFrame:
    """Enrich ledger rows as ``match_loans`` does, using prebuilt joins from ``build_close_joins``.

    ``history`` returns the same rows with a plan optimized for loans that span many month-ends.
    """
    if history:
        joins = _build_history_joins(loans, joins, settings.text_match)
    *lookups, review_join = joins
    return _resolve_system_values(loans, lookups, [review_join], settings).withColumns(
        {
            "check_status": col("review_check_status"),
            "included": credit.match_flag("review_found"),
        }
    )


def _build_history_joins(
    loans: DataFrame, joins: Sequence[Join], match: TextMatch
) -> list[Join]:
    """Rewrite the close joins so the ledger is shuffled twice instead of four times.

    Every lookup key is derived from the servicing ID, so lookups are joined once per distinct ID.
    """
    *lookups, review_join = joins
    if not all(fits_broadcast(join.rows) for join in lookups):
        distinct_ids = materialize(loans.select("formatted_id").distinct())
        keys = normalized_keys(match, LOOKUP_KEYS.values())
        enriched_ids = salted_join(distinct_ids, *lookups, derived=keys).drop(*keys)
        lookups = [Join(materialize(enriched_ids), ["formatted_id"])]
    return [*lookups, colocate_by_first_key(review_join)]


def get_matched_loans(
    inputs: Inputs,
    settings: Settings,
    month_ends: Sequence[date] = (),
    *,
    lookups: Sequence[Join] = (),
) -> DataFrame:
    """Run ``match_loans`` on the open loans for ``month_ends``, defaulting to ``settings.as_of``."""
    month_ends = month_ends or [settings.as_of]
    loans = _read_reported_loans(inputs, settings, month_ends)
    entries = read_review_entries(inputs, *month_ends)
    month_count = len(month_ends)
    return match_loans(
        loans,
        entries,
        inputs,
        settings,
        history=month_count > 2,
        paired=month_count == 2,
        lookups=lookups,
    )


def get_reviewed_loans(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return only the open loans that have a review, with both system and review values."""
    loans = filter_open_loans(inputs.open()["loans"], settings)
    review_join = build_review_join(
        read_review_entries(inputs, settings.as_of), settings.text_match, "inner"
    )
    return with_system_values(loans, inputs, settings, review_join)


def fill_from_joined_review(matched_df: DataFrame) -> DataFrame:
    """Fill missing credit values from the already joined review columns, avoiding a second join."""
    return fill_missing(matched_df, {name: f"review_{name}" for name in CREDIT_FIELDS})


def build_snapshot(inputs: Inputs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Build the snapshot from system values. Reviews set only the flag and status."""
    return get_matched_loans(inputs, settings).select(*snapshot_columns(settings))


def reconcile(
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    month_ends: Sequence[date] = (),
    *,
    lookups: Sequence[Join] = (),
) -> DataFrame:
    """Build the reconciled snapshot. Multiple month-ends share a single pass over the lookups."""
    filled_df = fill_from_joined_review(
        get_matched_loans(inputs, settings, month_ends, lookups=lookups)
    )
    return filled_df.select(*snapshot_columns(settings))


def update_from_reviews(
    snapshot: DataFrame,
    entries: DataFrame,
    match: TextMatch = TextMatch.FOLDED,
    *,
    refresh_flag: bool = False,
    refresh_status: bool = False,
) -> DataFrame:
    """Fill a snapshot's missing values from each loan's top-ranked review, preserving row count.

    ``refresh_flag`` and ``refresh_status`` also recompute ``included`` and ``check_status`` from
    that review. The entries need no deduplication: duplicates cannot change which ranks first.
    """
    joined_df = join_first_donor(
        with_join_keys(snapshot, match, ["review_key"]),
        entries.withColumns(review_join_keys(match)),
        REVIEW_JOIN_KEYS,
        REVIEW_PRECEDENCE,
        [*CREDIT_FIELDS, "check_status"],
    )
    updated_df = fill_missing(
        joined_df, {name: f"donor_{name}" for name in CREDIT_FIELDS}
    )
    if refresh_flag:
        updated_df = updated_df.withColumn("included", credit.match_flag("donor_found"))
    if refresh_status:
        status = credit.matched_or_fallback(
            "donor_found", "donor_check_status", lit(NOT_REVIEWED)
        )
        updated_df = updated_df.withColumn("check_status", status)
    return updated_df.select(*snapshot.columns)


def is_included() -> Column:
    """Return whether the loan is on a review list, regardless of the review outcome."""
    return col("included") == "Y"


def extract(
    snapshot: DataFrame, source: str, match: TextMatch = TextMatch.FOLDED
) -> DataFrame:
    """Return the reviewed loans for one source system."""
    return snapshot.filter(is_included() & match.is_one_of("source_code", [source]))
