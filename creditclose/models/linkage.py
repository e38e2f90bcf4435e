"""Link unmatched reviews to loans using probabilistic record linkage.

A review's candidates are all loans that match one of its blocking keys: an ID within one edit,
the secondary ID, or the three credit values combined. Placeholder and blank IDs are not used as
blocking keys. Loans that are indistinguishable under a blocking key are collapsed into one
candidate with a count, so a common key does not cause a cross join of reviews and loans. A
logistic regression then scores each candidate pair on its comparison features.

The training set is the reviews whose ID identifies a single loan, open or not. Their IDs are
correct by definition, so a synthetic typo is injected into most of them; otherwise the model
could learn only that equal IDs match.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    regexp_replace,
    size,
    struct,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from creditclose.functions import ColumnOrName
from creditclose.functions.aggregates import highest
from creditclose.functions.credit import CREDIT_FIELDS, clean_credit_columns
from creditclose.functions.keys import ACCOUNT_KEYED_SOURCE, PLACEHOLDER_ID
from creditclose.functions.text import normalize_text, normalize_columns
from creditclose.models import training
from creditclose.operators.conform import unpivot_values, project
from creditclose.operators.edits import (
    find_single_edit_pairs,
    transpose_chars_at,
    delete_char_at,
)
from creditclose.operators.joins import Join, salted_join
from creditclose.operators.lookup import first_per_key
from creditclose.plans.reviews import REVIEW_COLUMNS, get_month_end_reviews
from creditclose.plans.scope import (
    LOAN_PARTITION_KEYS,
    LOAN_KEY_COLUMNS,
    in_month_ends,
    is_reported,
    with_join_keys,
)
from creditclose.plans.snapshot import with_system_values
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize

# Maximum difference, in points, between a review value and a system value for a close match.
MATCH_TOLERANCES = {"orig_ltv": 5, "orig_fico": 25, "curr_fico": 25}

LINK_COLUMNS = ("loan_source", "loan_account", "loan_review_key", "loan_is_open")


def learned_review_linkage(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Link each review that matches no open loan to its most likely loan in the ledger.

    Returns one row per unmatched review, with the linked loan, whether it is open at month-end,
    the ``probability`` that the link is correct, and the number of ``candidates``. The loan
    columns are null if there is no candidate. Saves the model and its holdout accuracy to
    ``linkage_model``.
    """
    inputs = Inputs(spark, data)
    loans = materialize(_build_loan_key_history(inputs, settings))
    reviews = materialize(
        _build_linkage_cases(get_month_end_reviews(inputs, settings), loans, settings)
    )
    features = _comparison_features()
    is_true_match = struct(*(f"loan.{name}" for name in LOAN_KEY_COLUMNS)) == col(
        "answer"
    )
    pairs_df = materialize(
        project(
            _generate_candidate_pairs(reviews, loans),
            "case_id",
            "split",
            "alike",
            counted=_candidate_loan_count(),
            loan_source="loan.source_code",
            loan_account="loan.account_id",
            loan_review_key="loan.review_key",
            loan_is_open="loan.is_open",
            label=is_true_match.cast("int"),
            **features,
        )
    )

    model = _fit_linkage_model(
        pairs_df.filter(training.in_split("train")), list(features)
    )
    linked_df = reviews.join(
        _select_best_candidates(pairs_df, model), "case_id", "left"
    )

    metrics_df = linked_df.filter(training.in_split("holdout")).agg(
        count("*").alias("holdout_reviews"),
        avg(zeroifnull("label")).alias("holdout_accuracy"),
    )
    folder = resolve_output_folder(spark, output)
    training.save_model(folder / "linkage_model", model, **metrics_df.first().asDict())
    unmatched_df = linked_df.filter(training.in_split("unmatched"))
    output_columns = [*REVIEW_COLUMNS, *LINK_COLUMNS, "probability", "candidates"]
    return unmatched_df.select(*output_columns).fillna(0, "candidates")


def _build_loan_key_history(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return one row per loan and historical review key, with the values closest to month-end."""
    key_columns = [*LOAN_PARTITION_KEYS, "review_key"]
    is_open = coalesce(
        in_month_ends(settings.as_of) & is_reported(settings), lit(False)
    )
    ledger_df = (
        with_join_keys(inputs["loans"], settings.text_match, ["review_key"])
        .withColumn("is_open", is_open)
        .withColumns(normalize_columns(*LOAN_KEY_COLUMNS))
    )
    order_by = [
        ~col("is_open"),
        F.abs(col("date_key").cast("long") - settings.date_key),
    ]
    value_columns = [
        "is_open",
        "formatted_id",
        "category",
        "lien_position",
        "curr_fico",
    ]
    nearest_df = materialize(
        first_per_key(ledger_df, key_columns, order_by, value_columns)
    )
    nearest_df = nearest_df.withColumnRenamed("review_key", "known_as")
    enriched_df = with_system_values(nearest_df, inputs, settings).withColumns(
        {
            **clean_credit_columns(),
            "review_key": col("known_as"),
            "second_id": _valid_key_or_null("formatted_id"),
        }
    )
    history_df = first_per_key(
        enriched_df,
        key_columns,
        CREDIT_FIELDS,
        [*CREDIT_FIELDS, "second_id", "is_open"],
    )
    return history_df.withColumn("entry_id", monotonically_increasing_id())


def _valid_key_or_null(key: str) -> Column:
    """Return the normalized ID, or null if it is the placeholder or has no letters or digits."""
    return when(
        (normalize_text(key) != PLACEHOLDER_ID) & (_normalize_id(key) != ""),
        normalize_text(key),
    )


def _build_linkage_cases(
    reviews: DataFrame, loans: DataFrame, settings: Settings
) -> DataFrame:
    """Return the unmatched reviews, plus labeled examples from reviews whose loan is known.

    The ground truth, ``answer``, is the key's only open loan or, if none is open, its only loan.
    """
    loan_key = struct(*LOAN_KEY_COLUMNS)
    open_loan_count = count_if("is_open")
    single_loan = when(count("*") == 1, F.min(loan_key))
    key_owners_df = loans.groupBy("review_key").agg(
        open_loan_count.alias("open_owners"),
        single_loan.when(
            open_loan_count == 1, F.min(when(col("is_open"), loan_key))
        ).alias("owner"),
    )
    keyed_df = materialize(
        reviews.withColumn("review_key", settings.text_match.key("account_id"))
    )
    joined_df = salted_join(keyed_df, Join(key_owners_df, ["review_key"], unique=True))

    is_labeled = isnotnull("owner.account_id") & isnotnull(
        _valid_key_or_null("review_key")
    )
    splits = array(
        when(zeroifnull("open_owners") == 0, "unmatched"),
        when(is_labeled, training.assign_split("owner.account_id")),
    )
    cases_df = joined_df.withColumn("split", explode(array_compact(splits)))
    is_unmatched = training.in_split("unmatched")
    return cases_df.withColumns(
        {
            "case_id": monotonically_increasing_id(),
            "answer": when(~is_unmatched, col("owner")),
            "written": when(is_unmatched, col("review_key")).otherwise(
                _inject_typo("review_key")
            ),
            "second_id": when(
                col("source_code") == ACCOUNT_KEYED_SOURCE,
                _valid_key_or_null("formatted_id"),
            ),
        }
    )


def _inject_typo(name: str) -> Column:
    """Apply one common typo, or none, to the key, chosen deterministically from its hash."""
    key = col(name)

    def hash_bucket(salt: str, num_buckets: Column) -> Column:
        return pmod(xxhash64(lit(salt), key), num_buckets).cast("int")

    position = hash_bucket("position", greatest(length(key), lit(1))) + 1
    digit = hash_bucket("digit", lit(10)).cast("string")
    variants = array(
        key,
        concat(lit(" "), key),
        delete_char_at(key, position),
        transpose_chars_at(key, position),
        overlay(key, digit, position, 0),
        overlay(key, digit, position, 1),
        lit(None),
    )
    return get(variants, hash_bucket("slip", size(variants)))


def _normalize_id(key: ColumnOrName) -> Column:
    """Uppercase an ID, strip punctuation and whitespace, and replace the letter O with zero."""
    return translate(regexp_replace(upper(key), r"[^\p{L}\p{N}]", ""), "O", "0")


def _explode_blocking_keys(normalized_id: Column) -> Column:
    """Generate one row per blocking key, with its type in ``kind`` and its hash in ``clue``."""
    parts_by_kind = {
        "id": [normalized_id],
        "second_id": ["second_id"],
        "values": list(CREDIT_FIELDS),
    }
    blocking_keys = {
        kind: [when(isnotnull(concat(*parts)), xxhash64(lit(kind), *parts))]
        for kind, parts in parts_by_kind.items()
    }
    return unpivot_values(blocking_keys, "kind", "clue")


def _build_blocking_index(loans: DataFrame) -> DataFrame:
    """Index loans by blocking key (``clue``), collapsing those a review cannot distinguish.

    Each group has one representative ``entry_id`` and its size in ``alike``.
    """
    keyed_df = loans.select(
        "*", _explode_blocking_keys(_normalize_id(_valid_key_or_null("review_key")))
    ).dropna(subset="clue")
    # Loans with a similar ID are found through the ID blocking keys, so value blocks can ignore IDs.
    ids = when(col("kind") != "values", struct("review_key", "second_id"))
    groups_df = keyed_df.groupBy(
        "clue", "source_code", "is_open", ids, *CREDIT_FIELDS
    ).agg(
        min_by("entry_id", struct("account_id", "review_key")).alias("entry_id"),
        count("*").alias("alike"),
    )
    groups_df = materialize(groups_df.select("clue", "entry_id", "alike"))
    block_sizes_df = groups_df.groupBy("clue").agg(F.sum("alike").alias("clue_owners"))
    return materialize(
        salted_join(groups_df, Join(block_sizes_df, ["clue"], unique=True))
    )


def _generate_candidate_pairs(reviews: DataFrame, loans: DataFrame) -> DataFrame:
    """Pair each review with every ``loan`` that matches one of its blocking keys."""
    cases_df = reviews.withColumn("typed", _normalize_id("written"))
    review_ids_df = cases_df.select("typed").dropna().distinct()
    similar_ids_df = find_single_edit_pairs(
        review_ids_df,
        loans.select(_normalize_id(_valid_key_or_null("review_key")))
        .dropna()
        .distinct(),
    )
    id_variants_df = similar_ids_df.select("typed", "target").union(
        review_ids_df.select("typed", "typed")
    )
    expanded_df = salted_join(cases_df, Join(materialize(id_variants_df), ["typed"]))
    blocking_keys_df = materialize(
        expanded_df.select("case_id", _explode_blocking_keys(col("target")))
        .dropna()
        .distinct()
    )

    candidates_df = salted_join(
        blocking_keys_df, Join(_build_blocking_index(loans), ["clue"], "inner")
    )
    min_counts = (F.min(name).alias(name) for name in ("alike", "clue_owners"))
    value_match_count = F.max(when(col("kind") == "values", col("alike"))).alias(
        "alike_by_values"
    )
    pairs_df = materialize(
        candidates_df.groupBy("case_id", "entry_id").agg(*min_counts, value_match_count)
    )
    loan_join = Join(
        project(loans, "entry_id", loan=struct("*")), ["entry_id"], unique=True
    )
    return salted_join(pairs_df, loan_join, Join(cases_df, ["case_id"], unique=True))


def _candidate_loan_count() -> Column:
    """Return the number of loans a candidate contributes to the review's candidate count.

    Loans with the same credit values as the review are counted under that blocking key.
    """
    same_values = reduce(
        and_, (col(name) == col(f"loan.{name}") for name in CREDIT_FIELDS)
    )
    return when(same_values, zeroifnull("alike_by_values")).otherwise(col("alike"))


def _comparison_features() -> dict[str, Column]:
    """Build agreement indicators for a review and a candidate, plus the log of the block size.

    An indicator is 0 when either side is null.
    """
    edit_distance = levenshtein("typed", _normalize_id("loan.review_key"), 2)
    conditions = {
        "same_id": col("written") == col("loan.review_key"),
        "same_letters": edit_distance == 0,
        "one_edit": edit_distance == 1,
        "two_edits": edit_distance == 2,
        "other_id": edit_distance < 0,
        "same_second_id": col("second_id") == col("loan.second_id"),
        "other_second_id": col("second_id") != col("loan.second_id"),
        "own_list": col("source_code") == col("loan.source_code"),
        "is_open": col("loan.is_open"),
    }
    for name, tolerance in MATCH_TOLERANCES.items():
        abs_diff = F.abs(col(name).cast("double") - col(f"loan.{name}").cast("double"))
        conditions[f"same_{name}"] = abs_diff == 0
        conditions[f"close_{name}"] = (abs_diff > 0) & (abs_diff <= tolerance)
        conditions[f"other_{name}"] = abs_diff > tolerance
    indicators = {
        name: when(condition, 1.0).otherwise(0.0)
        for name, condition in conditions.items()
    }
    return indicators | {"log_clue_owners": ceil(log2("clue_owners"))}


def _fit_linkage_model(
    train_df: DataFrame, feature_columns: list[str]
) -> PipelineModel | None:
    """Fit the match classifier, or return ``None`` unless both classes are present."""
    # There are few distinct feature combinations, so train on those, weighted by their counts.
    weighted_df = materialize(train_df.groupBy("label", *feature_columns).count())
    if weighted_df.agg(F.min("label") < F.max("label")).first()[0] is not True:
        return None
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.001, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(weighted_df)


def _select_best_candidates(
    pairs_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Select each review's most likely candidate, or the closest ID if there is no model."""
    if model is None:
        scored_df = pairs_df.withColumn("chance", lit(None).cast("double"))
    else:
        scored_df = model.transform(pairs_df).withColumn(
            "chance", training.positive_probability()
        )
    best_df = first_per_key(
        scored_df,
        ["case_id"],
        [
            *map(highest, ["chance", "same_letters", "one_edit", "is_open"]),
            *LINK_COLUMNS,
        ],
        [*LINK_COLUMNS, "chance", "label"],
        candidates=F.sum("counted"),
        all_chances=F.sum(col("chance") * col("alike")),
    )
    # Only one candidate can be correct, so normalize when the probabilities sum to more than 1.
    return best_df.withColumn(
        "probability", col("chance") / greatest("all_chances", lit(1.0))
    )
