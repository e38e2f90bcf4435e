"""Mix sources to target weights: allocate a word budget, fit sampling rates, round to copy counts.

Per-source statistics stay in a DataFrame, so this scales from a handful of collections to
millions of hosts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from creditclose.llm.entropy_balancing import (
    RateParams,
    fit_sampling_rates,
    join_sources,
)
from creditclose.llm.frames import (
    array_literal,
    doc_key_expressions,
    join_lookup_struct,
    apply_arrow_udf,
    temp_column_name,
    text_bytes,
)
from creditclose.operators.conform import project
from creditclose.operators.ranking import with_running_total
from creditclose.sources.staging import materialize

# Documents larger than this fraction of their source's target are rounded first, so that smaller
# documents can compensate for their rounding error.
COARSE_SHARE = 0.02

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    length_slack: float = 0.25,
) -> DataFrame:
    """Compute per-document copy counts so that each ``source`` meets its target share of words.

    Sampling rates come from ``entropy_balancing``. They are rounded by order sampling on a hash of
    id and text, so the result is deterministic and each source is within half a document of its
    target. Rows with the same id, text and source are rounded as one document and get the same
    number of copies. Null is treated as a separate source. Null and empty texts have size zero and
    get no copies.

    Args:
        weights: A mapping from source to weight (missing sources get zero), or a list assigned
            round-robin to the sources, sorted by code point with nulls last.
        budget: The output size as a multiple of the corpus size.
        max_repeats: The maximum number of copies per document. Any shortfall this causes for a
            source is redistributed to the other sources by weight.
        length_slack: How far the length distribution may deviate to keep rates uniform. This is
            the penalty on the squared tilt in the dual objective, and must be positive.

    Returns:
        Every input row with its ``size`` in words, ``source_size``, its source's ``target``, its
        ``rate`` and its ``copies``.
    """
    size = apply_arrow_udf(_count_words, "long", text_bytes())
    row_hash = doc_key_expressions()["row_hash"]
    doc_sizes = materialize(
        project(docs, source=_source_key(), size=size, draw=row_hash)
    )
    histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = allocate_budget(
        materialize(_with_weights(source_sizes, weights)), budget, max_repeats
    )

    has_words = col("size") > 0
    active_sources = sources.filter(col("target") > 0)
    fitted_sources, rate_params = fit_sampling_rates(
        histogram.filter(has_words), active_sources, max_repeats, length_slack
    )
    cutoffs = _with_cutoffs(
        fitted_sources,
        _rank_by_priority(doc_sizes.filter(has_words), fitted_sources, rate_params),
    )
    plans = materialize(sources.join(cutoffs.drop("target"), "source", "left"))

    hash_col = temp_column_name()
    plan_col = temp_column_name()
    mixed = docs.withColumns({"size": size, hash_col: row_hash})
    mixed = join_lookup_struct(mixed, [_source_key()], plans, ["source"], plan_col)
    plan = col(plan_col)
    rate = when(
        has_words & (plan["target"] > 0), rate_params.column(plan["multiplier"])
    ).otherwise(0.0)
    cutoff = when(_size_tier(plan["target"]) == "fine", plan["fine_cut"]).otherwise(
        plan["coarse_cut"]
    )
    copies = floor("rate") + when(
        _pareto_priority(col(hash_col)) <= cutoff, 1
    ).otherwise(0)
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
    }
    return (
        mixed.withColumns(new_columns)
        .withColumn("copies", copies.cast("int"))
        .drop(hash_col, plan_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    sampled = mixed.filter(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: a budget share by ``weight``, capped at ``max_repeats * source_size``.

    Each pass over the table redistributes the capped sources' excess to the remaining sources.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    share, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = share > cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(share, cap))
        share = remaining_budget * weight / uncapped_weight
        prev_num_capped = num_capped


def _count_words(text: bytes) -> int:
    return len(text.split())


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key that sorts the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    is_mapping = isinstance(weights, Mapping)
    values = [float(value) for value in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if is_mapping:
        weights_table = pa.table(
            {"source": pa.array(list(weights), pa.string()), "weight": values}
        )
        weights_df = sources.sparkSession.createDataFrame(weights_table).withColumn(
            "source", _source_key()
        )
        return sources.join(weights_df, "source", "left").fillna(0.0, "weight")
    ranked = with_running_total(
        sources.withColumn("one", lit(1)), ["source"], "one", "place"
    )
    weight_idx = (col("place") - 1) % len(values)
    return project(
        ranked, *sources.columns, weight=array_literal(values, "double")[weight_idx]
    )


def _size_tier(target: Column) -> Column:
    return when(col("size") <= COARSE_SHARE * target, "fine").otherwise("coarse")


def _pareto_priority(row_hash: Column) -> Column:
    """Return Rosén's Pareto sampling priority, which tends lower for larger fractional rates.

    Integer rates need no rounding, so their priority is null.
    """
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    fraction = col("rate") - floor("rate")
    odds = uniform * (1 - fraction)
    return when(fraction > 0, odds / (odds + (1 - uniform) * fraction))


def _rank_by_priority(
    doc_sizes: DataFrame, sources: DataFrame, rate_params: RateParams
) -> DataFrame:
    """Sum ``words`` by source, tier and priority (``ticket``), with a running total in ``upto``.

    ``certain`` and ``owed`` count the words from the rate's integer and fractional parts. The
    running total is range-partitioned, so even a very large source is spread across tasks.
    """
    rated_df = join_sources(doc_sizes, sources).withColumn(
        "rate", rate_params.column(col("multiplier"))
    )
    rated_df = rated_df.withColumns(
        {"tier": _size_tier(col("target")), "ticket": _pareto_priority(col("draw"))}
    )
    sort_keys = ["source", "tier", "ticket"]
    size = col("size")
    base_copies = floor("rate")
    priorities = rated_df.groupBy(*sort_keys).agg(
        F.sum(size).alias("words"),
        F.sum(size * base_copies).alias("certain"),
        F.sum(size * (col("rate") - base_copies)).alias("owed"),
    )
    return materialize(with_running_total(priorities, sort_keys, "words", "upto"))


def _with_cutoffs(sources: DataFrame, priorities: DataFrame) -> DataFrame:
    """Add ``coarse_cut`` and ``fine_cut``: each tier's last priority that rounds up, or null."""
    running_total = col("upto")
    words = col("words")
    tier_targets = {
        "coarse": F.round("coarse_owed", 3),
        "fine": col("target") - col("certain") - zeroifnull("coarse_added"),
    }
    in_tier = {
        tier: (col("tier") == tier) & isnotnull("ticket") for tier in tier_targets
    }
    totals = priorities.groupBy("source").agg(
        F.sum("certain").alias("certain"),
        F.sum(when(in_tier["coarse"], col("owed"))).alias("coarse_owed"),
        *(
            F.min(when(in_tier[tier], running_total - words)).alias(f"{tier}_start")
            for tier in tier_targets
        ),
    )
    sources = sources.join(totals, "source")
    for tier, tier_target in tier_targets.items():
        sources = materialize(sources)
        targets_df = project(sources, "source", start=f"{tier}_start", goal=tier_target)
        reduces_error = running_total - col("start") - words / 2 < col("goal")
        rounded_up = join_sources(priorities.filter(in_tier[tier]), targets_df).filter(
            reduces_error
        )
        cutoffs = rounded_up.groupBy("source").agg(
            F.max("ticket").alias(f"{tier}_cut"), F.sum(words).alias(f"{tier}_added")
        )
        sources = sources.join(cutoffs, "source", "left")
    return sources
