"""Detect PII with a weakly supervised span classifier trained on labeling function votes."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, pmod, xxhash64

from creditclose.llm.frames import doc_key_expressions, apply_arrow_udf, text_or_empty
from creditclose.llm.label_model import LabelModel, fit_label_model, sigmoid
from creditclose.llm.pii_labelers import LABELERS, Candidate, candidates
from creditclose.llm.spans import redact_spans
from creditclose.operators.conform import project
from creditclose.sources.staging import materialize

NUM_HASHED_FEATURES = 1 << 14
TRAINING_STEPS = 300
# L2 penalties. Word features are numerous and mostly seen once, so they are regularised more.
VOTE_PENALTY, WORD_PENALTY = 0.05, 3.0

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>"
_EXAMPLES_SCHEMA = (
    "array<struct<start: int, votes: array<tinyint>, features: array<int>>>"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on labeler votes and hashed kind, shape, word and context features."""

    labelers: LabelModel
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def probability(self, span: Candidate) -> float:
        logit = (
            self.vote_weights @ _apply_labelers(span)
            + self.feature_weights[_extract_features(span)].sum()
        )
        return float(sigmoid(logit))


def train_span_classifier(
    docs: DataFrame, max_examples: int = 50_000
) -> SpanClassifier:
    """Fit a label model on all candidate spans, then train a classifier on its soft labels.

    Expectation-maximisation only needs the count of each vote pattern, of which there are at most
    ``3 ** len(LABELERS)``. The classifier is trained on a hash-based sample of at most
    ``max_examples`` spans, stratified by vote pattern so that rare patterns are represented.
    """
    doc_examples = project(
        docs,
        **doc_key_expressions(),
        found=apply_arrow_udf(_examples, _EXAMPLES_SCHEMA, text_or_empty()),
    )
    examples = materialize(doc_examples.select("row_hash", inline("found")))
    patterns = materialize(examples.groupBy("votes").count())
    pattern_counts = patterns.collect()
    label_model = fit_label_model(
        [labeler.__name__ for labeler in LABELERS], pattern_counts
    )

    hash_bucket = pmod(xxhash64("row_hash", "start"), col("count"))
    stratified = examples.join(broadcast(patterns), "votes").filter(
        hash_bucket * len(pattern_counts) < max_examples
    )
    sample = stratified.select("row_hash", "start", "votes", "features").distinct()
    return _fit_classifier(
        label_model, sample.orderBy(*sample.columns).limit(max_examples).toArrow()
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.7
) -> DataFrame:
    """Detect and redact PII in each document.

    Email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers are *base* spans and always reported. Names, street addresses, birth dates, bank and
    social security numbers and looser formats of the base kinds are reported when their predicted
    probability is at least ``threshold``. The text is never shuffled.

    Null and empty texts have no spans and are left unchanged. Ids do not affect the result, and
    duplicate rows are preserved.

    Args:
        classifier: Defaults to one trained on ``docs``, which takes an extra pass over the texts.

    Returns:
        All input rows with ``personal_data``, sorted by start and then kind, and ``redacted_text``.
        Each span has ``kind``, ``start``, ``end``, ``base`` and ``probability``.
    """
    classify = partial(_classify, classifier or train_span_classifier(docs), threshold)
    annotated = docs.withColumn(
        "personal_data", apply_arrow_udf(classify, _SPANS_SCHEMA, text_or_empty())
    )
    return annotated.withColumn("redacted_text", redact_spans(col("personal_data")))


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _extract_features(span: Candidate) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", span.value))
    feature_names = {
        "",
        f"shape {shape}",
        *(f"word {word}" for word in span.words if word.isalpha()),
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    }
    return sorted(
        zlib.crc32(f"{span.kind} {name}".encode()) % NUM_HASHED_FEATURES
        for name in feature_names
    )


def _examples(text: str) -> list[tuple]:
    return [
        (span.start, _apply_labelers(span), _extract_features(span))
        for span in candidates(text)
    ]


def _classify(classifier: SpanClassifier, threshold: float, text: str) -> list[tuple]:
    scored = ((span, classifier.probability(span)) for span in candidates(text))
    return [
        (*span[:4], probability)
        for span, probability in scored
        if span.base or probability >= threshold
    ]


def _fit_classifier(label_model: LabelModel, sample: pa.Table) -> SpanClassifier:
    """Minimise the expected log loss on the soft labels using Adagrad.

    Each span contributes to the loss with its votes and, at a lower weight, without them. This
    makes the word features predictive on their own, for spans where the labelers abstain or tie.
    """
    votes = (
        sample["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )
    features = sample["features"].combine_chunks()
    feature_idx = features.flatten().to_numpy()
    example_idx = features.value_parent_indices().to_numpy()
    labels = label_model.probability(votes)

    # Regularise towards the label model's vote weights, so they are retained when examples are few.
    initial_weights = np.concatenate(
        (label_model.weights, np.zeros(NUM_HASHED_FEATURES))
    )
    penalty = np.repeat(
        [VOTE_PENALTY, WORD_PENALTY], [len(LABELERS), NUM_HASHED_FEATURES]
    )
    weights = initial_weights.copy()
    squared_gradient_sum = np.ones(len(initial_weights))
    vote_weights, feature_weights = np.split(weights, [len(LABELERS)])
    for _ in range(TRAINING_STEPS):
        feature_logits = np.bincount(
            example_idx, feature_weights[feature_idx], len(labels)
        )
        error = sigmoid(votes @ vote_weights + feature_logits) - labels
        combined_error = error + 0.5 * (sigmoid(feature_logits) - labels)
        feature_gradient = np.bincount(
            feature_idx, combined_error[example_idx], NUM_HASHED_FEATURES
        )
        gradient = np.concatenate((error @ votes, feature_gradient)) + penalty * (
            weights - initial_weights
        )
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return SpanClassifier(label_model, vote_weights, feature_weights)
