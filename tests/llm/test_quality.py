"""Test the label model on simulated votes, and quality scoring on labelled and edge-case documents."""

from collections import Counter

import numpy as np
import pytest

from creditclose.llm.label_model import fit_label_model
from creditclose.llm.quality import Rule, score_quality
from creditclose.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def assert_counts(row) -> None:
    words = split_words(row.text)
    lines = [line for line in (row.text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(ngrams)
        if ngram_counts[x] > 1
        for offset in range(5)
    }
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(char in "#*$%&|<>" for char in row.text or "")
    assert (row.n_dup_lines, row.n_repeat_words) == (
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    assert row.base_failed == (
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    )
    assert not (row.base_failed and row.kept)


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = true_labels * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    model = fit_label_model("abcde", Counter(map(tuple, votes)).items())

    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    model_preds = model.probability(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (model_preds == (true_labels.T > 0)).mean() > (
        majority_preds == (true_labels.T > 0)
    ).mean() + 0.03


def test_verdicts_match_held_out_labels(spark, sample_data):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    verdicts = quality_verdicts(spark, sample_data).drop("quality").join(docs, "doc_id")
    rows = verdicts.join(labels, "doc_id").collect()
    for row in rows:
        assert_counts(row)
    good_kept, bad_kept = (
        [r.kept for r in rows if r.quality == q and not r.base_failed] for q in (1, 0)
    )
    assert np.mean(good_kept) > 0.99 and np.mean(bad_kept) < 0.1


def test_tolerates_one_failed_rule_but_rejects_multiple(spark):
    texts = [
        generate_text(1),
        generate_text(2).replace(".", ""),
        generate_text(3)
        + "\nFin." * 8
        + "".join(f"\n{generate_text(n, 3)}\nFin." for n in range(9)),
        generate_text(4).replace(" ", "### "),
        generate_text(5).upper().replace(" ", "!! "),
    ]
    rows = (
        score_quality(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, True, True, False, False]
    assert [row.votes.count(-1) for row in rows[:3]] == [0, 1, 1]
    assert not any(row.base_failed for row in rows)


def test_keeps_document_when_all_rules_abstain(spark):
    docs = make_documents(
        spark, [(1, generate_text(1), "en", "web"), (2, generate_text(2), "xx", "web")]
    )
    rows = (
        score_quality(docs, [Rule("language", bad="lang = 'xx'")])
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.quality == 0.5, row.kept) for row in rows] == [
        (True, True),
        (False, False),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = score_quality(
        make_edge_case_documents(spark, "Kept", "votes", "n_words", "quality")
    ).collect()
    assert_edge_case_rows_preserved(rows)
    for row in rows:
        assert_counts(row)
        assert row.kept != row.base_failed


def test_handles_empty_input(spark):
    assert score_quality(make_documents(spark, [])).select("kept").collect() == []
