"""Test PII detection against a regex baseline and on held-out texts. All PII here is synthetic."""

import random
import re

from creditclose.llm.pii import find_personal_data, train_span_classifier
from creditclose.llm.pii_labelers import candidates
from creditclose.llm.queries import personal_data_findings, read_table
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_pii(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def baseline_spans(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid_pii(k, m[0])),
        key=lambda x: x[1],
    )


def generate_examples(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Generate ``(text, value)`` pairs with one candidate span each; ``value`` is None for non-PII."""
    rng = random.Random(seed)

    def generate_example() -> tuple[str, str | None]:
        name, surname = (
            generate_text(rng.randrange(10**9), 1)[:-1].replace("Ss", "S")
            for _ in range(2)
        )
        number = (
            f"{rng.randint(201, 899)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        )
        date = f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{rng.randint(1950, 2010)}"
        prefix, value, is_personal = rng.choice(
            [
                ("please call", number, True),
                ("the serial", number.replace("-", " "), False),
                ("was born", date, True),
                ("was released", date, False),
                ("we met Dr.", f"{name} {surname}x", True),
                ("we met", f"Maria {name}", True),
                ("the old", f"{name} University", False),
                ("we read", f"{name} {surname}", False),
                ("who lives at", f"{rng.randint(1, 99)} Maple Street", True),
            ]
        )
        text = f"{generate_text(rng.randrange(10**9), 9)} {prefix} {value} and so on"
        return text, value if is_personal else None

    return [generate_example() for _ in range(count)]


def test_base_spans_match_regex_baseline_on_fuzzed_text():
    rng, seen_kinds = random.Random(0), set()
    fragments = ["a", "@", "b.c", "_", ".", "-", " ", "é"]
    fragments += ["+1", "(", "0.", "25.", "256", "4111", "1111"]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=40))
        assert [span[:3] for span in candidates(text) if span.base] == baseline_spans(
            text
        )
        seen_kinds |= {kind for kind, *_ in baseline_spans(text)}
    assert seen_kinds == set(PATTERNS)


def test_scans_long_repetitive_text_without_truncation():
    for fragment in ("a", "1", "1.", "+1", "Ab ", "a@", "0 ", "a(at)"):
        text = fragment * 100_000 + " ; zed@mail.invalid"
        assert candidates(text)[-1].value == "zed@mail.invalid"


def test_classifier_is_accurate_on_held_out_texts(spark):
    training = generate_examples(0, 600)
    held_out = generate_examples(1, 300)
    train_df, test_df = (
        make_documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
        for examples in (training, held_out)
    )
    classifier = train_span_classifier(train_df, max_examples=400)
    is_correct = [
        [row.text[x.start : x.end] for x in row.personal_data]
        == [*filter(None, [value])]
        for row in find_personal_data(test_df, classifier).collect()
        for value in [held_out[row.doc_id][1]]
    ]
    assert sum(is_correct) > 0.95 * len(held_out)
    assert classifier.labelers.accuracies["personal_cue"] > 0.8
    assert abs(classifier.feature_weights).max() > 0.2


def test_clean_sample_documents_are_not_flagged(spark, sample_data):
    docs = read_table(spark, sample_data, "documents")
    rows = personal_data_findings(spark, sample_data).join(docs, "doc_id").collect()
    for row in rows:
        baseline = [":".join(map(str, span)) for span in baseline_spans(row.text)]
        assert [span for span in row.spans.split(",") if span in baseline] == baseline
        assert sum(row[1:5]) == len(baseline)
        assert baseline or not row.spans or re.search("[0-9]{4}", row.text)
    assert any(row.spans for row in rows)


def test_redaction_merges_overlapping_spans(spark):
    text = "ask +15550100199@mail.invalid, or pay with card 4111 1111 1111 1111."
    (row,) = find_personal_data(make_documents(spark, [(1, text)])).collect()
    assert [span.kind for span in row.personal_data] == ["email", "phone", "card"]
    assert row.redacted_text == "ask [EMAIL], or pay with card [CARD]."


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = find_personal_data(
        make_edge_case_documents(spark, "personal_data", "Redacted_Text")
    ).collect()
    assert_edge_case_rows_preserved(rows)
    assert all(
        row.personal_data == [] and row.redacted_text == row.text for row in rows
    )


def test_handles_empty_input(spark):
    assert (
        find_personal_data(make_documents(spark, [])).select("personal_data").collect()
        == []
    )
