"""Test secret spans against a regex baseline, and ownership-based verdicts. All credentials are fake."""

import hashlib
import random
import re

from creditclose.llm.queries import secret_findings
from creditclose.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Fake tokens, used only in these tests.
COPIED, OWNED, SHARED = (
    f"ghp_{prefix}Zq8Lm3Xv7Rt1Kd9Wb4Ns6" for prefix in ("a1", "b2", "c3")
)


def baseline_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_baseline_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "paſſwd",
        "secret=",
        "=",
        " : ",
        "'",
        " ",
        "AKIA",
        "Q7Q7Q7Q7",
    ]
    fragments += ["0a1b2c3d4e5f", "abc", "\U0001d11e", "\n", "12345678"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = secret_findings(spark, tmp_path).collect()
    for row in rows:
        spans = baseline_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(x[0] == k for x in spans) for k in ("assign", "access", "hex")
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
    assert len(rows) == len(texts) and all(
        any(row[column_index] for row in rows) for column_index in (1, 2, 3)
    )


def test_ownership_separates_examples_from_live_credentials(spark, no_broadcasts):
    rows = [
        (n, f"use {COPIED} or password=Tr0ub4dor", "en", f"owner{n % 3}")
        for n in range(6)
    ]
    rows += [(n, f"use {OWNED} now", "en", "one owner") for n in range(10, 20)]
    rows += [
        (20, SHARED, "en", "left"),
        (21, SHARED, "en", None),
        (21, SHARED, "en", None),
    ]
    rows += [
        (30, "token: 'changeme' at /usr/Local/share2/Applications/x", "en", "lazy")
    ]
    results_by_id = {
        row.doc_id: row for row in scan_secrets(make_documents(spark, rows)).collect()
    }

    def get_verdicts(doc_id: int) -> list[tuple]:
        return [
            (x.kind, x.verdict, x.owners, x.repositories)
            for x in results_by_id[doc_id].secrets
        ]

    assert get_verdicts(0) == [("assign", "example", 3, 6)]
    assert get_verdicts(10) == [("service_token", "live", 1, 10)]
    assert get_verdicts(21) == [("service_token", "shared", 2, 2)]
    assert get_verdicts(30) == [("assign", "weak", 1, 1)]
    assert results_by_id[0].redacted_text == f"use {COPIED} or password=[SECRET]"
    assert results_by_id[10].redacted_text == "use [SECRET] now"


def test_detects_additional_secret_kinds_and_scans_long_text_without_truncation(spark):
    blob = "q7Zk2Vx9Lp4Tn8Rb3Hc6Jm1Ws5Yd0Fg"
    texts = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{blob}\n{blob}\n-----END RSA PRIVATE KEY",
        "web_token": f"eyJ{blob[:12]}.{blob[5:20]}.{blob[9:]}",
        "url_password": f"postgres://app:{blob[:14]}@db.invalid/main",
        "bearer": f"Authorization: Bearer {blob[3:]}",
        "random": "xyz" * 300_000 + f" {blob}",
    }
    docs = make_documents(spark, list(enumerate(texts.values())))
    rows = scan_secrets(docs).orderBy("doc_id").collect()
    assert [[secret.kind for secret in row.secrets] for row in rows] == [
        [kind] for kind in texts
    ]
    assert not any(blob[9:14] in row.redacted_text for row in rows)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = scan_secrets(
        make_edge_case_documents(spark, "Secrets", "redacted_text", "owner")
    ).collect()
    assert_edge_case_rows_preserved(rows)
    redacted_by_id = {
        row.doc_id: row.redacted_text for row in rows if row.redacted_text != row.text
    }
    assert (
        redacted_by_id == {8: "[SECRET]"} and sum(len(row.secrets) for row in rows) == 1
    )


def test_handles_empty_input(spark):
    assert scan_secrets(make_documents(spark, [])).select("secrets").collect() == []
