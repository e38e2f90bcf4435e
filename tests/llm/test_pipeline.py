"""Test that each pipeline stage applies its transformation and handles edge-case and empty input."""

import pytest

from corpus_pipeline import STAGES, run
from creditclose.sources.staging import materialize
from tests.comparing import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

# Fake credential, used only in this test module.
SECRET = "k3Jq9Zr7Lm2X"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(60)]
    clean[0] = (0, f"{generate_text(0)} password={SECRET}", "en", "a")
    duplicates = [(100, generate_text(1, 200), "en", "a")]
    duplicates += [(101, generate_text(2, 200).replace("the", "The"), "en", "a")]
    low_quality = [
        (200, None, "en", "a"),
        (201, generate_text(99).replace(" ", "$$$ "), "en", "a"),
    ]
    docs = make_documents(spark, clean + duplicates + low_quality)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = [docs]
    for _, stage in STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], tmp_path)))
        assert results[-1].dtypes == docs.dtypes
    filtered, deduplicated, redacted, mixed = (
        sorted(df.collect()) for df in results[1:]
    )

    assert [row.doc_id for row in filtered] == [*range(60), 100, 101]
    assert deduplicated == filtered[:60] and redacted[1:] == deduplicated[1:]
    assert redacted[0].text == f"{generate_text(0)} password=[SECRET]"
    assert redacted[0].n_chars == len(redacted[0].text)
    assert [sum(row.source == name for row in mixed) for name in "abc"] == [40, 33, 17]
    assert as_multiset(run(spark, tmp_path).select("doc_id")) == as_multiset(
        results[-1].select("doc_id")
    )


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stage_preserves_input_columns_for_edge_case_rows(spark, name, stage):
    docs = make_edge_case_documents(
        spark, "kept", "quality", "secrets", "size", "copies", "copy"
    )
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert rows and {value for row in rows for value in row[5:]} == {"mine"}
    assert {row[:4] for row in rows if row.doc_id != 8} <= set(EDGE_CASE_ROWS)


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, tmp_path).select("sequence_id").collect() == []
