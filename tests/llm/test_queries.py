"""Test the reports that the queries build from their operators, using a small corpus."""

import hashlib

import duckdb
import numpy as np
import pytest

from creditclose.definitions import build_definition_sql
from creditclose.llm import queries
from tests.comparing import explain_plan
from tests.llm.corpus import make_documents, generate_text

PASSAGE = generate_text(0, 48)
TEXTS = [f"A {PASSAGE} z", f"B\t{PASSAGE}\ny", None, "four other short words"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def types(df) -> str:
    return " ".join(dtype for _, dtype in df.dtypes)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, TEXTS[n], "en", source) for n, source in enumerate(["b", None, "b", "B"])
    ]
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return data_dir


def test_repeated_bytes_keeps_first_occurrence(spark, corpus):
    report = queries.repeated_bytes(spark, corpus)
    passage_size = len(PASSAGE.encode())
    assert types(report) == "bigint bigint bigint bigint string"
    assert sorted(report.collect())[:3] == [
        (0, passage_size + 4, 0, 0, sha256(TEXTS[0])),
        (1, passage_size + 4, passage_size, 1, sha256("B\t\ny")),
        (2, 0, 0, 0, sha256("")),
    ]


def test_repeated_words_removes_all_occurrences(spark, corpus):
    report = queries.repeated_words(spark, corpus)
    assert types(report) == "bigint bigint bigint string"
    assert sorted(report.collect())[:3] == [
        (0, 50, 48, sha256("A z")),
        (1, 50, 48, sha256("B y")),
        (2, 0, 0, sha256("")),
    ]


@pytest.mark.parametrize("query", [queries.repeated_bytes, queries.repeated_words])
def test_passage_removal_matches_sql_definition_on_sample_data(
    spark, sample_data, query
):
    report = query(spark, sample_data)
    with duckdb.connect() as conn:
        conn.read_parquet(str(sample_data / "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(build_definition_sql(query.__name__))
        assert report.columns == expected.columns
        rows = sorted(report.collect())
        assert rows == sorted(expected.fetchall())
    assert {row.n_removed > 0 for row in rows} == {False, True}


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark, corpus):
    report = queries.source_mix(spark, corpus).drop("copies")
    assert types(report) == "bigint bigint bigint double bigint"
    assert sorted(report.collect()) == [
        (0, 50, 50, pytest.approx(148 * 2 / 3), 100),
        (1, 50, 50, pytest.approx(148 / 3), 50),
        (2, 0, 50, pytest.approx(148 * 2 / 3), 0),
        (3, 4, 4, 8, 8),
    ]


def test_packs_short_documents_into_one_sequence(spark, corpus):
    report = queries.packed_pieces(spark, corpus)
    assert types(report) == "bigint int bigint bigint bigint bigint bigint"
    rows = report.collect()
    assert len(rows) == 4 and len({row.sequence_id for row in rows}) == 1


@pytest.mark.parametrize(
    "query", [queries.secret_findings, queries.near_duplicate_groups]
)
def test_text_column_is_pruned_before_shuffles(spark, corpus, no_broadcasts, query):
    nodes = explain_plan(query(spark, corpus), "formatted").split("\n\n")
    shuffles = [node for node in nodes if ") Exchange\n" in node]
    assert shuffles and not any("text#" in node for node in shuffles)


def test_recall_on_sample_embeddings(spark, sample_data):
    embeddings_df = queries.read_table(spark, sample_data, "embeddings")
    ids, vectors = zip(*embeddings_df.select("vec_id", "embedding").collect())
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.array(ids)[np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:6]]
    expected = {
        (query_id, vec_id)
        for query_id, vec_ids in zip(ids, nearest)
        if query_id % 50 == 0
        for vec_id in vec_ids
    }

    report = queries.nearest_embeddings(spark, sample_data).drop("window")
    assert types(report) == "bigint int bigint double"
    actual = {(row.query_id, row.vec_id) for row in report.collect()}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
