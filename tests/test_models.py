"""Test that the models beat simple baselines on holdout data and handle edge-case inputs."""

import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from creditclose.audits.keys import linked_loan_groups
from creditclose.definitions import build_definition_sql
from creditclose.models.anomalies import credit_value_anomalies
from creditclose.models.imputation import impute_orig_fico
from creditclose.models.linkage import learned_review_linkage
from creditclose.models.review_risk import predict_review_differences
from creditclose.models.segments import credit_segments
from creditclose.models.training import load_model
from creditclose.sources.folders import resolve_output_folder
from creditclose.sources.tables import Table
from tests.building import make_loan, review, make_review_tables, write_tables
from tests.comparing import run_sql

LOAN_KEY_COLUMNS = ["source_code", "account_id"]


def run_reference_query(data_dir, name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_definition_sql(name)).to_pandas()


def join_with_loan_book(result_df, data_dir) -> pd.DataFrame:
    """Join the result to each loan's validated values, asserting exactly one row per loan."""
    result_pdf = result_df.toArrow().to_pandas()
    book_pdf = run_reference_query(data_dir, "usable_book")
    joined_pdf = result_pdf.merge(
        book_pdf, on=LOAN_KEY_COLUMNS, suffixes=("_shown", ""), validate="1:1"
    )
    assert len(joined_pdf) == len(book_pdf)
    return joined_pdf


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    u_statistic = (
        scores.rank(na_option="top")[labels == 1].sum()
        - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * negatives)


def test_imputation_beats_linear_baseline_on_current_fico(spark, sample_data, tmp_path):
    pdf = join_with_loan_book(
        impute_orig_fico(spark, sample_data, output=tmp_path), sample_data
    )
    assert ((pdf.split == "missing") == pdf.orig_fico.isna()).all()
    assert pdf.fico_estimate.between(300, 850).all()
    train = pdf[pdf.split == "train"]
    holdout = pdf[pdf.split == "holdout"]
    assert set(holdout.account_id.str[-1]) == {"0", "5"} - set(train.account_id.str[-1])

    train_with_fico = train.dropna(subset="curr_fico")
    linear_fit = np.poly1d(
        np.polyfit(train_with_fico.curr_fico, train_with_fico.orig_fico, 1)
    )
    baseline = np.nan_to_num(linear_fit(holdout.curr_fico), nan=train.orig_fico.mean())
    rmse = np.sqrt(np.mean((holdout.fico_estimate - holdout.orig_fico) ** 2))
    assert rmse < np.sqrt(np.mean((baseline - holdout.orig_fico) ** 2))
    model, metrics = load_model(resolve_output_folder(spark, tmp_path) / "score_model")
    assert model and metrics == {
        "holdout_rows": len(holdout),
        "holdout_rmse": pytest.approx(rmse),
    }


def test_imputation_is_robust_to_high_cardinality_categories(spark, tmp_path):
    rng = random.Random(0)
    scores = {f"1{n:07d}": rng.randrange(600, 800) for n in range(1500)}
    data = write_tables(
        tmp_path / "data",
        loans=[
            make_loan(key, f"01-{key}", curr_fico=fico, category=key)
            for key, fico in scores.items()
        ],
        origination=[
            (key, fico + rng.choice([-30, 30])) for key, fico in scores.items()
        ],
    )
    impute_orig_fico(spark, data, output=tmp_path)
    assert (
        load_model(resolve_output_folder(spark, tmp_path) / "score_model")[1][
            "holdout_rmse"
        ]
        < 32
    )


def test_review_risk_beats_loan_age_baseline(spark, sample_data, tmp_path):
    pdf = join_with_loan_book(
        predict_review_differences(spark, sample_data, output=tmp_path), sample_data
    )
    pairs = run_reference_query(sample_data, "matched_fields").dropna(
        subset=["system_value", "review_value"]
    )
    pairs = pairs[pairs.field_name != "curr_fico"]
    labels = (pairs.system_value != pairs.review_value).groupby(
        [pairs.source_f, pairs.account_f]
    )
    assert (
        pdf.set_index(LOAN_KEY_COLUMNS).label.dropna().to_dict()
        == labels.max().to_dict()
    )

    holdout = pdf[pdf.split == "holdout"]
    auc = area_under_curve(holdout.probability, holdout.label)
    age = pd.Timestamp("2018-01-01") - pd.to_datetime(holdout.orig_date)
    assert auc > area_under_curve(age, holdout.label) + 0.05
    _, metrics = load_model(
        resolve_output_folder(spark, tmp_path) / "review_risk_model"
    )
    assert metrics["holdout_auc"] == pytest.approx(auc, abs=0.005)


def test_segments_have_lower_inertia_than_score_bands(spark, sample_data, tmp_path):
    segments_pdf = (
        credit_segments(spark, sample_data, output=tmp_path).toArrow().to_pandas()
    )
    feature_cols = ["orig_fico", "curr_fico", "orig_ltv", "orig_balance"]
    book_pdf = run_reference_query(sample_data, "usable_book").dropna(
        subset=feature_cols
    )
    pdf = book_pdf[book_pdf.orig_balance > 0].merge(
        segments_pdf, on=LOAN_KEY_COLUMNS, how="outer", validate="1:1"
    )
    pdf = pdf.sort_values(["orig_fico", *LOAN_KEY_COLUMNS])
    features = pdf[feature_cols].to_numpy(float)
    features[:, 3] = np.log(features[:, 3])
    features = (features - features.mean(0)) / features.std(0)

    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(pdf)), pdf.segment])
    assert np.mean(distances.argmin(1) == pdf.segment) > 0.97
    baseline_inertia = sum(
        ((band - band.mean(0)) ** 2).sum() for band in np.array_split(features, 6)
    )
    assert (pdf.distance**2).sum() < baseline_inertia
    profiles = (
        Table(resolve_output_folder(spark, tmp_path) / "segment_profiles")
        .read()
        .collect()
    )
    assert {row.segment: row.loan_count for row in profiles} == dict(
        pdf.segment.value_counts()
    )


def test_no_empty_segments_when_most_loans_are_identical(spark, tmp_path):
    loans = [make_loan(str(n), "1", curr_fico=min(600 + n, 720)) for n in range(3000)]
    data = write_tables(
        tmp_path, loans=loans, origination=[("1", 700)], loan_facts=[("1", 80, 80)]
    )
    assert {row.segment for row in credit_segments(spark, data).collect()} == set(
        range(6)
    )


def test_anomalies_are_detected_within_peer_groups(spark, tmp_path):
    ltvs = {f"home{n}": 70 + n % 10 for n in range(60)}
    ltvs |= {f"car{n}": 120 + n % 10 for n in range(60)}
    ltvs |= {"home-odd": 125, "car-odd": 75}
    data = write_tables(
        tmp_path,
        loans=[
            make_loan(account_id, "01-1" + account_id, category=account_id[:3])
            for account_id in ltvs
        ],
        loan_facts=[
            ("01-1" + account_id, ltv, None) for account_id, ltv in ltvs.items()
        ],
    )
    anomalies = credit_value_anomalies(spark, data).collect()
    is_too_high = {row.account_id: row.deviation > 0 for row in anomalies}
    assert is_too_high == {"HOME-ODD": True, "CAR-ODD": False}


@pytest.mark.parametrize("peers", [8, 29, 30])
def test_anomaly_detection_is_consistent_across_category_sizes(spark, tmp_path, peers):
    ltvs = {f"home{n}": 70 + n % 10 for n in range(300)}
    ltvs |= {f"car{n}": 120 + n % 10 for n in range(peers)}
    ltvs |= {f"boat{n}": 70 + n % 10 for n in range(peers - 1)} | {"boat-odd": 199}
    data = write_tables(
        tmp_path,
        loans=[
            make_loan(account_id, "01-1" + account_id, category=account_id[:3])
            for account_id in ltvs
        ],
        loan_facts=[
            ("01-1" + account_id, ltv, None) for account_id, ltv in ltvs.items()
        ],
    )
    anomalies_df = credit_value_anomalies(spark, data).select(
        "account_id", "peer_count"
    )
    assert anomalies_df.collect() == [("BOAT-ODD", peers)]


def test_linkage_candidates_include_all_loans_sharing_a_non_placeholder_id(
    spark, tmp_path
):
    loans = [
        make_loan("NOW", "01-10000001"),
        make_loan("BEFORE", "01-10000001", date_key=20170630, loan_status="CLOSED"),
        *(
            make_loan("TWICE", "02-22222222", source_code=s, loan_status="CLOSED")
            for s in ("ML", "IL")
        ),
        *(
            make_loan(f"CROWD{n}", "03-33333333", loan_status="CLOSED")
            for n in range(200)
        ),
        *(make_loan(f"NO ID{n}", "00-00000000") for n in range(200)),
    ]
    entered_ids = ["01-1000000X", "02-22222222", "03-3333333", "00-0000000"]
    reviews = [review("ML", key) for key in entered_ids]
    data = write_tables(tmp_path, loans=loans, **make_review_tables(*reviews))
    links_df = learned_review_linkage(spark, data).select(
        "account_id", "loan_account", "candidates"
    )
    assert sorted(links_df.collect()) == [
        ("00-0000000", None, 0),
        ("01-1000000X", "NOW", 2),
        ("02-22222222", "TWICE", 2),
        ("03-3333333", "CROWD0", 200),
    ]


def test_linkage_deduplicates_candidates_matched_by_id_and_values(spark, tmp_path):
    keys = ["01-11111111", "01-22222222", "01-33333333"]
    ltv = Decimal(80)
    reviews = [review("ML", key[:-1] + "X", ltv, 700, 650) for key in keys]
    data = write_tables(
        tmp_path,
        loans=[make_loan(key[3:], key, curr_fico=650) for key in keys],
        origination=[(key[3:], 700) for key in keys],
        loan_facts=[(key, ltv, None) for key in keys],
        **make_review_tables(*reviews),
    )
    links_df = learned_review_linkage(spark, data).select(
        "loan_review_key", "candidates"
    )
    assert sorted(links_df.collect()) == [(key, 3) for key in keys]


def test_linkage_uses_values_to_disambiguate_similar_ids(spark, tmp_path):
    # Synthetic loans with consecutive IDs, so every mistyped ID has many near matches.
    rng = random.Random(0)
    credit_values = {
        f"01-1000{n:04d}": (
            Decimal(rng.randrange(400, 1000)) / 10,
            *rng.sample(range(550, 850), 2),
        )
        for n in range(600)
    }
    expected_links = {key[:-1] + "X": key for key in list(credit_values)[:600:13]}
    expected_links |= {" O1.10000007": "01-10000007", None: "01-10000008"}
    key_by_entered_id = {
        key: key for key in credit_values if key not in expected_links.values()
    } | expected_links
    reviews = [
        review("ML", entered_id, *credit_values[key])
        for entered_id, key in key_by_entered_id.items()
    ]
    data = write_tables(
        tmp_path / "data",
        loans=[
            make_loan(key[3:], key, curr_fico=values[2])
            for key, values in credit_values.items()
        ],
        origination=[(key[3:], values[1]) for key, values in credit_values.items()],
        loan_facts=[(key, values[0], None) for key, values in credit_values.items()],
        **make_review_tables(
            *reviews, review("ML", "like nothing"), review("ML", "01-1000002?")
        ),
    )

    links = learned_review_linkage(spark, data, output=tmp_path).collect()
    (id_only_link,) = (row for row in links if row.account_id == "01-1000002?")
    links.remove(id_only_link)
    assert id_only_link.candidates >= 10 and id_only_link.probability < 0.2
    assert {row.account_id: row.loan_review_key for row in links} == expected_links | {
        "like nothing": None
    }
    assert all(row.probability > 0.5 for row in links if row.candidates)
    _, metrics = load_model(resolve_output_folder(spark, tmp_path) / "linkage_model")
    assert metrics["holdout_accuracy"] > 0.95


def test_linkage_coverage_and_accuracy_on_sample_data(spark, sample_data, tmp_path):
    links_df = learned_review_linkage(spark, sample_data, output=tmp_path)
    assert links_df.count() == len(run_reference_query(sample_data, "orphan_reviews"))
    keys_sql = """SELECT upper(rtrim(if(upper(rtrim(source_code)) = 'AFS', account_id, formatted_id)))
              AS key FROM loans WHERE regexp_matches(key, '[1-9A-Z]')"""
    matchable_keys = set(run_sql(sample_data, keys_sql)["key"].to_pylist())
    matchable_keys |= set(
        run_reference_query(sample_data, "orphan_review_suggestions").iloc[:, 0]
    )
    unlinked = links_df.where("candidates = 0 AND account_id IS NOT NULL").collect()
    assert not {row.account_id.rstrip(" ").upper() for row in unlinked} & matchable_keys
    _, metrics = load_model(resolve_output_folder(spark, tmp_path) / "linkage_model")
    assert metrics["holdout_reviews"] > 300 and metrics["holdout_accuracy"] > 0.85


@pytest.mark.parametrize("data_set", ["awkward_data", "example_data", "empty_data"])
def test_models_drop_no_loans_on_dirty_small_or_empty_data(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    imputed_pdf = join_with_loan_book(impute_orig_fico(spark, data_dir), data_dir)
    assert imputed_pdf.fico_estimate.between(300, 850).all()
    risk_pdf = join_with_loan_book(
        predict_review_differences(spark, data_dir), data_dir
    )
    assert risk_pdf.probability.between(0, 1).all()
    assert all(
        0 <= row.segment < 6 for row in credit_segments(spark, data_dir).collect()
    )
    assert learned_review_linkage(spark, data_dir).count() == len(
        run_reference_query(data_dir, "orphan_reviews")
    )


def test_model_runs_after_linked_loan_groups_in_same_session(spark, awkward_data):
    assert linked_loan_groups(spark, awkward_data).where("group_size > 1").count() > 0
    assert impute_orig_fico(spark, awkward_data).first().fico_estimate is not None


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data = write_tables(tmp_path / "data", loans=[make_loan("A")])
    assert impute_orig_fico(spark, data, output=tmp_path).first().fico_estimate is None
    assert predict_review_differences(spark, data).first().probability is None
    assert load_model(resolve_output_folder(spark, tmp_path) / "score_model")[0] is None
