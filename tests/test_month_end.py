"""Test the month-end close rules, settings and outputs using the worked example."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from creditclose import InputError, Inputs, Settings, TextMatch, reconcile
from creditclose.audits.tie_out import late_arrival_impact
from creditclose.jobs import month_end, patches, steps, updates
from creditclose.sources.folders import resolve_output_folder
from creditclose.sources.inputs import get_input_locations
from creditclose.sources.schemas import REVIEW_TABLES
from creditclose.sources.staging import unstage
from creditclose.sources.tables import FileBundle, Table
from tests.building import (
    make_loan,
    review,
    make_review_tables,
    make_sheet,
    write_tables,
)
from tests.comparing import as_multiset
from tests.worked_example import CRE, EXPECTED_REPORT, REPORT_COLUMNS, TABLES

NOVEMBER = date(2017, 11, 30)
DECEMBER = date(2017, 12, 31)


def collect_account_ids(df) -> list[str]:
    return sorted(row.account_id for row in df.collect())


def fail(*_, **__):
    raise RuntimeError("stopped")


def test_report_and_extracts(spark, example_data, tmp_path):
    report_df = month_end.month_end_reconciliation(spark, example_data, output=tmp_path)
    assert as_multiset(report_df.select(*REPORT_COLUMNS)) == Counter(EXPECTED_REPORT)

    extracts_df = month_end.read_extracts(resolve_output_folder(spark, tmp_path))
    ids_by_extract = {
        n: collect_account_ids(extracts_df.filter(col("extract_name") == n))
        for n in ("AFS", "ML", "IL")
    }
    assert ids_by_extract == {
        "AFS": ["A01", "A02", "A09"],
        "ML": ["A03", "A04", "A07", "A07"],
        "IL": ["A05", "A06"],
    }


def test_rerun_overwrites_output_and_writes_empty_extracts(
    spark, example_data, tmp_path
):
    output = tmp_path / "output"
    month_end.month_end_reconciliation(spark, example_data, output=output)
    rerun_data = write_tables(
        tmp_path / "one",
        loans=[make_loan("B", "7")],
        **make_review_tables(review("ML", "7")),
    )

    assert collect_account_ids(
        month_end.reviewed_loan_extracts(spark, rerun_data, output=output)
    ) == ["B"]
    extracts_dir = FileBundle(resolve_output_folder(spark, output) / "extracts").folder
    empty_extract = pq.read_table((extracts_dir / "extract_name=AFS").path)
    assert (empty_extract.num_rows, empty_extract.num_columns) == (0, 12)


def test_invalid_input_fails_before_writing_output(spark, example_data, tmp_path):
    invalid_df = spark.sql("SELECT 'unused' AS customer_key, 'high' AS min_fico")
    data = get_input_locations(example_data) | {"origination": invalid_df}
    with pytest.raises(InputError, match="origination.min_fico"):
        month_end.month_end_reconciliation(spark, data, output=tmp_path)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"as_of": NOVEMBER}, ["A11"]),
        ({"sources": ("oth",)}, ["A12"]),
        ({"status": "Closed"}, ["A13"]),
        ({"categories": (CRE.lower(),)}, ["A01", "A10"]),
        ({"sources": ("IL",), "text_match": TextMatch.EXACT}, ["A05"]),
    ],
)
def test_settings_filter_loan_population(spark, example_data, options, expected):
    assert (
        collect_account_ids(reconcile(Inputs(spark, example_data), Settings(**options)))
        == expected
    )


def test_commercial_categories_and_balance_are_configurable(spark, example_data):
    settings = Settings(commercial_categories=(CRE,), include_balance=True)
    row = (
        reconcile(Inputs(spark, example_data), settings)
        .filter("account_id = 'A02'")
        .first()
    )
    assert (row.orig_ltv, row.orig_balance) == (52, 1000)


def test_real_estate_snapshot_has_balance_column_after_category(rows_of):
    categories = ["mf / comm'l construction ", "Auto", None]
    loans = [make_loan("A", category=name, orig_balance=5) for name in categories]
    actual = rows_of("real_estate_snapshot_with_balance", loans=loans)
    assert [row[4:7] for row in actual] == [(categories[0], 5, 700)]


def test_staging_overwrites_previous_results(spark, example_data):
    month_end.consolidate_reviews(spark, example_data)
    month_end.build_credit_snapshot(spark, example_data)
    assert (spark.table("reviews").count(), spark.table("snapshot").count()) == (10, 11)

    month_end.build_credit_snapshot(
        spark, example_data, settings=Settings(as_of=NOVEMBER)
    )
    assert collect_account_ids(spark.table("snapshot")) == ["A11"]
    assert unstage(spark, "snapshot") and not unstage(spark, "snapshot")


def test_replace_result_overwrites_previous_run(
    spark, example_data, empty_data, tmp_path
):
    assert steps.replace_result(spark, example_data, output=tmp_path).count() == 10
    assert steps.replace_result(spark, example_data, output=tmp_path).count() == 10
    assert steps.replace_result(spark, empty_data, output=tmp_path).isEmpty()


def test_backfill_uses_single_source_row_and_is_idempotent(
    spark, example_data, tmp_path
):
    backfilled_df = updates.backfill_stored_snapshot(
        spark, example_data, output=tmp_path
    )
    assert as_multiset(
        backfilled_df.filter("account_id = 'A07'").select(*REPORT_COLUMNS)
    ) == Counter([("A07", 767, 717, 97, "Y", "Y"), ("A07", 767, 717, 97, "N", "Y")])
    assert as_multiset(
        updates.backfill_stored_snapshot(spark, example_data, output=tmp_path)
    ) == as_multiset(backfilled_df)


def test_update_rejects_snapshot_from_different_month(spark, example_data, tmp_path):
    month_end.month_end_reconciliation(spark, example_data, output=tmp_path)
    with pytest.raises(ValueError, match="2017-12-31"):
        november_settings = Settings(as_of=NOVEMBER)
        updates.backfill_stored_snapshot(
            spark, example_data, output=tmp_path, settings=november_settings
        )


def test_redelivery_retry_includes_late_reviews_after_failure(
    spark, tmp_path, monkeypatch
):
    loans = [make_loan("A", "1"), make_loan("B", "2")]
    output = tmp_path / "out"
    data = write_tables(
        tmp_path / "data", loans=loans, **make_review_tables(review("ML", "1", 80))
    )
    month_end.month_end_reconciliation(spark, data, output=output)
    late_reviews = [
        review("AFS", key, 60, 650, loaded_at=datetime(2018, 2, 1)) for key in "12"
    ]
    write_tables(data, **make_review_tables(*late_reviews))
    review_inputs = {name: get_input_locations(data)[name] for name in REVIEW_TABLES}

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(updates, "deliver_extracts", fail)
        updates.redeliver_extracts(spark, review_inputs, output=output)
    extracts_df = updates.redeliver_extracts(spark, review_inputs, output=output)
    actual_df = extracts_df.select(
        "extract_name", "account_id", "orig_ltv", "orig_fico"
    )
    assert sorted(actual_df.collect()) == [("ML", "A", 80, 650), ("ML", "B", 60, 650)]


@pytest.mark.parametrize(
    "job",
    [
        late_arrival_impact,
        steps.refresh_included,
        updates.redeliver_extracts,
        updates.refresh_review_flags,
    ],
)
def test_late_arrival_jobs_reject_reviews_without_load_timestamps(
    spark, example_data, tmp_path, job
):
    no_timestamp_df = Inputs(spark, example_data)["review_il"].drop("loaded_at")
    no_timestamp_df.write.parquet(f"{tmp_path}/il_123117")
    with pytest.raises(InputError, match="review_il: rows without loaded_at"):
        job(
            spark,
            get_input_locations(example_data)
            | {"review_il": f"{tmp_path}/il_{{period}}"},
        )


def test_submitted_sheet_rows_are_treated_as_review_records(rows_of):
    content = "Account #,Original LTV Used,Original FICO,Current FICO,CHECKED\n1,80,,,Y\n2,70,,,N"
    sheets = [make_sheet(1, content + "\n3,bad,,,Y", period_suffix="123117")]
    sheets += [make_sheet(2, content + "\n3,,,,")]
    tables = {"loans": [make_loan(key, key) for key in "123"], "review_sheets": sheets}
    actual = rows_of("reconcile_with_sheets", review("ML", "1", 80), **tables)
    assert [row[-3:] for row in actual] == [
        (80, "Y", "Y"),
        (70, "N", "Y"),
        (None, None, "N"),
    ]


def test_lookup_patches_exclude_conflicting_values_and_shared_keys(spark, tmp_path):
    loans = [make_loan(key, key) for key in "1234"] + [
        make_loan(None, "4"),
        make_loan("5", "5", category=CRE),
    ]
    reviews = [review("ML", key, 80) for key in "12345"] + [review("IL", "3", 81)]
    tables = {
        "loans": loans,
        "employee_facts": [("2", None, 99)],
        **make_review_tables(*reviews),
    }
    proposals_df = patches.lookup_patch_feeds(
        spark, write_tables(tmp_path, **tables), output=tmp_path
    )
    assert sorted(proposals_df.collect()) == [
        ("collateral", "5", "final_ltv", 80, 80, 1, "insert"),
        ("employee_facts", "2", "ltv", 80, 80, 1, "update"),
        ("loan_facts", "1", "ltv", 80, 80, 1, "insert"),
        ("loan_facts", "3", "ltv", 80, 81, 1, "disputed"),
        ("loan_facts", "4", "ltv", 80, 80, 2, "shared"),
    ]
    patches_dir = FileBundle(
        resolve_output_folder(spark, tmp_path) / "lookup_patches"
    ).folder
    rows_by_feed = {
        name: pq.read_table((patches_dir / name).path).to_pylist()
        for name in patches_dir.glob("*")
    }
    assert rows_by_feed["loan_facts"] == [{"loan_key": "1", "ltv": 80, "cltv": None}]
    assert rows_by_feed["origination"] == [] and len(rows_by_feed["held_back"]) == 2


def test_refresh_requires_only_review_tables(spark, tmp_path):
    late_review = review("ML", "1", 80, status="late", loaded_at=datetime(2018, 1, 10))
    loans = [make_loan("A", "1"), make_loan("B", "2")]
    data = get_input_locations(
        write_tables(tmp_path / "data", loans=loans, **make_review_tables(late_review))
    )
    review_inputs = {
        name: location for name, location in data.items() if name.startswith("review_")
    }

    def run_refresh(inputs, **options):
        df = updates.refresh_review_flags(
            spark, inputs, output=tmp_path / "out", **options
        )
        return set(
            as_multiset(
                df.select("orig_ltv", "check_status", "included", "was_included")
            )
        )

    assert run_refresh(data, refresh_flag=False) == {
        (80, "late", "N", "N"),
        (None, "NA", "N", "N"),
    }
    assert run_refresh(review_inputs) == {
        (80, "late", "Y", "N"),
        (None, "NA", "N", "N"),
    }
    assert run_refresh(review_inputs) == {
        (80, "late", "Y", "Y"),
        (None, "NA", "N", "N"),
    }
