"""Tests for input resolution and schema validation."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from creditclose import InputError, Inputs, reconcile
from creditclose.audits.inputs import validate_inputs
from creditclose.jobs.month_end import month_end_reconciliation
from creditclose.jobs.steps import scan_sources
from creditclose.sources.inputs import get_input_locations
from creditclose.sources.schemas import REVIEW_LISTS
from tests.comparing import as_multiset
from tests.worked_example import EXPECTED_REPORT, REPORT_COLUMNS


def make_origination_inputs(spark, select_list: str) -> Inputs:
    return Inputs(spark, {"origination": spark.sql(f"SELECT {select_list}")})


@pytest.mark.parametrize(
    ("name", "content"),
    [
        (
            "facts.json",
            '{"loan_key": "1", "ltv": 80, "cltv": 90}\n{"loan_key": "2", "ltv": 6O}',
        ),
        ("facts.csv", "loan_key,ltv,cltv\n1,80,90\n2,80,5,90"),
        ("facts.csv", "loan_key,ltv,cltv\n1,80,90\n2,80"),
    ],
    ids=["broken JSON", "too many cells", "too few cells"],
)
def test_malformed_record_fails_job_before_writing_output(
    spark, example_data, tmp_path, name, content
):
    # The last line of each file is corrupted on purpose.
    (tmp_path / name).write_text(content)
    data = get_input_locations(example_data) | {"loan_facts": tmp_path / name}
    with pytest.raises(InputError, match="loan_facts has a line"):
        month_end_reconciliation(spark, data, output=tmp_path / "out")
    with pytest.raises(InputError, match="loan_facts has a line"):
        scan_sources(spark, data)
    assert not (tmp_path / "out").exists()


def test_reads_catalog_tables_mixed_formats_and_monthly_review_lists(
    spark, example_data, tmp_path
):
    example_inputs = Inputs(spark, example_data)
    data = get_input_locations(example_data)
    spark.sql("CREATE DATABASE IF NOT EXISTS bank")
    example_inputs["loans"].write.partitionBy("date_key").saveAsTable("bank.ledger")
    example_inputs["origination"].write.csv(f"{tmp_path}/scores.csv", header=True)
    example_inputs["loan_facts"].write.orc(f"{tmp_path}/facts.orc")
    example_inputs["collateral"].write.json(f"{tmp_path}/collateral.json")
    data |= {
        "loans": "bank.ledger",
        "origination": tmp_path / "scores.csv",
        "loan_facts": tmp_path / "facts.orc",
        "collateral": tmp_path / "collateral.json",
    }
    for review_list in REVIEW_LISTS:
        headers = {column: header for column, header in review_list.fields.values()}
        raw_df = (
            example_inputs[review_list.table]
            .select(*headers)
            .withColumnsRenamed(headers)
        )
        if review_list.code == "IL":
            raw_df.write.parquet(f"{tmp_path}/il_123117")
            data[review_list.table] = f"{tmp_path}/il_{{period}}"
        else:
            raw_df.write.saveAsTable(f"bank.{review_list.code}_123117")
            november_df = raw_df.withColumn("Current FICO", lit(1))
            november_df.write.saveAsTable(f"bank.{review_list.code}_113017")
            data[review_list.table] = f"bank.{review_list.code}_{{period}}"

    inputs = Inputs(spark, data).check(as_of=date(2017, 12, 31))
    assert as_multiset(reconcile(inputs).select(*REPORT_COLUMNS)) == Counter(
        EXPECTED_REPORT
    )
    with pytest.raises(InputError, match="review_il .*il_113017"):
        inputs.check(as_of=date(2017, 11, 30))


def test_casts_spreadsheet_doubles_to_string_ids_and_integer_scores(spark):
    inputs = make_origination_inputs(
        spark, "12345678D AS Customer_Key, 700.0D AS MIN_FICO, 1 AS extra"
    )
    assert inputs.check(["origination"])["origination"].collect() == [("12345678", 700)]


@pytest.mark.parametrize(
    ("select", "complaint"),
    [
        ("'1' AS customer_key", "origination.min_fico is missing"),
        ("'1' AS customer_key, array(1) AS min_fico", "origination.min_fico is array"),
        (
            "'1' AS customer_key, DATE '2017-01-01' AS min_fico",
            "origination.min_fico is date",
        ),
        ("'1' AS customer_key, 'N/A' AS min_fico", "origination.min_fico holds 1"),
        ("'1' AS customer_key, 700.5 AS min_fico", "origination.min_fico holds 1"),
        (
            "'1' AS customer_key, 9999999999L AS min_fico",
            "origination.min_fico holds 1",
        ),
        ("1.5D AS customer_key, 700 AS min_fico", "origination.customer_key holds 1"),
    ],
)
def test_validation_error_includes_table_and_column(
    spark, example_data, select, complaint
):
    data = get_input_locations(example_data) | {
        "origination": spark.sql(f"SELECT {select}")
    }
    with pytest.raises(InputError, match=complaint):
        validate_inputs(spark, data)


@pytest.mark.parametrize(
    "place", ["/no/such/folder", "no_such_table", "/no/such/list_{period}"]
)
def test_missing_table_error_includes_table_name(spark, place):
    with pytest.raises(InputError, match="review_ml cannot be read"):
        Inputs(spark, {"review_ml": place}).check(["review_ml"])


def test_invalid_value_fails_on_read_without_validation_or_ansi_mode(spark, set_conf):
    set_conf("spark.sql.ansi.enabled", False)
    with pytest.raises(Exception, match="origination.min_fico holds a value"):
        make_origination_inputs(spark, "'1' AS customer_key, 'N/A' AS min_fico")[
            "origination"
        ].collect()
