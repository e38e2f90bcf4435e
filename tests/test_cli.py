"""Tests for the command-line interface."""

import pytest

from creditclose.catalog import JOBS
from creditclose.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_month_end_reconciliation_with_options(
    spark, example_data, tmp_path, capsys
):
    options = ["--as-of", "2017-11-30", "--include-balance", "--output", str(tmp_path)]
    assert (
        main(["month_end_reconciliation", "--data", str(example_data), *options]) == 0
    )
    stdout = capsys.readouterr().out
    assert "A11" in stdout and "orig_balance" in stdout and "A01" not in stdout
    assert {path.name for path in tmp_path.iterdir()} == {"snapshot", "extracts"}


def test_applies_job_option_and_saves_result(spark, example_data, tmp_path):
    output_path = str(tmp_path / "top")
    main(
        [
            "highest_ltv_loans",
            "--data",
            str(example_data),
            "--top",
            "1",
            "--save",
            output_path,
        ]
    )
    assert {row.ltv_rank for row in spark.read.parquet(output_path).collect()} == {1}


def test_reports_missing_input_without_traceback(spark, capsys):
    assert main(["id_layout_audit", "--input", "loans=/no/such/ledger"]) == 1
    assert "loans cannot be read from /no/such/ledger" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", ["", "--input ledger=x", "--data / --as-of 2017-12-01"]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["reconcile", *arguments.split()])
