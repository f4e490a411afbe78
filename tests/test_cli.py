"""Test the CLI and checkpoint directory configuration."""

import inspect
from datetime import datetime
from types import SimpleNamespace

import pytest

from tillroll.catalog import discover_jobs
from tillroll.cli import build_parser, main
from tillroll.errors import SetupError
from tillroll.session import CHECKPOINT_DIR_KEY, new_scratch_path, get_checkpoint_dir


def test_saves_full_result_and_omits_contact_details_from_preview(
    spark, worked_dir, tmp_path, capsys
):
    assert (
        main(["clean_transactions", worked_dir, "--save", str(tmp_path), "--show", "2"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "transaction_id" in stdout and "@" not in stdout
    assert spark.read.parquet(f"{tmp_path}/clean_transactions").count() == 6


def test_jobs_require_only_spark_and_data_dir():
    for name, job in discover_jobs().items():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ], name


def test_missing_input_returns_exit_code_1(spark, tmp_path, caplog):
    assert main(["total_revenue", str(tmp_path)]) == 1
    assert "retail_data1 is missing" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "name", "value"),
    [
        (["sliced_monthly_measures", "--year", "2024"], "year", 2024),
        (
            ["sliced_monthly_measures", "--quarters", "Q2", "Q3"],
            "quarters",
            ["Q2", "Q3"],
        ),
        (
            ["restated_monthly_revenue", "--earlier-run", "2025-07-01"],
            "earlier_run",
            datetime(2025, 7, 1),
        ),
        (
            ["interactive_dashboard_slicing", "--slicers", '{"city": [null]}'],
            "slicers",
            {"city": [None]},
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(arguments, name, value):
    assert (
        getattr(
            build_parser().parse_args([arguments[0], "tables", *arguments[1:]]), name
        )
        == value
    )


def test_default_output_path_uses_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "report").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY) + "/report-"
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)
