"""Tests for the command-line interface."""

import inspect

import pytest

from sitesync.cli import main
from sitesync.jobs import discover_jobs
from sitesync.plans.history import orders_as_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("sitesync.cli.build_session", lambda name: spark)


def test_every_job_requires_only_spark_and_data_dir():
    for job in discover_jobs().values():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_job_keyword_arguments_are_exposed_as_cli_options(spark, small_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    main(
        [
            orders_as_of.__name__,
            small_dir,
            "--moment",
            "2020-01-01",
            "--result-dir",
            result_dir,
        ]
    )
    initial_orders_df = spark.read.parquet(f"{small_dir}/central_orders.parquet")
    assert spark.read.parquet(result_dir).count() == initial_orders_df.count()
