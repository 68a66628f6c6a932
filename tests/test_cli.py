import datetime
import re
from pathlib import Path

import pytest

from quayside import cli
from quayside.jobs import JOBS
from quayside.plans.gold.marts import FACT_TABLE
from tests.samples import make_declaration


def test_job_prints_result_preview(spark, tables, capsys):
    data_dir = tables(declarations=[make_declaration(key) for key in range(5)])
    assert cli.main(["audit_sample", "--data-dir", data_dir, "--size", "2"]) == 0
    assert capsys.readouterr().out.count("Norland") == 2


def test_job_publishes_to_configured_lake_and_saves_result(spark, small_dir, tmp_path):
    lake_args = [
        "--lake",
        str(tmp_path / "lake"),
        "--namespace",
        "customs",
        "--table-format",
        "orc",
    ]
    assert (
        cli.main(
            [
                FACT_TABLE,
                "--data-dir",
                small_dir,
                *lake_args,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    fact_df = spark.table(f"customs.{FACT_TABLE}")
    assert fact_df.count() == spark.read.parquet(str(tmp_path / "out")).count() > 0
    assert all(path.endswith(".orc") for path in fact_df.inputFiles())


def test_missing_table_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, logged
):
    assert cli.main(["silver_prices", "--data-dir", str(tmp_path)]) == 1
    assert f"table web_prices not found at {tmp_path}" in logged.text


def test_options_are_parsed_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["match_score_model", "--data-dir=d", "--cutoff=2026-01-31", "--conf", "a=b=c"]
    )
    assert (args.cutoff, args.conf) == (datetime.date(2026, 1, 31), [("a", "b=c")])
    assert parse_args(["bronze_to_silver_run", "--single-file"]).single_file
    with pytest.raises(SystemExit):
        parse_args(["ingest_sources", "--lake=somewhere"])


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
