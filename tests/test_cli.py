"""Tests for the command-line interface."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from fleetlake.cli import build_parser, main
from fleetlake.jobs import JOBS
from tests.made_up import contract, installer_row, write_tables


def test_every_job_has_help_text_and_readme_entry(capsys):
    documented_names = set(
        re.findall(
            r"`(\w+)`",
            (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8"),
        )
    )
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert name in documented_names


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        ["dim_members_upsert", "--bronze-dir", "raw", "--cutoff", "2025-02-03"]
    )
    assert (options.bronze_dir, options.silver_dir, options.cutoff) == (
        "raw",
        None,
        datetime(2025, 2, 3, tzinfo=UTC),
    )
    options = build_parser().parse_args(
        ["stream_log_ingest", "--landing-dir", "raw", "--files-per-batch", "5"]
    )
    assert options.files_per_batch == 5
    assert build_parser().parse_args(
        ["dedup_audit", "--bronze-dir", "raw", "--conf", "a=b=c"]
    ).conf == [("a", "b=c")]


def test_result_is_printed_or_written_to_output(spark, tmp_path, capsys):
    command = [
        "dim_installers",
        "--bronze-dir",
        write_tables(tmp_path / "bronze", installers=[installer_row()]),
    ]
    assert main(command) == 0 and "OFICINA UM" in capsys.readouterr().out
    assert main([*command, "--output", f"{tmp_path}/out", "--format", "csv"]) == 0
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert ",OFICINA UM,Vila Norte,PR,,true,100,150,\n" in csv_file.read_text()


def test_invalid_data_exits_with_error_message(spark, tmp_path, capsys):
    bronze_dir = write_tables(tmp_path, [contract("AAA0001", dt_contrato="ontem")])
    assert main(["strict_date_gate", "--bronze-dir", bronze_dir, "--strict"]) == 1
    assert "1 date values cannot be read" in capsys.readouterr().err
