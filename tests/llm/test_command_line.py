"""Tests for the corpus jobs' command-line interface."""

from fleetlake.cli import build_parser, main
from fleetlake.llm.__main__ import JOBS


def test_help_lists_all_jobs():
    assert all(name in build_parser(JOBS).format_help() for name in JOBS)


def test_page_archive_writes_warc_files_and_output(spark, small_dir, tmp_path):
    path_args = [
        "--corpus-dir",
        small_dir,
        "--archive-dir",
        f"{tmp_path}/archive",
        "--output",
        f"{tmp_path}/result",
    ]
    assert main(["page_archive", *path_args], JOBS) == 0
    assert list((tmp_path / "archive").glob("*.warc.gz"))
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )
