"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from fleetlake.jobs import JOBS
from fleetlake.plans.exports import ExportMismatchError
from fleetlake.quality.dates import UnreadableDatesError
from fleetlake.session import build_session
from fleetlake.sources.csv_files import write_csv
from fleetlake.sources.extracts import SchemaError

_OPTION_HELP = {
    "files_dir": "delivered CSV files, in one folder per raw table",
    "landing_dir": "deliveries that are not loaded yet",
    "bronze_dir": "the raw tables",
    "silver_dir": "the stored dimensions, facts and histories",
    "gold_dir": "the stored marts",
    "layer_dir": "the location of one layer",
    "audit_dir": "where findings are stored",
    "export_dir": "where CSV exports are stored",
    "model_dir": "where models and their metrics are stored",
    "state_dir": "the stream's tables and checkpoint; give the same one to resume",
    "files_per_batch": "the most raw files in one micro-batch",
    "interval": "keep running and look for new files this often, as in '1 minute'",
    "silver_database": "the database whose views name the silver tables",
    "gold_database": "the database whose views name the marts",
    "table": "only this one of the eight tables",
    "as_of": "the last day to report, such as 2025-12-31",
    "strict": "fail if any date cannot be read",
    "force": "rebuild even the tables that are up to date",
    "cutoff": "a time such as 2025-10-01, in UTC unless it names a zone",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = _OPTION_HELP.get(parameter.name, "")
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    converter = {datetime: utc_time, date: date.fromisoformat}.get(
        param_type, param_type
    )
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    elif parameter.default is None:
        parser.add_argument(flag, type=converter, help=help_text)
    else:
        parser.add_argument(
            flag,
            type=converter,
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)",
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser whose subcommands and help text come from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="fleetlake", description="Run one of the warehouse's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the whole result to this new folder instead of showing some rows",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="the format of --output",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not run under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            help="a Spark setting, over the library's own",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run a job. On a data error, print a message instead of a traceback and return exit code 1."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_dir, output_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    spark = build_session(options.pop("master"), dict(options.pop("conf") or ()))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlake").setLevel(logging.INFO)
    try:
        result = jobs[job_name](spark, **options)
    except (
        FileNotFoundError,
        SchemaError,
        UnreadableDatesError,
        ExportMismatchError,
    ) as error:
        print(f"fleetlake {job_name}: {error}", file=sys.stderr)
        return 1
    if not output_dir:
        result.show(truncate=40)
    elif output_format == "csv":
        write_csv(result, output_dir)
    else:
        result.write.parquet(output_dir)
    return 0
