"""Command-line interface: ``orderloom JOB --data FOLDER --output FOLDER [options]``.

A job's options are derived from the keyword-only parameters of its function.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

from orderloom.errors import ConfigurationError, OrderloomError
from orderloom.output import Output
from orderloom.plans.scratch import temporary_scratch
from orderloom.registry import Job, discover_jobs
from orderloom.sources.datasets import ALL_DATASETS

RESULT_TABLE = "result"

# Defaults that --conf can override: disable the Spark UI, clean up checkpoint files, and skip
# capturing the Python call site of every column, which slows down building wide plans.
# Each job has a single session, so artifact isolation is disabled to let generated code be reused.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job in a dedicated Spark session and return the exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"orderloom {args.job.__name__}")
    spark = builder.config(map={**SESSION_DEFAULTS, **dict(args.conf)}).getOrCreate()
    try:
        with temporary_scratch(spark):
            run(spark, args)
    except OrderloomError as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command, saving the result if requested or if the job writes no output."""
    job = args.job
    input_paths = (
        {d.name: d.locate(args.data) for d in ALL_DATASETS} if args.data else {}
    )
    input_paths.update(args.input)
    _validate_no_path_overlap(input_paths, args.output)
    options = {
        name: _value(name, default, args)
        for name, default in _get_job_options(job).items()
    }
    writes_output = "output" in inspect.signature(job).parameters
    if writes_output:
        options["output"] = args.output
    result_df = job(spark, input_paths if args.input else args.data or {}, **options)
    if args.save_result or not writes_output:
        Output(spark, args.output).store(RESULT_TABLE, result_df)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all discovered order jobs."""
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_jobs()).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_common_options(subparser)
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def _validate_no_path_overlap(input_paths: Mapping[str, str], output: str) -> None:
    """Reject inputs inside the output directory, where the job could overwrite them."""
    for name, location in input_paths.items():
        if PurePosixPath(location).is_relative_to(output):
            raise ConfigurationError(f"{name} lies inside the output folder {output}")


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder of <dataset>.parquet tables"
    )
    parser.add_argument(
        "--input",
        metavar="DATASET=LOCATION",
        type=_input_location,
        action="append",
        default=[],
        help="text files or a .parquet table for one dataset; may be repeated",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="folder to write into"
    )
    parser.add_argument(
        "--save-result",
        action="store_true",
        help=f"store the returned rows as the table '{RESULT_TABLE}' beside the job's datasets",
    )
    parser.add_argument(
        "--conf",
        metavar="SETTING=VALUE",
        type=_assignment,
        action="append",
        default=[],
        help="a Spark setting; may be repeated",
    )


def _assignment(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _input_location(text: str) -> tuple[str, str]:
    name, location = _assignment(text)
    dataset_names = [dataset.name for dataset in ALL_DATASETS]
    if name not in dataset_names:
        raise argparse.ArgumentTypeError(
            f"give a location for one of {', '.join(dataset_names)}"
        )
    return name, location


def _get_job_options(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a flag, inferring its type from the default. Dataclasses expand to one flag per field."""
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=int, nargs="+", metavar="N", default=default, help=help_text
        )
    else:
        converter = {date: date.fromisoformat, type(None): str}.get(
            type(default), type(default)
        )
        parser.add_argument(flag, type=converter, default=default, help=help_text)


def _value(name: str, default: Any, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(default):
        fields = {
            field: _value(field, value, args) for field, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    value = getattr(args, name)
    return tuple(value) if isinstance(default, tuple) else value
