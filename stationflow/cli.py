"""Command-line interface. Exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from stationflow.models.ensembles import NoTrainingRowsError
from stationflow.plans import (
    agreement,
    audits,
    cleaning,
    coverage,
    deliveries,
    end_to_end,
    explanations,
    forecasts,
    geography,
    ingest,
    layouts,
    lifecycle,
    preparation,
    profiling,
    streams,
    studies,
    training,
    updates,
    worldwide,
)
from stationflow.session import get_session
from stationflow.sources.monthly import MonthlyTable
from stationflow.sources.storage import MissingInputError

_JOB_MODULES = (
    end_to_end,
    profiling,
    ingest,
    cleaning,
    preparation,
    worldwide,
    training,
    explanations,
    lifecycle,
    studies,
    forecasts,
    coverage,
    audits,
    agreement,
    geography,
    layouts,
    updates,
    deliveries,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions taking ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stationflow").setLevel(logging.INFO)

    # Random forests need more than the default driver heap. This has no effect under spark-submit,
    # where the heap size is already fixed.
    spark = get_session(settings={"spark.driver.memory": "8g"})
    if options["job"] == "list_superseded":
        for folder in MonthlyTable(spark, options["table"]).superseded_folders(
            options["keep"]
        ):
            print(folder)
        return 0

    job = discover_jobs()[options["job"]]
    output_path = options["save_to"]
    n_rows = options["show"]
    try:
        result_df = job(spark, options["data_dir"], **build_job_arguments(job, options))
    except (MissingInputError, NoTrainingRowsError) as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(n_rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="stationflow")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("data_dir", help="folder with the input tables")
        for parameter, default in _get_parameter_defaults(job).items():
            _add_options(job_parser, parameter, default)
        job_parser.add_argument(
            "--save-to", help="new folder for the result, as Parquet"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )

    description = "Print the folders of an updated table's old revisions, for a retention tool to expire."
    list_parser = subparsers.add_parser(
        "list_superseded", help=description, description=description
    )
    list_parser.add_argument(
        "table", help="folder of a table that a merge or a stream keeps current"
    )
    list_parser.add_argument(
        "--keep", type=int, default=2, help="revisions to spare; default: 2"
    )
    return parser


def build_job_arguments(job: Callable[..., DataFrame], options: dict) -> dict:
    """Build keyword arguments for a job's parameters after ``data_dir`` from parsed options."""

    def resolve_value(name: str, default, prefix: str = ""):
        if not is_dataclass(default):
            return options[prefix + name]
        return replace(
            default,
            **{
                n: resolve_value(n, d, f"{name}_")
                for n, d in _settings_to_dict(default).items()
            },
        )

    return {
        name: resolve_value(name, default)
        for name, default in _get_parameter_defaults(job).items()
    }


def _get_parameter_defaults(job: Callable[..., DataFrame]) -> dict:
    return {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }


def _settings_to_dict(settings) -> dict:
    return {field.name: getattr(settings, field.name) for field in fields(settings)}


def _add_options(
    parser: argparse.ArgumentParser, name: str, default, prefix: str = ""
) -> None:
    """Add an option for a parameter, or one per field for a dataclass, e.g. ``--forest-trees``."""
    if is_dataclass(default):
        for field_name, value in _settings_to_dict(default).items():
            _add_options(parser, field_name, value, f"{name}_")
    else:
        parser.add_argument(
            f"--{prefix}{name}".replace("_", "-"), **_option_kwargs(default)
        )


def _option_kwargs(default) -> dict:
    if default is None:
        return {"help": "folder that keeps the job's tables, reports and models"}
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, dict | tuple):
        return {
            "type": json.loads,
            "default": default,
            "help": f"default: '{json.dumps(default)}'",
        }
    convert = (
        type(default).fromisoformat if isinstance(default, date) else type(default)
    )
    return {"type": convert, "default": default, "help": f"default: {default}"}
