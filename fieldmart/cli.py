"""CLI entry point: ``python -m fieldmart <job> --source <tables> [--target <folder>]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import SparkSession

from fieldmart.models.flow import DEFAULT_FOREST
from fieldmart.models.random_forest import ForestSettings
from fieldmart.plans import (
    flow,
    ingest,
    lake,
    logistics,
    marts,
    production,
    pumps,
    refresh,
)
from fieldmart.session import open_session
from fieldmart.sources.database import Database
from fieldmart.sources.tables import Source
from fieldmart.sources.target import Target
from fieldmart.streaming import failures as failure_streams
from fieldmart.streaming import logistics as logistics_streams
from fieldmart.streaming import production as production_streams
from fieldmart.streaming import pumps as pump_streams
from fieldmart.streaming.job import Inputs

_BATCH_MODULES = (refresh, ingest, lake, marts, production, flow, pumps, logistics)
_STREAM_MODULES = (production_streams, pump_streams, failure_streams, logistics_streams)

# These jobs operate on the stored output of earlier jobs, so they take no source.
_MAINTENANCE_JOBS = (marts.push_marts, ingest.production_as_of, lake.compact_dataset)

# Maps each CLI option to the target zone whose path it overrides.
_ZONES = {"raw": "raw", "processed": "processed", "marts": "mart_copies"}

_HELP = {
    "source": "folder of Parquet tables, jdbc:URL or warehouse:FOLDER",
    "target": "folder for what the job stores",
    "database": "jdbc:URL of the dashboards' database",
    "raw": "location of the raw snapshots",
    "processed": "location of the processed datasets",
    "marts": "location of the Parquet marts",
    "landing": "folder in which new files arrive",
    "dataset": "folder of a dataset with one folder per date",
    "moment": "date and time, e.g. '2024-04-20 08:00'",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Failures exit with a non-zero status so schedulers can detect them."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldmart").setLevel(logging.INFO)
    options.run(open_session(options.local_cores), options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job function's name and docstring."""
    parser = argparse.ArgumentParser(
        prog="fieldmart", description="Oilfield analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_command(
        job: Callable, runner: Callable, required_args: Sequence[str]
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job, run=runner)
        _add_location_options(command, required_args)
        command.add_argument(
            "--local-cores", type=int, help="run on this machine, not a cluster"
        )
        return command

    for job in (
        *_discover_jobs(_BATCH_MODULES, ["spark", "source"], "DataFrame"),
        *_MAINTENANCE_JOBS,
    ):
        parameters = inspect.signature(job).parameters
        optional_args = {
            name
            for name, param in parameters.items()
            if param.default is not param.empty
        }
        required_args = [
            name
            for name in _HELP
            if name in parameters and name not in optional_args - {"target"}
        ]
        command = add_command(job, _run_batch, required_args)
        command.add_argument(
            "--output", help="new folder for the result, instead of a preview"
        )
        if "database" in optional_args:
            command.add_argument("--database", help=_HELP["database"])
        if "target_mb" in parameters:
            default_mb = parameters["target_mb"].default
            command.add_argument(
                "--target-mb", type=float, default=default_mb, help="size of a file"
            )
        if "forest" in parameters:
            _add_forest_options(command)

    for job in _discover_jobs(_STREAM_MODULES, ["inputs", "folder"], "StreamJob"):
        command = add_command(job, _run_stream, ["source", "landing", "target"])
        command.add_argument(
            "--every", help="keep running, e.g. '1 minute', instead of stopping"
        )
    return parser


def _add_location_options(
    command: argparse.ArgumentParser, required_args: Sequence[str]
) -> None:
    for name in required_args:
        command.add_argument(f"--{name}", required=True, help=_HELP[name])
    if "target" in required_args:
        for zone in _ZONES:
            command.add_argument(
                f"--{zone}", help=f"{_HELP[zone]}, if not within the target"
            )
    db_group = command.add_argument_group(
        "databases",
        "User and password come from FIELDMART_DB_USER and FIELDMART_DB_PASSWORD.",
    )
    db_group.add_argument(
        "--connections", type=int, default=8, help="connections per table"
    )
    db_group.add_argument(
        "--db-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a JDBC option",
    )


def _add_forest_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("random forest", inspect.getdoc(ForestSettings))
    for name, default in asdict(DEFAULT_FOREST).items():
        nargs = len(default) if name == "bins" else None
        flag = f"--{name.replace('_', '-')}"
        group.add_argument(
            flag, type=int, nargs=nargs, default=default, help=f"default {default}"
        )


def _discover_jobs(
    modules: Sequence[ModuleType], leading_params: list[str], return_type: str
) -> Iterator[Callable]:
    """Yield public functions in ``modules`` with the given leading parameters and return type."""
    for module in modules:
        for name, member in vars(module).items():
            if (
                name.startswith("_")
                or getattr(member, "__module__", None) != module.__name__
            ):
                continue
            signature = inspect.signature(member)
            if (
                list(signature.parameters)[:2] == leading_params
                and signature.return_annotation == return_type
            ):
                yield member


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "source" in parameters:
        job_kwargs["source"] = _resolve_source(spark, options)
    if "target" in parameters:
        zone_paths = {folder: getattr(options, zone) for zone, folder in _ZONES.items()}
        zone_overrides = {folder: path for folder, path in zone_paths.items() if path}
        job_kwargs["target"] = Target(spark, options.target, zone_overrides)
    if job_kwargs.get("database"):
        job_kwargs["database"] = _build_database(spark, options.database, options)
    if "forest" in parameters:
        forest_params = {
            name: getattr(options, name) for name in asdict(DEFAULT_FOREST)
        }
        job_kwargs["forest"] = ForestSettings(**forest_params)

    result_df = options.job(spark, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_dir = Target(spark, options.target).path(f"streams/{options.job.__name__}")
    job = options.job(
        Inputs(spark, options.landing, _resolve_source(spark, options)), stream_dir
    )
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up().show()


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    is_database = options.source.startswith("jdbc:")
    return (
        _build_database(spark, options.source, options)
        if is_database
        else options.source
    )


def _build_database(
    spark: SparkSession, url: str, options: argparse.Namespace
) -> Database:
    jdbc_options = dict(option.partition("=")[::2] for option in options.db_option)
    return Database(spark, url, jdbc_options, options.connections)
