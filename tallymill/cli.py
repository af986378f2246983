"""Command-line interface for listing and running jobs."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import Job, get_all_jobs
from tallymill.session import build_session
from tallymill.sources.store import TableStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI with the given jobs, defaulting to the business jobs."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = jobs or get_all_jobs()
    if args.command == "list":
        print("\n".join(_describe_job(name, job) for name, job in jobs.items()))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; 'list' shows them all")
    try:
        settings = parse_settings(jobs[args.job], dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = run_job(
        spark, args.job, jobs[args.job], args.source, args.output, settings
    )
    result.show(args.show, truncate=60)


def run_job(
    spark: SparkSession,
    name: str,
    job: Job,
    source_dir: str,
    output_dir: str,
    settings: Mapping[str, Any],
) -> DataFrame:
    """Run a job. If it does not write its own output, save the result in ``output_dir`` under the job's name."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, source_dir, output_dir, **settings)
    return TableStore(spark, output_dir).replace(
        name.replace(".", "_"), job(spark, source_dir, **settings)
    )


def parse_settings(job: Job, raw_settings: Mapping[str, str]) -> dict[str, Any]:
    """Convert string settings to the types of the job's defaults."""
    defaults = _get_default_settings(job)
    settings = {}
    for name, text in raw_settings.items():
        if name not in defaults:
            raise ValueError(
                f"unknown setting {name!r}; this job takes: {', '.join(defaults) or 'none'}"
            )
        try:
            settings[name] = _convert_setting(text, defaults[name])
        except (ValueError, ArithmeticError, AttributeError) as error:
            raise ValueError(f"cannot read {text!r} as a value for {name}") from error
    return settings


def _convert_setting(value: Any, default: Any) -> Any:
    """Convert ``value`` to the type of ``default``, or to a date if the default is None.

    Tuples are comma-separated. Mappings and dataclasses are JSON objects that override part of the default.
    """
    if default is None or isinstance(default, date):
        return date.fromisoformat(value)
    if isinstance(default, tuple):
        return tuple(_convert_setting(part, default[0]) for part in value.split(","))
    if isinstance(default, Mapping) or dataclasses.is_dataclass(default):
        overrides = (
            json.loads(value, parse_float=str) if isinstance(value, str) else value
        )
        if dataclasses.is_dataclass(default):
            return dataclasses.replace(
                default,
                **{
                    k: _convert_setting(v, getattr(default, k))
                    for k, v in overrides.items()
                },
            )
        sample_key, sample_value = next(iter(default.items()))
        return {
            **default,
            **{
                _convert_setting(k, sample_key): _convert_setting(v, sample_value)
                for k, v in overrides.items()
            },
        }
    return type(default)(value)


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.default is not p.empty and p.name != "output_dir"
    }


def _describe_job(name: str, job: Job) -> str:
    settings = (
        f" [{', '.join(_get_default_settings(job))}]"
        if _get_default_settings(job)
        else ""
    )
    return f"{name}{settings}\n    {inspect.getdoc(job).splitlines()[0]}"


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Business analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and its settings")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", help="a name that 'list' shows, such as web.product_funnel"
    )
    run_parser.add_argument(
        "--source", required=True, help="the folder that holds the raw tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument("--set", help="a setting of the job", **assignment_kwargs)
    run_parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    return parser
