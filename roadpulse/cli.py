"""Command-line interface: `python -m roadpulse JOB DATA_DIR [options]`.

Each public function in the job modules becomes a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans import (
    cleaning,
    data_quality,
    events,
    exploration,
    features,
    feeds,
    ingestion,
    modelling,
    patterns,
    preparation,
    routes,
    scoring,
    splits,
)
from roadpulse.runtime import build_session
from roadpulse.settings import Settings
from roadpulse.sources.tables import Output
from roadpulse.streaming import activity, intake, live_scores

JOB_MODULES = (
    ingestion,
    feeds,
    data_quality,
    cleaning,
    features,
    scoring,
    events,
    routes,
    exploration,
    preparation,
    splits,
    modelling,
    patterns,
    intake,
    activity,
    live_scores,
)

Jobs = dict[str, Callable[..., DataFrame]]


def get_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> Jobs:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    """Run a job, save its result if an output directory is given, and show the first rows."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadpulse").setLevel(logging.INFO)
    jobs = get_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    master = options.pop("master")
    show_rows = options.pop("show")
    conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    writes_output = "output_dir" in inspect.signature(job).parameters
    result_dir = None if writes_output else options.pop("output_dir")

    spark = spark or build_session(f"roadpulse {job.__name__}", master, conf)
    result = job(spark, **options)
    if result_dir:
        result = Output(spark, result_dir).save(job.__name__, result)
    if show_rows:
        result.show(show_rows)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadpulse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.add_argument("data_dir", help="the folder that holds the raw tables")
        command.add_argument(
            "--output-dir", help="the folder to write to; a rerun replaces tables"
        )
        command.add_argument(
            "--master", help="a Spark master, if spark-submit does not set one"
        )
        command.add_argument(
            "--conf", action="append", default=[], help="KEY=VALUE for Spark"
        )
        command.add_argument(
            "--show", type=int, default=10, help="how many result rows to print"
        )
        type_hints = typing.get_type_hints(job)
        for param in inspect.signature(job).parameters.values():
            if param.name not in ("spark", "data_dir", "output_dir"):
                option = "--" + param.name.replace("_", "-")
                has_default = param.default is not param.empty
                kwargs = (
                    {"default": param.default} if has_default else {"required": True}
                )
                command.add_argument(
                    option, **kwargs, **_argument_options(type_hints[param.name])
                )
    return parser


def _argument_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` options for a parameter's type annotation."""
    if annotation is Settings:
        return {
            "type": Settings.from_file,
            "help": "a JSON or YAML file that overrides defaults",
        }
    if annotation is bool:
        return {"action": "store_true"}
    value_type = (typing.get_args(annotation) or (annotation,))[0]
    nargs_option = {"nargs": "+"} if typing.get_origin(annotation) is Sequence else {}
    return {"type": value_type, "help": "default: %(default)s", **nargs_option}
