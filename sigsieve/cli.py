"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sigsieve.config import Config, ConfigError
from sigsieve.learning.evolution import Breeding
from sigsieve.plans import (
    application,
    boosted_training,
    comparison,
    model_reports,
    net_training,
    populations,
    preparation,
    score_reports,
    searches,
    watching,
)
from sigsieve.session import build_session
from sigsieve.sources import files

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in `modules` that take a `spark` parameter, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


JOBS = discover_jobs(
    preparation,
    boosted_training,
    net_training,
    searches,
    comparison,
    populations,
    model_reports,
    score_reports,
    application,
    watching,
)

# argparse settings by type annotation. Parameters of other types, such as callables, are only available from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, Sequence[float]]": {"type": json.loads, "metavar": "JSON"},
    "Breeding": {"type": lambda text: Breeding(**json.loads(text)), "metavar": "JSON"},
}


def _build_parser(jobs: Jobs, about: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sigsieve", description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if parameter.name == "config":
                subparser.add_argument(
                    "--config", dest="config_path", help="a JSON file of settings"
                )
                subparser.add_argument(
                    "--region", help="replaces the configured region"
                )
                subparser.set_defaults(config=parameter.default)
            elif type_kwargs is not None:
                is_required = parameter.default is parameter.empty
                optional_kwargs = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                usage_kwargs = {"required": True} if is_required else optional_kwargs
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **usage_kwargs,
                    **type_kwargs,
                )
        subparser.add_argument(
            "--result",
            help="a new folder for the result table; without it, the first rows are shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Jobs = JOBS,
    about: str = "Classify collision events on Spark.",
) -> int:
    options = vars(_build_parser(jobs, about).parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sigsieve").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        if config_path := options.pop("config_path", None):
            options["config"] = Config.from_json(
                files.read_text(spark, config_path), defaults=options["config"]
            )
        if region := options.pop("region", None):
            options["config"] = replace(options["config"], region=region)
        result_df = job(spark, **options)
    except (ConfigError, OSError) as error:
        print(f"sigsieve: {error}", file=sys.stderr)
        return 2
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
    return 0
