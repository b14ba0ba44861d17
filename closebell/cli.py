"""Command-line interface: ``python -m closebell <job> --source FOLDER [options]``.

Each public function in `closebell.plans` is exposed as a job, with its keyword parameters as CLI options.
"""

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from closebell import plans
from closebell.session import build_session
from closebell.settings import MarketSettings
from closebell.sources.staging import write_csv

_POSITIONAL_PARAMS = ("spark", "source", "settings")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all job functions and return them keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in vars(importlib.import_module(module_info.name)).items():
            is_public = (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not name.startswith("_")
            )
            if (
                is_public
                and tuple(inspect.signature(function).parameters)[:3]
                == _POSITIONAL_PARAMS
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job, source, save_to, file_format = (
        options.pop(name) for name in ("job", "source", "save_to", "format")
    )
    settings = MarketSettings(
        **{
            field.name: options.pop(field.name)
            for field in dataclasses.fields(MarketSettings)
        }
    )

    result = job(
        build_session(f"closebell {job.__name__}"), source, settings, **options
    )
    if save_to is None:
        result.show()
    elif file_format == "csv":
        write_csv(result, save_to, mode="errorifexists")
    else:
        result.write.parquet(save_to)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="the folder of landed feeds"
    )
    common_parser.add_argument(
        "--save-to",
        help="a new folder for the result; without it, the first rows are shown",
    )
    common_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="default: %(default)s",
    )
    for field in dataclasses.fields(MarketSettings):
        _add_option(common_parser, field.name, field.type, field.default)

    parser = argparse.ArgumentParser(
        prog="closebell", description="Run one job over a folder of market feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_POSITIONAL_PARAMS) :
        ]:
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = (typing.get_args(annotation) or (annotation,))[0]
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = {date: date.fromisoformat, dict: json.loads}.get(
            value_type, value_type
        )
        nargs = "+" if typing.get_origin(annotation) is tuple else None
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )
