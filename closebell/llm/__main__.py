"""Command-line interface for the corpus `jobs`: ``python -m closebell.llm JOB --source FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from closebell.llm import jobs
from closebell.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    result = job(build_session(f"closebell {job.__name__}"), **options)
    if save_to is None:
        result.show()
    else:
        result.write.parquet(save_to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebell.llm", description="Run one job over a folder of corpus tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and job is not jobs.read_table:
            subparser = subparsers.add_parser(
                name, help=job.__doc__.replace("%", "%%"), description=job.__doc__
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--source", required=True, help="the folder of tables"
            )
            subparser.add_argument(
                "--save-to",
                help="a new folder for the result; without it, the first rows are shown",
            )
            for parameter in list(inspect.signature(job).parameters.values())[2:]:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


if __name__ == "__main__":
    main()
