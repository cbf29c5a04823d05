"""List the jobs, or run one on a data folder."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date

from tillhouse.jobs import JOBS, Job
from tillhouse.session import build_session

# Command-line parsers for job-specific parameters, keyed by the type of the default value.
_PARAMETER_PARSERS = {
    int: int,
    date: date.fromisoformat,
    tuple: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job from ``jobs`` named in ``argv``, then show its result or write it as Parquet."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    spark = build_session(options.pop("master"))
    result_path = options.pop("result")
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument(
        "--master", help="a Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--result", help="a new folder for the result; default: show a few rows"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "output_dir":
            parser.add_argument(
                flag, help="where the job keeps its tables; reuse it to resume"
            )
        elif isinstance(default, str) or parameter.annotation == str | None:
            parser.add_argument(flag, default=default)
        elif converter := _PARAMETER_PARSERS.get(type(default)):
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
