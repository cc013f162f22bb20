"""Command-line interface: `python -m cardtape <job> <data_dir> [options]`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone

from cardtape.jobs import FOLDER_JOBS, JOBS
from cardtape.session import build_session

_ALL_JOBS = JOBS | FOLDER_JOBS
_UNITS = {"m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90m`, `1h` or `30d`."""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: int(text[:-1])})


def times(text: str) -> list[datetime]:
    """Parse a comma-separated list of ISO 8601 timestamps."""
    return [datetime.fromisoformat(part.strip()) for part in text.split(",") if part]


_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Sequence[datetime]: times,
    Mapping[str, object]: json.loads,
}

_DIR_ARG_HELP = {
    "data_dir": "the folder that holds the input tables",
    "out_dir": "the output folder to work on",
}

_OPTION_HELP = {
    "out_dir": "where to store the output (default: a trial run in scratch space)",
    "landing_dir": "a folder of landed files (default: the landing_files table)",
    "processed_dir": "move handled files from the landing folder to here (default: leave them)",
    "manifest": "a challenge list in CSV or Parquet (default: the challenge_links table)",
    "as_of": "the reporting time in UTC (default: now)",
    "every": "keep running and look for input at this interval, such as '1 minute'",
    "max_age": "leave extracts younger than this alone, such as 1h (default: %(default)s)",
    "keep": "how much history stays live (default: 30d)",
    "run_times": "when to publish, with commas between the times",
    "load_ends": "the arrival times that divide the loads, with commas between them",
    "card": "the card's key",
    "rating": "the cards' rating",
    "since": "the start of the period in UTC",
    "until": "the first moment after the period",
    "query": "the SQL to run, with :name for each parameter",
    "parameters": "the parameters' values, as a JSON object",
}


def build_parser(jobs: Mapping[str, Callable] = _ALL_JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter of a supported type."""
    parser = argparse.ArgumentParser(prog="cardtape", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, dir_parameter, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(
            dir_parameter.name, help=_DIR_ARG_HELP[dir_parameter.name]
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="a new folder to write the result to, as Parquet"
        )
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = _ALL_JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    show_rows = options.pop("show")
    save_path = options.pop("save")
    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation in _PARSERS:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_PARSERS[parameter.annotation],
            default=(
                datetime.now(timezone.utc)
                if parameter.name == "as_of"
                else parameter.default
            ),
            required=parameter.default is parameter.empty,
            help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
        )
