"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from emberline.jobs import batch, connectors, maintenance, streams
from emberline.plans.catalog import run_query, discover_spark_functions
from emberline.session import get_session

# Help text by parameter name, shared across all jobs.
HELP = {
    "source": "where the input is",
    "output": "the folder to write to",
    "input_format": "parquet, with the columns seq and line, or text",
    "every": "keep running, and look for input at this interval, such as '10 seconds'",
    "end_of_input": "the feed is over: close all open windows and deadlines",
    "per_trigger": "at most so many files, or broker messages, in a micro-batch; 0 takes all",
    "size": "the length of a window, in seconds or, for a moving average, in readings",
    "slide": "the distance between windows, in the unit of their size",
    "gap": "the longest pause within a session, in seconds",
    "delay": "seconds of disorder to allow before a reading is late",
    "lateness": "seconds for which a closed window still takes late readings",
    "interval": "seconds without a fall that raise an alert",
    "timeout": "seconds of silence that raise an alert",
    "within": "seconds of arrival time within which an equal reading is a resend",
    "limit": "degrees above which a reading is high",
    "threshold": "degrees between two readings that raise an alert",
    "jump": "degrees between two readings that raise an alert",
    "initial": "a Parquet table with the first contents of the store",
    "search_url": "one or more search hosts, with commas between",
    "non_finite_as_null": "send NaN and infinities as null, for databases that refuse them",
    "offsets": "a Parquet table of committed offsets",
}


def get_jobs() -> dict[str, Callable]:
    """Return the job functions keyed by subcommand name."""
    jobs = discover_spark_functions(batch, maintenance, streams, connectors) | {
        "query": run_query
    }
    return {name.replace("_", "-"): job for name, job in jobs.items()}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            # Skip keyword-only parameters other than `*_properties`, as they take Python objects.
            if (
                parameter.kind is not parameter.KEYWORD_ONLY
                or _is_properties_parameter(parameter)
            ):
                _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
    return parser


def read_properties(path: str) -> dict[str, str]:
    """Parse a `name=value` properties file. Using a file keeps passwords out of the process list."""
    lines = map(str.strip, Path(path).read_text().splitlines())
    entries = (
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, value in entries}


def _is_properties_parameter(parameter: inspect.Parameter) -> bool:
    return parameter.name.endswith("_properties")


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    help_text = HELP.get(parameter.name, "")
    if default is parameter.empty:
        parser.add_argument(parameter.name, help=help_text)
    elif _is_properties_parameter(parameter):
        help_text = "a file of name=value lines for the client"
        parser.add_argument(flag, type=read_properties, metavar="FILE", help=help_text)
    elif default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is None:
        parser.add_argument(flag, help=help_text)
    else:
        help_text += " (default: %(default)s)"
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    show_rows = args.pop("show")
    result_df = get_jobs()[job_name](get_session(f"emberline {job_name}"), **args)
    if show_rows:
        result_df.show(show_rows, truncate=False)
