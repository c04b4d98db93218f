"""Command-line interface: `python -m pricewright <job> <data_dir> [options]`.

Each job's keyword arguments are exposed as command-line options.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from types import UnionType

from pricewright.catalog import Job, discover_jobs, get_job_summary
from pricewright.session import build_session
from pricewright.sources.named_tables import NamedTables
from pricewright.sources.tables import replace_table


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    available = available or discover_jobs()
    args = vars(build_parser(available).parse_args(argv))
    job_name, master, show_rows = map(args.pop, ("job", "master", "show"))
    save_to, publish_in = map(args.pop, ("save_to", "publish_in"))
    result_df = available[job_name](build_session(master), **args)
    if save_to:
        result_df = replace_table(result_df, save_to)
    if publish_in:
        result_df = NamedTables(result_df.sparkSession, publish_in).publish(
            job_name, result_df
        )
    result_df.show(show_rows, truncate=False)


def build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in available.items():
        subparser = subparsers.add_parser(
            name, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.add_argument(
            "--save-to", help="a table to replace by the job's result"
        )
        subparser.add_argument(
            "--publish-in", help="a folder to publish it in, under the job's name"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                required=required,
                help=None if required else f"default: {parameter.default}",
                **_get_argument_kwargs(parameter.annotation),
            )
    return parser


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _get_argument_kwargs(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "*", **_get_argument_kwargs(type_args[0])}
    if origin is Mapping:
        parse_pair = partial(
            _parse_key_value, _get_argument_kwargs(type_args[1])["type"]
        )
        return {
            "nargs": "*",
            "type": parse_pair,
            "action": _StoreDictAction,
            "metavar": "NAME=VALUE",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            annotation, annotation
        )
    }


def _parse_key_value(read: Callable[[str], object], text: str) -> tuple[str, object]:
    key, _, value = text.rpartition("=")
    return key, read(value)


def _parse_timestamp(text: str) -> datetime:
    """Parse `now` or an ISO timestamp, assuming UTC if it has no offset."""
    if text == "now":
        return datetime.now(timezone.utc)
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
