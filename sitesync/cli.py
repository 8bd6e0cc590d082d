"""Run a job from the command line. Its keyword arguments become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from sitesync.jobs import Job, discover_jobs, get_job_summary
from sitesync.operators.capture import EXPORTED_CAPTURES
from sitesync.session import build_session
from sitesync.sources.brokers import Broker, KafkaBroker
from sitesync.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

_CAPTURES = {options.table.name: options for options in EXPORTED_CAPTURES}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    data_dir = args.pop("data_dir")
    result_dir = args.pop("result_dir")
    num_rows = args.pop("show")

    result_df = job(build_session(job.__name__), data_dir, **_build_job_kwargs(args))
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitesync", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result-dir", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        help_text = f"default: {default}"
        arg_type = (get_args(hints[name]) or [hints[name]])[0]
        if arg_type is StreamOptions:
            parser.add_argument(
                "--max-batch-messages",
                type=int,
                default=DEFAULT_STREAM_OPTIONS.max_batch_messages,
            )
            parser.add_argument(
                "--max-batch-bytes",
                type=int,
                default=DEFAULT_STREAM_OPTIONS.max_batch_bytes,
            )
            parser.add_argument(
                "--trigger-seconds", type=float, help="keep running at this pace"
            )
            parser.add_argument(
                "--kafka", type=KafkaBroker, help="read from these servers"
            )
        elif arg_type is Broker:
            parser.add_argument(
                flag, type=KafkaBroker, help="publish to these Kafka servers"
            )
        elif name == "captures":
            parser.add_argument("--tables", nargs="+", choices=_CAPTURES)
        elif arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            converter = {datetime: _moment, date: date.fromisoformat}.get(
                arg_type, arg_type
            )
            parser.add_argument(flag, type=converter, default=default, help=help_text)


def _build_job_kwargs(args: dict[str, Any]) -> dict[str, Any]:
    stream_kwargs = {
        name: args.pop(name) for name in vars(DEFAULT_STREAM_OPTIONS) if name in args
    }
    if stream_kwargs:
        args["options"] = StreamOptions(**stream_kwargs)
    if tables := args.pop("tables", None):
        args["captures"] = [_CAPTURES[table] for table in tables]
    return args


def _moment(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)
