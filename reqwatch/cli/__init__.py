"""The ``reqwatch`` CLI. Spark options, such as the master URL, are set through ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import reqwatch
from reqwatch.cli import analysis, streams, upkeep
from reqwatch.cli.options import UsageError, key_and_value
from reqwatch.session import build_session
from reqwatch.streaming.job import LateRowReporter


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reqwatch", description=reqwatch.__doc__)
    parser.add_argument("--version", action="version", version=reqwatch.__version__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=key_and_value,
        metavar="KEY=VALUE",
        help="a Spark setting; unlike those of spark-submit, it overrides reqwatch's own",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    stream_parser = subparsers.add_parser(
        "stream", help="Run or resume a streaming job."
    )
    stream_subparsers = stream_parser.add_subparsers(metavar="JOB", required=True)
    for job in streams.COMMANDS:
        job.add_to(stream_subparsers)
    for command in (*analysis.COMMANDS, *upkeep.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(reqwatch.__name__).setLevel(logging.INFO)
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    action = options.pop("action")
    spark_settings = dict(options.pop("conf"))
    spark = build_session(settings=spark_settings)
    reporter = LateRowReporter()
    spark.streams.addListener(reporter)
    try:
        action(spark, **options)
    except UsageError as exc:
        parser.error(str(exc))
    finally:
        spark.streams.removeListener(reporter)
