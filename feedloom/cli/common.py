"""Shared CLI options, and helpers that build sources and settings from them."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.contracts import Product
from feedloom.jobs.archive import read_archive
from feedloom.sources.feeds import read_messages, stream_folder
from feedloom.sources.kafka import KafkaCluster
from feedloom.sources.text import read_text_messages
from feedloom.storage.files import Location
from feedloom.storage.tables import Sink
from feedloom.streaming.runner import StreamSettings, drain, follow


class UsageError(ValueError):
    """Raised when command options are missing, malformed or incompatible."""


class Commands:
    """Subcommand registry. Each command gets ``--output`` and ``--show``, and uses its docstring as help text."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
        needs_output: bool = True,
    ) -> ArgumentParser:
        summary = command.__doc__
        parser = self._parsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        parser.set_defaults(command=command)
        parser.add_argument(
            "--output",
            required=needs_output,
            help="folder for everything that is written",
        )
        parser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="also print the first N rows",
        )
        for add_options in option_groups:
            add_options(parser)
        return parser


def feed_options(options: ArgumentParser) -> None:
    options.add_argument("--orders", help="file or folder of raw order messages")
    options.add_argument("--customers", help="file or folder of raw customer messages")
    options.add_argument("--archive", help="an archive that holds both bounded feeds")
    options.add_argument(
        "--text", action="store_true", help="bounded feeds are JSON lines, not Parquet"
    )


def data_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--data",
        required=True,
        help="folder that holds <table>.parquet for the stored tables",
    )


def rule_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--check-customers", action="store_true", help="apply the customer rules too"
    )


def stream_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", help="default: checkpoint below the output folder"
    )
    options.add_argument(
        "--trigger",
        default=StreamSettings.trigger_interval,
        help="default: %(default)s",
    )
    options.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default: shuffle partitions",
    )
    options.add_argument(
        "--until-idle",
        action="store_true",
        help="stop once all available input is processed",
    )
    options.add_argument(
        "--disorder-minutes",
        type=float,
        default=60,
        help="how long windows wait for stragglers",
    )
    options.add_argument(
        "--max-step-rows",
        type=int,
        help="commit a backlog in steps of at most so many messages",
    )
    options.add_argument(
        "--max-steps", type=int, help="end this run after so many steps"
    )


def kafka_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--kafka",
        action="store_true",
        help="use the brokers in BOOTSTRAP_SERVERS, not folders",
    )
    options.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )


def read_feed(spark: SparkSession, args: Namespace, product: Product) -> DataFrame:
    if args.archive:
        archive_df = read_archive(Location(spark, args.archive))
        return archive_df.filter(archive_df.feed == product.name).drop(
            "feed", "arrival_day"
        )
    path = require_option(args, product.name)
    return (
        read_text_messages(spark, path, product.topic_in)
        if args.text
        else read_messages(spark, path)
    )


def subscribe(spark: SparkSession, args: Namespace, product: Product) -> DataFrame:
    if args.text or args.archive:
        raise UsageError(
            "streams are read from Parquet folders or from Kafka, not from text or an archive"
        )
    if args.kafka:
        return build_brokers(args).subscribe(spark, product.topic_in, product.name)
    return stream_folder(spark, require_option(args, product.name))


def build_brokers(args: Namespace) -> KafkaCluster:
    if not all("=" in option for option in args.kafka_option):
        raise UsageError("--kafka-option takes NAME=VALUE")
    return KafkaCluster.from_environment(
        dict(option.split("=", 1) for option in args.kafka_option)
    )


def build_stream_settings(spark: SparkSession, args: Namespace) -> StreamSettings:
    checkpoint = Location(spark, args.checkpoint or f"{args.output}/checkpoint")
    return StreamSettings(
        checkpoint,
        args.trigger,
        args.state_partitions,
        disorder=timedelta(minutes=args.disorder_minutes),
        late_folder=Location(spark, args.output) / "late_rows",
        max_step_rows=args.max_step_rows,
        max_steps=args.max_steps,
    )


def run_query(query: StreamingQuery, args: Namespace) -> None:
    if args.until_idle:
        drain(query)
    else:
        follow(query)


def require_option(args: Namespace, option: str) -> Any:
    if getattr(args, option) is None:
        raise UsageError(f"--{option} is required here")
    return getattr(args, option)


def show(df: DataFrame, num_rows: int) -> None:
    if num_rows:
        df.show(num_rows, truncate=False)


@dataclass(frozen=True)
class PreviewSink:
    """Sink wrapper that also prints the first rows of each micro-batch."""

    sink: Sink
    count: int

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.sink.append(df, batch_id)
        show(df, self.count)
