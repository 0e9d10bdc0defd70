"""Command-line interface: ``python -m feedloom <command> --help``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.cli import analysis, batch, enrich, streams
from feedloom.cli.common import Commands, UsageError
from feedloom.contracts.registry import UnknownProductError
from feedloom.operators.validate import InvalidRecordError
from feedloom.session import build_session
from feedloom.streaming.lookups import DeclarationError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid data, 2 for a usage error."""
    parser = ArgumentParser(
        prog="feedloom",
        description="Check, enrich and publish order and customer feeds.",
    )
    commands = Commands(parser)
    for group in (enrich, batch, streams, analysis):
        group.register(commands)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except InvalidRecordError as error:
        print(error, file=sys.stderr)
        return 1
    except (DeclarationError, UnknownProductError, UsageError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
