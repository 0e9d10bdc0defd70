"""Commands for predefined queries, model training and scoring."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.cli.common import Commands, data_option, require_option, show
from feedloom.functions.instants import start_of_utc_day
from feedloom.learning import cancellations, segments, tiers
from feedloom.plans.catalog import PLANS
from feedloom.sources.feeds import read_table, read_tables
from feedloom.storage.files import Location
from feedloom.storage.tables import SnapshotTable

_MODELS = ("tiers", "cancellations", "segments")


def register(commands: Commands) -> None:
    parser = commands.add("plan", plan, data_option, needs_output=False)
    parser.add_argument(
        "name", choices=list(PLANS), metavar="name", help="one of the plans below"
    )
    parser.epilog = "\n".join(
        f"{name:31}{inspect.getdoc(plan_fn).splitlines()[0]}"
        for name, plan_fn in PLANS.items()
    )

    for name, command in (("train", train), ("score", score)):
        parser = commands.add(name, command, data_option, needs_output=False)
        parser.add_argument("kind", choices=_MODELS)
        parser.add_argument(
            "--model", required=True, help="folder that keeps the model's versions"
        )
        if command is train:
            parser.add_argument(
                "--cutoff",
                type=date.fromisoformat,
                help="cancellations: the first held-out day",
            )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of stored feeds."""
    _write_or_show(PLANS[args.name](spark, args.data), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model, save it as a new version and report its predictions on the same feeds."""
    model_store = SnapshotTable(Location(spark, args.model))
    if args.kind == "cancellations":
        cutoff = start_of_utc_day(require_option(args, "cutoff"))
        _write_or_show(
            cancellations.backtest(
                read_table(spark, args.data, "enriched_log"), cutoff, model_store
            ),
            args,
        )
    else:
        train_fn = (
            tiers.infer_tiers if args.kind == "tiers" else segments.segment_customers
        )
        _write_or_show(
            train_fn(
                *read_tables(spark, args.data, "order_log", "customer_log"), model_store
            ),
            args,
        )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score records with the latest version of a saved model."""
    model_store = SnapshotTable(Location(spark, args.model))
    if args.kind == "cancellations":
        created_orders = cancellations.get_created_orders(
            read_table(spark, args.data, "enriched_log")
        )
        _write_or_show(
            cancellations.score_cancellations(created_orders, model_store), args
        )
    elif args.kind == "tiers":
        _write_or_show(
            tiers.score_customers(
                read_table(spark, args.data, "order_log"), model_store
            ),
            args,
        )
    else:
        features = segments.compute_order_features(
            read_table(spark, args.data, "order_log")
        )
        _write_or_show(
            segments.SegmentationModel.load(model_store).assign(features), args
        )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    """Write the result if ``--output`` is set; otherwise print its first rows."""
    if args.output is None:
        show(result, args.show or 20)
    else:
        table = SnapshotTable(Location(result.sparkSession, args.output))
        table.replace(result)
        show(table.read(), args.show)
