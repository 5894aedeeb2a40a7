"""Command-line interface. Cluster settings such as master and memory come from ``spark-submit``."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.encoding import NoCleanLinesError
from tillroll.plans import (
    cleaning,
    customers,
    exploration,
    features,
    learning,
    live,
    prepare,
    quality,
    sales,
    storage,
)
from tillroll.plans.inputs import is_csv_export_path
from tillroll.session import build_session
from tillroll.sources.files import check_no_path_overlap

_MAX_DISPLAY_ROWS = 100

logger = logging.getLogger(__name__)


def available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plans available to the ``run`` command, keyed by ``<module>.<function>``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": plan
        for module in (
            cleaning,
            quality,
            exploration,
            sales,
            customers,
            features,
            learning,
            storage,
            live,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    prepared = prepare.prepare_orders(spark, args.input, args.output, args.partitions)
    if args.model:
        prepared.model.save(args.model)
    for stage, n_rows in prepared.counts.items():
        print(f"{stage}\t{n_rows}")


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = prepare.profile_and_prepare_orders(
        spark, args.input, args.output, args.partitions
    )
    report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    for section, item, value in exploration.explore_exports(
        spark, args.input, sample=args.sample
    ).collect():
        print(f"{section}\t{item}\t{value}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = available_plans()[args.plan]
    if args.output:
        check_no_path_overlap(
            spark,
            args.input,
            args.output,
            allow_inside=not is_csv_export_path(spark, args.input),
        )
        plan = partial(plan, output=args.output)
    result_df = plan(spark, args.input)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Prepare and analyse shop order lines on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--input", required=True, help="CSV file, folder or pattern"
    )
    csv_parser.add_argument(
        "--output",
        required=True,
        help="folder of the dataset; everything in it is replaced",
    )
    csv_parser.add_argument(
        "--partitions",
        type=int,
        default=prepare.DEFAULT_PARTITIONS,
        help="partitions per shuffle",
    )

    subparser = subparsers.add_parser(
        "prepare",
        parents=[csv_parser],
        help="turn CSV exports into the prepared dataset",
    )
    subparser.add_argument(
        "--model", help="folder for a further copy of the fitted encoding"
    )
    subparser.set_defaults(action=_prepare)

    subparser = subparsers.add_parser(
        "profile",
        parents=[csv_parser],
        help="like prepare, and print a report on the data",
    )
    subparser.set_defaults(action=_profile)

    subparser = subparsers.add_parser(
        "explore",
        help="print nulls, duplicates and chart data without preparing anything",
    )
    subparser.add_argument(
        "--input",
        required=True,
        help="CSV file, folder or pattern, or a prepared dataset",
    )
    subparser.add_argument(
        "--sample",
        action="store_true",
        help="draw the charts from a repeatable 5%% sample",
    )
    subparser.set_defaults(action=_explore)

    subparser = subparsers.add_parser("run", help="run one plan")
    subparser.add_argument(
        "plan",
        choices=available_plans(),
        metavar="PLAN",
        help="a name from the list command",
    )
    subparser.add_argument(
        "--input",
        required=True,
        help="data folder; plans on the history also take CSV exports",
    )
    subparser.add_argument(
        "--output", help="folder for the tables that the plan keeps, if it keeps any"
    )
    subparser.add_argument(
        "--result",
        help=f"new Parquet folder for the result; otherwise {_MAX_DISPLAY_ROWS} rows are shown",
    )
    subparser.set_defaults(action=_run)

    subparsers.add_parser("list", help="describe the plans")

    args = parser.parse_args(argv)
    if args.command == "run" and args.output:
        if "output" not in inspect.signature(available_plans()[args.plan]).parameters:
            parser.error(
                f"{args.plan} keeps no tables; use --result to store what it returns"
            )
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = _parse_args(argv)
    if args.command == "list":
        for name, plan in available_plans().items():
            print(f"{name:<37} {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        args.action(build_session(), args)
    except NoCleanLinesError as error:
        print(error, file=sys.stderr)
        return 1
    logger.info("Finished in %.1f s", time.monotonic() - start_time)
    return 0
