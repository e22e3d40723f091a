"""Command-line interface. Run with ``python -m tillstream <command>`` or via ``spark-submit``."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.cli.commands import COMMANDS
from tillstream.runtime import tuned_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstream")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for handler, option_groups in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command using the session configuration provided by the Spark launcher."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillstream {args.command}").getOrCreate()
    args.run(tuned_session(spark), args)
