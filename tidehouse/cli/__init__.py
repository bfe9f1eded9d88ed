"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tidehouse.cli import loads, records, streams, tables
from tidehouse.session import HIVE_SETTINGS, build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job`` to a callable taking ``(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="tidehouse", description="Warehouse loads and stream windows on Spark."
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for module in (loads, tables, streams, records):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidehouse").setLevel(logging.INFO)
    args.job(
        build_session(
            f"tidehouse {args.command}", settings=HIVE_SETTINGS if args.hive else {}
        ),
        args,
    )
