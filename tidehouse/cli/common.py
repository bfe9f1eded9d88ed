"""Shared helpers for CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, Namespace], None]

REPORT_ROWS = 1000


class Commands(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: object) -> ArgumentParser:
        """Add a subcommand and return its parser."""


def add_command(subparsers: Commands, job: Job) -> ArgumentParser:
    """Register a job as a subcommand named after the function, with its docstring as the help text."""
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
    )
    parser.set_defaults(job=job)
    return parser


def show(report_df: DataFrame, title: str | None = None) -> None:
    """Print up to ``REPORT_ROWS`` rows of a report, with an optional title."""
    if title:
        print(title)
    report_df.show(REPORT_ROWS, truncate=False)
