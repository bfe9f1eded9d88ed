"""CLI commands for converting between JSON Lines and typed rows."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tidehouse.cli.common import Commands, add_command
from tidehouse.loads import json_files
from tidehouse.operators.json_records import JsonField
from tidehouse.warehouse.folders import Folder


def decode_json(spark: SparkSession, args: Namespace) -> None:
    """Parse JSON Lines files into typed rows and quarantine invalid records."""
    raw_df = spark.read.text(args.input).toDF("body")
    json_files.write_decoded(raw_df, "body", args.fields, Folder(spark, args.output))


def encode_json(spark: SparkSession, args: Namespace) -> None:
    """Convert Parquet files to compact JSON Lines."""
    json_files.write_encoded(
        spark.read.parquet(args.input), args.fields, Folder(spark, args.output)
    )


def add_commands(subparsers: Commands) -> None:
    """Register this module's subcommands."""
    for job in (decode_json, encode_json):
        parser = add_command(subparsers, job)
        parser.add_argument("input")
        parser.add_argument("output", help="a new folder")
        parser.add_argument(
            "fields",
            nargs="+",
            type=_parse_json_field,
            metavar="member:column:type",
            help="such as age2:age:int",
        )


def _parse_json_field(text: str) -> JsonField:
    return JsonField(*text.rsplit(":", 2))
