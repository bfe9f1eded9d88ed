"""CLI commands for managing catalog tables and running plans on exported tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidehouse.cli.common import Commands, add_command, show
from tidehouse.loads import merges
from tidehouse.loads.config import LoadConfig
from tidehouse.plans.catalogue import discover_plans
from tidehouse.plans.workspace import rehearsal
from tidehouse.sources.text_files import load_delimited, load_new_files
from tidehouse.warehouse import catalog, upkeep
from tidehouse.warehouse.storage import FORMAT_NAMES, get_storage_by_name
from tidehouse.warehouse.table import Table


def create_database(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse database if it does not exist."""
    catalog.create_database(spark, args.database, args.location)


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create a table if it does not exist, with string partition columns after the data columns."""
    schema = StructType.fromDDL(args.columns)
    for name in args.partition_by:
        schema.add(name, "string")
    Table(spark, args.table).create(
        schema, args.partition_by, get_storage_by_name(args.format, args.separator)
    )


def load_text(spark: SparkSession, args: Namespace) -> None:
    """Append delimited text files to a table partition, skipping files already loaded into the table."""
    load_args = (Table(spark, args.table), args.path, args.partition, args.separator)
    if args.again:
        load_delimited(*load_args)
    else:
        print(f"took {load_new_files(*load_args)} new files")


def copy_partition(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a partition with the rows of another partition from the same or a different table."""
    source_table = Table(spark, args.from_table or args.table)
    partition_df = source_table.read_partition(args.from_partition).drop(
        *source_table.partition_columns
    )
    Table(spark, args.table).overwrite_partition(partition_df, args.partition)


def show_partitions(spark: SparkSession, args: Namespace) -> None:
    """List a table's partitions with their row counts, latest first."""
    show(
        catalog.build_partition_report(Table(spark, args.table)).orderBy(
            "partition_name", ascending=False
        )
    )


def show_tables(spark: SparkSession, args: Namespace) -> None:
    """List the tables in a database with their columns and row counts."""
    show(catalog.build_column_report(spark, args.database))


def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a table, keeping each row in the partition where it was first loaded."""
    merges.remove_repeats(Table(spark, args.table))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a table's partitions."""
    print(f"rewrote {len(upkeep.compact(Table(spark, args.table)))} partitions")


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List a table's orphaned directories."""
    for path in upkeep.unused_folders(Table(spark, args.table)):
        print(path)


def plans(spark: SparkSession, args: Namespace) -> None:
    """List the jobs available for a dry run and what each returns."""
    for name, plan_fn in discover_plans().items():
        print(f"{name}: {plan_fn.__doc__.splitlines()[0]}")


def plan(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a job on a directory of exported tables and show or save its result."""
    options = (
        {"database": LoadConfig.read(args.database).connect(spark)}
        if args.database
        else {}
    )
    with rehearsal(spark):
        result_df = discover_plans()[args.name](spark, args.data_dir, **options)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def add_commands(subparsers: Commands) -> None:
    """Register this module's subcommands."""
    load_parser, copy_parser = (
        add_command(subparsers, job) for job in (load_text, copy_partition)
    )
    for parser in (load_parser, copy_parser):
        parser.add_argument("table")
        parser.add_argument(
            "--partition",
            type=_parse_partition_spec,
            required=True,
            help="such as day=20241106/hour=02",
        )
    load_parser.add_argument("path")
    load_parser.add_argument(
        "--again",
        action="store_true",
        help="take all files, and keep no record of them",
    )
    create_table_parser = add_command(subparsers, create_table)
    create_table_parser.add_argument("table")
    create_table_parser.add_argument("columns", help='such as "id bigint, name string"')
    create_table_parser.add_argument(
        "--partition-by", nargs="+", default=[], metavar="COLUMN"
    )
    create_table_parser.add_argument(
        "--format", choices=FORMAT_NAMES, default="parquet"
    )
    for parser in (load_parser, create_table_parser):
        parser.add_argument("--separator", default="\t", help="default: tab")
    copy_parser.add_argument(
        "--from-partition", type=_parse_partition_spec, required=True
    )
    copy_parser.add_argument("--from-table", help="default: the same table")
    for job in (show_partitions, remove_repeats, compact, unused_folders):
        add_command(subparsers, job).add_argument("table")
    add_command(subparsers, show_tables).add_argument("database")
    create_database_parser = add_command(subparsers, create_database)
    create_database_parser.add_argument("database")
    create_database_parser.add_argument(
        "--location", help="default: below Spark's warehouse folder"
    )

    add_command(subparsers, plans)
    plan_parser = add_command(subparsers, plan)
    plan_parser.add_argument(
        "name",
        choices=discover_plans(),
        metavar="name",
        help="one of those that the command plans lists",
    )
    plan_parser.add_argument(
        "data_dir", help="folder with one Parquet export per table"
    )
    plan_parser.add_argument(
        "--output", help="save the result as Parquet in this new folder"
    )
    plan_parser.add_argument(
        "--database",
        help="for the database plans, a TOML file with a [database] section",
    )


def _parse_partition_spec(name: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in name.split("/"))
