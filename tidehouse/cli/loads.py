"""CLI commands for the feeds defined in a configuration file."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from tidehouse.cli.common import Commands, Job, add_command, show
from tidehouse.functions.days import format_day
from tidehouse.loads import incremental, merges, replay, rules
from tidehouse.loads.config import LoadConfig
from tidehouse.loads.incremental import ETL_DATE, Feed
from tidehouse.loads.nightly import run_nightly_load
from tidehouse.loads.rollback import roll_back
from tidehouse.operators import audits
from tidehouse.session import parallel_map
from tidehouse.sources.seed import DAYS_AHEAD, DAYS_BACK, generate_seed_rows
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.keyed import KeyedTable
from tidehouse.warehouse.table import Table

RULES = {
    "latest-day": rules.LatestDayAbove,
    "any-day": rules.AnyDayAbove,
    "valid-day": rules.ValidDayAbove,
    "all-days": rules.AllDaysBetween,
    "number": rules.NumberAbove,
}


def initial_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite each warehouse table with the source rows dated before the cutoff."""
    incremental.initial_loads(_read_feeds(spark, args), args.cutoff, args.run_date)


def incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Append source rows above each target table's high watermark as a partition."""
    etl_date = args.etl_date or args.until or format_day(args.run_date, -1)
    parallel_map(
        lambda feed: incremental.incremental_load(
            feed, _build_watermark_rule(feed, args), etl_date
        ),
        _read_feeds(spark, args),
    )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show what incremental-load would append, and write nothing."""
    for feed in _read_feeds(spark, args):
        show(
            incremental.preview_load(
                feed.source, feed.target.read(), _build_watermark_rule(feed, args)
            ),
            feed.name,
        )


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Load all feeds through yesterday and write an audit record for each. Safe to restart or rerun."""
    show(
        run_nightly_load(
            _read_feeds(spark, args), Table(spark, args.audit_table), args.run_date
        )
    )


def validated_load(spark: SparkSession, args: Namespace) -> None:
    """Load rows with valid dates and write the rest to <target>_quarantine."""
    for feed in _read_feeds(spark, args):
        outcomes_df = incremental.validated_load(
            feed, _get_sibling_table(feed, "quarantine"), args.run_date
        )
        show(outcomes_df.groupBy("outcome").count(), feed.name)


def lookback_load(spark: SparkSession, args: Namespace) -> None:
    """Reread the days in the lookback window and append rows missing from the warehouse."""
    parallel_map(
        lambda feed: incremental.lookback_load(feed, args.days, args.run_date),
        _read_feeds(spark, args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the tables as if the daily load had run on every day in a date range."""
    parallel_map(
        lambda feed: replay.backfill(feed, args.first_day, args.last_day),
        _read_feeds(spark, args),
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Replay missed daily loads in date order using the all-days rule."""
    parallel_map(
        lambda feed: replay.catch_up(feed, args.first_day, args.last_day),
        _read_feeds(spark, args),
    )


def reload_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the partitions in a date range with the source rows for those dates."""
    parallel_map(
        lambda feed: replay.reload_days(feed, args.first_day, args.last_day),
        _read_feeds(spark, args),
    )


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Move partitions after the last good day to <target>_rolled_back so those days can be reloaded."""
    feed_configs = LoadConfig.read(args.config, args.only).entries
    show(
        roll_back(
            [
                (Table(spark, feed_config.target), feed_config.day_columns)
                for feed_config in feed_configs
            ],
            args.last_good_day,
        )
    )


def upsert_current(spark: SparkSession, args: Namespace) -> None:
    """Upsert source rows above the watermark of <target>_current into that table, keeping the latest row per key."""
    for feed in _read_feeds(spark, args):
        current_table = (
            KeyedTable(_get_sibling_table(feed, "current"), args.keys)
            .create(feed.source.schema)
            .table
        )
        rule = rules.LatestDayAbove(
            feed.day_columns, until=format_day(args.run_date, -1)
        )
        incremental_df = feed.source.filter(
            rule.is_new(rule.watermark(current_table.read()))
        )
        merges.upsert_current(
            current_table, incremental_df, args.keys, feed.day_columns
        )


def merge_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Sync <target>_snapshot with its source and log inserts, updates and deletes to <target>_changes."""
    for feed in _read_feeds(spark, args):
        changes_df = merges.merge_snapshot(
            _get_sibling_table(feed, "snapshot"),
            feed.source,
            _get_sibling_table(feed, "changes"),
            args.keys,
        )
        show(changes_df.groupBy("action").count(), feed.name)


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the source into <target>_history, which tracks the validity period of each version of a key (SCD Type 2)."""
    for feed in _read_feeds(spark, args):
        merges.merge_history(
            _get_sibling_table(feed, "history"), feed.source, args.keys, feed.day_column
        )


def status(spark: SparkSession, args: Namespace) -> None:
    """Show each table's load progress, missed load dates and a data quality profile of its source date columns."""
    for feed in _read_feeds(spark, args):
        show(incremental.load_status(feed.target.read(), feed.day_columns), feed.name)
        show(
            audits.find_load_gaps(
                feed.target.read(), ETL_DATE, format_day(args.run_date, -1)
            )
        )
        show(
            audits.profile_day_columns(
                feed.source, feed.day_columns, format_day(args.run_date)
            )
        )


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare each table with its source and report missing and extra rows by day."""
    for feed in _read_feeds(spark, args):
        show(
            audits.reconcile(feed.source, feed.target.read(), feed.day_column).orderBy(
                feed.day_column
            ),
            feed.name,
        )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Export each source database table to a Parquet directory of the same name."""
    config = LoadConfig.read(args.config, args.only)
    for feed_config in config.entries:
        output_dir = Folder(spark, args.output) / feed_config.source
        config.connect(spark).extract(
            feed_config.source, output_dir, feed_config.split_by or "id", args.slices
        )


def seed(spark: SparkSession, args: Namespace) -> None:
    """Seed the selected source tables with synthetic rows, in overwrite or append mode."""
    if not args.only:
        raise ValueError(
            "seeding changes source tables, so name each of them with --only"
        )
    config = LoadConfig.read(args.config, args.only)
    names_df = spark.read.text(args.names).toDF("name")
    database = config.connect(spark)
    write = database.append if args.append else database.overwrite
    for feed_config in config.entries:
        random_seed = f"{args.seed}/{feed_config.source}"
        seed_df = generate_seed_rows(
            names_df,
            args.rows,
            feed_config.day_columns,
            args.run_date,
            random_seed,
            args.days_ahead,
            args.days_back,
        )
        write(
            seed_df,
            feed_config.source,
            dict.fromkeys(feed_config.day_columns, "VARCHAR(8)"),
        )


def add_commands(subparsers: Commands) -> None:
    """Register this module's subcommands."""

    def add_load_command(job: Job) -> ArgumentParser:
        parser = add_command(subparsers, job)
        parser.add_argument("config", help="TOML file that lists the feeds")
        parser.add_argument(
            "--only",
            nargs="+",
            default=(),
            metavar="SOURCE",
            help="work on these feeds alone",
        )
        parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        return parser

    add_load_command(initial_load).add_argument(
        "--cutoff", type=_parse_day, help="default: two days before the run date"
    )
    incremental_parser = add_load_command(incremental_load)
    incremental_parser.add_argument(
        "--etl-date",
        type=_parse_day,
        help="the partition; default: --until, or else yesterday",
    )
    for parser in (incremental_parser, add_load_command(preview)):
        parser.add_argument(
            "--rule", choices=RULES, default="latest-day", help="which rows are new"
        )
        parser.add_argument(
            "--until", type=_parse_day, help="leave later days for another load"
        )
    add_load_command(nightly).add_argument("--audit-table", required=True)
    add_load_command(validated_load)
    add_load_command(lookback_load).add_argument(
        "--days", type=int, default=7, help="how many days to read again"
    )
    for parser in map(add_load_command, (backfill, catch_up, reload_days)):
        parser.add_argument("--first-day", type=_parse_day, required=True)
        parser.add_argument("--last-day", type=_parse_day, required=True)
    for parser in map(
        add_load_command, (upsert_current, merge_snapshot, merge_history)
    ):
        parser.add_argument(
            "--keys", nargs="+", default=["id"], metavar="COLUMN", help="default: id"
        )
    add_load_command(rollback).add_argument(
        "--last-good-day", type=_parse_day, required=True
    )
    add_load_command(status)
    add_load_command(reconcile)
    extract_parser = add_load_command(extract)
    extract_parser.add_argument("--output", required=True)
    extract_parser.add_argument(
        "--slices", type=int, default=4, help="how many ranges to read at once"
    )
    seed_parser = add_load_command(seed)
    seed_parser.add_argument(
        "--names", required=True, help="text files with one name per line"
    )
    seed_parser.add_argument("--rows", type=int, default=500)
    seed_parser.add_argument("--seed", type=int, default=0)
    seed_parser.add_argument(
        "--days-ahead",
        type=int,
        default=DAYS_AHEAD,
        help="most days added to the run date",
    )
    seed_parser.add_argument(
        "--days-back",
        type=int,
        default=DAYS_BACK,
        help="most days then taken off again",
    )
    seed_parser.add_argument(
        "--append", action="store_true", help="keep the rows that the tables hold"
    )


def _read_feeds(spark: SparkSession, args: Namespace) -> list[Feed]:
    return LoadConfig.read(args.config, args.only).feeds(spark)


def _get_sibling_table(feed: Feed, suffix: str) -> Table:
    return Table(feed.target.spark, f"{feed.target.name}_{suffix}")


def _build_watermark_rule(feed: Feed, args: Namespace) -> rules.WatermarkRule:
    return RULES[args.rule](feed.day_columns, args.until)


def _parse_day(text: str) -> str:
    return format_day(date.fromisoformat(text))
