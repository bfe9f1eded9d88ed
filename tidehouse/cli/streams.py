"""CLI commands for running streaming jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidehouse.cli.common import Commands, Job, add_command, show
from tidehouse.functions.days import day_and_hour_of, day_of
from tidehouse.operators import mall_log, readings
from tidehouse.operators.count_windows import CountWindows
from tidehouse.operators.lateness import EventTimeWindows
from tidehouse.operators.ordered import OrderedOperator
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.summaries import Summary
from tidehouse.operators.time_windows import TimeWindows
from tidehouse.operators.watermarks import EventClock
from tidehouse.operators.window_feed import WindowFeed
from tidehouse.sources.streams import (
    TOPIC_RECORD_SCHEMA,
    read_line_stream,
    read_parquet_stream,
    read_topic_stream,
)
from tidehouse.streaming import lines, log_jobs
from tidehouse.streaming.log_warehouse import LogWarehouse
from tidehouse.streaming.ordered import OrderedJob
from tidehouse.streaming.runs import BatchOutput, Run, EventFilter, TableOutput
from tidehouse.streaming.summary_tables import SummaryTable
from tidehouse.streaming.wall_clock import PROCESSED_AT_COLUMN, with_processing_time
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.table import Table


def relay_lines(spark: SparkSession, args: Namespace) -> None:
    """Stream lines from text files arriving in a directory to the output with exactly-once delivery."""
    lines.relay_lines(
        read_line_stream(spark, args.input, args.limit),
        Folder(spark, args.output),
        _build_run(spark, args),
    )


def window_sums(spark: SparkSession, args: Namespace) -> None:
    """Sum a stream of readings in event-time windows, dropping events that arrive too late."""
    clock = EventClock("event_time", readings.ARRIVAL_ORDER, args.delay)
    _run_in_order(
        spark,
        args,
        EventTimeWindows(clock, args.size, readings.count_and_sum(), args.keys),
        "event_time",
    )


def count_sums(spark: SparkSession, args: Namespace) -> None:
    """Sum a stream of readings in count-based windows."""
    _run_in_order(
        spark,
        args,
        CountWindows(
            args.size, readings.totals, readings.ARRIVAL_ORDER, args.keys, args.slide
        ),
    )


def running_sums(spark: SparkSession, args: Namespace) -> None:
    """Maintain sums of readings in tumbling or sliding time windows, with no limit on event lateness."""
    aggregates = readings.count_and_sum()
    _maintain_window_results(
        spark,
        args,
        TimeWindows(
            args.time, args.size, aggregates, args.keys, args.slide, args.period_of
        ),
    )


def session_sums(spark: SparkSession, args: Namespace) -> None:
    """Maintain sums of readings in session windows, merging sessions when a late event closes the gap between them."""
    aggregates = readings.count_and_sum()
    _maintain_window_results(
        spark,
        args,
        SessionWindows(args.time, args.gap, aggregates, args.keys, args.period_of),
    )


def window_feed(spark: SparkSession, args: Namespace) -> None:
    """Append each sliding or session window over arrival time to a table exactly once, when the window closes."""
    feed = WindowFeed(
        readings.count_and_sum(),
        args.size,
        args.slide,
        args.gap,
        readings.ARRIVAL_ORDER,
        args.keys,
    )
    _run_in_order(spark, args, feed, to_table=True)


def log_root_texts(spark: SparkSession, args: Namespace) -> None:
    """Write each record's JSON root as text to a directory, or to the console if the output is -."""
    if args.output == "-":
        _build_run(spark, args).to_console(
            mall_log.extract_json_roots(_records(spark, args))
        )
    else:
        log_jobs.emit_root_texts(
            _records(spark, args), Folder(spark, args.output), _build_run(spark, args)
        )


def log_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest log messages into a table partitioned by day and hour, and quarantine invalid records in a directory."""
    quarantine_sink = BatchOutput(Folder(spark, args.quarantine))
    log_jobs.ingest_hourly(
        _records(spark, args),
        Table(spark, args.output),
        quarantine_sink,
        _build_run(spark, args),
    )


def log_rejects(spark: SparkSession, args: Namespace) -> None:
    """Append invalid log records to a table with their rejection reason."""
    log_jobs.quarantine_rejects(
        _records(spark, args), Table(spark, args.output), _build_run(spark, args)
    )


def log_remove_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate log messages and write them to a directory."""
    log_jobs.remove_resends(
        _records(spark, args),
        BatchOutput(Folder(spark, args.output)),
        _build_run(spark, args),
    )


def log_order_facts(spark: SparkSession, args: Namespace) -> None:
    """Upsert orders from the log into a fact table with one row per order."""
    log_jobs.upsert_order_facts(
        _records(spark, args), Table(spark, args.output), _build_run(spark, args)
    )


def log_order_lines(spark: SparkSession, args: Namespace) -> None:
    """Append order line items from the log to a table."""
    log_jobs.append_order_lines(
        _records(spark, args), Table(spark, args.output), _build_run(spark, args)
    )


def log_payments(spark: SparkSession, args: Namespace) -> None:
    """Enrich each payment in the log with its order's latest warehouse state and write it to a directory."""
    sink = BatchOutput(Folder(spark, args.output))
    log_jobs.enrich_payments(
        _records(spark, args), spark.table(args.orders), sink, _build_run(spark, args)
    )


def log_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Ingest the log into the output database's quarantine, log, order_master, order_detail and audit tables."""
    LogWarehouse.within(spark, args.output).consume(
        _records(spark, args), _build_run(spark, args)
    )


def add_commands(subparsers: Commands) -> None:
    """Register this module's subcommands."""
    _add_stream_command(subparsers, relay_lines, "folder of text files")
    _add_window_commands(subparsers)
    _add_log_commands(subparsers)


def _add_stream_command(
    subparsers: Commands, job: Job, input_help: str
) -> ArgumentParser:
    parser = add_command(subparsers, job)
    parser.add_argument("input", help=input_help)
    parser.add_argument("output")
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the job records its progress",
    )
    parser.add_argument(
        "--interval", help='keep running, with a batch every "10 seconds" or so'
    )
    parser.add_argument(
        "--limit", type=int, help="most files, or records of a topic, in one batch"
    )
    return parser


def _add_window_commands(subparsers: Commands) -> None:
    def add_window_command(job: Job) -> ArgumentParser:
        parser = _add_stream_command(subparsers, job, "folder of readings in Parquet")
        parser.add_argument(
            "--by-source",
            dest="keys",
            action="store_const",
            const=["source_id"],
            default=[],
        )
        return parser

    event_time_parser, count_parser, running_parser, session_parser = map(
        add_window_command, (window_sums, count_sums, running_sums, session_sums)
    )
    event_time_parser.add_argument(
        "--size", type=_parse_seconds, default="5", help="in seconds"
    )
    event_time_parser.add_argument(
        "--delay",
        type=_parse_seconds,
        default="2",
        help="seconds to wait for stragglers",
    )
    count_parser.add_argument("--size", type=int, default=5, help="in events")
    count_parser.add_argument(
        "--slide", type=int, help="events between two windows; default: the size"
    )
    feed_parser = add_window_command(window_feed)
    for flag, default in (("--size", "10"), ("--slide", "2"), ("--gap", "10")):
        feed_parser.add_argument(
            flag, type=_parse_seconds, default=default, help="in seconds"
        )
    for parser in (event_time_parser, count_parser, feed_parser):
        parser.add_argument(
            "--any-order",
            action="store_true",
            help="take files as they come; the earlier batch wins",
        )
        parser.add_argument(
            "--set-aside",
            required=True,
            help="folder for the events that cannot take part",
        )
        parser.add_argument(
            "--end-of-input", action="store_true", help="no more events will come"
        )

    running_parser.add_argument(
        "--size", type=_parse_seconds, default="10", help="in seconds"
    )
    running_parser.add_argument(
        "--slide",
        type=_parse_seconds,
        help="seconds between two windows; default: the size",
    )
    session_parser.add_argument(
        "--gap",
        type=_parse_seconds,
        default="10",
        help="longest silence within a session, in seconds",
    )
    for parser in (running_parser, session_parser):
        parser.add_argument(
            "--time",
            choices=("event_time", "arrival_time", PROCESSED_AT_COLUMN),
            default="event_time",
        )
        parser.add_argument(
            "--hourly",
            dest="period_of",
            action="store_const",
            const=day_and_hour_of,
            default=day_of,
        )
        parser.add_argument(
            "--show",
            action="store_true",
            help="print windows once the input is worked off",
        )


def _add_log_commands(subparsers: Commands) -> None:
    def add_log_command(job: Job) -> ArgumentParser:
        parser = _add_stream_command(
            subparsers, job, "folder of records in Parquet or, with --brokers, a topic"
        )
        parser.add_argument("--brokers", help="Kafka bootstrap servers")
        parser.add_argument(
            "--group", help="Kafka consumer group; default: one of the job's own"
        )
        return parser

    for job in (
        log_root_texts,
        log_rejects,
        log_remove_resends,
        log_order_facts,
        log_order_lines,
        log_warehouse,
    ):
        add_log_command(job)
    add_log_command(log_ingest).add_argument(
        "--quarantine", required=True, help="folder for the records that are no message"
    )
    add_log_command(log_payments).add_argument(
        "--orders", required=True, help="the warehouse table of orders"
    )


def _build_run(spark: SparkSession, args: Namespace) -> Run:
    return Run(Folder(spark, args.checkpoint), args.interval)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        kafka_options = {"kafka.group.id": args.group} if args.group else {}
        return read_topic_stream(
            spark, args.brokers, args.input, args.limit, **kafka_options
        )
    return read_parquet_stream(spark, args.input, TOPIC_RECORD_SCHEMA, args.limit)


def _stream_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return readings.with_reading_value(
        read_parquet_stream(
            spark, args.input, readings.READING_EVENT_SCHEMA, args.limit
        )
    )


def _maintain_window_results(
    spark: SparkSession, args: Namespace, windows: Summary
) -> None:
    events_df = with_processing_time(_stream_readings(spark, args)).filter(
        readings.has(args.time, *args.keys)
    )
    summary_table = SummaryTable(windows, Table(spark, args.output))
    summary_table.consume(
        events_df.select(*args.keys, args.time, "value"), _build_run(spark, args)
    )
    if args.show:
        show(summary_table.read())


def _run_in_order(
    spark: SparkSession,
    args: Namespace,
    operator: OrderedOperator,
    *required: str,
    to_table: bool = False,
) -> None:
    """Run an ordered job. One started with --limit sorts its input first, as files could be batched out of order."""
    event_filter = EventFilter(
        readings.has(*required, *args.keys), BatchOutput(Folder(spark, args.set_aside))
    )
    sink = (
        TableOutput(Table(spark, args.output))
        if to_table
        else BatchOutput(Folder(spark, args.output))
    )
    job = OrderedJob(
        operator,
        sink,
        _build_run(spark, args),
        event_filter,
        check_order=not args.any_order,
    )
    if job.has_sorted() or (
        job.has_sorted() is None and args.limit and not args.any_order
    ):
        job.consume_sorted(
            readings.with_reading_value(
                read_parquet_stream(spark, args.input, readings.READING_EVENT_SCHEMA)
            ),
            args.limit,
        )
    else:
        job.consume(_stream_readings(spark, args))
    if args.end_of_input:
        job.end_input()


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
