"""Tests for the log and line streaming jobs across micro-batches, interruptions and restarts, using synthetic records."""

import json
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, timestamp_millis

from tests import odd_tables
from tests.helpers import at, row_multiset, create_df, count_rows_on_disk
from tidehouse.operators import mall_log
from tidehouse.operators.audits import audit_offsets
from tidehouse.sources.streams import (
    TOPIC_RECORD_SCHEMA,
    read_line_stream,
    read_topic_stream,
)
from tidehouse.streaming import log_jobs
from tidehouse.streaming.lines import relay_lines
from tidehouse.streaming.log_warehouse import LogWarehouse
from tidehouse.streaming.runs import BatchOutput, Run
from tidehouse.streaming.summary_tables import SummaryTable
from tidehouse.warehouse.keyed import KeyedTable

LOG = odd_tables.ROWS["mall_log"]


def make_log_record(offset, **fields):
    return (
        offset,
        0,
        at(offset),
        "user",
        json.dumps({"ts": 0, "action": "view", **fields}),
    )


def test_hourly_ingest_appends_late_messages_to_event_time_partition(
    folder, new_table, run, new_inbox, stops
):
    first_batch = [make_log_record(1), make_log_record(2, ts="soon")]
    second_batch = [
        make_log_record(3, ts=3600),
        make_log_record(4, ts=59),
        make_log_record(5, action=1),
    ]
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(first_batch)
    table = new_table()
    quarantine = BatchOutput(folder / "bad")

    def ingest():
        log_jobs.ingest_hourly(source.stream(), table, quarantine, run)

    stops.at_every_step(ingest)
    initial_files = set(table.read().inputFiles())
    source.deliver(second_batch)
    stops.at_every_step(ingest)

    assert row_multiset(table.read().select("msg_offset", "hour")) == row_multiset(
        [(1, "00"), (3, "01"), (4, "00")]
    )
    assert table.partitions() == [("19700101", "00"), ("19700101", "01")]
    assert initial_files < set(table.read().inputFiles())
    assert row_multiset(
        quarantine.read().select("msg_offset", "reason")
    ) == row_multiset([(2, "bad_ts"), (5, "bad_action")])


def test_deduplicates_messages_across_restarts(folder, run, new_inbox, stops):
    first_batch = [
        make_log_record(2, id="a"),
        make_log_record(1, id="a"),
        make_log_record(3),
        make_log_record(4, id="b", ts=-1),
    ]
    second_batch = [
        make_log_record(5, id="a"),
        make_log_record(6),
        make_log_record(7, id="b"),
        make_log_record(8, id="A"),
    ]
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(first_batch, second_batch)
    output = BatchOutput(folder / "out")
    stops.at_every_step(lambda: log_jobs.remove_resends(source.stream(), output, run))
    assert sorted(row.msg_offset for row in output.read().collect()) == [1, 3, 6, 7, 8]


def test_batch_does_not_read_or_rewrite_previous_output(
    folder, new_table, new_inbox, tmp_path
):
    initial_records = [
        make_log_record(n, id=f"m{n}", action="order", order_id=n) for n in range(2000)
    ]
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(initial_records)
    output = BatchOutput(folder / "out")
    fact_table = new_table()

    def consume():
        log_jobs.remove_resends(source.stream(), output, Run(folder / "resends"))
        log_jobs.upsert_order_facts(source.stream(), fact_table, Run(folder / "facts"))

    consume()
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("part-*.parquet")
    }
    for file, content in original_contents.items():
        # Corrupt the file so that any read fails.
        file.write_bytes(bytes(len(content)))
    source.deliver(
        [
            make_log_record(2000, id="m5"),
            make_log_record(2001, id="new", action="pay", order_id=5, ts=9),
        ]
    )
    consume()
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert [row.msg_offset for row in output.of_batch(1).read().collect()] == [2001]
    assert row_multiset(
        fact_table.read().filter("paid_at IS NOT NULL").select("order_id", "ordered_at")
    ) == row_multiset([(5, at(0))])
    assert (
        fact_table.read().count(),
        count_rows_on_disk(KeyedTable(fact_table, []).layers),
    ) == (2000, 2001)


def test_order_facts_are_independent_of_batch_boundaries_and_interruptions(
    spark, new_table, run, new_inbox, stops
):
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(LOG[100:], LOG[:100])
    table = new_table()
    stops.at_every_step(
        lambda: log_jobs.upsert_order_facts(source.stream(), table, run)
    )
    assert row_multiset(table.read()) == row_multiset(
        mall_log.build_order_facts(
            mall_log.extract_order_events(create_df(spark, LOG, TOPIC_RECORD_SCHEMA))
        )
    )


def test_audit_matches_all_tables_after_interruptions_between_writes(
    new_table, run, new_inbox, stops
):
    order_fields = {"action": "order", "order_id": 1, "lines": [{}, {}]}
    first_batch = [
        make_log_record(1, id="a", action="pay", order_id=1),
        make_log_record(2, id="b", ts="soon"),
        make_log_record(3, id="a", **order_fields),
    ]
    second_batch = [
        make_log_record(4, id="b", **order_fields),
        make_log_record(5, id="a", action="pay", order_id=2),
        make_log_record(6),
    ]
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(first_batch, second_batch)
    warehouse = LogWarehouse(*(new_table() for _ in range(5)))
    while stops.after(6, lambda: warehouse.consume(source.stream(), run)):
        pass
    assert warehouse.audit.read().collect() == [(0, "19700101", 6, 1, 2, 3, 1, 2)]
    assert row_multiset(
        warehouse.quarantine.read().select("msg_offset", "reason")
    ) == row_multiset([(2, "bad_ts")])
    assert sorted(row.msg_offset for row in warehouse.log.read().collect()) == [1, 4, 6]
    assert row_multiset(
        warehouse.order_master.read().select("order_id", "msg_offset", "paid_at")
    ) == row_multiset([(1, 4, at(0))])
    assert row_multiset(
        warehouse.order_detail.read().select("msg_offset", "line_no")
    ) == row_multiset([(4, 1), (4, 2)])


def test_job_rejects_output_owned_by_another_checkpoint(folder, new_table, new_inbox):
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver([make_log_record(1)])
    outputs = {
        log_jobs.remove_resends: BatchOutput(folder / "messages"),
        log_jobs.emit_root_texts: folder / "texts",
        log_jobs.quarantine_rejects: new_table(),
    }
    for job, output in outputs.items():
        job(source.stream(), output, Run(folder / job.__name__))
        with pytest.raises(FileExistsError, match="another checkpoint"):
            job(source.stream(), output, Run(folder / "new"))


def test_enriches_payments_with_latest_order_state_in_every_batch(
    spark, folder, run, new_inbox
):
    order_versions = [
        (1, "old", "20241101"),
        (1, "new", "20241102"),
        (1, "zzz", None),
        (2, None, None),
    ]
    orders_df = create_df(
        spark, order_versions * 2, "id bigint, name string, modified_time string"
    )
    payments = [
        make_log_record(offset, action="pay", order_id=order_id)
        for offset, order_id in enumerate([1, 2, 3, None, 1])
    ]
    output = BatchOutput(folder / "out")
    log_jobs.enrich_payments(
        new_inbox(TOPIC_RECORD_SCHEMA).deliver(payments[:2], payments[2:]).stream(),
        orders_df,
        output,
        run,
    )
    assert row_multiset(
        output.read().select("msg_offset", "in_warehouse", "name")
    ) == row_multiset(
        [
            (0, True, "new"),
            (1, True, None),
            (2, False, None),
            (3, False, None),
            (4, True, "new"),
        ]
    )


@pytest.mark.parametrize(
    "events, make_summary",
    [
        (
            mall_log.item_views,
            lambda: mall_log.TopItems(timedelta(hours=1), timedelta(minutes=10), 2),
        ),
        (mall_log.messages, mall_log.ActiveUsers),
    ],
)
def test_summaries_are_independent_of_batch_boundaries(
    spark, new_table, run, new_inbox, events, make_summary
):
    summary_table = SummaryTable(make_summary(), new_table())
    summary_table.consume(
        events(new_inbox(TOPIC_RECORD_SCHEMA).deliver(LOG[100:], LOG[:100]).stream()),
        run,
    )
    assert row_multiset(summary_table.read()) == row_multiset(
        make_summary().over(events(create_df(spark, LOG, TOPIC_RECORD_SCHEMA)))
    )


@pytest.mark.parametrize(
    "job, rows",
    [
        (
            log_jobs.quarantine_rejects,
            lambda df: mall_log.select_rejected_records(mall_log.decode(df)),
        ),
        (log_jobs.append_order_lines, mall_log.order_lines),
    ],
)
def test_table_jobs_resume_from_checkpoint(spark, new_table, run, new_inbox, job, rows):
    source = new_inbox(TOPIC_RECORD_SCHEMA)
    table = new_table()
    for start, end in [(0, 12), (12, 90), (90, None)]:
        job(source.deliver(LOG[start:end]).stream(), table, run)
        assert row_multiset(table.read()) == row_multiset(
            rows(create_df(spark, LOG[:end], TOPIC_RECORD_SCHEMA))
        )


def test_detects_offset_gaps_within_and_between_blocks(spark):
    offsets_by_partition = [
        [63],
        [0, 63],
        [63, 64],
        [*range(200)],
        [-65, -1, 0, 2, 5, 127, 129, 2**40, 2**62],
        [*range(1, 300, 2)],
    ]
    records = [
        (offset, partition, at(0), None, None)
        for partition, offsets in enumerate(offsets_by_partition)
        for offset in offsets
    ]
    expected = []
    for partition, offsets in enumerate(offsets_by_partition):
        gaps = [high - low - 1 for low, high in pairwise(offsets) if high - low > 1]
        offset_stats = (len(offsets), offsets[0], offsets[-1] + 1)
        expected.append(
            (
                partition,
                *offset_stats,
                len(gaps),
                sum(gaps),
                max(gaps, default=0),
                at(0),
            )
        )
    assert row_multiset(
        audit_offsets(create_df(spark, records, TOPIC_RECORD_SCHEMA))
    ) == row_multiset(expected)


def test_relays_lines_exactly_once_in_rate_limited_batches(
    spark, folder, run, tmp_path
):
    (tmp_path / "in").mkdir()
    for files in [{"a.log": "x\n\nx\n", "b.log": " é\t\r\n"}, {"c.log": "last"}]:
        for name, text in files.items():
            (tmp_path / "in" / name).write_bytes(text.encode())
        relay_lines(
            read_line_stream(spark, str(tmp_path / "in"), files_per_batch=1),
            folder / "out",
            run,
        )

    assert row_multiset((folder / "out").read()) == row_multiset(
        [
            ("a.log", "x", 1),
            ("a.log", "", 0),
            ("a.log", "x", 1),
            ("b.log", " é\t\r", 5),
            ("c.log", "last", 4),
        ]
    )
    assert len(list(Path(run.checkpoint.path).glob("commits/[0-9]*"))) == 3


class FakeKafkaReader:
    """Test double for the Kafka stream reader that records its options and returns the given DataFrame from load()."""

    def __init__(self, rows):
        self.settings, self.load = {}, lambda: rows

    def options(self, **settings):
        self.settings |= settings
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def format(self, name):
        return self.options(format=name)


def test_reads_topic_from_earliest_offset_as_utf8(spark):
    kafka_df = spark.range(1).select(
        lit(None).cast("binary").alias("key"),
        lit("é".encode() + b"\xff").alias("value"),
        lit(2).alias("partition"),
        lit(7).cast("bigint").alias("offset"),
        timestamp_millis(lit(1500)).alias("timestamp"),
    )
    reader = FakeKafkaReader(kafka_df)
    session = SimpleNamespace(
        readStream=reader, sparkContext=SimpleNamespace(defaultParallelism=12)
    )
    records_df = read_topic_stream(
        session, "broker.example.com:9092", "log", 100, **{"kafka.group.id": "etl"}
    )
    assert reader.settings == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "kafka.group.id": "etl",
        "subscribe": "log",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "minPartitions": 12,
    }
    assert records_df.dtypes == create_df(spark, [], TOPIC_RECORD_SCHEMA).dtypes
    assert records_df.first() == (7, 2, at(1.5), None, "é\N{REPLACEMENT CHARACTER}")


def test_warehouse_batch_does_not_read_existing_orders(new_table, run, new_inbox):
    warehouse = LogWarehouse(*(new_table() for _ in range(5)))
    source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(
        [make_log_record(n, action="order", order_id=n) for n in range(50)]
    )
    warehouse.consume(source.stream(), run)
    files = [
        Path(uri.removeprefix("file:"))
        for uri in warehouse.order_master.read().inputFiles()
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(
            bytes(len(content))
        )  # Corrupt the file so that any read fails.
    source.deliver(
        [make_log_record(60)],
        [
            make_log_record(61, action="pay", order_id=7, ts=9),
            make_log_record(62, action="order", order_id=99),
        ],
    )
    warehouse.consume(source.stream(), run)
    for file, content in original_contents.items():
        file.write_bytes(content)

    paid_df = warehouse.order_master.read().filter("paid_at IS NOT NULL")
    assert row_multiset(paid_df.select("order_id", "msg_offset")) == row_multiset(
        [(7, 7)]
    )
    assert (
        count_rows_on_disk(KeyedTable(warehouse.order_master, ["order_id"]).layers)
        == 52
    )
    assert warehouse.audit.read().agg(F.sum("master_rows")).first()[0] == 51


def test_warehouse_job_with_new_checkpoint_updates_existing_orders(
    folder, new_table, new_inbox
):
    warehouse = LogWarehouse(*(new_table() for _ in range(5)))
    for offset, action in enumerate(["order", "pay"], 1):
        source = new_inbox(TOPIC_RECORD_SCHEMA).deliver(
            [make_log_record(offset, action=action, order_id=7)]
        )
        warehouse.consume(source.stream(), Run(folder / action))
    orders_df = warehouse.order_master.read().select(
        "order_id", "msg_offset", isnotnull("paid_at")
    )
    assert row_multiset(orders_df) == row_multiset([(7, 1, True)])
    assert warehouse.audit.read().agg(F.sum("master_rows")).first()[0] == 1
