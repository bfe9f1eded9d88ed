"""Jobs that consume the mall log, either from ``read_topic_stream`` or from a folder of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tidehouse.operators import mall_log
from tidehouse.operators.changes import get_latest_per_key
from tidehouse.operators.mall_log import ARRIVAL_ORDER, RECORD_ID
from tidehouse.operators.skew import Lookup
from tidehouse.session import Materializer, caching, run_concurrently
from tidehouse.streaming.resends import flag_resends, with_copy_counts
from tidehouse.streaming.runs import BatchOutput, Run, batch_label
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.keyed import KeyedTable
from tidehouse.warehouse.table import Table


def emit_root_texts(records: DataFrame, output: Folder, run: Run) -> None:
    """Write the type and text of each payload's JSON root to a folder."""
    run.to_folder(mall_log.extract_json_roots(records), output)


def ingest_hourly(
    records: DataFrame, table: Table, quarantine: BatchOutput, run: Run
) -> None:
    """Append valid messages to a table partitioned by event day and hour, and quarantine invalid records.

    The table is created if it does not exist, and every partition a batch writes is registered in the catalog.
    """
    partition_columns = ["day", "hour"]
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    decoded = mall_log.decode(
        records.drop("broker_time"), *mall_log.HOURLY_DETAIL_FIELDS
    )
    table.create(mall_log.build_hourly_rows(decoded).schema, partition_columns)

    def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
        hourly_rows = mall_log.build_hourly_rows(cache(batch))
        label = batch_label(batch, batch_id)
        run_concurrently(
            lambda: table.add_files(table.stage_clustered(hourly_rows, label)),
            lambda: quarantine.of_batch(batch_id).publish(
                mall_log.select_rejected_records(batch)
            ),
        )

    quarantine.claim(run)
    run.for_each_batch(decoded.withColumn("payload", rejected_payload), process_batch)


def quarantine_rejects(records: DataFrame, table: Table, run: Run) -> None:
    """Append each invalid record to a table, along with its rejection reason."""
    run.to_table(mall_log.select_rejected_records(mall_log.decode(records)), table)


def append_order_lines(records: DataFrame, table: Table, run: Run) -> None:
    """Append the lines of every order message to the order detail fact table."""
    run.to_table(mall_log.order_lines(records), table)


def upsert_order_facts(records: DataFrame, table: Table, run: Run) -> None:
    """Upsert order facts into a keyed table with one row per order.

    The state store holds each order's running aggregates, so a batch reads and writes only the orders it contains.
    """
    facts = mall_log.build_order_facts(mall_log.extract_order_events(records))
    fact_table = KeyedTable(table, ["order_id"]).create(facts.schema)
    run.for_each_update(
        facts,
        lambda batch, batch_id, cache: fact_table.write(
            batch, batch_label(batch, batch_id)
        ),
    )


def remove_resends(records: DataFrame, output: BatchOutput, run: Run) -> None:
    """Deduplicate by ``message_id``, keeping the first arrival. Messages without an ID are always kept."""

    def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
        deduplicated = flag_resends(batch, cache).filter(~col("is_resend"))
        output.write(
            run, batch_id, deduplicated.select(*RECORD_ID, "message_id", "payload")
        )

    messages = mall_log.messages(records, "message_id").select(
        *ARRIVAL_ORDER, "message_id", "payload"
    )
    output.claim(run)
    run.for_each_update(with_copy_counts(messages), process_batch)


def enrich_payments(
    records: DataFrame, orders: DataFrame, output: BatchOutput, run: Run
) -> None:
    """Enrich each payment with its order's latest warehouse state; ``in_warehouse`` is false if there is no match.

    The latest states are computed once per run.
    """
    order_states = orders.select(col("id").alias("order_id"), "name", "modified_time")
    output.claim(run)
    with caching() as cache_for_run:
        latest_states = cache_for_run(
            get_latest_per_key(order_states, ["order_id"], ["modified_time", "name"])
        )
        order_lookup = Lookup(latest_states.withColumn("_found", lit(True)), "order_id")

        def process_batch(batch: DataFrame, batch_id: int, cache: Materializer) -> None:
            enriched = order_lookup.attach(cache(batch), RECORD_ID)
            in_warehouse = col("_found").isNotNull().alias("in_warehouse")
            output.of_batch(batch_id).publish(
                enriched.select(*batch.columns, in_warehouse, "name", "modified_time")
            )

        run.for_each_batch(mall_log.extract_payments(records), process_batch)
