"""Plans that consume the mall's log topic: parsing, quarantine, fact tables and usage statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidehouse.functions import aggregates as agg
from tidehouse.operators import mall_log
from tidehouse.operators.audits import audit_offsets
from tidehouse.operators.lateness import EventTimeWindows
from tidehouse.operators.skew import find_hot_keys
from tidehouse.operators.trigger_windows import TriggerWindows
from tidehouse.operators.watermarks import EventClock
from tidehouse.plans.workspace import Workspace
from tidehouse.streaming import log_jobs
from tidehouse.streaming.log_warehouse import LogWarehouse
from tidehouse.streaming.runs import BatchOutput
from tidehouse.warehouse.folders import materialize


def log_root_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the type and text of each record's JSON root."""
    workspace = Workspace(spark, data_dir)
    output = workspace.folder / "output"
    log_jobs.emit_root_texts(workspace.stream("mall_log"), output, workspace.run)
    return output.read()


def log_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log messages as typed rows, partitioned by the day and hour of their event time."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("mall_log")
    quarantine = BatchOutput(workspace.folder / "quarantine")
    log_jobs.ingest_hourly(
        workspace.stream("mall_log"), table, quarantine, workspace.run
    )
    return table.read()


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with their rejection reasons."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("log_quarantine")
    log_jobs.quarantine_rejects(workspace.stream("mall_log"), table, workspace.run)
    return table.read()


def log_resend_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log messages that producers sent more than once."""
    workspace = Workspace(spark, data_dir)
    output = BatchOutput(workspace.folder / "output")
    log_jobs.remove_resends(_stream_in_arrival_order(workspace), output, workspace.run)
    return output.read()


def log_order_master_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: one row per order, with its order and payment timestamps."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("fact_order_master")
    log_jobs.upsert_order_facts(workspace.stream("mall_log"), table, workspace.run)
    return table.read().select("order_id", "msg_key", "ordered_at", "paid_at")


def log_order_detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order detail fact table: one row per line item in each order message."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("fact_order_detail")
    log_jobs.append_order_lines(workspace.stream("mall_log"), table, workspace.run)
    return table.read()


def log_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarantine table, the log table and both order fact tables in one job, and return its audit table."""
    workspace = Workspace(spark, data_dir)
    warehouse = LogWarehouse.within(spark, workspace.database)
    warehouse.consume(_stream_in_arrival_order(workspace), workspace.run)
    return warehouse.audit.read()


def log_payment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its order's latest warehouse record, flagging orders that are not loaded yet."""
    workspace = Workspace(spark, data_dir)
    output = BatchOutput(workspace.folder / "output")
    log_jobs.enrich_payments(
        workspace.stream("mall_log"),
        workspace.export("ods_order"),
        output,
        workspace.run,
    )
    return output.read()


def log_window_top_items(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=10),
    ranks: int = 5,
) -> DataFrame:
    """Return the top ``ranks`` items by view count in each sliding window."""
    workspace = Workspace(spark, data_dir)
    return workspace.summarize(
        mall_log.item_views(workspace.stream("mall_log")),
        mall_log.TopItems(size, slide, ranks),
    )


def log_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily message counts and approximate distinct user counts."""
    workspace = Workspace(spark, data_dir)
    messages = mall_log.messages(workspace.stream("mall_log"))
    return workspace.summarize(
        messages.select("msg_key", "event_time"), mall_log.ActiveUsers()
    )


def global_window_trigger(
    spark: SparkSession, data_dir: str, firing_action: str = "pay"
) -> DataFrame:
    """Aggregate each user's messages in a global window that fires and resets after each ``firing_action`` message."""
    workspace = Workspace(spark, data_dir)
    aggregates = {
        "message_count": agg.count(),
        "opened_at": agg.minimum("broker_time"),
        "fired_at": agg.maximum("broker_time"),
    }
    windows = TriggerWindows(
        col("action") == firing_action, aggregates, mall_log.ARRIVAL_ORDER, ["msg_key"]
    )
    keyed_messages = _read_messages(workspace).filter(col("msg_key").isNotNull())
    return workspace.replay(
        materialize(
            keyed_messages.select(*mall_log.ARRIVAL_ORDER, "msg_key", "action")
        ),
        windows,
    )


def log_action_windows(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = timedelta(minutes=10),
    delay: timedelta = timedelta(minutes=2),
    lead: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Count messages per action in event-time windows, emitting each window once when it closes.

    Messages timestamped more than ``lead`` after their arrival are excluded so they cannot advance the watermark.
    """
    workspace = Workspace(spark, data_dir)
    clock = EventClock("event_time", mall_log.ARRIVAL_ORDER, delay)
    windows = EventTimeWindows(clock, size, {"message_count": agg.count()}, ["action"])
    events = materialize(
        _read_messages(workspace).select(
            *mall_log.ARRIVAL_ORDER, "event_time", "action"
        )
    )
    return workspace.replay(
        events, windows, mall_log.has_plausible_event_time(lead)
    ).drop("closed_at", "watermark")


def log_user_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize the stored log by user, returning each session's first action, last action and payment count."""
    return mall_log.build_user_sessions(
        Workspace(spark, data_dir).export("mall_log"), gap
    )


def log_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and the next offset to consume for each topic partition."""
    return audit_offsets(Workspace(spark, data_dir).export("mall_log"))


def log_hot_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find hot keys whose share of the log is large enough to cause data skew."""
    hot_keys = find_hot_keys(
        Workspace(spark, data_dir).export("mall_log"), "msg_key", share
    )
    return hot_keys.withColumnRenamed("record_count", "record_estimate")


def _read_messages(workspace: Workspace) -> DataFrame:
    return mall_log.messages(workspace.export("mall_log"))


def _stream_in_arrival_order(workspace: Workspace) -> DataFrame:
    return workspace.stream_in_order(
        workspace.export("mall_log"), mall_log.ARRIVAL_ORDER
    )
