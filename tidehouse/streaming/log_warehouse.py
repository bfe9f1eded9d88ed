"""A single job that loads the mall log into all of its warehouse tables, with audit counts that reconcile."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tidehouse.functions.days import day_of
from tidehouse.operators import mall_log
from tidehouse.operators.mall_log import ARRIVAL_ORDER, RECORD_ID
from tidehouse.session import Materializer, run_concurrently, union_all
from tidehouse.streaming.chained import IncrementalAggregate
from tidehouse.streaming.resends import flag_resends, with_copy_counts
from tidehouse.streaming.runs import Run, batch_label
from tidehouse.warehouse.keyed import KeyedTable
from tidehouse.warehouse.table import Table

AUDIT_KEY = ("topic_partition", "day")
AUDIT_COUNTS = (
    "record_count",
    "rejected_count",
    "resend_count",
    "stored_count",
    "master_rows",
    "detail_rows",
)

# ID of the batch in which an order first appeared, or -1 if it was in the table before the job started.
_FIRST_BATCH_COLUMN = "first_batch"


@dataclass(frozen=True)
class LogWarehouse:
    """The target tables for the log. They are created if they do not exist.

    Invalid records go to ``quarantine`` and resends are dropped. The remaining messages go to ``log``, partitioned
    by day and hour, and their orders to ``order_master`` and ``order_detail``. ``audit`` holds the counts for each
    by topic partition and day received, attributing an order to the first message that referenced it.
    """

    quarantine: Table
    log: Table
    order_master: Table
    order_detail: Table
    audit: Table

    @classmethod
    def within(cls, spark: SparkSession, database: str) -> LogWarehouse:
        """Return a warehouse in ``database``, with each table named after its field."""
        return cls(*(Table(spark, f"{database}.{field.name}") for field in fields(cls)))

    def consume(self, records: DataFrame, run: Run) -> None:
        """Load the stream into all tables. Batch size should be limited at the source.

        Writes are idempotent per batch, so restarting at any point produces the same tables. Order aggregates are
        kept in the state store; ``order_master`` is read only once, to initialize the state of a new checkpoint.
        """
        decoded = mall_log.decode(records, *mall_log.DETAIL_FIELDS)
        keyed_records = decoded.withColumn(
            "message_id", when(col("reason").isNull(), col("message_id"))
        )
        merge = partial(mall_log.merge_order_facts, least_of=[_FIRST_BATCH_COLUMN])
        order_state = IncrementalAggregate(merge, run.checkpoint / "orders")
        run.for_each_update(
            with_copy_counts(keyed_records), partial(self._take, order_state)
        )

    def _take(
        self,
        order_state: IncrementalAggregate,
        batch: DataFrame,
        batch_id: int,
        cache: Materializer,
    ) -> None:
        label = batch_label(batch, batch_id)
        flagged = flag_resends(batch, cache)
        accepted = flagged.filter(col("reason").isNull() & ~col("is_resend"))
        orders = cache(mall_log.order_events_from_decoded(accepted))
        lines = cache(mall_log.order_lines_from_decoded(accepted))

        batch_facts = mall_log.build_order_facts(orders)
        master = KeyedTable(self.order_master, ["order_id"]).create(batch_facts.schema)
        order_state.start_from(_with_first_batch(master.read(), -1))
        facts = order_state.update(_with_first_batch(batch_facts, batch_id), batch_id)
        existing = facts.filter(col(_FIRST_BATCH_COLUMN) < batch_id)
        first_seen = orders.groupBy("order_id").agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("first")
        )
        counts = _build_batch_audit(
            flagged,
            first_seen.join(existing, "order_id", "left_anti").select("first.*"),
            lines,
        )
        audit = KeyedTable(self.audit, AUDIT_KEY).create(counts.schema)
        previous_counts = audit.read().join(cache(counts), list(AUDIT_KEY), "left_semi")

        def append(table: Table, df: DataFrame, *partition_columns: str) -> None:
            table.add_files(
                table.create(df.schema, partition_columns).stage_clustered(df, label)
            )

        staged_facts, staged_counts, *_ = run_concurrently(
            lambda: master.stage(facts.drop(_FIRST_BATCH_COLUMN), label),
            lambda: audit.stage(
                _sum_audit_counts(counts.unionByName(previous_counts)), label
            ),
            lambda: append(self.quarantine, mall_log.select_rejected_records(flagged)),
            lambda: append(
                self.log, mall_log.build_hourly_rows(accepted), "day", "hour"
            ),
            lambda: append(self.order_detail, lines),
        )
        master.commit(staged_facts)
        audit.commit(staged_counts)


def _with_first_batch(facts: DataFrame, batch_id: int) -> DataFrame:
    return facts.withColumn(_FIRST_BATCH_COLUMN, lit(batch_id).cast("bigint"))


def _build_batch_audit(
    flagged: DataFrame, new_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute audit counts from a batch's records, the first arrival of each new order, and its order lines."""
    is_valid = col("reason").isNull()
    is_resend = col("is_resend")
    conditions = zip(
        AUDIT_COUNTS, (lit(True), ~is_valid, is_resend, is_valid & ~is_resend)
    )
    line_counts = lines.groupBy(*RECORD_ID).agg(count("*").alias("detail_rows"))
    entries = [
        flagged.select(
            *ARRIVAL_ORDER,
            *(condition.cast("bigint").alias(name) for name, condition in conditions),
        ),
        new_orders.withColumn("master_rows", lit(1)),
        flagged.select(*ARRIVAL_ORDER).join(line_counts, list(RECORD_ID)),
    ]
    return _sum_audit_counts(
        union_all(entries).withColumn("day", day_of(col("broker_time")))
    )


def _sum_audit_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*AUDIT_KEY).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in AUDIT_COUNTS)
    )
