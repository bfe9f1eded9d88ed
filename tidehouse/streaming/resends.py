"""Detect duplicate messages resent by a producer, no matter how long after the original they arrive.

``dropDuplicates`` would keep an arbitrary copy within a batch rather than the first, and shuffle all copies of a
message to one task. Instead, the stream keeps a running count per ID in RocksDB. A batch contains an ID's first
arrival if and only if its own count equals the running count, so each batch looks up only its own IDs, regardless
of the size of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tidehouse.operators.mall_log import ARRIVAL_ORDER
from tidehouse.operators.skew import Lookup
from tidehouse.session import Materializer

_COPY_COUNT_COLUMN = "_copies_so_far"


def with_copy_counts(stream: DataFrame) -> DataFrame:
    """Union the stream with its running counts: in update mode, one extra row per ``message_id`` in each batch."""
    counts = (
        stream.filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(count("*").alias(_COPY_COUNT_COLUMN))
    )
    return stream.unionByName(counts, allowMissingColumns=True)


def flag_resends(batch: DataFrame, cache: Materializer) -> DataFrame:
    """Return the records of a ``with_copy_counts`` batch with an ``is_resend`` flag, which is false for null IDs."""
    is_record = col(_COPY_COUNT_COLUMN).isNull()
    arrival = struct(*ARRIVAL_ORDER)
    first_arrival = when(
        count_if(is_record) == F.max(_COPY_COUNT_COLUMN),
        F.min(when(is_record, arrival)),
    )
    id_stats = batch.groupBy("message_id").agg(
        first_arrival.alias("_first"),
        F.max(_COPY_COUNT_COLUMN).alias(_COPY_COUNT_COLUMN),
    )
    duplicate_lookup = Lookup(
        cache(id_stats.filter(col(_COPY_COUNT_COLUMN) > 1)), "message_id"
    )
    records = batch.filter(is_record).drop(_COPY_COUNT_COLUMN)
    is_resend = col(_COPY_COUNT_COLUMN).isNotNull() & ~arrival.eqNullSafe(col("_first"))
    return duplicate_lookup.attach(records, ARRIVAL_ORDER).select(
        *records.columns, is_resend.alias("is_resend")
    )
