"""Parsing, validation and fact extraction for the mall's log topic.

A record has ``topic_partition``, ``msg_offset``, ``broker_time``, ``msg_key`` (the user) and
``payload``. It is a valid *message* if the payload is a strict JSON object with a string ``action``
and an integer ``ts`` in epoch seconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    hll_sketch_estimate,
    posexplode,
    row_number,
    struct,
    when,
)

from tidehouse.functions import aggregates as agg
from tidehouse.functions.days import day_and_hour_of, day_of, hour_of
from tidehouse.functions.json_values import JsonText, parse_integer_token
from tidehouse.functions.logic import any_of
from tidehouse.functions.times import from_epoch
from tidehouse.operators.sessions import SessionWindows
from tidehouse.operators.summaries import PERIOD, PeriodOf, Summary
from tidehouse.operators.time_windows import TimeWindows, roll_up

RECORD_ID = ("topic_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *RECORD_ID)
LAST_EPOCH_SECOND = 2**31 - 1
# Optional columns, decoded only on request: column name -> (JSON field, parser).
DETAIL_FIELDS = {
    "message_id": ("id", JsonText.string),
    "item": ("item", JsonText.integer),
    "order_id": ("order_id", JsonText.integer),
}
HOURLY_DETAIL_FIELDS = ("item", "order_id")
ORDER_ACTIONS = ("order", "pay")
ORDER_LINE_FIELDS = ("item", "qty", "cents")


def extract_json_roots(records: DataFrame) -> DataFrame:
    """Return the type and text of the root JSON value in each record's payload."""
    payload = JsonText("payload")
    parsed = payload.parse(records).withColumn("root_kind", payload.root_kind())
    return parsed.select(
        *RECORD_ID, "root_kind", payload.root_text(col("root_kind")).alias("root_text")
    )


def decode(records: DataFrame, *details: str) -> DataFrame:
    """Add ``event_time``, ``action``, the requested ``DETAIL_FIELDS`` and a rejection ``reason``.

    Fields of the wrong type are null. ``reason`` is null for valid messages.
    """
    requested_fields = {column: DETAIL_FIELDS[column] for column in details}
    payload = JsonText(
        "payload", ["ts", "action", *(field for field, _ in requested_fields.values())]
    )
    ts = payload.integer("ts")
    action = payload.string("action")
    is_valid_ts = ts.between(0, LAST_EPOCH_SECOND)
    reason = (
        when(is_valid_ts, when(action.isNull(), "bad_action"))
        .when(col("payload").isNull() | (col("payload") == ""), "no_payload")
        .when(~payload.is_valid(), "not_json")
        .when(payload.root_kind() != "object", "not_object")
        .otherwise("bad_ts")
    )
    return payload.parse(records).select(
        *records.columns,
        when(is_valid_ts, from_epoch(ts)).alias("event_time"),
        action.alias("action"),
        *(
            parser(payload, field).alias(column)
            for column, (field, parser) in requested_fields.items()
        ),
        reason.alias("reason"),
    )


def messages(
    records: DataFrame, *details: str, actions: Sequence[str] = ()
) -> DataFrame:
    """Decode records and return the valid messages, optionally filtered to ``actions``."""
    if not actions:
        return decode(records, *details).filter(col("reason").isNull()).drop("reason")
    # Pre-filter by substring, which is far cheaper than parsing: without escapes, the action must appear verbatim.
    substrings = ["\\", *(f'"{action}"' for action in actions)]
    candidates = records.filter(
        any_of(col("payload").contains(text) for text in substrings)
    )
    return messages(candidates, *details).filter(col("action").isin(*actions))


def select_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return invalid records with their rejection reason, keeping the raw payload for replay."""
    return decoded.filter(col("reason").isNotNull()).select(
        *RECORD_ID, "payload", "reason"
    )


def build_hourly_rows(decoded: DataFrame) -> DataFrame:
    """Return valid messages with their event day and hour. Expects records decoded with ``HOURLY_DETAIL_FIELDS``."""
    event_time = col("event_time")
    columns = [*RECORD_ID, "msg_key", "event_time", "action", *HOURLY_DETAIL_FIELDS]
    accepted = decoded.filter(col("reason").isNull())
    return accepted.select(
        *columns, day_of(event_time).alias("day"), hour_of(event_time).alias("hour")
    )


def has_plausible_event_time(max_clock_skew: timedelta) -> Column:
    """Check that a message's event time is at most ``max_clock_skew`` ahead of its broker time.

    Watermarks are monotonic, so one message from a clock set years ahead would make all subsequent ones late.
    """
    return col("event_time") <= col("broker_time") + max_clock_skew


def extract_payments(records: DataFrame) -> DataFrame:
    """Return the payment time and order ID of each payment message."""
    payments = messages(records, "order_id", actions=["pay"])
    return payments.select(*RECORD_ID, col("event_time").alias("paid_at"), "order_id")


def item_views(records: DataFrame) -> DataFrame:
    """Return the event time and item of each view message with a non-null item."""
    return (
        messages(records, "item", actions=["view"])
        .filter(col("item").isNotNull())
        .select("event_time", "item")
    )


def order_lines(records: DataFrame) -> DataFrame:
    """Explode order messages into one row per order line. Missing or malformed fields are null."""
    return order_lines_from_decoded(messages(records, "order_id", actions=["order"]))


def order_lines_from_decoded(decoded: DataFrame) -> DataFrame:
    """Like ``order_lines``, for messages already decoded with ``order_id``."""
    orders = decoded.filter((col("action") == "order") & col("order_id").isNotNull())
    exploded_lines = posexplode(
        JsonText("payload").element_tokens("lines", ORDER_LINE_FIELDS)
    ).alias("position", "line")
    return orders.select(*RECORD_ID, "order_id", "event_time", exploded_lines).select(
        *RECORD_ID,
        (col("position") + 1).alias("line_no"),
        "order_id",
        col("event_time").alias("ordered_at"),
        *(
            parse_integer_token(col("line")[position]).alias(name)
            for position, name in enumerate(ORDER_LINE_FIELDS)
        ),
    )


def extract_order_events(records: DataFrame) -> DataFrame:
    """Return the order and payment messages with a non-null ``order_id``."""
    return order_events_from_decoded(
        messages(records, "order_id", actions=ORDER_ACTIONS)
    )


def order_events_from_decoded(decoded: DataFrame) -> DataFrame:
    """Like ``extract_order_events``, for messages already decoded with ``order_id``."""
    order_events = decoded.filter(
        col("action").isin(*ORDER_ACTIONS) & col("order_id").isNotNull()
    )
    return order_events.select(
        *ARRIVAL_ORDER, "msg_key", "event_time", "action", "order_id"
    )


def build_order_facts(events: DataFrame) -> DataFrame:
    """Reduce ``extract_order_events`` output to each order's first placement (time, record, user) and first payment time."""
    event_time = col("event_time")
    action = col("action")
    time_cols = {
        "ordered_at": when(action == "order", event_time),
        "paid_at": when(action == "pay", event_time),
    }
    return merge_order_facts(events.withColumns(time_cols))


def merge_order_facts(facts: DataFrame, least_of: Sequence[str] = ()) -> DataFrame:
    """Merge partial facts into one row per order, also taking the minimum of each ``least_of`` column."""
    placement = when(
        col("ordered_at").isNotNull(), struct("ordered_at", *RECORD_ID, "msg_key")
    )
    min_exprs = (F.min(name).alias(name) for name in ("paid_at", *least_of))
    merged = facts.groupBy("order_id").agg(F.min(placement).alias("placed"), *min_exprs)
    return merged.select("order_id", "placed.*", "paid_at", *least_of)


def build_user_sessions(records: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize messages by user, with message and payment counts and the first and last action."""
    sortable_action = struct("event_time", *RECORD_ID, "action")
    aggregates = {
        "message_count": agg.count(),
        "pay_count": agg.count(col("action") == "pay"),
        "first_action": agg.minimum(sortable_action),
        "last_action": agg.maximum(sortable_action),
    }
    windows = SessionWindows("event_time", gap, aggregates, ["msg_key"])
    sessions = windows.over(messages(records).filter(col("msg_key").isNotNull()))
    return sessions.withColumns(
        {name: col(f"{name}.action") for name in ("first_action", "last_action")}
    )


@dataclass(frozen=True)
class TopItems(Summary):
    """The top ``ranks`` items by views per sliding window, from ``item_views``. Ties go to the lower item ID."""

    size: timedelta
    slide: timedelta
    ranks: int
    period_of: PeriodOf = day_and_hour_of
    needs_finishing = True

    def summarize(self, events: DataFrame) -> DataFrame:
        return self._counts().summarize(events)

    def merge(self, partials: DataFrame) -> DataFrame:
        return self._counts().merge(partials)

    def finish(self, partials: DataFrame) -> DataFrame:
        # Spark applies the rank filter in each task before the shuffle, so window partitions stay small.
        by_views = Window.partitionBy("window_start").orderBy(
            desc("view_count"), "item"
        )
        rank = row_number().over(by_views).alias("item_rank")
        ranked = partials.select("window_start", rank, "item", "view_count", PERIOD)
        return ranked.filter(col("item_rank") <= self.ranks)

    def _counts(self) -> TimeWindows:
        return TimeWindows(
            "event_time",
            self.size,
            {"view_count": agg.count()},
            ["item"],
            self.slide,
            self.period_of,
        )


class ActiveUsers(Summary):
    """Hourly and daily message counts and approximate distinct users, for messages with a non-null key.

    Only one HLL sketch per hour is stored; daily estimates come from the union of hourly sketches.
    """

    GRAINS = {"hour": timedelta(hours=1), "day": timedelta(days=1)}
    needs_finishing = True

    def __init__(self) -> None:
        aggregates = {
            "message_count": agg.count(),
            "users": agg.distinct_sketch("msg_key"),
        }
        self._hours = TimeWindows("event_time", self.GRAINS["hour"], aggregates)

    def summarize(self, events: DataFrame) -> DataFrame:
        return self._hours.summarize(events.filter(col("msg_key").isNotNull()))

    def merge(self, partials: DataFrame) -> DataFrame:
        return self._hours.merge(partials)

    def finish(self, partials: DataFrame) -> DataFrame:
        rollups = roll_up(partials, self.GRAINS, self._hours.aggregates, [PERIOD])
        return rollups.withColumn("user_estimate", hll_sketch_estimate("users")).drop(
            "users"
        )
