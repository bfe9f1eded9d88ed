"""Helpers for yyyyMMdd date strings, the format used in source columns and partition values.

Date columns are compared as stored: by code point and without trimming. Databases compare strings
differently (most pad them with spaces), and Spark does not re-evaluate a pushed-down filter.
Each comparison therefore combines two predicates: a string comparison that Spark pushes down and
that may match extra rows, and an exact binary comparison evaluated in Spark. The pushed-down
predicate requires a binary collation, which ``Database`` checks before enabling pushdown.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, date_format, hour, lit, lpad, when

FIRST_VALID_DAY = "19000101"

# Matches bounds that sort the same in every binary collation and need no escaping in a LIKE pattern.
_PORTABLE_BOUND = re.compile(r"[0-9A-Za-z:/. -]+")


def format_day(day: date, offset_days: int = 0) -> str:
    """Add ``offset_days`` to ``day`` and format the result as yyyyMMdd."""
    return (day + timedelta(days=offset_days)).strftime("%Y%m%d")


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return all yyyyMMdd dates from ``first_day`` to ``last_day``, inclusive."""
    start_date = date.fromisoformat(first_day)
    end_date = date.fromisoformat(last_day)
    if end_date < start_date:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    return [
        format_day(start_date, offset_days)
        for offset_days in range((end_date - start_date).days + 1)
    ]


def day_of(time: Column) -> Column:
    """Format a date or timestamp as yyyyMMdd."""
    return date_format(time.cast("date"), "yyyyMMdd")


def hour_of(time: Column) -> Column:
    """Return the hour of a timestamp as a two-digit string."""
    return lpad(hour(time).cast("string"), 2, "0")


def day_and_hour_of(time: Column) -> Column:
    """Format a timestamp as yyyyMMddHH."""
    return concat(day_of(time), hour_of(time))


def is_valid_day(text: Column) -> Column:
    """Check for exactly eight ASCII digits forming a valid date in 1900 or later. Never returns null."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    is_well_formed = text.rlike(r"\A[0-9]{8}\z") & (text >= FIRST_VALID_DAY)
    return text.isNotNull() & is_well_formed & iso_date.try_cast("date").isNotNull()


def invalid_day_reason(text: Column, today: str) -> Column:
    """Return why a value is unusable as a watermark (missing_day, malformed_day, future_day), or null if valid."""
    return (
        when(text.isNull() | (text == ""), "missing_day")
        .when(~is_valid_day(text), "malformed_day")
        .when(text > today, "future_day")
    )


def after(text: Column, bound: str | None) -> Column:
    """Build the predicate ``text > bound``. Matches all non-null values if ``bound`` is None."""
    if bound is None:
        return text.isNotNull()
    # Only a substring match can distinguish stored trailing spaces from database padding.
    extends_bound = text.startswith(bound) & (
        (text != bound) | text.contains(bound + " ")
    )
    return _pushdown_filter((text > bound) | extends_bound, bound) & (
        _to_binary(text) > bound.encode()
    )


def since(text: Column, bound: str | None) -> Column:
    """Build the predicate ``text >= bound``. Matches all non-null values if ``bound`` is None."""
    if bound is None:
        return text.isNotNull()
    pushdown_predicate = (text >= bound) | text.startswith(bound)
    return _pushdown_filter(pushdown_predicate, bound) & (
        _to_binary(text) >= bound.encode()
    )


def before(text: Column, bound: str) -> Column:
    """Build the predicate ``text < bound``."""
    pushdown_predicate = text <= bound if bound.endswith(" ") else text < bound
    return _pushdown_filter(pushdown_predicate, bound) & (
        _to_binary(text) < bound.encode()
    )


def until(text: Column, bound: str | None) -> Column:
    """Build the predicate ``text <= bound``. Matches all non-null values if ``bound`` is None."""
    if bound is None:
        return text.isNotNull()
    return _pushdown_filter(text <= bound, bound) & (_to_binary(text) <= bound.encode())


def _pushdown_filter(condition: Column, bound: str) -> Column:
    return condition if _PORTABLE_BOUND.fullmatch(bound) else lit(True)


def _to_binary(text: Column) -> Column:
    return text.cast("binary")
