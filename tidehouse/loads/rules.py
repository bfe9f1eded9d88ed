"""Rules that select new source rows based on a table's high watermark.

The watermark is the maximum day already in the table, compared as a string. If the table has no
day values, the watermark is ``None`` and every source row that has a day is loaded.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tidehouse.functions import days
from tidehouse.functions.logic import all_of, any_of


@dataclass(frozen=True)
class WatermarkRule(ABC):
    """Tracks a single watermark across ``day_columns``. Days after ``until``, if set, are deferred to a later load."""

    day_columns: Sequence[str]
    until: str | None = None
    # Whether an already loaded row can be selected as new again.
    retakes_rows = False

    def change_day(self) -> Column:
        """Return a row's watermark value: the greatest of its non-null day columns."""
        return greatest(*self._days(), lit(None))

    def watermark(self, df: DataFrame, at_least: str | None = None) -> str | None:
        """Return the watermark of ``df``, or ``at_least`` if that is greater."""
        candidates_df = self.raising(df, at_least)
        return candidates_df.agg(
            greatest(F.max(self.change_day()), lit(at_least))
        ).first()[0]

    def raising(self, df: DataFrame, watermark: str | None) -> DataFrame:
        """Return the rows with at least one day after ``watermark``."""
        return df.filter(any_of(days.after(day, watermark) for day in self._days()))

    @abstractmethod
    def is_new(self, watermark: str | None) -> Column:
        """Return a predicate that selects the source rows to load."""

    def database_condition(
        self, watermark: str | None, quote_identifier: Callable[[str], str]
    ) -> str | None:
        """Return a SQL predicate that all new rows satisfy, for rules Spark cannot push down to the database."""
        return None

    def _days(self) -> list[Column]:
        return [col(name) for name in self.day_columns]


class AnyDayAbove(WatermarkRule):
    """A row is new if any of its days is strictly after the watermark and no later than ``until``."""

    def is_new(self, watermark: str | None) -> Column:
        return any_of(
            days.after(day, watermark) & days.until(day, self.until)
            for day in self._days()
        )


class LatestDayAbove(WatermarkRule):
    """A row is new if its latest day is strictly after the watermark and no later than ``until``.

    Loads are idempotent and never advance the watermark past ``until``.
    """

    def is_new(self, watermark: str | None) -> Column:
        is_above_watermark = any_of(days.after(day, watermark) for day in self._days())
        if self.until is None:
            return is_above_watermark
        return is_above_watermark & all_of(
            day.isNull() | days.until(day, self.until) for day in self._days()
        )


class ValidDayAbove(WatermarkRule):
    """``AnyDayAbove`` restricted to valid days. Stored malformed or future days do not advance the watermark."""

    def change_day(self) -> Column:
        return greatest(
            *(when(self._counts(day), day) for day in self._days()), lit(None)
        )

    def is_new(self, watermark: str | None) -> Column:
        return any_of(
            days.after(day, watermark) & self._counts(day) for day in self._days()
        )

    def _counts(self, day: Column) -> Column:
        return days.until(day, self.until) & days.is_valid_day(day)


class AllDaysBetween(WatermarkRule):
    """A row is new if all of its days are between the watermark and ``until``, inclusive.

    Rows dated on the watermark are loaded again the next day; use ``remove_repeats`` to deduplicate them.
    """

    retakes_rows = True

    def is_new(self, watermark: str | None) -> Column:
        return all_of(
            days.since(day, watermark) & days.until(day, self.until)
            for day in self._days()
        )


class NumberAbove(WatermarkRule):
    """A row is new if its day, cast to a number, is strictly greater than the watermark.

    A value is numeric only if it has 1 to 18 ASCII digits, optionally padded with spaces; other
    values never trigger a load or affect the watermark. The watermark is still the lexicographic
    maximum, so a value with more digits can remain above it after being loaded.
    """

    retakes_rows = True

    def change_day(self) -> Column:
        numeric_days = [
            when(day.rlike(r"\A *[0-9]{1,18} *\z"), day) for day in self._days()
        ]
        return greatest(*numeric_days, lit(None))

    def is_new(self, watermark: str | None) -> Column:
        day_number = self.change_day().try_cast("bigint")
        is_above_watermark = day_number > (-1 if watermark is None else int(watermark))
        return (
            is_above_watermark
            if self.until is None
            else is_above_watermark & (day_number <= int(self.until))
        )

    def database_condition(
        self, watermark: str | None, quote_identifier: Callable[[str], str]
    ) -> str | None:
        """Filter out most old rows: values of the same length as the watermark that do not sort after it.

        This is safe because such a value is either a number with the same digit count (which any
        collation orders numerically), a smaller number, or non-numeric.
        """
        if watermark is None:
            return None
        bound = str(int(watermark))
        quoted_columns = map(quote_identifier, self.day_columns)
        return " OR ".join(
            f"{day} > '{bound}' OR {day} NOT LIKE '{'_' * len(bound)}'"
            for day in quoted_columns
        )
