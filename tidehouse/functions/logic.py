"""Helpers for combining any number of boolean columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, lit(False))
