"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidehouse.plans import (
    count_windows,
    coupons,
    databases,
    logs,
    operations,
    orders,
    partitions,
    records,
    time_windows,
    watermarks,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    orders,
    coupons,
    operations,
    databases,
    partitions,
    count_windows,
    time_windows,
    watermarks,
    logs,
    records,
)


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
