"""Synthetic source tables of any size, for trying out and load-testing the warehouse jobs.

Each random value is derived from a hash of the seed, row id and column. The output is therefore
deterministic for a given seed, regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, lit, pmod, xxhash64

from tidehouse.functions.days import day_of
from tidehouse.operators.running import with_row_number
from tidehouse.warehouse.folders import materialize

# By default, a generated date is the run date plus 0 to 49 days, minus 0 to 29 days.
DAYS_AHEAD = 49
DAYS_BACK = 29


def generate_seed_rows(
    names_df: DataFrame,
    num_rows: int,
    day_columns: Sequence[str],
    run_date: date,
    seed: str,
    days_ahead: int = DAYS_AHEAD,
    days_back: int = DAYS_BACK,
) -> DataFrame:
    """Generate rows with a sequential ``id`` from 1, a random ``name`` and a random date in each day column.

    Names are sampled from the distinct non-null ``name`` values in ``names_df``, which need not
    fit on one machine. If there are none, ``name`` is null.
    """

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}/{salt}"), "id"), lit(upper_bound))

    def random_day(column: str) -> Column:
        offset = random_int(f"{column}/ahead", days_ahead + 1) - random_int(
            f"{column}/back", days_back + 1
        )
        return day_of(
            date_add(lit(run_date.isoformat()).cast("date"), offset.cast("int"))
        )

    distinct_names = materialize(
        names_df.select("name").filter(col("name").isNotNull()).distinct()
    )
    ids = names_df.sparkSession.range(1, num_rows + 1)
    keyed_df = ids.withColumn(
        "name_no", random_int("name", max(distinct_names.count(), 1)) + 1
    )
    joined_df = keyed_df.join(
        with_row_number(distinct_names, "name_no", ["name"]), "name_no", "left"
    )
    return joined_df.select(
        "id", "name", *(random_day(column).alias(column) for column in day_columns)
    )
