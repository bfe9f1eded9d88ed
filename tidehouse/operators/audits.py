"""Data quality reports for checking sources, warehouse tables and topics before and after a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tidehouse.functions.aggregates import integer_quantiles
from tidehouse.functions.days import invalid_day_reason, day_of, is_valid_day
from tidehouse.operators.changes import count_row_occurrences
from tidehouse.operators.running import max_before, with_sparse_running_aggregates

_OFFSETS_PER_BLOCK = 64


def profile_day_columns(
    df: DataFrame, day_columns: Sequence[str], today: str
) -> DataFrame:
    """Profile each day column to check whether it is suitable as a watermark column.

    Reports counts of missing, malformed and future values, the range of valid values, and
    ``text_max``, the watermark a load without validation would produce. An empty table reports zero counts.
    """
    # Day columns have low cardinality, so aggregate first and validate each distinct value only once.
    day, invalid_reason = col("day"), col("fault")
    value_counts_df = (
        df.unpivot([], list(day_columns), "column_name", "day")
        .groupBy("column_name", "day")
        .count()
    )

    def profile_column(name: str) -> Column:
        matches_column = col("column_name") == name
        valid_day = when(matches_column & invalid_reason.isNull(), day)

        def count_rows_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col("count"))), lit(0))

        return struct(
            lit(name).alias("column_name"),
            count_rows_where(matches_column).alias("row_count"),
            count_rows_where(matches_column & (invalid_reason == "missing_day")).alias(
                "missing_rows"
            ),
            count_rows_where(
                matches_column & (invalid_reason == "malformed_day")
            ).alias("malformed_rows"),
            count_rows_where(matches_column & (invalid_reason == "future_day")).alias(
                "future_rows"
            ),
            F.min(valid_day).alias("first_day"),
            F.max(valid_day).alias("last_day"),
            F.max(when(matches_column, day)).alias("text_max"),
        )

    validated_df = value_counts_df.withColumn("fault", invalid_day_reason(day, today))
    profiles_df = validated_df.agg(
        array(*map(profile_column, day_columns)).alias("profiles")
    )
    return profiles_df.select(inline("profiles"))


def count_by_day(
    df: DataFrame, columns_by_alias: Mapping[str, str], total_alias: str
) -> DataFrame:
    """For each valid ``day``, count the rows that match it in each day column and in any of them.

    ``columns_by_alias`` maps output column names to day columns. The ``total_alias`` column counts
    rows matching in any day column, which is how many a load of that day would transfer.
    """
    # Day combinations have low cardinality, so aggregate first and process each distinct one only once.
    columns = list(columns_by_alias.values())
    day = col("day")
    combinations_df = df.groupBy(*columns).count()
    days_df = combinations_df.withColumn(
        "day", explode(array_distinct(array(*columns)))
    ).filter(is_valid_day(day))

    def count_matches(column: str) -> Column:
        return F.sum(when(col(column) == day, col("count")).otherwise(0))

    return days_df.groupBy("day").agg(
        *(
            count_matches(column).alias(name)
            for name, column in columns_by_alias.items()
        ),
        F.sum("count").alias(total_alias),
    )


def reconcile(source: DataFrame, warehouse: DataFrame, day_column: str) -> DataFrame:
    """Reconcile a warehouse table against its source row by row and summarize the results per day.

    ``missing_rows`` and ``surplus_rows`` count row occurrences found on only one side. A day is
    ``pending`` if it is after the warehouse watermark, meaning the next load will pick it up.
    """
    day = col(day_column)
    count_diff = col("source_rows") - col("warehouse_rows")
    watermark = warehouse.agg(F.max(day_column)).scalar()
    grouped_by_day = count_row_occurrences(source, warehouse).groupBy(day_column)
    return grouped_by_day.agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum("warehouse_rows").alias("warehouse_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    ).withColumn("pending", coalesce(day > watermark, day.isNotNull()))


def find_load_gaps(df: DataFrame, load_column: str, last_day: str) -> DataFrame:
    """Find date ranges with no partition between a table's first load and ``last_day``.

    Returns the columns ``first_missing``, ``last_missing`` and ``missing_days``.
    """
    day = col(load_column)
    load_days_df = df.select(load_column).distinct()
    # The collected array stays small: one entry per loaded day, plus a sentinel after the last day.
    end_sentinel = to_date(lit(last_day), "yyyyMMdd") + 1
    load_dates = sort_array(
        collect_list(
            when(is_valid_day(day) & (day <= last_day), to_date(day, "yyyyMMdd"))
        )
    )
    date_array_df = load_days_df.agg(
        array_append(load_dates, end_sentinel).alias("days")
    )
    exploded_df = date_array_df.select(
        posexplode("days").alias("position", "day"), "days"
    )
    next_load_date = get("days", col("position") + 1)
    return exploded_df.select(
        day_of(col("day") + 1).alias("first_missing"),
        day_of(next_load_date - 1).alias("last_missing"),
        (datediff(next_load_date, "day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def compute_range_bounds(df: DataFrame, id_column: str, num_ranges: int) -> DataFrame:
    """Compute the boundary IDs that split ``df`` into ``num_ranges`` ranges of roughly equal size.

    Returns the columns ``bound_no``, ``bound_id`` (the maximum ID in the range) and ``table_rows``.
    Empty input produces no bounds.
    """
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    summary_df = df.agg(
        integer_quantiles(col(id_column), probabilities).alias("bounds"),
        count("*").alias("table_rows"),
    )
    bounds_df = summary_df.select(
        posexplode("bounds").alias("bound_no", "bound_id"), "table_rows"
    )
    return bounds_df.withColumn("bound_no", col("bound_no") + 1)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset gaps and the next offset to read for each partition of a consumed topic."""
    aggregates = {"previous": max_before(col("last"))}
    blocks_df = with_sparse_running_aggregates(
        _summarize_offset_blocks(records),
        aggregates,
        ["base"],
        _OFFSETS_PER_BLOCK,
        ["topic_partition"],
    )
    gap_before = coalesce(col("first") - col("previous") - 1, lit(0))
    offsets_df = blocks_df.groupBy("topic_partition").agg(
        F.sum("present").alias("record_count"),
        F.min("first").alias("first_offset"),
        (F.max("last") + 1).alias("next_offset"),
        (F.sum("gaps_inside") + count_if(gap_before > 0)).alias("gap_count"),
        (F.max("last") + 1 - F.min("first") - F.sum("present")).alias(
            "missing_offsets"
        ),
        F.max(greatest("largest_inside", gap_before)).alias("largest_gap"),
    )
    broker_times_df = records.groupBy("topic_partition").agg(
        F.max("broker_time").alias("last_broker_time")
    )
    return offsets_df.join(broker_times_df, "topic_partition")


def _summarize_offset_blocks(records: DataFrame) -> DataFrame:
    """Pack each block of adjacent offsets into a bitmap before the shuffle, then summarize each block."""
    bit_index = pmod("msg_offset", lit(_OFFSETS_PER_BLOCK))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
    grouped_by_block = records.groupBy(
        "topic_partition", (col("msg_offset") - bit_index).alias("base")
    )
    # One binary digit per offset, from the block's last offset down to its base; 0 marks a missing offset.
    blocks_df = grouped_by_block.agg(F.bin(bit_or(bit_mask)).alias("digits"))
    last_offset = col("base") + length("digits") - 1
    trimmed_bits = rtrim("digits", lit("0"))
    gaps = regexp_extract_all(trimmed_bits, lit("0+"), 0)
    return blocks_df.select(
        "topic_partition",
        "base",
        (last_offset - length(trimmed_bits) + 1).alias("first"),
        last_offset.alias("last"),
        length(replace("digits", lit("0"))).alias("present"),
        size(gaps).alias("gaps_inside"),
        length(array_max(gaps)).alias("largest_inside"),
    )
