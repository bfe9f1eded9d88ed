"""Hash-based sampling for bounded training samples that are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

_SAMPLE_KEY_RANGE = 2**62


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a non-negative pseudorandom sample key. Rows with the lowest keys form the sample."""
    return pmod(xxhash64(*columns), lit(_SAMPLE_KEY_RANGE))


def is_sample_candidate(
    sample_key: Column, row_count: Column | int, sample_size: int
) -> Column:
    """Return a prefilter matching roughly the lowest ``2 * sample_size`` keys, so only those rows need ranking."""
    return sample_key / _SAMPLE_KEY_RANGE * row_count < 2 * sample_size
