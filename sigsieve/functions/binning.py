"""Equal-width, left-closed binning with 1-based indices, with or without underflow and overflow bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit, when


def _in_range_bin_index(
    value: Column, n_bins: int, low: Column | float, high: Column | float
) -> Column:
    return least(floor((value - low) * n_bins / (high - low)) + 1, lit(n_bins)).cast(
        "int"
    )


def closed_bin_index(
    value: Column, n_bins: int, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Return the bin index, or null for out-of-range values. The last bin includes `high`."""
    return when(value.between(low, high), _in_range_bin_index(value, n_bins, low, high))


def bin_index_with_overflow(
    value: Column, n_bins: int, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Return the bin index, using 0 for values below `low` and `n_bins + 1` for values at or above `high`."""
    in_range_index = _in_range_bin_index(value, n_bins, low, high)
    return (
        when(value < low, 0)
        .when(value < high, in_range_index)
        .when(value >= high, n_bins + 1)
    )
