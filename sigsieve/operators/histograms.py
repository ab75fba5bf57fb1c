"""Transformations on long-format histograms, with one row per group and `bin`.

A histogram has a fixed number of bins, so these operations are cheap regardless of the number of events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)


def add_group_placeholders(
    counts: DataFrame, **key_values: Sequence[int | str]
) -> DataFrame:
    """Add a row of nulls for each combination of the given key values, so that groups without events still appear."""
    groups = counts.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in key_values.items():
        groups = groups.withColumn(name, explode(lit(list(values))))
    return counts.unionByName(groups, allowMissingColumns=True)


def fill_bins(
    counts: DataFrame,
    keys: Sequence[str],
    bins: range,
    defaults: Mapping[str, object],
    by: str = "bin",
) -> DataFrame:
    """Return exactly one row per group of `counts` and bin in `bins`, filling missing bins with `defaults`.

    A row with a null bin is dropped, but its group is kept.
    """
    bin_entries = collect_list(when(col(by).isNotNull(), struct(by, struct(*defaults))))
    content = col("_filled")[col(by)]
    return (
        counts.groupBy(*keys)
        .agg(map_from_entries(bin_entries).alias("_filled"))
        .withColumn(by, explode(sequence(lit(bins[0]), lit(bins[-1]))))
        .select(
            *keys,
            by,
            *(
                coalesce(content[name], lit(value)).alias(name)
                for name, value in defaults.items()
            ),
        )
    )


def density(value_col: str, keys: Sequence[str], width: Column | float) -> Column:
    """Return each bin's value divided by its histogram's area, or null if the area is 0."""
    return try_divide(
        col(value_col), F.sum(value_col).over(Window.partitionBy(*keys)) * width
    )


def with_error_bars(
    counts: DataFrame, keys: Sequence[str], low: Column, width: Column
) -> DataFrame:
    """Normalise a histogram of `n_events` and return its bin centres, half widths, densities and Poisson errors."""
    area = F.sum("n_events").over(Window.partitionBy(*keys)) * width
    return counts.select(
        *keys,
        "bin",
        (low + (col("bin") - 0.5) * width).alias("centre"),
        (width / 2).alias("x_error"),
        "n_events",
        try_divide(col("n_events"), area).alias("density"),
        try_divide(sqrt("n_events"), area).alias("y_error"),
    )


def pivot_by_split(
    counts: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pivot to one row per group and bin, with `train_<col>` and `test_<col>` for each of `value_cols`; 0 if empty."""
    return counts.groupBy(*keys, "bin").agg(
        *(
            expr(f"sum(IF(split = '{split}', {value_col}, 0)) AS {split}_{value_col}")
            for split in ("train", "test")
            for value_col in value_cols
        )
    )
