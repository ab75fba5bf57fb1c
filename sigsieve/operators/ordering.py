"""Running aggregates that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit

ROWS_PER_SECTION = 65_536


class RunningAggregate(NamedTuple):
    """An aggregate of `term` over preceding rows, with a function that combines two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    term: Column


def running_sum(term: Column) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)), term
    )


def running_min(term: Column) -> RunningAggregate:
    return RunningAggregate(F.min, least, term)


def running_max(term: Column) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, term)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    section: Column | None,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each aggregate, add `<name>_before` over the group's preceding rows and `<name>_total` over the whole group.

    A window partitioned by `keys` would sort an entire group in one task. `section`, which must be non-decreasing along
    `order_by`, splits each group into range buckets that are sorted independently, so the group-level window only sees
    one partial aggregate per section. Pass None if the groups are known to be small.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*keys)
    if section is None:
        preceding = group_window.orderBy(*order_by).rowsBetween(*preceding_frame)
        return df.withColumns(
            {
                f"{name}_before": agg.combine(
                    lit(None), agg.aggregate(agg.term).over(preceding)
                )
                for name, agg in aggregates.items()
            }
            | {
                f"{name}_total": agg.aggregate(agg.term).over(group_window)
                for name, agg in aggregates.items()
            }
        )

    df = df.withColumn("_section", section)
    partials = df.groupBy(*keys, "_section").agg(
        *(agg.aggregate(agg.term).alias(name) for name, agg in aggregates.items())
    )
    merge_aggregates = {
        name: agg._replace(term=col(name)) for name, agg in aggregates.items()
    }
    section_offsets = with_running_aggregates(
        partials, keys, ["_section"], None, merge_aggregates
    ).drop(*aggregates)
    # Put `_section` first because sorting is fastest when the leading key has high cardinality.
    preceding = (
        Window.partitionBy("_section", *keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    running_cols = {
        f"{name}_before": agg.combine(
            col(f"{name}_before"), agg.aggregate(agg.term).over(preceding)
        )
        for name, agg in aggregates.items()
    }
    return (
        df.join(section_offsets, ["_section", *keys])
        .withColumns(running_cols)
        .drop("_section")
    )


def counter_sections(
    df: DataFrame, counter_col: str, section_size: int = ROWS_PER_SECTION
) -> Column | None:
    """Build a `section` expression for ordering by an integer column that is unique within each group.

    Return None if the column's entire range fits in one section.
    """
    span = df.agg(F.max(counter_col).cast("bigint") - F.min(counter_col)).first()[0]
    return (
        floor(col(counter_col) / section_size)
        if span is not None and span >= section_size
        else None
    )
