"""Feature standardisation to zero mean and unit variance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from sigsieve.functions.numeric import (
    double_array,
    double_literal,
    quoted,
    codegen_barrier,
)


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each named input."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def identity(cls, names: Sequence[str]) -> Scaler:
        return cls(tuple(names), (0.0,) * len(names), (1.0,) * len(names))

    def select(self, names: Sequence[str]) -> Scaler:
        indices = [self.names.index(name) for name in names]
        return Scaler(
            tuple(names),
            tuple(self.means[i] for i in indices),
            tuple(self.scales[i] for i in indices),
        )

    def __add__(self, other: Scaler) -> Scaler:
        return Scaler(
            self.names + other.names,
            self.means + other.means,
            self.scales + other.scales,
        )

    def standardised(self, constants: Mapping[str, float] | None = None) -> Column:
        """Return an array of (x - mean) / scale for the named columns. `constants` overrides column values by name."""
        constants = constants or {}
        input_exprs = [
            double_literal(constants[name]) if name in constants else quoted(name)
            for name in self.names
        ]
        means = map(double_literal, self.means)
        scales = map(double_literal, self.scales)
        return double_array(
            f"({x} - {mean}) / {scale}"
            for x, mean, scale in zip(input_exprs, means, scales)
        )

    def features(self) -> Column:
        """Return `standardised` behind a codegen barrier, for use as a standalone column rather than a model argument."""
        return codegen_barrier(self.standardised())


def feature_moments(
    events: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, variance, min and max by `feature_no` and `keys`. Also supports streaming DataFrames."""
    values = events.select(
        *keys,
        posexplode(double_array(map(quoted, features))).alias("feature_no", "value"),
    )
    return values.groupBy(*keys, "feature_no").agg(
        count("value").alias("n_events"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def merge_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the moments of disjoint event sets into the moments of their union, without rescanning the events."""
    feature_window = Window.partitionBy(*keys, "feature_no")
    n, mean = col("n_events"), col("mean")
    mean_offset = mean - try_divide(
        F.sum(n * mean).over(feature_window), F.sum(n).over(feature_window)
    )
    return (
        moments.withColumn("spread", col("variance") + mean_offset * mean_offset)
        .groupBy(*keys, "feature_no")
        .agg(
            coalesce(F.sum(n), lit(0)).alias("n_events"),
            try_divide(F.sum(n * mean), F.sum(n)).alias("mean"),
            try_divide(F.sum(n * col("spread")), F.sum(n)).alias("variance"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def build_scaler_table(
    moments: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Build a table of `feature`, `n_events`, `mean` and `scale` from the moments.

    `scale` is the population standard deviation, or 1 for a constant feature. Constant features are detected by
    comparing min and max, because floating-point error can leave their variance slightly above 0.
    """
    is_constant = (col("lowest") == col("highest")) | (col("variance") == 0)
    return moments.select(
        *keys,
        lit(list(features))[col("feature_no")].alias("feature"),
        "n_events",
        when(is_constant, col("lowest")).otherwise(col("mean")).alias("mean"),
        when(is_constant, 1.0).otherwise(sqrt("variance")).alias("scale"),
    )


def fit_scaler(events: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit an unweighted scaler on the non-null values in `events`. Features with no such values are left unscaled."""
    scaler_table = build_scaler_table(
        feature_moments(events, features), features
    ).filter("n_events > 0")
    stats_by_feature = {
        row.feature: (row.mean, row.scale) for row in scaler_table.collect()
    }
    stats = [stats_by_feature.get(name, (0.0, 1.0)) for name in features]
    return Scaler(
        tuple(features),
        tuple(mean for mean, _ in stats),
        tuple(scale for _, scale in stats),
    )
