"""Feature importance for boosted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc_nulls_last,
    explode,
    row_number,
)

from sigsieve.functions.numeric import finite_or_null


def rank_features(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the split count, mean gain and mean cover of each boosted model's features, ranked by mean gain."""
    features = models.filter(col("kind") == "boosted").select(
        "model_name", explode(array_distinct("input_names")).alias("feature")
    )
    split_stats = nodes.groupBy("model_name", "feature").agg(
        count("*").alias("n_splits"),
        avg(finite_or_null("gain")).alias("mean_gain"),
        avg(finite_or_null("cover")).alias("mean_cover"),
    )
    gain_window = Window.partitionBy("model_name").orderBy(
        desc_nulls_last("mean_gain"), "feature"
    )
    return (
        features.join(split_stats, ["model_name", "feature"], "left")
        .fillna({"n_splits": 0})
        .withColumn("gain_rank", row_number().over(gain_window))
    )
