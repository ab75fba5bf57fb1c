"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from sigsieve.llm.tables import Materialiser
from sigsieve.operators.joins import lookup_join


def find_connected_components(
    input_edges: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return (doc_id, component_id) for each node of the (left_id, right_id) edges, except each component's minimum id.

    In each iteration a node takes its smallest neighbour as its parent. Edges to parents are redirected to the
    grandparents, and all other edges to the parents of their endpoints, until only star graphs remain. Path lengths
    halve in each iteration, the edge count never grows, and no node's adjacency list is ever collected in one place.
    """

    def canonicalise_edges(df: DataFrame, src, dst, changed) -> DataFrame:
        oriented = df.select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            changed.alias("moved"),
        )
        return materialise(
            oriented.filter("high != low")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )

    edges = canonicalise_edges(input_edges, "left_id", "right_id", lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialise(
            edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        )
        with_parents = lookup_join(edges, parents, ["high"], "low")
        with_parents = lookup_join(
            with_parents, parents.toDF("low", "low_parent"), ["low"], "high", "left"
        )
        is_parent_edge = col("low") == col("high_parent")
        edges = canonicalise_edges(
            with_parents,
            when(is_parent_edge, col("high")).otherwise(col("high_parent")),
            coalesce("low_parent", "low"),
            ~is_parent_edge | col("low_parent").isNotNull(),
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))
