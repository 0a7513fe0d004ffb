"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workgauge.llm.joins import salted_left_join
from workgauge.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`) with its `root`, the smallest node in its component.

    Self-loops are ignored. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, a chain of n nodes
    converges in O(log n) steps, and each step is materialized.
    """
    edges = _materialize_edges(edges, F.col("a"), F.col("b"))
    while True:
        adjacency = edges.toDF("node", "other").union(edges.select("low", "high"))
        node_stats = adjacency.groupBy("node").agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        violates_star = (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        num_violations, total_degree = node_stats.agg(
            F.count_if(violates_star), F.sum("degree")
        ).first()
        roots = node_stats.select("node", F.least("node", "least").alias("root"))
        if not num_violations:
            return roots
        edges = _small_star(
            _large_star(edges, roots, total_degree // 2), total_degree // 2
        )


def _large_star(edges: DataFrame, roots: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = salted_left_join(
        edges,
        roots.withColumnRenamed("node", "low"),
        ["low"],
        spread_by="high",
        rows=num_edges,
    )
    return _materialize_edges(joined, F.col("high"), F.col("root"))


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    roots = edges.groupBy("high").agg(F.min("low").alias("root"))
    joined = salted_left_join(edges, roots, ["high"], spread_by="low", rows=num_edges)
    return _materialize_edges(
        joined,
        F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")),
        F.col("root"),
    )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.distinct())
