"""Connected components of an edge table, as rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import scratch_path


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and
    itself: all smaller neighbours, or with `larger_only` the larger ones."""
    both = edges.union(edges.select("dst", "src")) if larger_only else edges
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    linked = both.join(smallest, "src")
    if larger_only:
        out = linked.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        out = linked.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(smallest.select("src", "low"))
    return out.where("src <> dst").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (src, dst), where component
    is the smallest node reachable. NULL ends and self-links are ignored; no
    edges give no rows.

    Alternates two steps until nothing changes: link larger neighbours, then
    smaller ones, to the smallest node known nearby. Each round at least halves
    long paths, and its edges are written to shared storage, so a lost executor
    costs one round. Minima are taken before the join, and adaptive execution
    splits the join of a node with very many links."""
    current = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    state = None
    while True:
        path = scratch_path(spark, "components")
        current.distinct().write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        current = _towards_smallest(_towards_smallest(current, larger_only=True), larger_only=False)
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        current.select("dst", "dst").distinct()
    )
