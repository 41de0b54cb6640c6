"""Intermediate tables on the shared folder, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.tables import scratch_path


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once and read it back, so that later steps neither repeat nor
    lose the work."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most `max_rows` rows;
    a larger one is joined as Spark sees fit. Rows must be of bounded width."""
    return F.broadcast(stored) if stored.count() <= max_rows else stored
