"""Running sums over sorted values that no single task could sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.tables import scratch_path


def running_sums(df: DataFrame, group: Sequence[str], value: str, sums: Sequence[str], descending: bool = False) -> DataFrame:
    """`df` with `<name>_upto` for each of `sums`: its total over all rows of the
    group whose `value` is no larger (no smaller with `descending`).

    Each (group, value) may stand in one row only. Rows are dealt out in ranges of
    even size taken from the data itself, so neither crowded values nor one large
    group land in one task. The ranges are written once; each row then gets
    the running sum of its own range and the totals of the ranges before it."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    names = [f"{s}_upto" for s in sums]
    path = scratch_path(df.sparkSession, "value-ranges")
    ranged = df.repartitionByRange(*group, order).withColumn("__range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)

    totals = ranged.groupBy(*group, "__range").agg(*(F.sum(s).alias(s) for s in sums))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *(F.col(g).alias(f"__{g}") for g in group),
        F.col("__range").alias("__r"),
        *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"__{s}") for s in sums),
    )
    inside = Window.partitionBy(*group, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.select("*", *(F.sum(s).over(inside).alias(n) for s, n in zip(sums, names)))
    same = F.col("__range") == F.col("__r")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    return rows.join(offsets, same).select(*df.columns, *((F.col(n) + F.col(f"__{s}")).alias(n) for s, n in zip(sums, names)))
