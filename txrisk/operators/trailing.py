"""Trailing time-window aggregates per key, exact and safe for hot keys.

For a row at second `t`, a trailing window of `W` seconds covers rows of the same
key with time in `[t - W, t]`, both ends included, so the row itself and rows
in the same second always count. Rows whose time is NULL form one frame per key
(they are peers of one another only). A NULL key is a group of its own.

Design
------
A RANGE frame partitioned by key puts each key's whole history in one task and
re-aggregates every frame, which is quadratic in a busy key. Instead:

* time is cut into buckets at least as long as the longest window. A frame then
  touches one bucket and the one before it;
* each row is sent to its own bucket, with all its columns, and its key, second
  and values once more to the next bucket if a frame there can reach it. Rows are
  shuffled once and nothing has to be joined back;
* counts and exact decimal sums of a frame are the difference of two running
  sums. Amounts that no decimal holds (huge ones, NaN and infinities) are only ever
  added, from both ends of the frame, so they leave no trace in the means of later
  windows.

A task holds one bucket of a key at a time; only rows without a time share one
for each key. Results do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.numbers import DECIMAL_SUM_TYPE, LARGE_VALUE


@dataclass(frozen=True)
class TrailingCount:
    """Number of rows of the key in the trailing `seconds`."""

    name: str
    seconds: int


@dataclass(frozen=True)
class TrailingMean:
    """Mean of the non-NULL `value` of the key's rows in the trailing `seconds`."""

    name: str
    seconds: int
    value: str


# Without means, buckets are this many times the longest window: few rows near
# their ends are sent twice.
_COUNT_BUCKETS = 6


def trailing_window(df: DataFrame, key: str, time: str, stats: Sequence[TrailingCount | TrailingMean]) -> DataFrame:
    """Append one column per statistic to `df`, keeping every row once.

    `time` must be whole seconds (long); `key` may be NULL."""
    means = [s for s in stats if isinstance(s, TrailingMean)]
    longest = max(s.seconds for s in stats)
    # The sums of large amounts need a bucket to be no longer than their window.
    lengths = {s.seconds + 1 for s in means} or {(longest + 1) * _COUNT_BUCKETS}
    if len(lengths) > 1 or max(lengths) <= longest:
        for stat in stats:
            df = trailing_window(df, key, time, [stat])
        return df
    length = lengths.pop()

    t = F.col(time)
    bucket = F.floor(t / F.lit(length)).cast("long")
    reached = F.floor((t + F.lit(longest)) / F.lit(length)).cast("long")
    needed = {key, time, *(s.value for s in means)}
    rows = df.withColumn("__b", F.explode(F.when(t.isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(bucket, reached))))
    rows = rows.withColumn("__own", t.isNull() | (F.col("__b") == bucket))
    rows = rows.select(
        *(F.col(c) if c in needed else F.when(F.col("__own"), F.col(c)).alias(c) for c in df.columns), "__b", "__own"
    )
    # Sums are prepared after the shuffle, which carries plain values only.
    rows = rows.repartition(key, "__b")
    group = Window.partitionBy(key, "__b")
    by_time = group.orderBy(F.col(time).asc())
    so_far = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(value: Column, seconds: int) -> Column:
        """Exact sum over the frame. Rows without a time have no earlier ones."""
        before = F.sum(value).over(by_time.rangeBetween(Window.unboundedPreceding, -(seconds + 1)))
        return F.sum(value).over(so_far) - F.when(t.isNull(), F.lit(0)).otherwise(F.coalesce(before, F.lit(0)))

    found = {}
    for i, stat in enumerate(stats):
        if isinstance(stat, TrailingCount):
            found[stat.name] = total(F.lit(1).cast("long"), stat.seconds)
            continue
        value = F.col(stat.value).cast("double")
        small = F.abs(value) < F.lit(LARGE_VALUE)
        exact = F.coalesce(F.when(small, value).cast(DECIMAL_SUM_TYPE), F.lit(0).cast(DECIMAL_SUM_TYPE))
        large = F.when(~small, value)
        found[f"__{i}_n"] = total(value.isNotNull().cast("long"), stat.seconds)
        found[f"__{i}_s"] = total(exact, stat.seconds)
        own = F.sum(F.when(F.col("__own"), large)).over(so_far)
        # An earlier row counts for all frames that start at or before it.
        begin = F.when(F.col("__own"), t - F.lit(stat.seconds)).otherwise(t)
        from_begin = group.orderBy(begin.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        old = F.sum(F.when(~F.col("__own"), large)).over(from_begin)
        found[f"__{i}_large"] = F.coalesce(own, F.lit(0.0)) + F.coalesce(old, F.lit(0.0))
    rows = rows.select(*df.columns, "__own", *(value.alias(name) for name, value in found.items())).where("__own")
    values = [
        F.col(s.name) if isinstance(s, TrailingCount)
        else F.when(F.col(f"__{i}_n") > 0, (F.col(f"__{i}_s").cast("double") + F.col(f"__{i}_large")) / F.col(f"__{i}_n")).alias(s.name)
        for i, s in enumerate(stats)
    ]
    return rows.select(*df.columns, *values)
