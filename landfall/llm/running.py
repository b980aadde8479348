"""Running totals and neighbours over a whole table, without putting it in one task.

A window over all rows, or over a group that holds most of them, runs in one task. Here rows are
dealt to ranges of the ordering key, totals of the ranges are summed first, and the window then
runs inside a range. Only the bounds of the ranges pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_bounds(rows: DataFrame, key: str, ranges: int) -> list:
    """At most ``ranges`` - 1 rising values of a numeric column that cut its rows about evenly."""
    cuts = [i / ranges for i in range(1, ranges)]
    if not cuts:
        return []
    found = rows.agg(F.percentile_approx(key, cuts, 10_000)).first()[0]
    return sorted({*(found or [])})


def range_of(key: str, bounds: Sequence) -> Column:
    """The number of bounds below the key's value, by halving; 0 for NULL."""

    def place(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) > F.lit(bounds[middle]), place(middle + 1, high)).otherwise(place(low, middle))

    return place(0, len(bounds))


def with_running_total(rows: DataFrame, value: str, key: str, ties: Sequence[str], groups: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to this one, by ``key``, ``ties``.

    ``bucket`` must not fall as ``key`` rises. The sums of the buckets before a row's own come from
    a table with one row per group and bucket.
    """
    groups = list(groups)
    dealt = rows.withColumn("_bucket", bucket)
    sums = dealt.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    keys = [*groups, "_bucket"]
    sums = sums.select(*[F.col(k).alias(f"_of_{k}") for k in keys], before)
    within = Window.partitionBy(*keys).orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    dealt = dealt.withColumn("_within", F.sum(value).over(within))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]  # NULL is a group too
    joined = dealt.join(sums, same).withColumn(out, F.col("_before") + F.col("_within"))
    return joined.select(*rows.columns, out)
