"""Generated keys that continue across batches, like a database sequence.

Ids are ``start + step * n`` for n = 0, 1, 2, ... in the order of a unique ordering key. The
rows are range-partitioned on that key, numbered inside each partition, and shifted by the row
counts of the partitions before them, so no single task numbers every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.storage import shared_root


def with_sequence_ids(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    out: str,
    start: int | None = None,
    step: int = 1,
    after: DataFrame | None = None,
    after_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: consecutive ids in ``order_by`` order (a unique key; names or sort Columns).

    The first id is ``start``, or one ``step`` above the largest ``after_col`` of ``after`` (the
    table the ids must continue), or 1 when that table is empty.
    """
    order_by = list(order_by)
    first = 1 if start is None else start
    if start is None and after is not None:
        high = after.agg(F.max(after_col)).first()[0]
        first = 1 if high is None else int(high) + step
    shared_root(rows.sparkSession)
    bounds = order_by if partitions is None else [partitions, *order_by]
    # The generated id holds the partition above its low 33 bits and the row's place in it below.
    # Range bounds come from a sample; pin the partitioning so numbering and counts agree.
    ranged = rows.repartitionByRange(*bounds).sortWithinPartitions(*order_by)
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_part", F.shiftright("_row", 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: the running count of the rows before it.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    place = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, F.lit(first).cast("long") + (F.col("_off") + place) * step).drop("_part", "_row", "_off")


class Sequence:
    """A stored counter: the next id to hand out, kept beside the table it numbers.

    The next value only grows, so ids are never reused even after the rows holding the largest
    ids are deleted.
    """

    def __init__(self, spark, path: str, start: int = 1, step: int = 1):
        self.spark, self.path, self.start, self.step = spark, path, start, step

    def next_value(self, table: DataFrame | None = None, key: str | None = None) -> int:
        """The next id: at least the stored value and above every ``key`` already in ``table``."""
        from landfall.storage import read_or_none

        stored = read_or_none(self.spark, self.path)
        nxt = self.start if stored is None else int(stored.first()["next_value"])
        if table is not None:
            high = table.agg(F.max(key)).first()[0]
            if high is not None:
                nxt = max(nxt, int(high) + self.step)
        return nxt

    def advance(self, used: int, first: int) -> None:
        """Record that ``used`` ids starting at ``first`` were handed out."""
        value = first + used * self.step
        self.spark.createDataFrame([(value,)], "next_value long").write.mode("overwrite").parquet(self.path)
