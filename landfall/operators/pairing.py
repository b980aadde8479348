"""Pair each row with the next row of the same entity, without putting a whole entity in one task.

A plain ``lead(...) OVER (PARTITION BY entity ORDER BY ...)`` sends all of an entity's rows to one
task, so one very active entity (a third of all rows) becomes one straggler. Here the window runs
per (entity, bucket), where the bucket is a coarse function of the ordering value. The last row of
a bucket takes the first row of the entity's next non-empty bucket; only these edge rows, at most
two per (entity, bucket), meet in a second window. Both parts read the same shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.temporal import minute_number


def with_next_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    out: str,
    bucket: Column,
) -> DataFrame:
    """Add struct ``out`` holding the ``payload`` columns of the entity's next row.

    Rows are ordered by ``order`` ascending, NULL first, then by their other columns, which must be
    sortable: select the needed ones first. ``bucket`` must not decrease along that order (for
    example the first ordering column divided into ranges). The last row gets NULL.
    """
    by, order, following = list(by), list(order), F.struct(*payload)
    # A total order, so that both reads of the shuffled rows find the same edges.
    order += [c for c in rows.columns if c not in {*by, *order}]
    within = Window.partitionBy(*by, "_pair_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    paired = rows.withColumn("_pair_bucket", bucket).select(
        "*", F.lead(following).over(within).alias(out), F.row_number().over(within).alias("_pair_place")
    )
    is_last = F.col(out).isNull()
    edges = paired.filter(is_last | (F.col("_pair_place") == 1)).withColumn("_pair_last", is_last)
    across = Window.partitionBy(*by).orderBy("_pair_bucket", "_pair_place")
    last = edges.withColumn(out, F.lead(following).over(across)).filter("_pair_last")
    return paired.filter(~is_last).select(*rows.columns, out).unionByName(last.select(*rows.columns, out))


def with_next_event(
    events: DataFrame,
    by: Sequence[str],
    ts: str,
    out: str,
    tiebreak: Sequence[str] = (),
    bucket_minutes: int = 60,
) -> DataFrame:
    """Add column ``out``: the ``ts`` of the entity's next event in (ts, *tiebreak) order.

    Events are bucketed by ``bucket_minutes`` of ``ts``; events with equal ``ts`` follow each
    other in ``tiebreak`` order (NULL first). The last event of an entity gets NULL.
    """
    bucket = F.floor(minute_number(F.col(ts)) / bucket_minutes)
    paired = with_next_row(events, by, [ts, *tiebreak], [ts], "_next_row", bucket)
    return paired.withColumn(out, F.col(f"_next_row.{ts}")).drop("_next_row")
