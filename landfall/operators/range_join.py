"""Joins of values to inclusive ranges, turned into equi-joins so Spark never plans a nested loop.

Spark plans ``value BETWEEN lo AND hi`` alone as a broadcast nested-loop or Cartesian join. Here
each range is spread over the fixed-width bins it touches and a value meets only the ranges of
its own bin. Two bin widths keep that exact and bounded: ranges spanning at most
``max_fine_bins`` fine bins use fine bins (few candidates per bin, even where a coarse prefix key
holds thousands of ranges); wider ranges use coarse bins, so no range explodes into more than
``2**32 / coarse`` rows. Each value is probed at both widths; each range lives at exactly one
width, so every match is found once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.sizing import broadcast_if_small

FINE_WIDTH = 256
COARSE_WIDTH = 65536
MAX_FINE_BINS = 64


def _bin(x: Column, width: int) -> Column:
    return F.floor(x / width).cast("long")


def binned_range_join(
    values: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    condition: Column | None = None,
    fine: int = FINE_WIDTH,
    coarse: int = COARSE_WIDTH,
    max_fine_bins: int = MAX_FINE_BINS,
) -> DataFrame:
    """Every (value row, range row) with ``lo <= value <= hi`` and the extra ``condition``.

    Ranges with a NULL or inverted bound never match; overlapping ranges give several rows. The
    spread range table is broadcast when it passes the size check, else both sides shuffle on
    (level, bin).
    """
    valid = ranges.filter(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    fine_bins = _bin(F.col(hi), fine) - _bin(F.col(lo), fine) + 1
    level = F.when(fine_bins <= max_fine_bins, F.lit(0)).otherwise(F.lit(1))
    spread = valid.withColumn("_level", level).withColumn(
        "_bin",
        F.explode(
            F.when(F.col("_level") == 0, F.sequence(_bin(F.col(lo), fine), _bin(F.col(hi), fine))).otherwise(
                F.sequence(_bin(F.col(lo), coarse), _bin(F.col(hi), coarse))
            )
        ),
    )
    probes = F.array(
        F.struct(F.lit(0).alias("_level"), _bin(F.col(value), fine).alias("_bin")),
        F.struct(F.lit(1).alias("_level"), _bin(F.col(value), coarse).alias("_bin")),
    )
    keyed = values.filter(F.col(value).isNotNull()).select("*", F.inline(probes))
    side = broadcast_if_small(spread)
    cond = (keyed["_level"] == side["_level"]) & (keyed["_bin"] == side["_bin"]) & keyed[value].between(side[lo], side[hi])
    if condition is not None:
        cond = cond & condition
    joined = keyed.join(side, cond, "inner")
    return joined.drop(keyed["_level"]).drop(keyed["_bin"]).drop(side["_level"]).drop(side["_bin"])


def keyed_range_join(
    values: DataFrame,
    ranges: DataFrame,
    value: str,
    value_key: str,
    lo: str,
    hi: str,
    range_key: str,
) -> DataFrame:
    """Rows whose key equals the range's own key and whose value lies within its bounds.

    Matches exactly what ``value_key = range_key AND value BETWEEN lo AND hi`` returns; the bins
    do the pairing, so a key shared by many ranges costs nothing extra.
    """
    return binned_range_join(values, ranges, value, lo, hi, condition=F.col(value_key) == F.col(range_key))
