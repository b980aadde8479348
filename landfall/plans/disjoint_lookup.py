"""An IP lookup without overlaps: every address belongs to exactly one range, the most specific.

Each range is cut at the borders of 65,536-address blocks, and its part in a block into aligned
runs whose lengths are powers of two. For every such run only the most specific range is kept,
before and after the shuffle alike. So a block never holds more than twice as many runs as it has
addresses, however many ranges overlap there, and one task can resolve it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.ip import BLOCK_SIZE

BLOCK_BITS = 16
LAST_ADDRESS = 2**32 - 1
PLACE = "city string, region string, country string, postal string, lat double, lng double, timezone string"
LOOKUP = f"join_key long, start_ip_int long, end_ip_int long, source_start_ip string, {PLACE}"
_PLACE_COLUMNS = [field.split()[0] for field in PLACE.split(", ")]
# The most specific range sorts first: the fewest addresses, then the greatest start, then its text.
_RANK = ["addresses", "before_start", "source_start_ip"]


def _aligned_runs(first: Column, end: Column) -> Column:
    """The fewest aligned runs (level, number) of 2 ** level addresses that make up [first, end)."""

    def at_level(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low = F.call_function("shiftright", first + length - 1, level)
        high = F.call_function("shiftright", end, level)

        def run(taken: Column, number: Column) -> Column:
            return F.when((low < high) & taken, F.struct(level.alias("level"), number.alias("number")))

        return F.array(run(low % 2 == 1, low), run(high % 2 == 1, high - 1))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS)), at_level)))


def _resolve(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """The pieces of one block, from the most specific range of each of its runs."""
    rank = runs.groupby(_RANK).ngroup().to_numpy()
    level, number = runs["level"].to_numpy(), runs["number"].to_numpy()
    nobody = len(runs)
    best = np.full(1, nobody)
    for depth in range(BLOCK_BITS, -1, -1):
        at = level == depth
        best[number[at]] = np.minimum(best[number[at]], rank[at])
        if depth:
            best = np.repeat(best, 2)
    starts = np.flatnonzero(np.diff(best, prepend=-1))
    ends = np.append(starts[1:], len(best)) - 1
    held = best[starts] < nobody
    starts, ends = starts[held], ends[held]
    rows = np.unique(rank, return_index=True)[1][best[starts]]
    block = int(key[0]) * BLOCK_SIZE
    pieces = runs.iloc[rows][["source_start_ip", *_PLACE_COLUMNS]].reset_index(drop=True)
    bounds = pd.DataFrame({"join_key": block, "start_ip_int": block + starts, "end_ip_int": block + ends})
    return pd.concat([bounds, pieces], axis=1)


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """The lookup's ranges as pieces that never overlap or cross a block.

    Of several ranges that hold an address, the one with the fewest addresses has it, then the one
    that starts last, then the one whose ``start_ip`` comes first. Ranges with missing, inverted or
    impossible bounds are left out, and a range that is hidden everywhere gives no piece.
    """
    low, high = F.col("start_ip_int").cast("long"), F.col("end_ip_int").cast("long")
    valid = ranges.filter((low >= 0) & (low <= high) & (high <= LAST_ADDRESS))
    place = F.struct(
        (high - low).alias("addresses"), (-low).alias("before_start"), F.col("start_ip").alias("source_start_ip"), *_PLACE_COLUMNS
    )
    blocks = F.sequence(F.floor(low / BLOCK_SIZE), F.floor(high / BLOCK_SIZE))
    parts = valid.select(low.alias("low"), high.alias("high"), place.alias("place"), F.explode(blocks).alias("block"))
    first = F.greatest(F.col("low") - F.col("block") * BLOCK_SIZE, F.lit(0))
    end = F.least(F.col("high") - F.col("block") * BLOCK_SIZE, F.lit(BLOCK_SIZE - 1)) + 1
    runs = parts.select("block", "place", F.inline(_aligned_runs(first, end)))
    best = runs.groupBy("block", "level", "number").agg(F.min("place").alias("place"))
    return best.select("block", "level", "number", "place.*").groupBy("block").applyInPandas(_resolve, LOOKUP)
