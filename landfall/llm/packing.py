"""Pack tokenized documents into training sequences with little padding.

Documents are cut into full sequences and a remainder. The remainders are a cutting-stock problem:
a histogram of their lengths goes to the driver, column generation finds patterns of lengths that
fill a sequence, and each pattern's places are then given to the pieces by their rank among pieces
of the same length. Only the histogram and the patterns pass through the driver, and both are
bounded by the sequence length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm import cutting_stock
from landfall.llm.tokens import encoder
from landfall.storage import run_folder, write_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
# Lengths are planned in steps of so many tokens; a finer step pads less and plans longer.
LENGTH_STEP = 16
# Pieces of one length are ranked in so many groups, so that a frequent length is not one task.
RANK_GROUPS = 256


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), add ``end_id`` to each, and cut at multiples of ``capacity``.

    One row per piece, with its checksum over little-endian unsigned 32-bit ids. NULL and empty
    texts are the end id alone; every row is its own document, also where doc_ids repeat.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def _places(patterns: list[cutting_stock.Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length of each pattern: (steps, first rank, end rank, pieces in each sequence,
    first sequence, first slot)."""
    places, given, sequence = [], {}, 0
    for pattern, count in patterns:
        slot = 0
        for i in np.flatnonzero(pattern)[::-1]:
            steps, each = int(i) + 1, int(pattern[i])
            first = given.get(steps, 0)
            given[steps] = first + each * count
            places.append((steps, first, given[steps], each, sequence, slot))
            slot += each
        sequence += count
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column length).

    The pieces of a sequence follow each other from offset 0 and never exceed ``capacity``. Pieces
    keep their other columns. An empty table stays empty.
    """
    spark, step = pieces.sparkSession, LENGTH_STEP
    units = capacity // step
    # Stored, so that ranks and histogram come from the same rows and no text is tokenized twice.
    stored = write_table(pieces, run_folder(spark, "pieces")).withColumn("_row", F.monotonically_increasing_id())
    steps = F.ceil(F.col("length") / step).cast("int")
    open_pieces = stored.filter(F.col("length") < capacity).withColumn("_steps", steps)
    open_pieces = open_pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(RANK_GROUPS)))

    sizes = open_pieces.groupBy("_steps", "_group").agg(F.count(F.lit(1)).alias("_n"))
    demand = np.zeros(units, int)
    for row in sizes.groupBy("_steps").agg(F.sum("_n").alias("n")).collect():
        demand[row["_steps"] - 1] = row["n"]
    patterns = cutting_stock.plan(demand) if demand.any() else []
    places = spark.createDataFrame(
        _places(patterns), "_steps int, _from long, _to long, _each long, _sequence long, _slot long"
    )

    earlier = Window.partitionBy("_steps").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = sizes.select("_steps", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_steps", "_group").orderBy("_row")) - 1
    ranked = open_pieces.withColumn("_rank", rank).join(F.broadcast(groups), ["_steps", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    placed = ranked.join(F.broadcast(places), "_steps").filter("_rank >= _from and _rank < _to")
    within = F.col("_rank") - F.col("_from")
    placed = placed.withColumns(
        {
            "sequence_id": F.col("_sequence") + F.floor(within / F.col("_each")),
            "_slot": F.col("_slot") + within % F.col("_each"),
        }
    )
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))

    sequences = sum(count for _, count in patterns)
    full = stored.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("_row") + sequences, "offset": F.lit(0).cast("long")}
    )
    names = [*pieces.columns, "sequence_id", "offset"]
    return placed.select(names).unionByName(full.select(names))
