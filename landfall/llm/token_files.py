"""Token files with random access: every document's ids in directly addressable codes.

A document's text becomes token ids plus an end id. The ids of consecutive documents are written
in blocks of about a million tokens. A block cuts each id into 8-bit chunks: level 0 holds the
lowest chunk of every id, level 1 the next chunk of those ids that have one, and so on. A bitmap
per level marks the ids that continue, and a rank directory counts the marks before every 512th
position, so any token is found with one lookup per level and no block is decoded to reach it.

The blocks are binary values of a Parquet table. Spark's commit protocol then keeps the files
whole when a task is retried, and the block ranges in the table's other columns let a reader skip
to the block that holds a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tokens import encoder

BLOCK_TOKENS = 1_000_000
RANK_STEP = 512

BLOCKS = (
    "part int, block int, first_doc long, last_doc long, start long, "
    "doc_ids array<long>, doc_tokens array<long>, codes binary"
)
DOCUMENTS = "part int, doc_id long, part_start long, n_tokens long, token_ids binary"


class DirectCodes:
    """A sequence of unsigned integers in chunk levels, readable at any position."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # (chunks, packed continuation bits, marks before each RANK_STEP)

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype(np.uint32)
        while True:
            more = rest > 0xFF
            marks = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else more
            ranks = np.concatenate([[0], np.cumsum(marks)]).astype("<u4")
            last = not more.any()
            bits = np.packbits(more[:0] if last else more)
            levels.append((rest.astype(np.uint8), bits, ranks[:0] if last else ranks))
            if last:
                return cls(levels)
            rest = rest[more] >> 8

    def to_bytes(self) -> bytes:
        """The number of levels, three lengths for each, then their chunks, bitmaps and ranks."""
        sizes = [len(x) for level in self.levels for x in level]
        head = np.array([len(self.levels), *sizes], "<u8")
        return b"".join([head.tobytes(), *(x.tobytes() for level in self.levels for x in level)])

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        n = int(np.frombuffer(data, "<u8", 1)[0])
        sizes = np.frombuffer(data, "<u8", 3 * n, 8).reshape(n, 3).astype(int)
        at, levels = 8 + 24 * n, []
        for chunks, bits, ranks in sizes:
            levels.append(
                (
                    np.frombuffer(data, np.uint8, chunks, at),
                    np.frombuffer(data, np.uint8, bits, at + chunks),
                    np.frombuffer(data, "<u4", ranks, at + chunks + bits),
                )
            )
            at += chunks + bits + 4 * ranks
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _marks(self, level: int, start: int, stop: int) -> np.ndarray:
        first = start // 8
        bits = np.unpackbits(self.levels[level][1][first : (stop + 7) // 8])
        return bits[start - 8 * first : stop - 8 * first].astype(bool)

    def _rank(self, level: int, at: int) -> int:
        """Continuation marks before position ``at``."""
        step = at // RANK_STEP
        return int(self.levels[level][2][step]) + int(self._marks(level, step * RANK_STEP, at).sum())

    def __getitem__(self, at: int) -> int:
        value, shift = 0, 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[at]) << shift
            if not len(bits) or not self._marks(level, at, at + 1)[0]:
                break
            at, shift = self._rank(level, at), shift + 8
        return value

    def read(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """The values from ``start`` up to ``stop``."""
        values = self.levels[level][0][start:stop].astype("<u4")
        if len(self.levels[level][1]) and stop > start:
            more = self._marks(level, start, stop)
            if n := int(more.sum()):
                below = self._rank(level, start)
                values[more] |= self.read(below, below + n, level + 1) << 8
        return values


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of every document of ``docs`` (doc_id, text) at ``path``, by ascending doc_id.

    NULL and empty texts hold the end id alone. Repeated doc_ids keep a document each, ordered by
    text; a NULL doc_id comes first. Other columns are ignored, an empty table gives no blocks.
    """
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary).encode, TaskContext.get().partitionId()
        names, ids, start, block = [], [], 0, 0

        def full() -> pa.RecordBatch:
            counts = [len(x) // 4 for x in ids]
            codes = DirectCodes.encode(np.frombuffer(b"".join(ids), "<u4")).to_bytes()
            known = [x for x in names if x is not None] or [None]
            row = (part, block, min(known), max(known), start, names, counts, codes)
            kinds = (pa.int32(), pa.int32(), *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2, pa.binary())
            columns = [pa.array([value], kind) for value, kind in zip(row, kinds)]
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in BLOCKS.split(", ")])

        held = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield full()
                    start, block, held = start + held, block + 1, 0
                    names, ids = [], []
        if ids:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    stored = ordered.mapInArrow(blocks, BLOCKS)
    # The codes hardly compress further, and plain pages can be read from the middle.
    stored.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, and
    token_ids, its ids with the end id as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in DOCUMENTS.split(", ")]
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, ids, counts, data = (batch.column(i)[row].as_py() for i in range(5))
                codes = DirectCodes.from_bytes(data)
                at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
                tokens = [codes.read(a, b).tobytes() for a, b in zip(at[:-1], at[1:])]
                columns = [
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(ids, pa.int64()),
                    pa.array(start + at[:-1], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(tokens, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row per range partition of the writer, so numbering them in one task stays small.
    totals = stored.groupBy("part").agg(F.sum(F.expr("aggregate(doc_tokens, 0L, (a, x) -> a + x)")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    docs = stored.select("part", "start", "doc_ids", "doc_tokens", "codes").mapInArrow(documents, DOCUMENTS)
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"
    )
