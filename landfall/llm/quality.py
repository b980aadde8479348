"""Text quality by the votes of the most similar labelled texts.

A text is described by its pairs and triples of bytes, counted in hashed cells, and by the shapes of
its words: the kinds of characters they start and end with, their capitals, and whether a word
repeats the one before. Both are weighted by TF-IDF over all documents. A truncated singular value
decomposition of the labelled texts turns this into short latent-semantic vectors.

The labelled vectors are a table of bounded size that every task holds. Each document is compared
with all of them, block by block, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM_CELLS = 4096
SHAPE_CELLS = 6 * 6 * 2 * 3
CELLS = GRAM_CELLS + SHAPE_CELLS
DIMENSIONS = 32
NEIGHBOURS = 5  # few, so that rare kinds of bad texts win their votes
# Labelled texts of each label at most, as expected values; rarer labels give all they have.
SAMPLE_ROWS = 2000
BLOCK_ROWS = 256
SLICE_BYTES = 2_000_000  # of a text, worked on at once
THRESHOLD = 0.3


def _kinds() -> np.ndarray:
    """The kind of each byte: 0 space, 1 letter, 2 capital, 3 digit, 4 punctuation, 5 other sign."""
    kinds = np.full(256, 5, np.uint8)
    kinds[:33] = 0
    kinds[128:] = 1  # part of a character beyond ASCII
    for kind, listed in ((1, range(ord("a"), ord("z") + 1)), (2, range(ord("A"), ord("Z") + 1)), (3, b"0123456789"), (4, b".,;:!?'\"()-")):
        kinds[list(listed)] = kind
    return kinds


_KINDS = _kinds()
_LETTERS = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * (_KINDS > 0)


def _shapes(data: np.ndarray) -> np.ndarray:
    kinds = _KINDS[data]
    word = kinds > 0
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    first, last = edges[::2], edges[1::2] - 1
    if not len(first):
        return np.zeros(SHAPE_CELLS, np.int64)
    letters = np.add.reduceat(_LETTERS[data], first)
    repeats = np.diff(letters, prepend=np.uint64(0)) == 0  # the same letters as the word before
    capitals = np.minimum(np.add.reduceat(kinds == 2, first, dtype=np.int64), 2)
    codes = ((kinds[first].astype(np.int64) * 6 + kinds[last]) * 2 + repeats) * 3 + capitals
    return np.bincount(codes, minlength=SHAPE_CELLS)


def _grams(data: np.ndarray) -> np.ndarray:
    codes = data.astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return sum(np.bincount(hashed >> np.uint32(20), minlength=GRAM_CELLS) for hashed in (pairs, triples))


def cell_counts(text: bytes) -> np.ndarray:
    """How often each pair or triple of bytes (by hashed cell) and each word shape occurs."""
    counts, at = np.zeros(CELLS, np.int64), 0
    while at < len(text):
        end = at + SLICE_BYTES
        if end < len(text):
            end = max(text.rfind(b" ", at, end), at) + 1 if b" " in text[at:end] else end
        data = np.frombuffer(b" " + text[at:end] + b" ", np.uint8)
        counts[:GRAM_CELLS] += _grams(data)
        counts[GRAM_CELLS:] += _shapes(data)
        at = end
    return counts


def _counts(column: pa.Array) -> Iterator[np.ndarray]:
    return (cell_counts(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in column)


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Weights of the cells, the latent space, labelled vectors with their labels, and the share of label 1."""

    idf: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows; byte groups and word shapes weigh the same."""
        values = np.log1p(counts.astype(np.float32)) * self.idf
        values[:, GRAM_CELLS:] = np.sqrt(counts[:, GRAM_CELLS:]) * self.idf[GRAM_CELLS:]
        return np.hstack([_scaled(values[:, :GRAM_CELLS]), _scaled(values[:, GRAM_CELLS:])])

    def vector(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of length one; the last entry is for texts without a character."""
        empty = counts.sum(axis=1, keepdims=True) == 0
        return np.hstack([_scaled(self.weighted(counts) @ self.space), empty]).astype(np.float32)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The neighbours' share of votes for label 1; the share of all labels if none is similar."""
        if not len(self.labels):
            return np.full(len(counts), self.share)
        near = np.maximum(self.vector(counts) @ self.vectors.T, 0)
        k = min(NEIGHBOURS, near.shape[1])
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(near, nearest, axis=1).astype(np.float64)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), self.share)


def latent_space(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of ``rows`` as columns, by subspace iteration."""
    size = min(dimensions, *rows.shape)
    basis = np.random.default_rng(3).normal(size=(rows.shape[1], min(size + 10, *rows.shape))).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turned[:size].T


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """The number of documents that have each cell; the last entry is the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for counts in _counts(batch.column(0)):
                total += np.append(counts > 0, True)
        yield pa.RecordBatch.from_arrays([pa.array(range(CELLS + 1), pa.int32()), pa.array(total)], ["cell", "n"])

    total = np.zeros(CELLS + 1)
    for cell, n in docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] = n
    return total


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    The cells' frequencies cover all documents. About ``sample_rows`` labelled rows of each label at
    most become neighbours. Labels that are NULL or have no document are left out. Without labels
    every score is 0.5.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1) and doc_id is not null")
    sizes = dict(labels.groupBy("quality").count().collect())
    frequency = _document_frequencies(docs)
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)
    share = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    model = QualityModel(idf, np.zeros((CELLS, 1), np.float32), np.zeros((0, 2), np.float32), np.zeros(0), share)
    if not sizes:
        return model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counts.astype("<u4").tobytes() for counts in _counts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["quality", "counts"])

    sample = labels.sampleBy("quality", {label: min(1.0, sample_rows / n) for label, n in sizes.items()}, seed=11)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")
    rows = sorted((r[0], bytes(r[1])) for r in chosen.mapInArrow(count, "quality int, counts binary").collect())
    if rows:
        counts = np.stack([np.frombuffer(r[1], "<u4") for r in rows])
        model.space = latent_space(model.weighted(counts), DIMENSIONS)
        model.vectors, model.labels = model.vector(counts), np.array([r[0] for r in rows])
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from THRESHOLD on, else 0).

    Only the column text counts. NULL is an empty text, and those get a score as well. Columns of
    ``docs`` stay, but for earlier ones of these two names.
    """
    docs = docs.drop("score", "predicted")
    at = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                found = model.score(np.stack(list(_counts(batch.column(at)))))
                added = [pa.array(found, pa.float64()), pa.array((found >= THRESHOLD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(label, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
