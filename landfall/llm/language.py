"""Language identification learned from labelled documents.

A text is its letters, lower-cased, with one space for everything between words. Its character
pairs and triples are counted in hashed cells, weighted by TF-IDF and scaled to length one. A
multinomial logistic regression on these cells is trained with follow-the-regularised-leader, whose
elastic-net penalty keeps most weights at zero. A temperature fitted on labelled rows kept apart
from training turns its scores into probabilities.

Document frequencies cover every training document; the regression is fitted on a bounded sample.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 4096
# Expected training rows of one language at most; rarer languages give all they have.
SAMPLE_ROWS = 1500
UNKNOWN = "und"
# Letters worked on at once: bounds a task's memory, whatever the lengths of its texts.
CHUNK_LETTERS = 2_000_000


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for what is no letter."""
    codes = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            codes[i] = ord(c.lower()[0])
    return codes


def cell_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's character pairs and triples by cell; None for a text without letters."""
    counts, tail = np.zeros(CELLS, np.int64), np.full(1, 32, np.uint32)
    found, text = False, text or ""
    for start in range(0, len(text) or 1, CHUNK_LETTERS):
        codes = np.frombuffer(text[start : start + CHUNK_LETTERS].encode("utf-32-le", "surrogatepass"), "<u4")
        end = np.full(int(start + CHUNK_LETTERS >= len(text)), 32, np.uint32)
        codes = np.concatenate([tail, _letters()[codes], end])
        word = codes != 32
        found |= bool(word.any())
        keep = np.concatenate([[True], word[1:] | word[:-1]])
        codes = codes[keep].astype(np.uint64)
        pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + codes[2:] * np.uint64(0x27D4EB2F165667C5)
        hashed = np.concatenate([pairs[len(tail) - 1 :], triples]) >> np.uint64(52)
        counts += np.bincount(hashed.astype(np.int64), minlength=CELLS)
        tail = codes[-2:].astype(np.uint32)
    return counts if found else None


@dataclass
class LanguageModel:
    """Languages, the cells' inverse document frequencies, and weights with the temperature in."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray

    def features(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF rows of length one for rows of cell counts."""
        values = np.log1p(counts.astype(np.float32)) * self.idf
        return values / np.maximum(np.linalg.norm(values, axis=-1, keepdims=True), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; UNKNOWN and 0 for a text without letters."""
        counts = cell_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        odds = _softmax(self.features(counts)[None] @ self.weights)[0]
        return self.languages[int(odds.argmax())], float(odds.max())


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, l1: float = 0.02, l2: float = 0.05, rate: float = 2.0, rounds: int = 8) -> np.ndarray:
    """Weights (cells, classes) by follow-the-regularised-leader over shuffled batches of rows."""
    pull, squares = np.zeros((2, x.shape[1], classes), np.float32)
    random, weights = np.random.default_rng(7), np.zeros_like(pull)
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(y)), -(-len(y) // 32)):
            errors = _softmax(x[rows] @ weights)
            errors[np.arange(len(rows)), y[rows]] -= 1
            slope = x[rows].T @ errors
            grown = squares + slope**2
            pull += slope - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            shrunk = np.sign(pull) * l1 - pull
            weights = np.where(np.abs(pull) > l1, shrunk / ((1 + np.sqrt(squares)) / rate + l2), 0)
    return weights


def temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""

    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean()

    return min(np.geomspace(0.05, 10, 80), key=loss)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """The number of documents that have each cell; the last entry is the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if (counts := cell_counts(text.as_py())) is not None:
                    total += np.append(counts > 0, True)
        yield pa.RecordBatch.from_arrays([pa.array(range(CELLS + 1), pa.int32()), pa.array(total)], ["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(CELLS + 1)
    for row in counted.collect():
        total[row["cell"]] = row["n"]
    return total


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from labelled documents (text, lang); rows without language or letters are left out.

    At most about ``sample_rows`` rows of each language fit the weights. Without labelled rows the
    model knows no language.
    """
    labelled = labelled.select("text", "lang").filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    frequency = _document_frequencies(labelled)
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)
    model = LanguageModel(languages, idf, np.zeros((CELLS, len(languages)), np.float32))

    shares = {name: min(1.0, sample_rows / n) for name, n in sizes.items()}
    sample = labelled.sampleBy("lang", shares, seed=11) if languages else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                if (counts := cell_counts(text.as_py())) is not None:
                    cells = np.flatnonzero(counts)
                    columns = [[lang.as_py()], [cells.astype("<u2").tobytes()], [counts[cells].astype("<u4").tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "cells", "counts"])

    rows = sample.mapInArrow(count, "lang string, cells binary, counts binary").collect()
    if not rows:
        return LanguageModel([], idf, model.weights)
    rows.sort(key=lambda r: (r["lang"], bytes(r["cells"]), bytes(r["counts"])))
    x = np.zeros((len(rows), CELLS), np.float32)
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row["cells"], "<u2")] = np.frombuffer(row["counts"], "<u4")
    for part in np.array_split(np.arange(len(rows)), -(-len(rows) // 500)):
        x[part] = model.features(x[part])
    y = np.array([languages.index(r["lang"]) for r in rows])
    apart = np.arange(len(y)) % 5 == 0
    weights = follow_the_leader(x[~apart], y[~apart], len(languages)) if (~apart).any() else model.weights
    model.weights = (weights / temperature(x[apart] @ weights, y[apart])).astype(np.float32)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from the column text alone.

    NULL texts and texts without a letter are UNKNOWN with score 0. Columns of ``docs`` stay, but
    for earlier ones of these two names.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(at)]
            added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(label, docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
