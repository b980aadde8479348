"""The main text of web pages, found by a linear-chain conditional random field.

A page is a chain of text blocks. Each block is described by the elements around it and by its
length, links and punctuation; the field weighs these together with the label of the block before,
because main text and the rest of a page come in runs. It is trained on labelled pages by maximum
likelihood, and the likeliest labels of a whole page are found by the Viterbi algorithm.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import labelled_pages
from landfall.llm.page_blocks import Block, read_blocks

TRAINING_PAGES = 500
_LENGTHS = (3, 8, 15, 30, 60, 120)


def features(block: Block) -> list[str]:
    """Names of what holds for a block."""
    words = len(block.text.split())
    links = block.linked / len(block.text)
    own = block.tags[-1] if block.tags else "none"
    found = [f"in {tag}" for tag in set(block.tags)] + [f"own {own}"]
    found += [f"marked {mark}" for mark in block.marks]
    found += [f"words {sum(words > n for n in _LENGTHS)}", f"links {sum(links > share for share in (0, 0.3, 0.8))}"]
    found.append("sentence" if block.text[-1] in ".!?\"'”»…" else "no sentence")
    return found + ["copyright"] * ("©" in block.text)


@dataclass
class PageModel:
    """Weights of features (a row each: other, main text), of neighbouring labels, and of the first."""

    names: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    first: np.ndarray

    def scores(self, blocks: list[Block]) -> np.ndarray:
        known = ([self.names[f] for f in features(block) if f in self.names] for block in blocks)
        return np.array([self.weights[rows].sum(axis=0) for rows in known])

    def main_text(self, html: str | None) -> str:
        """The page's main blocks, two line breaks between them; empty if there are none."""
        blocks = read_blocks(html)
        if not blocks:
            return ""
        scores = self.scores(blocks)
        (a, b), back = (scores[0] + self.first).tolist(), []
        ((aa, ab), (ba, bb)) = self.steps.tolist()
        for other, main in scores[1:].tolist():
            back.append((a + aa < b + ba, a + ab < b + bb))
            a, b = max(a + aa, b + ba) + other, max(a + ab, b + bb) + main
        label = b > a
        labels = [label]
        for before in reversed(back):
            label = before[label]
            labels.append(label)
        return "\n\n".join(block.text for block, main in zip(blocks, reversed(labels)) if main)


def train(pages: list[str], rounds: int = 150, penalty: float = 0.3) -> PageModel:
    """A model from labelled pages: blocks inside an element with the attribute ``data-main``."""
    chains = [blocks for blocks in map(read_blocks, pages) if blocks]
    seen = [[features(block) for block in blocks] for blocks in chains]
    names = {name: i for i, name in enumerate(sorted({f for page in seen for block in page for f in block}))}
    n, longest = len(chains), max(map(len, chains))
    x = np.zeros((sum(map(len, chains)), len(names)), np.float32)  # a row for each block of all pages
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    row = 0
    for i, blocks in enumerate(chains):
        for j, block in enumerate(blocks):
            x[row, [names[f] for f in seen[i][j]]] = 1
            y[i, j], real[i, j], row = labelled_pages.MAIN in block.attributes, True, row + 1
    labels = np.eye(2)[y] * real[..., None]
    paired = real[:, 1:]
    seen_steps = np.einsum("nta,ntb->ab", labels[:, :-1] * paired[..., None], labels[:, 1:])
    sizes = len(names) * 2
    values, speed, size = np.zeros(sizes + 6), np.zeros(sizes + 6), np.zeros(sizes + 6)
    for step in range(1, rounds + 1):
        weights, steps, first = values[:sizes].reshape(-1, 2), values[sizes:-2].reshape(2, 2), values[-2:]
        scores = np.zeros((n, longest, 2))
        scores[real] = x @ weights.astype(np.float32)
        forward, backward = np.zeros((2, n, longest, 2))
        forward[:, 0] = scores[:, 0] + first
        for t in range(1, longest):
            reach = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], reach, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], ahead, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        odds = np.exp(forward + backward - total[..., None]) * real[..., None]
        ahead = (scores + backward)[:, 1:, None, :]
        pairs = np.exp(forward[:, :-1, :, None] + steps + ahead - total[..., None, None]) * paired[..., None, None]
        slope = np.concatenate(
            [
                (x.T @ (labels - odds)[real].astype(np.float32)).ravel(),
                (seen_steps - pairs.sum(axis=(0, 1))).ravel(),
                (labels[:, 0] - odds[:, 0]).sum(axis=0),
            ]
        )
        slope = (slope - penalty * values) / n
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2  # Adam
        values = values + 0.15 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return PageModel(names, values[:sizes].reshape(-1, 2), values[sizes:-2].reshape(2, 2), values[-2:])


@functools.cache
def trained_model() -> PageModel:
    """The model of the made-up layouts."""
    return train(labelled_pages.pages(TRAINING_PAGES))


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Whole pages are read, whatever their length; a NULL or empty page has an empty text. Every row
    is a page of its own. Other columns are ignored, and an empty table stays empty.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(texts, "page_id long, url string, text string")
