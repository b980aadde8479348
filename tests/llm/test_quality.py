"""Quality scores on held-out labels and odd texts."""

from __future__ import annotations

import numpy as np

from landfall.llm import jobs, quality
from landfall.storage import read_table


def test_held_out_labels_are_predicted(spark, folder):
    found = jobs.text_quality(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    assert found.count() == read_table(spark, folder, "documents").count()
    rows = found.filter("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert {r.quality for r in rows} == {0, 1}
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.98
    assert min(r.score for r in rows) >= 0 and max(r.score for r in rows) <= 1


def test_odd_texts_get_scores(spark):
    # Made-up texts: prose of two kinds, and rows without text, ids or labels.
    good = [(i, f"The {w} went to the market and came home. It was a good day for {w}.") for i, w in enumerate(["cat", "dog", "man", "boy"] * 5)]
    bad = [(100 + i, f"{w} | {w} | $$$ {w} {w} {w} {w}") for i, w in enumerate(["cat", "dog", "man", "boy"] * 5)]
    odd = [(None, None), (200, ""), (201, None), (202, "é" * 50), (203, "x " * 1_500_000), (204, "x" * 2_500_000), (0, good[0][1])]
    docs = spark.createDataFrame([(*r, "clash") for r in good + bad + odd], "doc_id long, text string, score string")
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(200, 0), (201, None), (None, 1), (999, 1)]
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = quality.score(docs, model).collect()
    assert len(found) == len(docs.collect())
    scores = {r.doc_id: r.score for r in found}
    assert all(scores[i] > 0.9 for i, _ in good) and all(scores[i] < 0.1 for i, _ in bad)
    assert scores[None] == scores[200] == scores[201] == 0  # the labelled empty text votes for the others
    none = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, none).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0


def test_latent_space_equals_a_full_decomposition():
    rows = np.random.default_rng(1).normal(size=(40, 6)) @ np.diag([9, 7, 5, 1, 0.1, 0.1]) @ np.random.default_rng(2).normal(size=(6, 30))
    space = quality.latent_space(rows.astype(np.float32), 3)
    want = np.linalg.svd(rows)[2][:3].T
    assert np.allclose(space @ space.T, want @ want.T, atol=1e-2)
