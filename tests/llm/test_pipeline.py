"""The corpus stages on rows with missing and repeated ids, and on columns with the operators' names."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus
from landfall.llm import rows
from landfall.storage import write_table

SCHEMA = "doc_id long, text string, source string, lang string, score string, finish string, row string, taken string"


def _made(seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: two copies with one id, three without an id, an edited copy, and unique ones."""
    copy, other, edited = (" ".join(_made(seed)) for seed in range(3))
    texts = [(7, copy), (7, copy), (None, other), (None, other), (None, other.replace(" ", "\n ")), (8, edited), (8, edited + " end")]
    texts += [(7 if i % 2 else None, " ".join(_made(10 + i))) for i in range(12)]
    return spark.createDataFrame([(i, t, "ab"[n % 2], None, "s", "f", "r", "t") for n, (i, t) in enumerate(texts)], SCHEMA)


def _texts(table):
    return Counter(" ".join(r.text.split()) for r in table.collect())


def test_one_row_of_each_group_stays(spark, docs):
    want = _texts(docs)
    assert corpus.known_language(spark, docs, "").collect() == docs.collect()
    exact = corpus.distinct_texts(spark, docs, "")
    assert exact.schema == docs.schema and _texts(exact) == Counter(set(want))
    near = corpus.distinct_contents(spark, exact, "")
    assert near.schema == docs.schema and near.count() == len(want) - 1
    assert set(_texts(near)) < set(want)


def test_mixture_repeats_rows_not_ids(spark, docs):
    mixed = corpus.mixed_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    assert set(_texts(mixed)) <= set(_texts(docs)) and max(_texts(mixed).values()) <= 3 * 3
    words = sum(len(text.split()) * n for text, n in _texts(docs).items())
    assert sum(len(text.split()) * n for text, n in _texts(mixed).items()) == pytest.approx(words, rel=0.15)


def test_stages_keep_an_empty_table_empty(spark, docs):
    for _, stage in corpus.STAGES[:-1]:
        table = stage(spark, docs.limit(0), "")
        assert table.isEmpty() and table.schema == docs.schema


def test_rows_of_files_are_numbered_without_a_copy(spark, docs, tmp_path, monkeypatch):
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    copies = []
    monkeypatch.setattr(rows, "write_table", lambda table, path: copies.append(path) or write_table(table, path))
    for table in (stored, stored.filter("doc_id = 7")):
        numbered = rows.numbered_rows(table)
        assert numbered.select("document.*").schema == table.schema
        found = numbered.collect()
        assert len({r.row for r in found}) == len(found) == table.count()
        assert sorted(found) == sorted(numbered.collect())
    assert not copies
    # Rows that a query repeats share a place in a file, so they need numbers of their own.
    found = rows.numbered_rows(stored.withColumn("turn", F.explode(F.array(F.lit(1), F.lit(2))))).collect()
    assert len(copies) == 1 and len({r.row for r in found}) == len(found) == 2 * stored.count()
