"""From raw documents to packed training sequences, in stages that each store their result.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns a DataFrame: the
documents it keeps, with their columns, and at the end the places of their pieces in sequences.
Every row is a document of its own, also where ids are missing or repeated. Columns may have any
name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import exact_duplicates, language, mixing, near_duplicates, packing
from landfall.llm.jobs import SEQUENCE_TOKENS
from landfall.llm.rows import fields, numbered_rows, without
from landfall.llm.tokens import vocabulary_path
from landfall.storage import read_table, run_folder, write_table

# Scores are calibrated probabilities: at one half, a language is as likely as all others together.
# Clean documents kept apart from training score far above it.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told. Without any labels to learn from, all that have letters."""
    lettered, model = docs.filter(F.col("text").rlike(r"\p{L}")), language.train(docs)
    if not model.languages:
        return lettered
    # In a struct, the documents' other columns can't clash with the prediction's.
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    told = language.identify(lettered.select("text", others), model)
    return told.filter(F.col("score") >= LEAST_SCORE).select("text", "others.*").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = numbered_rows(docs)
    return without(rows, exact_duplicates.mark_all(fields(rows, "text")).filter("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    rows = numbered_rows(docs)
    return without(rows, near_duplicates.near_duplicate_classes(fields(rows, "text")).filter("doc_id != class_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of a mix of all sources at their weights, repeated where a source is short."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    pieces = packing.cut_documents(docs, vocabulary_path(), end_id=1, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs, run_path = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{run_path}/{number}")
    return docs
