"""The operators applied to a folder of tables: functions of a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import collocations, exact_duplicates, language, mixing, near_duplicates, packing, page_text, quality, repeated_spans, token_alignment, token_files
from landfall.llm.tokens import vocabulary_path
from landfall.storage import read_table, run_folder

SEQUENCE_TOKENS = 2048


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces and placed in sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.cut_documents(docs, vocabulary_path(), end_id=1, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to token files, read them back, and give their checksums."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary_path(), end_id=2)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its equal texts.

    The lower half of the doc_ids is the history; the others arrive and are looked up in it.
    """
    marked = exact_duplicates.mark_all(read_table(spark, folder, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document for a mix of all sources at weights 5, 2, 1 in turn."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix(docs, mixing.cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and what stays."""
    found = repeated_spans.repeated_spans(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run.end - run.start)
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.extract(read_table(spark, folder, "pages"), page_text.trained_model())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return quality.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align(read_table(spark, folder, "documents"), vocabulary_path(), token_alignment.pieces_path())
