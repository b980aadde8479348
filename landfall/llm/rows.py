"""Rows with a number of their own, for tables whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.storage import run_folder, write_table

# Numbers that each file has for its rows.
FILE_ROWS = 1 << 40


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The table as (row, document): a lasting number unlike any other, and all columns in one struct.

    As the columns stay inside the struct, none can clash with those that an operator adds. Rows of
    Parquet files are numbered by their place there, without a copy of them; others are stored first.
    """
    return _placed_rows(docs) or _stored_rows(docs)


def _stored_rows(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return write_table(rows, run_folder(docs.sparkSession, "numbered-rows"))


def _placed_rows(docs: DataFrame) -> DataFrame | None:
    """Rows numbered by file and place; None where they don't come from files, each only once."""
    try:
        origin = docs.metadataColumn("_metadata")
        rows = docs.select(origin["file_path"].alias("file"), origin["row_index"].alias("place"), F.struct("*").alias("document"))
    except AnalysisException:
        return None
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("place").alias("places")).collect()
    if any(f.rows != f.places for f in files):
        return None
    numbers = [(name, n * FILE_ROWS) for n, name in enumerate(sorted(f.file for f in files))]
    known = docs.sparkSession.createDataFrame(numbers, "file string, first long")
    return rows.join(F.broadcast(known), "file").select((F.col("first") + F.col("place")).alias("row"), "document")


def fields(rows: DataFrame, *names: str) -> DataFrame:
    """Columns of numbered rows, with the row's number as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), *[f"document.{name}" for name in names])


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents, with their own columns, whose row number isn't a doc_id of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias("row")), "row", "left_anti").select("document.*")
