"""Books, authors and who wrote what, as three tables with lasting keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import path_value
from landfall.operators.keys import with_sequence_ids
from landfall.plans import documents
from landfall.storage import read_or_none

BOOK = ["book_title", "year_published"]
AUTHOR = ["first_name", "middle_name", "last_name"]


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Equality of all columns, in which NULL equals NULL."""
    equal = F.lit(True)
    for column in columns:
        equal = equal & left[column].eqNullSafe(right[column])
    return equal


def _keep_known(found: DataFrame, columns: Sequence[str], key: str, path: str) -> DataFrame:
    """The table at ``path`` after adding rows it lacks, whose keys continue its own."""
    spark, known = found.sparkSession, read_or_none(found.sparkSession, path)
    new = found.select(*columns).distinct()
    if known is not None:
        new = new.join(known, _same(new, known, columns), "left_anti")
    numbered = with_sequence_ids(new, columns, key, after=known, after_col=key)
    numbered.select(key, *columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_books(stage: DataFrame, root: str) -> DataFrame:
    """Add the landed book documents to the tables books, authors and links under ``root``.

    Equal titles and years are one book, and equal names one author; NULL equals NULL. Known rows
    keep their keys, and new ones continue each table's count from 1. Books without authors have
    only a row of their own. Returns the tables joined: one row per book and author.
    """
    elements = documents.array_elements(stage, documents.BOOKS)
    titles = elements.select(
        path_value(F.col("element"), "$.book_title", "string").alias("book_title"),
        path_value(F.col("element"), "$.year_published", "int").alias("year_published"),
    )
    written = documents.book_authors(stage).select(*BOOK, *AUTHOR).distinct()
    books = _keep_known(titles, BOOK, "book_uid", f"{root}/books")
    authors = _keep_known(written, AUTHOR, "author_uid", f"{root}/authors")

    links = written.join(books, _same(written, books, BOOK)).join(authors, _same(written, authors, AUTHOR))
    links = links.select("book_uid", "author_uid").distinct()
    if (known := read_or_none(stage.sparkSession, f"{root}/links")) is not None:
        links = links.join(known, ["book_uid", "author_uid"], "left_anti").checkpoint()
    links.write.mode("append").parquet(f"{root}/links")
    return library(stage.sparkSession, root)


def library(spark: SparkSession, root: str) -> DataFrame:
    """One row per book and author, from the three tables under ``root``."""
    books, authors, links = (spark.read.parquet(f"{root}/{name}") for name in ("books", "authors", "links"))
    return links.join(books, "book_uid").join(authors, "author_uid").select("book_uid", *BOOK, "author_uid", *AUTHOR)
