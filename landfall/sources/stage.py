"""A stage: landed files as rows of (file_name, content, landed_utc).

``read_stage`` lists a real folder with Spark's ``binaryFile`` source; a table with the same
three columns serves equally. Every reader below works file by file inside tasks: a file is one
row, split into records with native string functions. Only gzip decompression and byte-level
line splitting (to tell which lines were valid UTF-8) run in small Arrow-batched Python helpers.
"""

from __future__ import annotations

import gzip
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stage(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files under ``folder`` as (file_name relative to the folder, content, landed_utc).

    Spark's binaryFile source skips zero-length files, so empty files are not listed here; a
    stage kept as a table lists them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    bare = F.regexp_replace(F.col("path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    rel = F.when(bare.startswith(root), bare.substr(F.lit(len(root) + 1), F.length(bare))).otherwise(bare)
    return files.select(rel.alias("file_name"), "content", F.col("modificationTime").alias("landed_utc"))


def _escape(text: str) -> str:
    """``text`` as a regular expression matching it literally."""
    return re.sub(r"([.^$*+?()\[\]{}|\\])", r"\\\1", text)


def under(stage: DataFrame, prefix: str) -> DataFrame:
    """Files whose name starts with ``prefix`` (case-sensitive)."""
    return stage.filter(F.col("file_name").startswith(prefix))


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompressed bytes of gzip content; NULL when the content is not valid gzip."""

    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(bytes(b))
        except (OSError, EOFError, zlib.error):
            return None

    return content.map(one)


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def split_lines(content: pd.Series) -> pd.Series:
    """Bytes of each LF-ended line; a last line without LF counts, an empty tail does not."""

    def one(b):
        if b is None:
            return None
        parts = bytes(b).split(b"\n")
        if parts and parts[-1] == b"":
            parts.pop()
        return parts

    return content.map(one)


def is_gzip_name(name: Column) -> Column:
    return name.endswith(".gz")


def plain_bytes(stage: DataFrame) -> DataFrame:
    """The stage with ``content`` decompressed for '.gz' files (gzip detected by name)."""
    gz = stage.filter(is_gzip_name(F.col("file_name"))).withColumn("content", gunzip(F.col("content")))
    other = stage.filter(~is_gzip_name(F.col("file_name")))
    return other.unionByName(gz)


def as_text(content: Column) -> Column:
    """UTF-8 text of bytes, each invalid byte sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", content.cast("string"))


def records(stage: DataFrame, sep: str = "\n", decompress: bool = True) -> DataFrame:
    """(file_name, line_number, record): records in file order, 1-based.

    A final record without a separator counts; the empty text after a final separator does not.
    """
    files = plain_bytes(stage) if decompress else stage
    pieces = files.select(
        "file_name",
        F.posexplode(F.split(as_text(F.col("content")), _escape(sep), -1)).alias("pos", "record"),
        F.size(F.split(as_text(F.col("content")), _escape(sep), -1)).alias("_n"),
    )
    return pieces.filter(~((F.col("pos") == F.col("_n") - 1) & (F.col("record") == ""))).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_number"), "record"
    )


def lines(stage: DataFrame, decompress: bool = True) -> DataFrame:
    """LF-ended records with a CR just before the LF dropped."""
    return records(stage, "\n", decompress).withColumn("record", F.regexp_replace("record", "\r$", ""))


def checked_lines(stage: DataFrame) -> DataFrame:
    """(file_name, line_number, text, was_valid): lines split on bytes, then decoded."""
    files = plain_bytes(stage)
    exploded = files.select("file_name", F.posexplode(split_lines(F.col("content"))).alias("pos", "raw"))
    as_string = F.col("raw").cast("string")
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("long").alias("line_number"),
        F.call_function("make_valid_utf8", as_string).alias("text"),
        F.call_function("is_valid_utf8", as_string).alias("was_valid"),
    )


def split_fields(record: Column, sep: str) -> Column:
    """Fields of a record split on a literal separator."""
    return F.split(record, _escape(sep), -1)


# Commas outside double quotes: followed by an even number of quotes up to the end.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_quoted_csv(record: Column) -> Column:
    """Comma-separated fields where a double-quoted field may hold commas ("" is one quote)."""
    fields = F.split(record, _UNQUOTED_COMMA, -1)
    return F.transform(
        fields,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


# Integer text: optional sign and decimal digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def as_int(text: Column) -> Column:
    """Integer of strict integer text within int range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
