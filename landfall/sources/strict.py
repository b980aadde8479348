"""Strict loads of text files: bytes that aren't valid UTF-8 stop the load and are reported."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources import stage as st
from landfall.storage import write_table

FAULTS = T.StructType([T.StructField(name, T.LongType()) for name in ("first_bad_byte", "line_number", "bad_sequences")])


def invalid_sequences(content: bytes) -> list[int]:
    """Where the invalid sequences of UTF-8 text start; each would be replaced by one U+FFFD."""
    starts = []

    def note(error: UnicodeDecodeError) -> tuple[str, int]:
        starts.append(error.start)
        return "", error.end

    codecs.register_error("landfall-note", note)
    content.decode("utf-8", "landfall-note")
    return starts


@F.pandas_udf(FAULTS)
def _faults(content: pd.Series) -> pd.DataFrame:
    rows = []
    for text in map(bytes, content):
        starts = invalid_sequences(text)
        rows.append((starts[0], text.count(b"\n", 0, starts[0]) + 1, len(starts)) if starts else (None, None, 0))
    return pd.DataFrame(rows, columns=FAULTS.names)


def utf8_faults(stage: DataFrame) -> DataFrame:
    """Files with invalid UTF-8: the first bad byte from 0, its line from 1, and all bad sequences.

    Files named '.gz' are checked after decompression. Spark tests the bytes itself, and only files
    that fail are looked at closely. Empty files and files without content are valid.
    """
    files = st.plain_bytes(stage.select("file_name", "content"))
    bad = files.filter(~F.call_function("is_valid_utf8", F.col("content").cast("string")))
    return bad.select("file_name", _faults("content").alias("fault")).select("file_name", "fault.*").filter("bad_sequences > 0")


def load_lines_strictly(stage: DataFrame, path: str) -> DataFrame:
    """Write the lines of all files to ``path``, or nothing if any file isn't valid UTF-8.

    Returns the faults found, as ``utf8_faults`` does; without a row, the lines are stored.
    """
    faults = write_table(utf8_faults(stage), f"{path}-faults")
    if faults.isEmpty():
        write_table(st.lines(stage), path)
    return faults
