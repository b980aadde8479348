"""Numbered records of files in a folder, read with Spark's splittable text reader.

A large file is read by many tasks (one per input split). Within a split, row ids that Spark gives
without moving rows rise by one from record to record. A first pass finds each split's smallest id and
its number of records; summed over the file's splits in order, on a table with one row per split,
they turn ids into line numbers. Both passes scan the same file listing and so form the same splits.
Records that cross a split boundary belong to the split where they start, as the reader assigns them,
so the counts are exact. gzip files are decompressed by the reader (by extension) and read as one split.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.sizing import broadcast_if_small


def read_numbered_records(spark: SparkSession, folder: str, sep: str = "\n", glob: str | None = None) -> DataFrame:
    """(file_name relative to ``folder``, line_number 1-based, record) for every file below it.

    Invalid UTF-8 bytes become U+FFFD. A final separator does not start an empty record.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.call_function("make_valid_utf8", F.col("value")).alias("record"),
    )
    splits = raw.groupBy("_path", "_split").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_count").over(earlier), F.lit(0))
    starts = splits.select("_path", "_split", (before + 1 - F.col("_first")).alias("_shift"))
    numbered = raw.join(broadcast_if_small(starts), ["_path", "_split"])
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    bare = F.regexp_replace(F.col("_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    name = F.when(bare.startswith(root), bare.substr(F.lit(len(root) + 1), F.length(bare))).otherwise(bare)
    return numbered.select(name.alias("file_name"), (F.col("_seq") + F.col("_shift")).alias("line_number"), "record")
