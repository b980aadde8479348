"""A table of whole JSON documents as they landed, before any column is chosen."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.canonical_json import array_elements
from landfall.storage import read_or_none, shared_root


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per array element; one with a reason and no document for a file that can't load."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            documents, reason = array_elements(content or b"")
            documents = [None] if reason else documents
            columns = [[name] * len(documents), range(1, len(documents) + 1), documents, [reason] * len(documents)]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]
            names = ["file_name", "element_no", "raw_document", "reason"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def load_documents(stage: DataFrame, raw_dir: str, rejected_dir: str) -> DataFrame:
    """Add the documents of files (file_name, content) not seen before to the table at ``raw_dir``.

    Each element of a file's top-level array is one document; any other document counts as one
    element, and an empty array has none. A file loads whole or not at all: those that can't are
    reported at ``rejected_dir`` with the reason, and the others still load. Returns the whole table
    as (file_name, element_no from 1, raw_document).
    """
    spark = stage.sparkSession
    new = stage.select("file_name", "content")
    for path in (raw_dir, rejected_dir):
        if (seen := read_or_none(spark, path)) is not None:
            new = new.join(seen.select("file_name").distinct(), "file_name", "left_anti")
    shared_root(spark)
    # Pinned, as appending below changes which files are new.
    read = new.mapInArrow(_elements, "file_name string, element_no long, raw_document string, reason string").checkpoint()
    read.filter("reason is null").drop("reason").write.mode("append").parquet(raw_dir)
    read.filter("reason is not null").select("file_name", "reason").write.mode("append").parquet(rejected_dir)
    return spark.read.parquet(raw_dir)
