"""How much data Spark hands to a Python worker at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside get their rows in batches of about ``BATCH_BYTES``, not 64 MB.

    Every task holds a batch several times, in Spark's buffers and in its worker, next to the one
    that is being read. With long texts that takes far more memory than the work itself. A limit that
    the session has set already stays.
    """
    if LIMIT in spark.conf.getAll:
        yield
        return
    spark.conf.set(LIMIT, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(LIMIT)
