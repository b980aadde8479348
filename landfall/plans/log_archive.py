"""An archive of landed log records with few large files for each landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.temporal import as_utc_ntz
from landfall.operators.sizing import broadcast_if_small
from landfall.sources import game_logs as gl

FILE_BYTES = 512 * 1024 * 1024  # of log text in one archive file, about


def archive_days(records: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the records to ``path``, divided by the UTC date on which their files landed.

    Each (file, row) is kept once, whether or not its text is valid JSON. Only the days that occur in
    ``records`` are replaced, so archiving a day again changes nothing else, and repeating a run
    gives the same archive. Returns the whole archive.
    """
    day = as_utc_ntz(F.col("file_landed_utc")).cast("date")
    rows = records.select(*gl.POSITION, "file_landed_utc", "raw_log").withColumn("landed_date", day)
    size = F.sum(F.octet_length("raw_log"))
    days = rows.groupBy("landed_date").agg(F.ceil(size / file_bytes).cast("int").alias("_files"))
    rows = rows.dropDuplicates([*gl.POSITION, "landed_date"]).join(broadcast_if_small(days), "landed_date")
    # A file number per record spreads a large day over as many tasks as it gets files.
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(*gl.POSITION), F.greatest("_files", F.lit(1))))
    rows = rows.repartition("landed_date", "_file").drop("_files", "_file")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landed_date").parquet(path)
    return rows.sparkSession.read.parquet(path).withColumn("landed_date", F.col("landed_date").cast("date"))


def archived_days(archive: DataFrame) -> DataFrame:
    """Source files, records and bytes of log text for each landing day of an archive."""
    return archive.groupBy("landed_date").agg(
        F.count_distinct("log_file_name").alias("source_files"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("raw_log")).cast("long").alias("raw_bytes"),
    )
