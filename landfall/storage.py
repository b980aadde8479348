"""Where jobs keep the tables they write, and how they read named input tables.

Jobs that store results (raw tables, merged tables, snapshots, stream progress) write under a
per-run folder inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor sees the same files and a lost executor does not lose them. When a session has no
checkpoint folder (a local test session), one is created once and registered on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a local one only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared checkpoint folder."""
    return f"{shared_root(spark)}/landfall/{job}-{uuid.uuid4().hex[:12]}"



def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, which may be computed from that same table.

    The new contents are first checkpointed to the shared folder, which cuts their lineage to the
    files about to be replaced.
    """
    shared_root(df.sparkSession)
    pinned = df.checkpoint(eager=True)
    pinned.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
