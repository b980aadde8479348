"""A stored copy of a view over a folder of files, kept current on refresh.

A refresh lists the folder (names, sizes and times only; file contents are not read) and compares
it with the files that the stored rows come from: rows of added files are appended; when a file
changed or vanished the rows are computed anew from the current files; with no change the table is
left as it is.

The table is a folder of parts, each with its rows and the list of their files, and of commits. A
commit is one row that names the parts of a version, written last, as one file. Rows and file lists
so become visible together: a refresh that stops halfway leaves a part that no commit names, and
the next refresh reads those files again. Parts of earlier versions stay for readers that still use
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.storage import read_or_none, shared_root

FILE = ["path", "length", "modificationTime"]


@dataclass(frozen=True)
class RefreshResult:
    action: str  # 'built', 'appended', 'rebuilt' or 'unchanged'
    files_added: int
    files_changed_or_removed: int


def list_files(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """(path, length, modificationTime) of the files under ``folder``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(*FILE)
    )


def _last_commit(spark: SparkSession, table: str) -> Row | None:
    commits = read_or_none(spark, f"{table}/commits")
    return None if commits is None else commits.orderBy(F.desc("version"), "parts").first()


def _read_parts(spark: SparkSession, table: str, parts: list[str], content: str) -> DataFrame:
    return spark.read.parquet(*[f"{table}/parts/{part}/{content}" for part in parts])


def refresh(
    spark: SparkSession,
    source: str,
    table: str,
    view: Callable[[DataFrame], DataFrame],
    read: Callable[[list[str]], DataFrame],
) -> RefreshResult:
    """Bring the table at ``table`` up to date with ``view`` over the files under ``source``.

    ``read`` gets the paths of the files to read. An empty folder builds no table; a table whose
    files have all vanished becomes empty.
    """
    shared_root(spark)
    # Pinned, as files that land during the refresh must wait for the next one.
    current = list_files(spark, source).checkpoint()
    last = _last_commit(spark, table)
    if last is None:
        action, kept, added, gone_n = "built", [], current, 0
    else:
        known = _read_parts(spark, table, last.parts, "files")
        added = current.join(known, "path", "left_anti")
        gone_n = known.join(current, FILE, "left_anti").count()
        action, kept = ("rebuilt", []) if gone_n else ("appended", last.parts)
    added_n = added.count()
    files = current if gone_n else added
    # A scan's file list is kept by Spark's driver in any case.
    paths = [row.path for row in files.select("path").toLocalIterator()]
    if not paths and not gone_n:
        return RefreshResult("unchanged", 0, 0)
    part = uuid.uuid4().hex
    rows = view(read(paths)) if paths else stored(spark, table).limit(0)
    rows.write.parquet(f"{table}/parts/{part}/rows")
    files.write.parquet(f"{table}/parts/{part}/files")
    version = last.version + 1 if last else 0
    commit = spark.createDataFrame([(version, [*kept, part])], "version long, parts array<string>")
    commit.coalesce(1).write.mode("append").parquet(f"{table}/commits")
    return RefreshResult(action, added_n, gone_n)


def stored(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows of the materialized table, as of its last finished refresh."""
    return _read_parts(spark, table, _last_commit(spark, table).parts, "rows")
