"""Exact duplicates against a history of known texts, looked up by a minimal perfect hash.

Texts count as equal when they are the same after each run of ASCII white space becomes one space.
The history is an index over its distinct text digests. Digests are dealt to buckets, and each
bucket has a perfect hash: levels of bit arrays in which a digest owns the first bit that no other
digest of its level hits, and the number of set bits before it is its slot. A slot holds the whole
digest, the id of the row that stays and the number of copies, so a lookup compares all bytes and
never trusts the hash.

New documents are reduced to one row per digest before the lookup. Those in the history are repeats
of the winner that their slot names; the others form groups of their own. No group of copies ever
meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.storage import run_folder, write_table

# Distinct digests in a bucket, on average; a bucket is built and searched in one task.
BUCKET_DIGESTS = 50_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"
INDEX = "bucket long, level_sizes array<long>, bits binary, digests binary, winners array<long>, copies array<long>"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white space runs as one space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def _words(digests: np.ndarray) -> np.ndarray:
    """Digests as rows of four unsigned 64-bit words."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the digests fall in a level: a mix of their words that differs from level to level."""
    mixed = words[:, 1] + np.uint64(2 * level + 1) * words[:, 2]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and the bits of all levels, for distinct digests."""
    sizes, levels = [], []
    while len(words):
        size = 2 * len(words)
        at = _positions(words, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        words = words[~alone[at]]
    return sizes, np.concatenate([*levels, np.zeros(0, bool)])


def slots(words: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it, so it was never stored."""
    ranks = np.cumsum(bits) - 1
    found, start = np.full(len(words), -1), 0
    for level, size in enumerate(sizes):
        open_ = np.flatnonzero(found < 0)
        at = start + _positions(words[open_], level, size)
        found[open_] = np.where(bits[at], ranks[at], -1)
        start += size
    return found


def _build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    words = _words(group["digest"].to_numpy())
    sizes, bits = perfect_hash(words)
    order = np.argsort(slots(words, sizes, bits))
    winners = [None if pd.isna(x) else int(x) for x in group["keep_id"].iloc[order]]
    copies = group["copies"].to_numpy()[order]
    row = (key[0], sizes, np.packbits(bits).tobytes(), words[order].tobytes(), winners, copies)
    return pd.DataFrame([row], columns=[f.split()[0] for f in INDEX.split(", ")])


def _look_up(key: tuple, group: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = group.drop(columns="bucket").assign(known=False, winner=None, held=0)
    if len(group) and len(index):
        stored = index.iloc[0]
        sizes = [int(x) for x in stored["level_sizes"]]
        bits = np.unpackbits(np.frombuffer(stored["bits"], np.uint8))[: sum(sizes)].astype(bool)
        words = _words(group["digest"].to_numpy())
        slot = slots(words, sizes, bits)
        digests = np.frombuffer(stored["digests"], "<u8").reshape(-1, 4)
        known = (slot >= 0) & (digests[slot] == words).all(axis=1)
        out["known"] = known
        out["winner"] = [stored["winners"][s] if k else None for s, k in zip(slot, known)]
        out["held"] = np.where(known, np.asarray(stored["copies"])[slot], 0)
    return out


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """The history's index, one row per bucket, from distinct digests, the ids that stay and their copies."""
    dealt = groups.select("digest", "keep_id", "copies", _bucket(buckets).alias("bucket"))
    return dealt.groupBy("bucket").applyInPandas(_build, INDEX)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Add to distinct digests: ``known`` (the history holds it), ``winner`` (its id there), ``held`` (its copies)."""
    dealt = groups.withColumn("bucket", _bucket(buckets))
    schema = "digest binary, keep_id long, copies long, known boolean, winner long, held long"
    return dealt.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(_look_up, schema)


def mark_duplicates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For every row of both tables (doc_id, text): which row of its equal texts stays.

    A text of the history stays over its copies among the arrivals; otherwise the smallest doc_id
    of a group does. Returns doc_id, keep_id, group_size, kept and digest. Of rows that repeat a
    doc_id all are kept or none. A NULL doc_id stays only in a group without any other, and sorts
    after all others. Other columns are ignored; empty tables give no rows.
    """
    spark = history.sparkSession
    rows = history.select("doc_id", "text", F.lit(True).alias("old"))
    rows = rows.unionByName(arrivals.select("doc_id", "text", F.lit(False).alias("old")))
    digests = rows.select("doc_id", "old", text_digest(F.col("text")).alias("digest"))
    digests = write_table(digests, run_folder(spark, "text-digests"))  # texts are read once

    old = _grouped(digests.filter("old"))
    buckets = digests.filter("old").count() // BUCKET_DIGESTS + 1
    index = write_table(build_index(old, buckets), run_folder(spark, "digest-index"))
    new = write_table(look_up(_grouped(digests.filter("not old")), index, buckets), run_folder(spark, "looked-up"))
    # An arrival's slot tells the row that stays; the history's groups only learn how often they came again.
    arrived = new.select(
        "digest", F.lit(False).alias("old"), F.when(F.col("known"), F.col("winner")).otherwise(F.col("keep_id")).alias("keep_id"),
        (F.col("copies") + F.col("held")).alias("group_size"),
    )
    again = new.filter("known").select("digest", F.col("copies").alias("again"))
    stayed = old.join(again, "digest", "left").select(
        "digest", F.lit(True).alias("old"), "keep_id", (F.col("copies") + F.coalesce("again", F.lit(0))).alias("group_size")
    )
    return digests.join(stayed.unionByName(arrived), ["digest", "old"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def mark_all(docs: DataFrame) -> DataFrame:
    """``mark_duplicates`` of one table: its lower doc_ids are the history, the rest arrives."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0] or 0
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return mark_duplicates(docs.filter(old), docs.filter(~old))
