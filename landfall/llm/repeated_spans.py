"""Remove long strings that repeat anywhere in a corpus, exactly, by prefix-free parsing.

Every window of 100 bytes has a trigger: the 20-byte string in it with the least rolling hash.
Neighbouring windows mostly share one, and the text they cover together is a phrase. As the trigger
depends on the window's bytes alone, equal windows always lie in phrases with the same trigger.

The corpus becomes a parse (which phrase stands where) over a dictionary of distinct phrases. The
parse is sorted by trigger, phrase and position: all windows of a phrase that occurred before are
repeats. Of the dictionary, only phrases that share their trigger with another one can hold equal
windows. Their suffixes are sorted, and neighbours with the same first 100 bytes are equal windows.
Only hashes are shuffled for the parse, and only the phrases in question for the dictionary.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.dart_minhash import mix
from landfall.storage import run_folder, write_table

WINDOW = 100
TRIGGER = 20
CHUNK = 1 << 20  # windows parsed at once; their positions fit the low bits of a hash
SORTED_BYTES = 1 << 20  # of the dictionary, sorted at once; more only where one trigger has more
_NO_ID = -(2**63)  # stands for a NULL doc_id, which sorts first

PARSE = "trigger long, phrase long, check long, doc long, start long, windows int"
RANGES = "doc long, start long, windows int"
SUFFIXES = "trigger long, doc long, start long, windows int, content binary"


@functools.cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, and the powers of an odd number and of its inverse (mod 2**64)."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    rising = []
    for factor in (base, pow(base, -1, 2**64)):
        powers = np.full(CHUNK + WINDOW + 1, factor, np.uint64)
        powers[0] = 1
        rising.append(np.multiply.accumulate(powers))
    return values, *rising


class _RollingHash:
    """Hashes of any substring of a chunk of bytes."""

    def __init__(self, data: np.ndarray, base: int):
        values, powers, self.back = _powers(base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[:n])


def parse(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The phrases of a chunk: trigger, phrase and check hashes, first window, number of windows."""
    windows = len(data) - WINDOW + 1
    rolling, second = _RollingHash(data, 0x9E3779B97F4A7C15), _RollingHash(data, 0xD6E8FEB86659FD93)
    hashes = rolling.all(TRIGGER)
    low = np.uint64(2 * CHUNK - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, size = WINDOW - TRIGGER + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: windows], least[width - size :])
    at = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    stop = np.append(first[1:], windows)
    at, end = at[first], stop - 1 + WINDOW
    offset = mix((at - first).astype(np.uint64))  # equal phrases have their trigger at the same place
    return hashes[at], rolling.of(first, end) ^ offset, second.of(first, end), first, stop - first


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def _parsed(docs: DataFrame) -> DataFrame:
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in PARSE.split(", ")]
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = _bytes(text)
                for at in range(0, len(data) - WINDOW + 1, CHUNK):
                    trigger, phrase, check, first, windows = parse(data[at : at + CHUNK + WINDOW - 1])
                    columns = [trigger.view(np.int64), phrase.view(np.int64), check.view(np.int64)]
                    columns += [np.full(len(first), doc), first + at, windows.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.mapInArrow(_gathered(phrases), PARSE)


def _gathered(make):
    """The same rows in fewer, larger batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in make(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def _sorted_parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that occurred before, and (with their trigger) first ones to look into."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    trigger, phrase, check, doc, start, windows = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
    order = np.argsort(trigger, kind="stable")
    new = _starts(trigger[order])
    shared = order[np.repeat(np.diff(np.append(np.flatnonzero(new), len(new))) > 1, np.diff(np.append(np.flatnonzero(new), len(new))))]
    trigger, phrase, check, doc, start, windows = (c[shared] for c in (trigger, phrase, check, doc, start, windows))
    order = np.lexsort((start, doc, check, phrase, trigger))
    trigger, phrase, check, doc, start, windows = (c[order] for c in (trigger, phrase, check, doc, start, windows))
    if not len(trigger):
        return
    group, first = np.cumsum(_starts(trigger)) - 1, _starts(trigger, phrase, check)
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    before = (doc != doc[head]) | (start != start[head])  # a repeated row of a document is the same place
    open_ = first & (np.bincount(group, first)[group] > 1)
    for rows, known in ((before, True), (open_, False)):
        columns = [doc[rows], start[rows], windows[rows], trigger[rows], np.full(int(rows.sum()), known)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "windows", "trigger", "known"])


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For each suffix its rank by the first ``length`` (at least 8) bytes; equal ones share a rank."""
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    ranks, size = np.zeros(len(data) + length, np.uint64), 8
    for i in range(8):
        ranks = ranks << np.uint64(8) | padded[i : i + len(ranks)]
    ranks = np.unique(ranks, return_inverse=True)[1]
    while size < length:
        step = min(size, length - size)  # the second half may overlap the first
        pairs = (ranks[:-step].astype(np.uint64) << np.uint64(32)) | ranks[step:].astype(np.uint64)
        ranks, size = np.unique(pairs, return_inverse=True)[1], size + step
    return ranks[: len(data)]


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows in the dictionary's phrases that occur before in another phrase."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).sort_by("trigger").combine_chunks()
    # Equal windows have the same trigger, so a few triggers at a time are sorted on their own.
    trigger, sizes = table.column(0).to_numpy(), table.column(3).to_numpy() + WINDOW - 1
    new, part = _starts(trigger), np.cumsum(sizes, dtype=np.int64) // SORTED_BYTES
    firsts = np.flatnonzero(new)
    cuts = firsts[_starts(part[firsts])]
    for start, stop in zip(cuts, [*cuts[1:], table.num_rows]):
        yield _repeated_windows(table.slice(start, stop - start))


def _repeated_windows(table: pa.Table) -> pa.RecordBatch:
    doc, start, windows = (table.column(i).to_numpy() for i in (1, 2, 3))
    content = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint8)
    ranks = suffix_ranks(content, WINDOW)
    phrase = np.repeat(np.arange(len(doc)), windows)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.cumsum(windows + WINDOW - 1) - (windows + WINDOW - 1)
    rank, doc, at = ranks[begins[phrase] + within], doc[phrase], start[phrase] + within
    order = np.lexsort((at, doc, rank))
    rank, doc, at = rank[order], doc[order], at[order]
    first = _starts(rank)
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    again = (doc != doc[head]) | (at != at[head])
    doc, at = doc[again], at[again]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.flatnonzero(_starts(doc, at - np.arange(len(at))))
    counts = np.diff(np.append(new, len(at))).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(at[new]), pa.array(counts)], ["doc", "start", "windows"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases that are listed for each document."""
    names = [f.split()[0] for f in SUFFIXES.split(", ")]
    for batch in batches:
        for doc, text, phrases in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            if phrases.is_valid:
                data, listed = memoryview(_bytes(text)), phrases.values
                start, windows = listed.field("start"), listed.field("windows")
                cut = [bytes(data[s : s + n + WINDOW - 1]) for s, n in zip(start.to_pylist(), windows.to_pylist())]
                columns = [listed.field("trigger"), pa.array([doc] * len(cut), pa.int64()), start, windows, pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)


def removed_runs(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs (start, end) of the bytes that ranges of windows (start, count) cover."""
    runs: list[tuple[int, int]] = []
    for start, windows in sorted(ranges):
        end = start + windows + WINDOW - 1
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return runs


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its removed runs and the digest of the bytes that stay."""
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = memoryview(_bytes(text))
            ranges = [(r["start"], r["windows"]) for r in found.as_py() or []]
            runs, digest, at = removed_runs(ranges), hashlib.sha256(), 0
            for start, end in runs:
                digest.update(data[at:start])
                at = end
            digest.update(data[at:])
            rows.append((None if doc == _NO_ID else doc, len(data), [{"start": a, "end": b} for a, b in runs], digest.hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string())
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The bytes of every document (doc_id, text) that repeat an earlier string of 100 bytes.

    Earlier means a smaller doc_id, or an earlier start in the same document. Returns doc_id,
    n_bytes (UTF-8), removed (maximal runs of start and end) and kept_sha256 (of the bytes that
    stay). NULL and short texts lose nothing. A doc_id names one text: rows that repeat it count as
    the same place and don't remove each other. A NULL doc_id comes first. Other columns are
    ignored, and an empty table stays empty.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text")
    found = _parsed(keyed).repartition("trigger").mapInArrow(_sorted_parse, f"{RANGES}, trigger long, known boolean")
    found = write_table(found, f"{run_folder(spark, 'repeated-spans')}/phrases")

    # Both joins shuffle the same two columns, so Spark moves the texts once.
    open_ = found.filter("not known").groupBy("doc").agg(F.collect_list(F.struct("trigger", "start", "windows")).alias("phrases"))
    contents = keyed.join(open_, "doc", "left").mapInArrow(_contents, SUFFIXES)
    windows = contents.repartition("trigger").mapInArrow(_sorted_suffixes, RANGES)
    ranges = found.filter("known").select("doc", "start", "windows").unionByName(windows)
    ranges = ranges.groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    runs = "removed array<struct<start:long,end:long>>"
    return keyed.join(ranges, "doc", "left").mapInArrow(_kept, f"doc_id long, n_bytes long, {runs}, kept_sha256 string")
