"""Phrases whose words occur together more often than apart, counted by prefix-free parsing.

A text is its words, with a separator where punctuation or a line break ends a piece. Certain
strings of three tokens are triggers, which their own hash decides. The text is cut into chunks that
start with a trigger and end with the next one, so neighbours share a trigger and equal passages
give equal chunks. The distinct chunks are the dictionary, and how often each occurs is the parse's
frequencies. A phrase of at most four words counts in the chunk in which it starts before the last
trigger: there it is whole, and no other chunk counts it again.

Phrases are counted inside the dictionary, weighted by the frequencies: first words, then pairs of
frequent words, then longer phrases made of frequent pairs. The frequent ones reach the tasks as a
bitmap of fixed size. It may let rare phrases through, which only costs time, as the exact counts
decide; it never hides a frequent one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.dart_minhash import mix
from landfall.storage import run_folder, write_table

LONGEST = 4  # words of a phrase
TRIGGER = LONGEST - 1  # tokens of a trigger
CHUNK_TOKENS = 64  # between triggers, on average
BLOCK_BYTES = 16_000_000  # text that a task works on at once
BATCH_ROWS = 50_000  # phrases that are written out at once
BITMAP_CELLS = 1 << 25
UNKNOWN = "und"

_END = b"."  # marks the end of a piece; no word holds it
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", _END * 10 + b" ")
_EDGE = b" ".join([_END] * TRIGGER)


def _tokens(data: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The tokens of text in which a space follows every token, and where each begins and the text ends."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    starts = np.concatenate([[0], ends])
    buffers = [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers).dictionary_encode(), starts


def _normal(text: pa.Scalar) -> bytes:
    """The text's tokens with single spaces; only A to Z are lower-cased."""
    raw = text.as_buffer().to_pybytes() if text.is_valid else b""
    return b" ".join(raw.lower().translate(_MARKS).replace(_END, b" . ").split())


def _blocks(items: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """The items, whose second entry is a text, in lists of about ``size`` bytes."""
    held, total = [], 0
    for item in items:
        held.append(item)
        total += len(item[1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def cut_chunks(langs: list[str], texts: list[bytes]) -> tuple[list[str], list[bytes]]:
    """The chunks of normalised texts, each with its text's language."""
    data = b" ".join([_EDGE, *[b" ".join([t, _EDGE]) if t else _EDGE for t in texts], b""])
    tokens, starts = _tokens(data)
    ids = tokens.indices.to_numpy()
    words = [w.as_py() for w in tokens.dictionary]
    hashes = np.array([zlib.crc32(w) for w in words], np.uint64)[ids]
    mixed = np.zeros(len(ids) - TRIGGER + 1, np.uint64)
    for i in range(TRIGGER):
        mixed = mix(mixed + hashes[i : i + len(mixed)])
    # The last separators of a run always are a trigger, so every text begins and ends with one.
    end = ids == ids[0]
    run = end[:-2] & end[1:-1] & end[2:]
    run[:-1] &= ~end[TRIGGER:]
    triggers = np.flatnonzero(run | (mixed % np.uint64(CHUNK_TOKENS) == 0))
    first, last = triggers[:-1], triggers[1:] + TRIGGER
    sizes = np.array([len(t) + 1 if t else 0 for t in texts]) + len(_EDGE) + 1
    owner = np.searchsorted(len(_EDGE) + 1 + np.cumsum(sizes), starts[first + TRIGGER], side="right")
    chunks = [data[a : b - 1] for a, b in zip(starts[first].tolist(), starts[last].tolist())]
    return [langs[i] for i in owner.tolist()], chunks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = ((lang, _normal(text)) for b in batches for lang, text in zip(b.column(0).to_pylist(), b.column(1)))
    for block in _blocks(texts, BLOCK_BYTES):
        langs, chunks = cut_chunks(*map(list, zip(*block)))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())], ["lang", "chunk"])


def dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts per language, with how often each occurs."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(_parse, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times"))


class _Block:
    """Phrases of some chunks: at each level, the number of the phrase that starts at a token."""

    def __init__(self, langs: list[str], chunks: list[bytes], times: np.ndarray):
        data = b" ".join([*chunks, b""])
        tokens, starts = _tokens(data)
        self.ids, self.words = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
        stops = np.searchsorted(starts, np.cumsum([len(c) + 1 for c in chunks]))
        sizes = np.diff(stops, prepend=0)
        self.times = np.repeat(times, sizes)
        for i in range(1, TRIGGER + 1):
            self.times[stops - i] = 0  # the next chunk counts what starts in the last trigger
        names, codes = np.unique(np.array(langs, object), return_inverse=True)
        self.langs, self.of_lang = pa.array(names, pa.string()), np.repeat(codes, sizes)
        self.text_end = pc.equal(self.words, pa.scalar(_END + b" ", pa.binary())).to_numpy(zero_copy_only=False)

    def level(self, before: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases of ``size`` words: (number at each token or -1, first token, count).

        ``before`` gives the phrases one word shorter, with -1 for those not to be continued. Phrases
        that only start in a last trigger have the count 0.
        """
        n = max(len(self.ids) - size + 1, 0)
        last = self.ids[size - 1 :]
        head = self.of_lang if before is None else before[:n]
        open_ = np.flatnonzero((head >= 0) & ~self.text_end[last])
        found, first, which = np.unique(head[open_] * len(self.words) + last[open_], return_index=True, return_inverse=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, which, self.times[open_])
        numbers = np.full(n, -1)
        numbers[open_] = which
        return numbers, open_[first], counts

    def rows(self, first: np.ndarray, counts: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        """Phrases by their first token, as rows of language, phrase and count.

        The texts of all phrases together are many times the block's, so they are made batch by batch.
        """
        for at in range(0, len(first), BATCH_ROWS):
            own = first[at : at + BATCH_ROWS]
            words = [self.words.take(pa.array(self.ids[own + i])) for i in range(size)]
            phrases = pc.binary_slice(pc.binary_join_element_wise(*words, b""), 0, -1)  # without the last space
            columns = [self.langs.take(pa.array(self.of_lang[own])), phrases, pa.array(counts[at : at + BATCH_ROWS])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _cells(rows: pa.RecordBatch) -> np.ndarray:
    """The bitmap's cell for each phrase of a language."""
    keys = pc.binary_join_element_wise(*[rows.column(i).cast(pa.binary()) for i in range(2)], b"\n").to_pylist()
    return np.fromiter(map(zlib.crc32, keys), np.int64, len(keys)) % BITMAP_CELLS


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for every cell that holds a phrase; its size does not depend on the table's."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_cells(batch) + 1)], ["cell"])

    found = phrases.select("lang", "phrase").mapInArrow(cells, "cell long")
    parts = found.groupBy(F.bitmap_bucket_number("cell").alias("part"))
    bits = np.zeros(BITMAP_CELLS // 8, np.uint8)
    for part, content in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell"))).collect():
        bits[(part - 1) * len(content) : part * len(content)] = np.frombuffer(content, np.uint8)
    return bits


def _counted(chunks: DataFrame, sizes: range, frequent: dict[int, np.ndarray]) -> DataFrame:
    """How often phrases of the given sizes occur, but for those that hold a rare phrase.

    ``frequent`` has the bitmap of the frequent phrases by their number of words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))
        for held in _blocks(rows, BLOCK_BYTES):
            langs, texts, times = zip(*held)
            block = _Block(list(langs), list(texts), np.array(times, np.int64))
            numbers, allowed, known = None, None, 0
            for size in range(1, sizes.stop):
                if allowed is not None:  # the phrase's last words must be frequent too
                    tail = allowed[size - known :]
                    numbers = np.where(tail, numbers[: len(tail)], -1)
                numbers, first, counts = block.level(numbers, size)
                if size in sizes:
                    own = counts > 0
                    yield from block.rows(first[own], counts[own], size)
                if size in frequent:
                    cells = np.concatenate([np.zeros(0, np.int64), *map(_cells, block.rows(first, counts, size))])
                    fits = (frequent[size][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
                    allowed, known = np.append(fits, False)[numbers], size
                    numbers = np.where(allowed, numbers, -1)

    counted = chunks.select("lang", "chunk", "times").mapInArrow(count, "lang string, phrase binary, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("phrase", F.col("phrase").cast("string"))


def _joined(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """Every frequent phrase of two or more words, with the counts at its weakest cut.

    Takes (lang, phrase, n) with all parts of each phrase. Adds a, l, r and score: twice a million
    times a over l + r, rounded down. The lowest score counts, and of equal ones the earliest cut.
    """
    words = F.split("phrase", " ")
    cuts = frequent.filter(F.size(words) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), 1, F.col("k")).alias("left"), _joined(F.col("words"), F.col("k") + 1, F.size("words")).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", side])
    # The product may need more than 64 bits, so it is a decimal.
    score = F.expr("cast(2000000BD * cast(a as decimal(20)) div (cast(l as decimal(20)) + r) as bigint)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(candidates: DataFrame, share: int) -> DataFrame:
    """Phrases that occur in ``share`` percent of cases or more inside one longer candidate."""
    words = F.split("phrase", " ")
    size = F.size(words)
    longer = candidates.filter(size > 2).select("lang", words.alias("words"), F.col("a").alias("longer"))
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: _joined(F.col("words"), at, n)),
        )
    )
    most = longer.select("lang", "longer", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    both = candidates.select("lang", "phrase", "a").join(most, ["lang", "phrase"])
    return both.filter(F.expr(f"100BD * longer >= {share}BD * a")).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language in documents (text, lang).

    Words are what spaces and tabs separate, with A to Z lower-cased; phrases don't cross
    punctuation or line breaks. A phrase must occur ``least`` times, overlaps included, and is left
    out when ``share`` percent of its occurrences lie inside one longer phrase. Returns lang, rank,
    phrase, a (occurrences), l and r (those of its parts at the weakest cut), n (words of the
    language) and score; ties go to the more frequent phrase, then by the phrase's bytes.

    NULL texts are empty and a NULL language is ``und``. Repeated rows count each time; other
    columns are ignored. An empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    chunks = write_table(dictionary(docs), f"{folder}/dictionary")
    words = write_table(_counted(chunks, range(1, 2), {}), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    enough = F.col("n") >= least
    words = words.filter(enough)
    frequent = {1: _bitmap(words)}
    pairs = write_table(_counted(chunks, range(2, 3), frequent).filter(enough), f"{folder}/pairs")
    frequent[2] = _bitmap(pairs)
    longer = write_table(_counted(chunks, range(3, LONGEST + 1), frequent).filter(enough), f"{folder}/longer")
    candidates = write_table(scored(words.unionByName(pairs).unionByName(longer)), f"{folder}/scored")
    kept = candidates.join(_absorbed(candidates, share), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    ranked = best.join(totals.withColumnRenamed("total", "n"), "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
