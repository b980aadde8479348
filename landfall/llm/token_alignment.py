"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes. Tokens whose bytes overlap are linked, and the places where both
end a token cut a text into groups. For every linked pair of ids the corpus is asked how many
documents hold it, which tells the usual counterparts of a token from chance ones.

The first pass aligns all documents, and each task counts its own pairs. The distinct pairs get a
minimal perfect hash; the tasks' counts become dense vectors in the order of its slots, which are
added up in a tree. The second pass aligns the documents again and looks the counts up. A slot holds
its pair, so a lookup never trusts the hash. The number of pairs depends on the vocabularies, not on
the corpus; if they are more than a task should hold, they are divided by the first token, and the
second pass takes one division after the other.

Neither tokenizer joins characters across a single space between words, so a task aligns each
distinct word once and puts texts together from them.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.dart_minhash import mix
from landfall.llm.exact_duplicates import perfect_hash, slots
from landfall.llm.tokens import TokenEncoder
from landfall.storage import run_folder, write_table

PIECES_FILE = "piece_bpe_32k.model"
INDEX_PAIRS = 4_000_000  # pairs of one division, on average: 16 bytes each in every task
REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 2_000_000
BLOCK_CHARACTERS = 4_000_000
LONG_WORD = 100_000  # characters; such words are encoded on their own
FAN = 16  # vectors that a task of the tree adds up
_FIRST = 1 << 32  # a pair is the first id times this, plus the second

# How the first vocabulary splits a text before it joins characters: the usual byte-level pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD = re.compile(r" (?:(?<=\s )|\s|\Z)")  # a space beside white space, or at the end
_WORD = re.compile(r"(?<=\S)(?= \S)")


def pieces_path(folder: str | None = None) -> str:
    """The second vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


class Aligner:
    """Aligns texts word by word and remembers the words.

    ``pairs`` numbers the linked pairs met so far.
    """

    def __init__(self, vocabulary: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        encoder = TokenEncoder(vocabulary, names_as_text=True)
        self.first, self.second = encoder.tokenizer, SentencePieceProcessor(model_file=pieces)
        byte_of = {ord(name): byte for byte, name in encoder.byte_names.items()}
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        first = [name.translate(byte_of).encode("latin-1", "replace") for name in names]
        special = self.first.get_added_tokens_decoder()
        ranks = {token: i for i, token in enumerate(first) if i not in special}
        # The same vocabulary in a library that encodes many words at once much faster.
        self.fast = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        second = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
            for i in range(self.second.get_piece_size())
            for name in [self.second.id_to_piece(i)]
        ]
        self.tokens = [pa.array(tokens, pa.binary()) for tokens in (first, second)]
        self.lengths = [np.array(list(map(len, tokens))) for tokens in (first, second)]
        # Each id as text, followed by a comma or by what ends its part of a group.
        self.names = pa.array([f"{i}{mark}" for tokens, end in ((first, "|"), (second, ";")) for i in range(len(tokens)) for mark in ("," + end)])
        self.clear()

    def clear(self) -> None:
        self.words, self.pairs = Numbering(), Numbering()
        self.groups: list[bytes] = []  # of each word, as text
        self.sizes = np.zeros((0, 4), np.int64)  # first tokens, second tokens, groups, links; -1 if the bytes differ
        self.starts, self.links = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def full(self) -> bool:
        return len(self.words) > REMEMBERED_WORDS or len(self.pairs) > REMEMBERED_PAIRS

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The number of each word in each text; none for texts that have no tokens."""
        found = []
        for text in texts:
            if not text:
                words = []
            elif text[0] == " " or _ODD.search(text):
                words = [word[1:] for word in _WORD.split(" " + text)]
            else:
                words = text.split(" ")
            found.append(self.words.of(words))
        while len(self.groups) < len(self.words):
            self._learn(list(islice(self.words, len(self.groups), len(self.groups) + 50_000)))
        return [n if (self.sizes[n, 0] >= 0).all() else n[:0] for n in found]

    def _first_ids(self, words: list[str], raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in the first vocabulary, and how many each has."""
        plain = np.array([0 < len(word) < LONG_WORD and not word[0].isspace() and not word[-1].isspace() for word in words])
        together = self.fast.encode_ordinary(" " + " ".join([word for word, fit in zip(words, plain) if fit])) if plain.any() else []
        together = np.array(together, np.int64)
        ends = np.cumsum(self.lengths[0][together])
        stops = np.searchsorted(ends, np.cumsum([len(text) for text, fit in zip(raw, plain) if fit]), side="right")
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(stops, prepend=0)
        others = np.flatnonzero(~plain)
        alone = [self.first.encode(" " + words[i], add_special_tokens=False).ids for i in others]
        counts[others] = list(map(len, alone))
        ids, of_plain = np.zeros(counts.sum(), np.int64), np.repeat(plain, counts)
        ids[of_plain] = together
        ids[~of_plain] = np.fromiter(chain.from_iterable(alone), np.int64)
        return ids, counts

    def _same_bytes(self, side: int, ids: np.ndarray, counts: np.ndarray, raw: list[bytes]) -> np.ndarray:
        """Whether the tokens of each word spell it."""
        spelled = self.tokens[side].take(pa.array(ids)).buffers()[2]
        spelled = spelled.to_pybytes() if spelled else b""
        stops = np.append(0, np.cumsum(self.lengths[side][ids]))[np.cumsum(counts)].tolist()
        return np.array([spelled[i:j] == text for i, j, text in zip([0, *stops], stops, raw)])

    def _learn(self, words: list[str]) -> None:
        raw = [b" " + word.encode("utf-8", "surrogatepass") for word in words]
        second = self.second.encode(words, num_threads=1)
        b, b_counts = np.fromiter(chain.from_iterable(second), np.int64), np.array(list(map(len, second)))
        a, a_counts = self._first_ids(words, raw)
        same = self._same_bytes(0, a, a_counts, raw) & self._same_bytes(1, b, b_counts, raw)
        a, b = a[np.repeat(same, a_counts)], b[np.repeat(same, b_counts)]
        a_counts, b_counts = a_counts[same], b_counts[same]

        # The words stand one after the other, so one merge of all token ends aligns them.
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        word_ends = np.cumsum(np.array(list(map(len, raw)))[same])
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(ends, prepend=-1) == 0
        cuts, shared = ends[~again], ends[again]
        keys = pa.array(a[np.searchsorted(a_ends, cuts)] * _FIRST + b[np.searchsorted(b_ends, cuts)]).dictionary_encode()
        links = self.pairs.of(keys.dictionary.to_pylist()).astype(np.int32)[keys.indices.to_numpy()]
        group_stops, link_stops = (np.searchsorted(ends, word_ends, side="right") for ends in (shared, cuts))

        sizes = np.full((len(words), 4), -1)
        sizes[same] = np.stack([a_counts, b_counts, np.diff(group_stops, prepend=0), np.diff(link_stops, prepend=0)], axis=1)
        starts = np.zeros(len(words), np.int64)
        starts[same] = np.append(0, link_stops)[:-1] + len(self.links)
        groups = np.full(len(words), b"", object)
        groups[same] = self._group_texts(a, b, *(np.searchsorted(ends, shared, side="right") for ends in (a_ends, b_ends)), a_counts + b_counts)
        self.groups += groups.tolist()
        self.sizes, self.starts = np.concatenate([self.sizes, sizes]), np.concatenate([self.starts, starts])
        self.links = np.concatenate([self.links, links])

    def _group_texts(self, a: np.ndarray, b: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The groups of each word as ``a1,a2|b1;a3|b2``, from where each group's tokens stop."""
        codes = np.zeros(len(a) + len(b), np.int64)
        a_sizes, b_sizes = np.diff(a_stops, prepend=0), np.diff(b_stops, prepend=0)
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_stops - 1] = b_last[b_stops - 1] = 1
        codes[np.arange(len(a)) + np.repeat(b_stops - b_sizes, a_sizes)] = 2 * a + a_last
        codes[np.arange(len(b)) + np.repeat(a_stops, b_sizes)] = 2 * (len(self.lengths[0]) + b) + b_last
        names = self.names.take(pa.array(codes))
        if not len(names):
            return []
        _, places, text = names.buffers()
        text, stops = text.to_pybytes(), np.frombuffer(places, np.int32)[np.cumsum(counts)].tolist()
        return [text[i : j - 1] for i, j in zip([0, *stops], stops)]

    def links_of(self, numbers: np.ndarray) -> np.ndarray:
        """The pair number of every link of a text, given the numbers of its words."""
        return self.links[_spread(self.starts[numbers], self.sizes[numbers, 3])]


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(vocabulary, pieces)


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The batches cut into blocks of limited text, each with its texts."""
    for batch in batches:
        sizes = np.cumsum([len(text.as_buffer()) if text.is_valid else 0 for text in batch.column(column)]) // BLOCK_CHARACTERS
        stops = [*np.flatnonzero(np.diff(sizes)) + 1, batch.num_rows] if batch.num_rows else []
        for start, stop in zip([0, *stops], stops):
            part = batch.slice(start, stop - start)
            yield part, part.column(column).to_pylist()


def _counted(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """For each task, its linked pairs and the number of its documents that hold them, as arrays."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = aligner(*files), np.zeros(0, np.int64)

        def counts() -> pa.RecordBatch:
            held = np.flatnonzero(total)
            pairs = np.fromiter(known.pairs, np.int64, len(known.pairs))[held]
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (pairs, total[held])], ["pairs", "docs"])

        for _, texts in _blocks(batches, 0):
            if known.full():
                yield counts()
                known.clear()
                total = np.zeros(0, np.int64)
            numbers = known.numbers(texts)
            total = np.pad(total, (0, len(known.pairs) - len(total)))
            last = np.zeros(len(total), np.int64)
            for links in map(known.links_of, numbers):
                order = np.arange(len(links))
                last[links] = order
                total[links[last[links] == order]] += 1  # each pair once
        yield counts()

    return docs.select("text").mapInArrow(count, "pairs binary, docs binary")


def _hashed(pairs: np.ndarray) -> np.ndarray:
    keys = pairs.astype(np.uint64)
    return np.stack([keys, mix(keys), mix(~keys), keys], axis=1)


@dataclass
class PairIndex:
    """A minimal perfect hash of pairs, with the pair of each slot and, once known, its count."""

    sizes: list[int]
    bits: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray | None = None

    @staticmethod
    def of(pairs: np.ndarray) -> PairIndex:
        sizes, bits = perfect_hash(_hashed(pairs))
        return PairIndex(sizes, bits, pairs[np.argsort(slots(_hashed(pairs), sizes, bits))])

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The slot of each pair; -1 for one that the index lacks."""
        if not len(self.pairs):
            return np.full(len(pairs), -1)
        found = slots(_hashed(pairs), self.sizes, self.bits)
        return np.where((found >= 0) & (self.pairs[found] == pairs), found, -1)


def _division(divisions: int):
    """Which division a pair is in, by its first token, so that a token's pairs stay together."""
    return F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(divisions))


def _distinct(partial: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(pairs, np.int64))], ["pair"])

    return partial.select("pairs").mapInArrow(unpack, "pair long").distinct()


def _summed(partial: DataFrame, rows: int, index: PairIndex) -> np.ndarray:
    """The pairs' counts over all tasks: dense vectors by slot, added up ``FAN`` at a time."""

    def total(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros(len(index.pairs), np.int64)
        for vector in vectors:
            summed += vector
        yield pa.RecordBatch.from_arrays([pa.array([summed.tobytes()], pa.binary())], ["vector"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dense(pairs: bytes, docs: bytes) -> np.ndarray:
            slot, vector = index.find(np.frombuffer(pairs, np.int64)), np.zeros(len(index.pairs), np.int64)
            vector[slot[slot >= 0]] = np.frombuffer(docs, np.int64)[slot >= 0]
            return vector

        return total(dense(*row) for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(v, np.int64) for b in batches for v in b.column(0).to_pylist())

    parts = -(-rows // FAN)
    vectors = partial.select("pairs", "docs").repartition(parts).mapInArrow(leaves, "vector binary")
    while parts > 1:
        parts = -(-parts // FAN)
        vectors = vectors.repartition(parts).mapInArrow(branch, "vector binary")
    return np.frombuffer(vectors.first()[0], np.int64)


_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _looked_up(docs: DataFrame, index: PairIndex, files: tuple[str, str]) -> DataFrame:
    """Align documents (doc_id, text, n_best, count_sum) and add what the index's pairs contribute."""
    schema = f"doc_id long, text string, {_COLUMNS}"
    names = [column.split()[0] for column in schema.split(", ")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, of_pair = index.pairs >> 32, np.append(index.counts, 0)
        highest = np.zeros(first.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, first, index.counts)
        best = np.append(index.counts == highest[first], False)
        known, slot = aligner(*files), np.zeros(0, np.int64)
        for batch, texts in _blocks(batches, 1):
            if known.full():
                known.clear()
                slot = slot[:0]
            numbers = known.numbers(texts)
            new = np.fromiter(islice(known.pairs, len(slot), None), np.int64)
            slot = np.concatenate([slot, index.find(new)])
            counts, highs = of_pair[slot], best[slot]  # -1 is the last entry, for pairs of other divisions
            rows = []
            for words in numbers:
                links = known.links_of(words)
                groups = b";".join([known.groups[i] for i in words.tolist()])
                digest = hashlib.sha256(groups).hexdigest() if groups else ""
                rows.append((*known.sizes[words].sum(axis=0).tolist(), int(highs[links].sum()), int(counts[links].sum()), digest))
            columns = [pa.array(c, pa.string() if i == 6 else pa.int64()) for i, c in enumerate(zip(*rows))]
            for i, earlier in ((4, 2), (5, 3)):
                columns[i] = pc.add(columns[i], batch.column(earlier))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return docs.select("doc_id", "text", "n_best", "count_sum").mapInArrow(look_up, schema)


def align(docs: DataFrame, vocabulary: str, pieces: str, index_pairs: int = INDEX_PAIRS) -> DataFrame:
    """Compare how two tokenizers cut every document (doc_id, text).

    ``vocabulary`` is a byte-level file of the tokenizers library, which gets a space and the text;
    ``pieces`` is a sentencepiece model, which adds that space itself. Returns doc_id, n_a and n_b
    (tokens of each), n_groups, n_links, n_best (links whose pair is in as many documents as any pair
    of its first token), count_sum (the number of documents that hold the pair, over all links) and
    groups_sha256 (the groups' ids as ``a1,a2|b1;a3|b2``).

    A NULL or empty text, or one whose bytes a tokenizer doesn't keep, has no tokens: zeros and an
    empty digest. Repeated rows count as documents of their own. Other columns are ignored, and an
    empty table stays empty.
    """
    files = (vocabulary, pieces)
    folder = run_folder(docs.sparkSession, "token-alignment")
    partial = write_table(_counted(docs, files), f"{folder}/partial")
    pairs = write_table(_distinct(partial), f"{folder}/pairs")
    rows, divisions = partial.count(), pairs.count() // index_pairs + 1
    found = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for division in range(divisions):
        own = pairs.filter(_division(divisions) == division).toPandas()["pair"].to_numpy(np.int64)
        index = PairIndex.of(np.sort(own))
        index.counts = _summed(partial, rows, index) if rows else np.zeros(0, np.int64)
        found = _looked_up(found, index, files)
    return found.drop("text")
