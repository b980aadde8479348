"""Token ids, token files and packing on small texts that the tests make up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import cutting_stock, packing, token_files
from landfall.llm.tokens import TokenEncoder, encoder, vocabulary_path
from landfall.storage import run_folder

# Made-up texts: a NULL, an empty one, repeats, runs of white space, a special token's name.
TEXTS = [
    (3, "the cat sat on the mat, the cat."),
    (1, None),
    (2, ""),
    (3, "the cat sat on the mat, the cat."),
    (9, "a  b \n c <|endoftext|> \x1c漢字 " * 40),
    (None, "no id"),
    (4, "word " * 3000),
]


def _docs(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, start int, _row string")


LIBRARY = Tokenizer.from_file(vocabulary_path())


def _ids(text, end):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, end]


def test_joined_words_equal_whole_text():
    random.seed(5)
    parts = ["a", "Bc", " ", "  ", "\n", "\t", "!", "7", ",", ".", "é", "'s", " ", "\x1c", "<|endoftext|>", "漢", " b"]
    encode = encoder(vocabulary_path())
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == _ids(text, 0)[:-1], repr(text)


def test_special_token_names():
    text = "one <|endoftext|> two"
    as_token = np.frombuffer(TokenEncoder(vocabulary_path()).encode(text), "<u4")
    as_text = np.frombuffer(TokenEncoder(vocabulary_path(), names_as_text=True).encode(text), "<u4")
    special = LIBRARY.token_to_id("<|endoftext|>")
    assert special in as_token and special not in as_text


@pytest.mark.parametrize("top", [1, 200, 60_000, 2**31])
def test_codes_give_any_position(top):
    values = np.random.default_rng(2).integers(0, top, 3000)
    codes = token_files.DirectCodes.from_bytes(token_files.DirectCodes.encode(values).to_bytes())
    assert len(codes) == 3000
    assert [codes[i] for i in range(0, 3000, 37)] == values[::37].tolist()
    assert codes.read(511, 2050).tolist() == values[511:2050].tolist()


def test_token_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = run_folder(spark, "test-tokens")
    token_files.write_token_files(_docs(spark), path, vocabulary_path(), 2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    start = 0
    for row, (doc, text) in zip(got, sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = _ids(text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark):
    docs = _docs(spark, [])
    path = run_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, vocabulary_path(), 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(packing.cut_documents(docs, vocabulary_path(), 1, 64), 64).count() == 0


def test_every_token_is_packed_once(spark):
    rows = packing.pack(packing.cut_documents(_docs(spark), vocabulary_path(), 1, 64), 64).collect()
    full = {i: _ids(t, 1) for i, t in TEXTS}
    assert sum(r.length for r in rows) == sum(len(_ids(t, 1)) for _, t in TEXTS)
    for r in rows:
        part = np.array(full[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part), len(full[r.doc_id]))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_patterns_hold_every_piece_with_little_waste():
    demand = np.random.default_rng(3).integers(0, 60, 64)
    patterns = cutting_stock.plan(demand)
    assert (sum(p * c for p, c in patterns) >= demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in patterns)
    assert sum(c for _, c in patterns) <= 1.01 * least_sequences(demand) + 1


def least_sequences(demand):
    """A lower bound of the linear program: pieces of over half a sequence never share one.

    Those short enough to leave ``k`` tokens free take in pieces of at least ``k`` tokens; what
    doesn't fit there needs sequences of its own. Every ``k`` gives a bound.
    """
    size = len(demand)
    lengths = np.arange(1, size + 1)
    tokens, bounds = demand * lengths, []
    for k in range(size // 2 + 1):
        full, open_, small = lengths > size - k, (lengths > size / 2) & (lengths <= size - k), (lengths >= k) & (lengths <= size / 2)
        free = demand[open_].sum() * size - tokens[open_].sum()
        bounds.append(demand[full | open_].sum() + max(0, -(-int(tokens[small].sum() - free) // size)))
    return max(bounds)
