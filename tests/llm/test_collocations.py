"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from landfall.llm import collocations


def brute_force(rows, least, share, top):
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < share * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


def test_phrases_equal_a_plain_count(spark, small_folder):
    table = pq.read_table(f"{small_folder}/documents.parquet").to_pylist()
    rows = [(r["text"], r["lang"]) for r in table]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, n int")
    found = collocations.collocations(docs, least=4, share=80, top=300)
    want = brute_force(rows, 4, 80, 300)
    assert len(want) > 300
    assert {tuple(r) for r in found.collect()} == want


def test_phrases_of_odd_texts(spark):
    loop = "a b " * 3000  # long, and without any other word to start a chunk
    rows = [(loop, "x"), (loop, "x"), (None, "x"), ("", None), ("É b\tÉ B. é b!! ... ,", None), ("a b\x0bc d\x0ca b", "x"), ("...", "y"), ("b", None), ("b", "und"), (". a b", "x")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for least, share in ((1, 80), (2, 101)):
        assert {tuple(r) for r in collocations.collocations(docs, least, share).collect()} == brute_force(rows, least, share, 2000)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    huge = 9 * 10**18
    rows = [("x", "a", huge), ("x", "b", huge - 1), ("x", "a b", huge - 7)]
    (row,) = collocations.scored(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert (row.l, row.r, row.score) == (huge, huge - 1, 2_000_000 * (huge - 7) // (2 * huge - 1))


def test_phrases_are_written_in_small_batches():
    names = [b"w%d" % i for i in range(collocations.BATCH_ROWS * 2 + 10)]
    block = collocations._Block(["x"], [b" ".join([*names, *[b"."] * collocations.TRIGGER])], np.array([7]))
    _, first, counts = block.level(None, 1)
    batches = list(block.rows(first, counts, 1))
    assert len(batches) == 3 and max(b.num_rows for b in batches) == collocations.BATCH_ROWS
    assert {p for b in batches for p in b.column(1).to_pylist()} == set(names)
    assert all(n == 7 for b in batches for n in b.column(2).to_pylist())
