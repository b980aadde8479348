"""Token alignment against a plain comparison of whole encoded texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.llm import token_alignment
from landfall.llm.tokens import vocabulary_path

# Made-up texts with white space, special tokens' names and characters that a tokenizer may not keep.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b c", "a\n b", "a\n\n  b", "a \n b", "a\t\tb \n", "x\n \ny", "\n", " \n ",
    "it's <|endoftext|> <s> </s> <0x41> <unk>", "x▁y z", "▁", "日本語 テキスト é́ﬁ① 👩‍👩‍👧", "a\x00b \x1c c\x85 d　 e\xa0 f", "word. word, (word) word's", "1234 56 7 8.9",
    "ab " * 5000, "x" * 3000,
]


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=token_alignment.pieces_path())
    first.encode_special_tokens = True

    def ends(sizes):
        return np.cumsum([0, *sizes]).tolist()

    aligned = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        encoded = first.encode(" " + text, add_special_tokens=False) if text else None
        a, b = (encoded.ids, second.encode(text)) if text else ([], [])
        a_sizes = [len(first.id_to_token(i)) for i in a]  # a character for each byte
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or sum(a_sizes) != len(raw) or b"".join(b_bytes) != raw:
            aligned.append(([], [], [], ""))
            continue
        a_ends, b_ends = ends(a_sizes), ends(map(len, b_bytes))
        links, j = [], 0
        for i in range(len(a)):
            while b_ends[j + 1] <= a_ends[i]:
                j += 1
            k = j
            while k < len(b) and b_ends[k] < a_ends[i + 1]:
                links.append((a[i], b[k]))
                k += 1
        shared = sorted(set(a_ends) & set(b_ends))
        at_a, at_b = [a_ends.index(e) for e in shared], [b_ends.index(e) for e in shared]
        groups = [
            ",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:m])) for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:])
        ]
        aligned.append((a, b, links, ";".join(groups)))
    count = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    return [
        (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, links, groups in aligned
    ]


@pytest.mark.parametrize("index_pairs", [token_alignment.INDEX_PAIRS, 3000])
def test_alignment_equals_whole_texts(spark, small_folder, index_pairs):
    texts = [*ODD, *pq.read_table(f"{small_folder}/documents.parquet").column("text").to_pylist()]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, n_a string").repartition(40)
    found = token_alignment.align(docs, vocabulary_path(), token_alignment.pieces_path(), index_pairs).collect()
    want = brute_force(texts)
    wrong = [(texts[r.doc_id], tuple(r)[1:], want[r.doc_id]) for r in found if tuple(r)[1:] != want[r.doc_id]]
    assert len(found) == len(texts) and not wrong


def test_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, vocabulary_path(), token_alignment.pieces_path()).count() == 0


def test_perfect_hash_finds_only_its_pairs():
    pairs = np.unique(np.random.default_rng(4).integers(0, 2**47, 5000))
    index = token_alignment.PairIndex.of(pairs[::2])
    found = index.find(pairs)
    assert sorted(found[::2]) == list(range(len(pairs[::2]))) and (found[1::2] == -1).all()
