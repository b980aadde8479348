"""Document operators against brute force on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import exact_duplicates, language, mixing, near_duplicates, repeated_spans
from landfall.llm.dart_minhash import likeness, normal, occurrences, shingles, signature

SCHEMA = "doc_id long, text string, source string, lang string, keep_id string"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edited copies, shared passages, NULLs, empty and repeated rows."""
    rng = random.Random(4)
    texts = [" ".join(_words(rng, rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\n  "), texts[5] + " extra", None, "", "short", "é" * 150, "ab" * 400]
    passage = " ".join(_words(rng, 60))
    texts += [f"{' '.join(_words(rng, 9))} {passage} {' '.join(_words(rng, 9))}" for _ in range(5)]
    made = [(i, t, [None, "a", "b"][i % 3], "x", "clash") for i, t in enumerate(texts)]
    return made + [made[0], (None, "no id here", "a", None, None)]


def test_exact_duplicates(spark, rows):
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    want = sorted(
        (str(doc), str(keep := min((d for d in docs if d is not None), default=None)), len(docs), doc == keep)
        for docs in groups.values()
        for doc in docs
    )
    got = exact_duplicates.mark_all(spark.createDataFrame(rows, SCHEMA)).drop("digest").collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == want


def test_perfect_hash_gives_each_digest_a_slot():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    sizes, bits = exact_duplicates.perfect_hash(words)
    assert sorted(exact_duplicates.slots(words, sizes, bits)) == list(range(5000))


def test_repeated_spans(spark, rows):
    seen, want = set(), {}
    for doc, text, *_ in sorted(rows[:-2]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[doc] = (len(data), sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    found = repeated_spans.repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: (r.n_bytes, sum(x.end - x.start for x in r.removed), r.kept_sha256) for r in found}
    assert got.pop(None)[1] == 0
    assert got == want


def test_suffix_ranks_follow_the_bytes():
    data = np.random.default_rng(3).integers(97, 99, 300).astype(np.uint8)
    ranks = repeated_spans.suffix_ranks(data, 20)
    parts = [data[i : i + 20].tobytes() for i in range(281)]
    assert [sorted(set(parts)).index(p) for p in parts] == np.unique(ranks[:281], return_inverse=True)[1].tolist()


def test_signatures_agree_as_often_as_texts_are_alike():
    rng = random.Random(9)
    words = _words(rng, 600)
    first, second = (occurrences(shingles(normal(" ".join(w)))) for w in (words, words[:450] + _words(rng, 150)))
    agree = (signature(first, 2048) == signature(second, 2048)).mean()
    assert abs(agree - likeness(first, second)) < 0.05


def test_near_duplicates(spark):
    rng = random.Random(2)
    rows, origin = [(900, None), (901, ""), (902, "two words"), (903, "two words")], {900: 900, 901: 900, 902: 902, 903: 902}
    for i in range(30):  # made-up texts and copies of them with a word changed
        words = _words(rng, 120)
        for copy in range(i % 4 + 1):
            changed = list(words)
            changed[10 * copy + 5] = "edited"
            rows.append((10 * i + copy, " ".join(changed)))
            origin[10 * i + copy] = 10 * i
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == origin


def test_near_duplicates_read_long_texts_in_small_batches(spark):
    def number(batches):
        for n, batch in enumerate(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([str(n)] * batch.num_rows)], ["doc_id", "text"])

    wide = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    docs = wide.mapInArrow(number, "doc_id long, text string")  # texts are equal within a batch
    assert near_duplicates.near_duplicate_classes(docs).agg(F.max("class_size")).first()[0] < 500
    assert docs.groupBy("text").count().count() == 1


def test_near_duplicates_within_a_template(spark):
    rng = random.Random(5)
    template, rows = _words(rng, 150), []
    for i in range(400):  # made-up pairs: 0.83 alike, and 0.68 like all others
        shared = template + _words(rng, 17)
        rows += [(2 * i + n, " ".join(shared + _words(rng, 17))) for n in range(2)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {doc: doc - doc % 2 for doc, _ in rows}


def test_mixture_meets_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix(docs, mixing.cycled_weights(docs), piece_words=1)
    assert mix.count() == len(rows)
    assert mix.filter("taken > 3 * size or taken < 0").isEmpty()
    sums = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert {r.source for r in sums} == {None, "a", "b"}
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r["size"] for r in sums)
    assert abs(sum(r.taken for r in sums) - sum(r["size"] for r in sums)) <= 3
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix(docs.repartition(5), mixing.cycled_weights(docs), piece_words=1).collect()))


def test_mixture_serves_the_earliest_finish_times(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix(docs, mixing.cycled_weights(docs), share=0.6, piece_words=10**6).collect()
    weights = {"a": 5, "b": 2, None: 1}
    queue = []  # whole documents, each source offered three times
    for number, r in enumerate(mix):
        queue += [(r.finish + turn * r.source_size / weights[r.source], number, r["size"]) for turn in range(3) if r["size"]]
    left, taken = round(0.6 * sum(r["size"] for r in mix)), [0] * len(mix)
    for _, number, size in sorted(queue):
        taken[number] += min(size, left)
        left -= min(size, left)
    assert [r.taken for r in mix] == taken


def test_arrivals_take_the_winner_that_the_index_names(spark):
    # Made-up texts; the history's copies have higher ids than those that arrive.
    history = spark.createDataFrame([(50, "a b"), (51, "a  b"), (52, "c")], "doc_id long, text string")
    arrivals = spark.createDataFrame([(1, "a\tb"), (2, "new"), (3, "new"), (4, "a b")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.mark_duplicates(history, arrivals).collect()}
    assert found == {
        50: (50, 4, True), 51: (50, 4, False), 52: (52, 1, True),
        1: (50, 4, False), 2: (2, 2, True), 3: (2, 2, False), 4: (50, 4, False),
    }


def test_language_on_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"one": "abcdefg", "two": "efghijk", "three": "ßäöüabc"}  # made-up languages
    rows = [(" ".join(_words(rng, 30, letters[name])), name) for name in letters for _ in range(60)]
    model = language.train(spark.createDataFrame([*rows, (None, "one"), ("42", "two"), ("abc", None)], "text string, lang string"))
    tests = [(" ".join(_words(rng, 30, letters[name])), name, "x") for name in letters for _ in range(20)]
    found = language.identify(spark.createDataFrame(tests, "text string, lang string, score string"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 57
    assert model.predict("12 !") == model.predict(None) == ("und", 0.0)


def test_only_texts_of_no_known_language_go(spark):
    rng = random.Random(8)
    letters = {"one": "abcdefg", "two": "hijklmn", "three": "opqrstu"}  # made-up languages
    rows = [(" ".join(_words(rng, 30, letters[name])), name) for name in letters for _ in range(60)]
    clean = [(" ".join(_words(rng, 30, letters[name])), None) for name in letters for _ in range(20)]
    odd = [("ж", None), ("12 !", None), (None, None)]

    def kept(made):
        return {r.text for r in corpus_pipeline.known_language(spark, spark.createDataFrame(made, "text string, lang string"), "").collect()}

    assert kept(rows + clean + odd) == {text for text, _ in rows + clean}
    assert kept(clean + odd) == {text for text, _ in clean + odd[:1]}


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.mark_all(docs).isEmpty()
    assert repeated_spans.repeated_spans(docs).isEmpty()
    assert near_duplicates.near_duplicate_classes(docs).isEmpty()
    assert mixing.mix(docs, mixing.cycled_weights(docs)).isEmpty()
    assert language.identify(docs, language.train(docs)).isEmpty()
