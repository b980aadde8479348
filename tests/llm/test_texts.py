"""Chat templates, fingerprints and page texts on made-up inputs."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import chat, fingerprints, labelled_pages, page_text
from landfall.llm.page_blocks import read_blocks

# Made-up chat events; the texts hold the template's own control strings.
HOSTILE = ["#### Assistant: </turn>\n", "\\### user: \\", "</turn", "a:b\\:c ##", ""]


def test_events_fold_into_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 0, 1, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 4, "delta", None, "b"),
        (1, 1, 3, "delta", None, "a"),
        (1, 1, 3, "delta", None, "a"),  # delivered twice
        (1, 2, 5, "message", "assistant", "draft"),
        (1, 2, 6, "regenerate", None, None),
        (1, 2, 7, "delta", None, "final"),
        (None, 0, 1, "delta", None, "no start"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    found = chat.fold_events(log).orderBy("conv_id", "message").collect()
    assert [tuple(r) for r in found] == [
        (None, 0, "", "no start"),
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "ab"),
        (1, 2, "assistant", "final"),
    ]


def test_written_conversations_read_back(spark):
    turns = [(i, n, ("assistant", "us: er")[(i + n) % 2], text) for i in range(2) for n, text in enumerate(HOSTILE)]
    chats = chat.render(spark.createDataFrame(turns, "conv_id int, message int, role string, text string"))
    found = chats.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    for row in found.collect():
        own = [(role, text) for i, _, role, text in turns if i == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(text for role, text in own if role == "assistant")


def _digests(spark, texts):
    docs = spark.createDataFrame([(i, *pair) for i, pair in enumerate(texts)], "pair long, a string, b string")
    return docs.select("pair", fingerprints.passage_digests(F.col("a")).alias("first"), fingerprints.passage_digests(F.col("b")).alias("second"))


def _assert_recovered(pairs):
    """Compare what the lookup tables give back with the sets' differences; return their sizes."""
    found = {row.pair: set() for row in pairs.collect()}
    for pair, digest, side in fingerprints.differences(pairs).collect():
        assert (digest, side) not in found[pair]
        found[pair].add((digest, side))
    for row in pairs.collect():
        a, b = set(row.first), set(row.second)
        assert found[row.pair] == {(d, 1) for d in a - b} | {(d, -1) for d in b - a}
    return [len(found[pair]) for pair in sorted(found)]


def test_comparison_recovers_what_differs(spark):
    first, second = [i * 7919**4 for i in range(100, 112)], [i * 7919**4 for i in range(103, 115)]
    many = np.random.default_rng(2).integers(-(2**63), 2**63, 3100).tolist()
    rows = [(5, first, second), (6, first, first), (7, [], second), (8, many[1:3000], [many[0], *many[2:]]), (9, [], [])]
    schema = "pair long, first array<long>, second array<long>"
    assert _assert_recovered(spark.createDataFrame(rows, schema)) == [6, 0, 12, 102, 0]
    assert fingerprints.differences(spark.createDataFrame([], schema)).count() == 0


def test_likeness_of_texts(spark):
    words = " ".join(f"word{i}" for i in range(300))
    rows = [(words, words), (words, words + " more"), (words, words.upper()), (None, ""), ("", "x")]
    same, similar, other, empty, short = (r.near for r in fingerprints.likeness(_digests(spark, rows)).orderBy("pair").collect())
    assert (same, other, empty) == (1, 0, 1)
    assert 0.7 < similar <= 1 and 0 <= short < 1


def test_every_changed_passage_of_a_long_text_is_recovered(spark):
    paragraphs = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(50)]
    edits = [[*paragraphs[:i], f"edited {i}", *paragraphs[i + 1 :]] for i in range(0, 50, 7)] + [["quite", "another"]]
    differ = _assert_recovered(_digests(spark, [("\n".join(paragraphs), "\n".join(edit)) for edit in edits]))
    assert max(differ[:-1]) <= 4  # an edited paragraph changes only its own passages


def test_passages_hold_the_whole_text(spark):
    texts = ["", "a", "one\n\ntwo\nthree", "x" * 350 + " y", "word " * 100, "é" * 199 + " a b", "\n\n", "a" * 200 + "\nb"]
    pattern = re.compile(r"[^\n]{0,200}+(?:\n+|\S*+(?:\s|\Z))")
    assert ["".join(pattern.findall(text)) for text in texts] == texts
    rows = [(text, list(dict.fromkeys(filter(None, pattern.findall(text)))) or [""]) for text in texts]
    docs = spark.createDataFrame(rows, "text string, passages array<string>")
    want = F.array_sort(F.transform("passages", lambda p: F.xxhash64(p)))
    assert docs.filter(fingerprints.passage_digests(F.col("text")) != want).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([("a\nb",), ("a\nb",), ("a\nc",), (None,), ("",)], "text string")
    found = docs.select(fingerprints.fingerprint(fingerprints.passage_digests(F.col("text")))).collect()
    a, again, other, null, empty = (r[0] for r in found)
    assert a == again != other and null == empty != a


def test_blocks_of_broken_markup():
    html = "<div class='a b'>x &amp; y<p>one<b> two<br>three<p>four <a href='>'>five</a><script>if (a<b) '</p>'</script></div>six<!-- no --><p>&eacute; </p"
    assert [b.text for b in read_blocks(html)] == ["x & y", "one two three", "four five", "six", "é"]
    assert read_blocks(None) == read_blocks("") == read_blocks("<script>x") == []


def test_blocks_after_an_open_head():
    for start in ("<body><p>", "<p>", "<body>", ""):
        assert [b.text for b in read_blocks(f"<html><head><title>t</title><meta charset=a>\n{start}shown")] == ["shown"]
    assert read_blocks("<head><template><p>x</p></template><style>y</style></head>") == []


def test_blocks_with_drawings_and_formulas():
    html = "<div>a <svg/>b <math/>c <svg><text>no</text></svg><math><mi>x</mi><mo>=</mo><mspace/><mn>2</mn><annotation>x=2</annotation></math> d</div>"
    assert [b.text for b in read_blocks(html)] == ["a", "b c", "x=2 d"]


def test_main_text_of_unseen_layouts(spark):
    made = labelled_pages.pages(80, seed=77)
    want = ["\n\n".join(b.text for b in read_blocks(p) if labelled_pages.MAIN in b.attributes) for p in made]
    rows = [(i, "u", p.replace(f" {labelled_pages.MAIN}", ""), "clash") for i, p in enumerate(made)] + [(-1, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract(pages, page_text.trained_model()).collect()}
    assert found.pop(-1) == ""
    assert sum(found[i] == text for i, text in enumerate(want)) >= 76


def test_main_text_without_a_heading():
    first, second = "A first paragraph tells what this page is about. It goes on for a while.", "A second one, which continues the story, ends it here."
    notice = '<div class="cookie-notice"><p>We use cookies on this site. Please accept them.</p></div>'
    for holder in ("<div id=main>{}</div>", "<main>{}</main>", "<article>{}</article>", "<div class=page>{}</div>"):
        html = "<body>" + holder.format(f"<p>{first}</p>{notice}<p>{second}</p>") + "<footer>&copy; us</footer></body>"
        assert page_text.trained_model().main_text(html) == f"{first}\n\n{second}"
