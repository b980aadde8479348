"""Stage jobs against plain-Python readings of the same landed files."""

from __future__ import annotations

import gzip
import json
import re

import pyarrow.parquet as pq
import pytest

from landfall.plans import stage_jobs
from tests.oracle import canon


def _files(folder, prefix):
    t = pq.read_table(f"{folder}/landed_files.parquet").to_pylist()
    return [r for r in t if r["file_name"].startswith(prefix)]


def _plain(r):
    c = r["content"]
    return gzip.decompress(c) if r["file_name"].endswith(".gz") else c


def _records(data: bytes, sep: bytes = b"\n"):
    parts = data.split(sep)
    if parts and parts[-1] == b"":
        parts.pop()
    return [p.decode("utf-8", "replace") for p in parts]


def _same(df, expected):
    got = sorted(repr(tuple(canon(v) for v in row)) for row in df.collect())
    want = sorted(repr(tuple(canon(v) for v in row)) for row in expected)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, (sorted(set(got) - set(want))[:3], sorted(set(want) - set(got))[:3])


def _is_int(s):
    return s is not None and re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2**31) <= int(s) < 2**31


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_plant_soil(spark, where):
    exp = []
    for r in _files(where, "plants/soil_types/"):
        for i, rec in enumerate(_records(r["content"]), 1):
            f = rec.split("|")
            if i > 1 and rec != "" and len(f) == 2 and _is_int(f[1]):
                exp.append((r["file_name"], i, f[0], int(f[1])))
    _same(stage_jobs.plant_soil_load(spark, where), exp)


def _csv_fields(rec):
    out, cur, quoted, i = [], "", False, 0
    while i < len(rec):
        ch = rec[i]
        if quoted:
            if ch == '"' and rec[i + 1 : i + 2] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur += ch
        elif ch == '"' and cur == "":
            quoted = True
        elif ch == ",":
            out.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    out.append(cur)
    return out


def test_plant_heights(spark, where):
    exp = []
    for r in _files(where, "plants/heights/"):
        for i, rec in enumerate(_records(r["content"]), 1):
            rec = rec[:-1] if rec.endswith("\r") else rec
            f = _csv_fields(rec)
            if i > 1 and rec != "" and len(f) == 4 and _is_int(f[2]) and _is_int(f[3]):
                exp.append((r["file_name"], i, f[0], f[1], int(f[2]), int(f[3])))
    _same(stage_jobs.plant_heights_load(spark, where), exp)


def _tsv(rec):
    fields, cur, i = [], [], 0
    raw = []
    while i < len(rec):
        ch = rec[i]
        if ch == "\\" and i + 1 < len(rec):
            raw.append(ch + rec[i + 1])
            i += 2
            continue
        if ch == "\t":
            fields.append(raw)
            raw = []
        else:
            raw.append(ch)
        i += 1
    fields.append(raw)
    out = []
    for toks in fields:
        if "".join(toks) == "\\N":
            out.append(None)
            continue
        out.append("".join("\t" if t == "\\t" else t[1] if len(t) == 2 else t for t in toks))
    return out


def test_soil_lookup(spark, where):
    exp = []
    for r in _files(where, "plants/soil_lookup/"):
        for i, rec in enumerate(_records(r["content"]), 1):
            if i == 1 or rec == "":
                continue
            f = _tsv(rec) + [None, None, None]
            exp.append((r["file_name"], int(f[0]) if _is_int(f[0]) else None, f[1], f[2]))
    _same(stage_jobs.soil_lookup_load(spark, where), exp)


def test_rows_per_file(spark, where):
    exp = []
    for r in _files(where, "plants/soil_types/") + _files(where, "plants/heights/"):
        recs = [x.rstrip("\r") if x.endswith("\r") else x for x in _records(r["content"])]
        exp.append((r["file_name"], sum(1 for x in recs[1:] if x != "")))
    _same(stage_jobs.rows_per_file(spark, where), exp)


def test_fruit_load_and_errors(spark, where):
    rows, errs = [], []
    for r in _files(where, "fruits/"):
        for i, rec in enumerate(_records(_plain(r)), 1):
            if i <= 2:
                continue
            f = rec.split("%")
            if len(f) != 2:
                errs.append((r["file_name"], i, "field_count", None, None))
            if len(f) > 1 and not _is_int(f[1]):
                errs.append((r["file_name"], i, "not_integer", "id", f[1]))
            elif len(f) == 2:
                rows.append((r["file_name"], i, int(f[1]), f[0]))
    _same(stage_jobs.load_validate_errors(spark, where), errs)
    status = stage_jobs.load_abort_on_error(spark, where).collect()[0]
    assert tuple(status) == (("aborted", 0, len({e[:2] for e in errs})) if errs else ("loaded", len(rows), 0))


def test_invalid_utf8_lines(spark, where):
    exp = []
    for r in _files(where, "fruits/"):
        parts = _plain(r).split(b"\n")
        if parts and parts[-1] == b"":
            parts.pop()
        for i, b in enumerate(parts, 1):
            if b == b"":
                continue
            try:
                b.decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
            exp.append((r["file_name"], i, b.decode("utf-8", "replace"), ok))
    _same(stage_jobs.scan_invalid_utf8(spark, where), exp)


def test_compressed(spark, where):
    exp = []
    for r in pq.read_table(f"{where}/landed_files.parquet").to_pylist():
        if r["file_name"].endswith(".gz"):
            d = gzip.decompress(r["content"])
            exp.append((r["file_name"], len(r["content"]), len(d), d.count(b"\n") + (1 if d and not d.endswith(b"\n") else 0)))
    _same(stage_jobs.scan_compressed_files(spark, where), exp)


def test_merch(spark, where):
    sizes = set()
    for r in _files(where, "merch/sizes/"):
        for rec in _records(r["content"], b";"):
            rec = rec.replace("\r", "").replace("\n", "")
            if rec:
                sizes.add((rec,))
    _same(stage_jobs.merch_sizes_load(spark, where), sorted(sizes))
    lines = []
    for r in _files(where, "merch/product_line/"):
        for rec in _records(r["content"], b";"):
            rec = rec.replace("\r", "").replace("\n", "")
            if rec.strip(" "):
                f = rec.split("|") + [None, None]
                lines.append(tuple(None if x is None else x.strip(" ") for x in f[:3]))
    _same(stage_jobs.merch_product_line_load(spark, where), lines)


def test_positional_and_default(spark, where):
    exp = []
    for r in _files(where, "plants/soil_types/"):
        for i, rec in enumerate(_records(r["content"]), 1):
            if i > 1 and rec != "":
                f = rec.split("|") + [None] * 3
                exp.append((r["file_name"], i, *[x if x != "" else None for x in f[:3]]))
    _same(stage_jobs.scan_positional_preview(spark, where), exp)
    exp = []
    for r in _files(where, "plants/heights/"):
        for i, rec in enumerate(_records(r["content"]), 1):
            rec = rec[:-1] if rec.endswith("\r") else rec
            if rec != "":
                f = rec.split(",", 2)
                exp.append((r["file_name"], i, f[0], f[1] if len(f) > 1 else None))
    _same(stage_jobs.scan_default_text(spark, where), exp)


def _posts(where):
    out = []
    for r in _files(where, "posts/"):
        try:
            doc = json.loads(r["content"].decode("utf-8", "replace"))
        except ValueError:
            continue
        out.extend(p for p in doc if isinstance(p, dict))
    return out


def test_posts(spark, where):
    tags = []
    for p in _posts(where):
        ent = p.get("entities") or {}
        for h in (ent.get("hashtags") or []) if isinstance(ent, dict) else []:
            tags.append(((p.get("user") or {}).get("id"), p.get("id"), h.get("text") if isinstance(h, dict) else None))
    _same(stage_jobs.hashtags_normalized(spark, where), tags)
    first = {}
    for p in _posts(where):
        ent = p.get("entities") or {}
        hs = ent.get("hashtags") if isinstance(ent, dict) else None
        first[p.get("id")] = hs[0].get("text") if hs else None
    _same(stage_jobs.posts_first_hashtag(spark, where), list(first.items()))


def test_book_authors(spark, where):
    exp = []
    for r in _files(where, "books/"):
        for b in json.loads(r["content"]):
            for i, a in enumerate(b.get("authors") or []):
                exp.append((b.get("book_title"), b.get("year_published"), i, a.get("first_name"), a.get("middle_name"), a.get("last_name")))
    _same(stage_jobs.book_authors_flatten(spark, where), exp)


def test_fruit_answers(spark, where):
    answers = {r["file_name"]: r["content"] for r in _files(where, "api/fruit/")}
    exp = []
    for f in pq.read_table(f"{where}/fruit_options.parquet").to_pylist():
        term = f["search_on"] if f["search_on"] is not None else f["fruit_name"]
        raw = answers.get("api/fruit/" + term.lower().replace(" ", "%20") + ".json")
        try:
            doc = json.loads(raw) if raw is not None else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        nut = doc.get("nutritions") or {}
        sizes = doc.get("sizes")
        exp.append((f["fruit_id"], f["fruit_name"], term, doc.get("family"), nut.get("calories"), nut.get("sugar"),
                    len(sizes) if isinstance(sizes, list) else None))
    _same(stage_jobs.fruit_api_enrich(spark, where), exp)
