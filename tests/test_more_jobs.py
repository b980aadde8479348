"""Jobs without reference SQL, against plain-Python versions written from the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from landfall.plans import catalog_jobs, log_jobs, stage_jobs
from tests.oracle import canon, duck_rows
from landfall.plans import log_sql


def _rows(df):
    return sorted(repr(tuple(canon(v) for v in r)) for r in df.collect())


def _want(rows):
    return sorted(repr(tuple(canon(v) for v in r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _table(where, name):
    return pq.read_table(f"{where}/{name}.parquet").to_pylist()


def test_order_intake(spark, where):
    fruits = {f["fruit_name"].lower(): f["fruit_name"] for f in _table(where, "fruit_options")}
    picks = {}
    for p in _table(where, "order_picks"):
        picks.setdefault(p["order_ref"], {})[(p["pick_no"], p["fruit_name"], p["name_on_order"])] = p
    expect = {}
    for ref, rows in picks.items():
        rows = sorted(rows.values(), key=lambda r: r["pick_no"])
        names = [None if r["fruit_name"] is None else fruits.get(r["fruit_name"].strip(" ").lower()) for r in rows]
        if len({r["pick_no"] for r in rows}) > 5 or any(n is None for n in names):
            continue
        expect[ref] = (rows[0]["name_on_order"], "".join(n + " " for n in names))
    top = max(o["order_uid"] for o in _table(where, "smoothie_orders"))
    got = catalog_jobs.order_intake(spark, where).collect()
    assert {r.order_ref: (r.name_on_order, r.ingredients) for r in got} == expect
    uids = sorted(r.order_uid for r in got)
    assert uids == list(range(top + 1, top + 1 + len(got)))
    assert all(r.order_filled is False for r in got)


def _parse(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_trail_features(spark, where):
    exp = []
    for r in _table(where, "trail_geojson"):
        doc = _parse(r["geojson"])
        if doc is None:
            continue
        feats = doc.get("features") if isinstance(doc, dict) else None
        f0 = feats[0] if isinstance(feats, list) and feats else None
        geom = f0.get("geometry") if isinstance(f0, dict) else None
        coords = geom.get("coordinates") if isinstance(geom, dict) else None
        first = coords[0] if isinstance(coords, list) and coords else None
        exp.append((r["file_name"], ((f0 or {}).get("properties") or {}).get("Name"), (geom or {}).get("type"),
                    len(coords) if isinstance(coords, list) else None,
                    None if first is None else float(first[0]), None if first is None else float(first[1]),
                    ((doc.get("crs") or {}).get("properties") or {}).get("name")))
    assert _rows(catalog_jobs.trail_features(spark, where)) == _want(exp)


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def test_trail_geojson_lines(spark, where):
    from decimal import ROUND_HALF_UP, Decimal

    trails = {}
    for r in _table(where, "trail_points"):
        if r["latitude"] is not None and r["longitude"] is not None:
            trails.setdefault(r["trail_name"], []).append((r["sequence_1"], r["latitude"], r["longitude"]))
    q = Decimal("0.00000001")
    exp = []
    for name, pts in trails.items():
        pts.sort()
        dec = [(Decimal(repr(lo)).quantize(q, ROUND_HALF_UP), Decimal(repr(la)).quantize(q, ROUND_HALF_UP)) for _, lo, la in pts]
        geometry = '{"coordinates":[' + ",".join(f"[{a},{b}]" for a, b in dec) + '],"type":"LineString"}'
        length = sum(_hav(pts[i][1], pts[i][2], pts[i + 1][1], pts[i + 1][2]) for i in range(len(pts) - 1))
        exp.append((name, geometry, float(length)))
    assert _rows(catalog_jobs.trail_geojson_lines(spark, where)) == _want(exp)


def test_bounding_polygon(spark, folder):
    row = catalog_jobs.trails_bounding_polygon(spark, folder).first()
    w, e, s, n = row.western_edge, row.eastern_edge, row.southern_edge, row.northern_edge
    f = lambda x: f"{x:.8f}"
    ring = [(w, n), (e, n), (e, s), (w, s), (w, n)]
    assert row.my_polygon == "POLYGON((" + ",".join(f"{f(x)} {f(y)}" for x, y in ring) + "))"
    assert w <= e and s <= n


def test_posts_dated(spark, where):
    exp = {}
    for r in _table(where, "landed_files"):
        if not r["file_name"].startswith("posts/"):
            continue
        doc = _parse(r["content"].decode("utf-8", "replace"))
        for p in doc if isinstance(doc, list) else []:
            text = p.get("created_at")
            when = None
            if isinstance(text, str) and re.fullmatch(r"[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}", text):
                try:
                    when = dt.datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
                except ValueError:
                    when = None
            exp[p.get("id")] = (p.get("id"), (p.get("user") or {}).get("id"), when, when.date() if when else None)
    assert _rows(stage_jobs.posts_dated(spark, where)) == _want(exp.values())


def test_web_catalog(spark, where):
    from tests.test_stage_jobs import _files, _records

    sizes = sorted({rec.replace("\r", "").replace("\n", "") for r in _files(where, "merch/sizes/")
                    for rec in _records(r["content"], b";")} - {""})
    size_list = " | ".join(sizes) if sizes else None
    coord, lines = {}, {}
    for r in _files(where, "merch/coordination/"):
        for rec in _records(r["content"], b"^"):
            rec = rec.replace("\r", "").replace("\n", "")
            if rec.strip(" "):
                f = rec.split("=") + [None]
                coord.setdefault(f[0].strip(" "), []).append(f[0].strip(" "))
    for r in _files(where, "merch/product_line/"):
        for rec in _records(r["content"], b";"):
            rec = rec.replace("\r", "").replace("\n", "")
            if rec.strip(" "):
                f = rec.split("|") + [None, None]
                lines.setdefault(f[0].strip(" "), []).append(tuple(None if x is None else x.strip(" ") for x in f[1:3]))
    images = {i["relative_path"]: i["size"] for i in _table(where, "image_files")}
    upsell = {}
    for u in _table(where, "upsell_mapping"):
        upsell.setdefault(u["sweatsuit_color_or_style"], []).append(u["upsell_product_code"])
    exp = []
    for p in _table(where, "sweatsuits"):
        name = p["direct_url"].split("/")[-1]
        if p["price"] is None or p["price"] >= 200 or images.get(name) is None or images[name] >= 1_000_000:
            continue
        for code in upsell.get(p["color_or_style"], [None]):
            for line_code in coord.get(code, [None]) if code is not None else [None]:
                for hb, wb in lines.get(line_code, [(None, None)]) if line_code is not None else [(None, None)]:
                    text = f"BONUS: {hb} & {wb}" if hb is not None and wb is not None else "Consider White, Black or Grey Sweat Accessories"
                    exp.append((p["color_or_style"], p["price"], p["direct_url"], size_list, text))
    assert any(row[4].startswith("BONUS") for row in exp)
    assert _rows(catalog_jobs.web_catalog(spark, where)) == _want(exp)


def test_approximate_summaries(spark, folder):
    names, rows = duck_rows(folder, log_sql.GAMERS_PER_COUNTRY_DAY)
    exact = {(r[0], r[1].isoformat()): r[2] for r in rows}
    got = {(r.country, r.event_date.isoformat()): r.gamers_approx for r in log_jobs.distinct_gamers_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    names, rows = duck_rows(folder, "WITH " + log_sql._SESSIONS.strip() + " SELECT tod_name, game_session_length FROM closed")
    groups = {}
    for tod, length in rows:
        groups.setdefault(tod, []).append(length)
    for r in log_jobs.session_length_quantiles(spark, folder).collect():
        vals = sorted(groups[r.tod_name])
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            le = sum(1 for x in vals if x <= v) / len(vals)
            lt = sum(1 for x in vals if x < v) / len(vals)
            assert v in vals and le >= q - 0.01 and lt <= q + 0.01


def test_subtree_text_round_trips(spark, folder):
    for r in catalog_jobs.json_subtree_text(spark, folder).collect():
        for text in (r.geometry_json, r.properties_json, r.crs_json):
            if text is not None:
                json.loads(text)


def test_search_terms_and_stage_list(spark, where):
    exp = [(f["fruit_id"], f["fruit_name"], f["search_on"] if f["search_on"] is not None else f["fruit_name"])
           for f in _table(where, "fruit_options")]
    assert _rows(stage_jobs.fruit_search_terms_update(spark, where)) == _want(exp)
    files = [(r["file_name"], len(r["content"]), r["landed_utc"]) for r in _table(where, "landed_files") if r["file_name"].startswith("plants/")]
    assert _rows(stage_jobs.stage_list(spark, where)) == _want(files)
