"""Shop, order, trail and place jobs against reference SQL and plain-Python versions."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from landfall.plans import catalog_jobs
from landfall.plans import catalog_sql as q
from tests.oracle import assert_same_rows, canon

CASES = [
    (catalog_jobs.product_names_from_files, q.PRODUCT_NAMES),
    (catalog_jobs.catalog_image_match, q.IMAGE_MATCHES),
    (catalog_jobs.pending_orders, q.PENDING_QUEUE),
    (catalog_jobs.pick_duplicates, q.PICK_DUPLICATES),
    (catalog_jobs.orders_conform_types, q.FITTING_ORDERS),
    (catalog_jobs.udf_sum_of_three, q.LINE_TOTALS),
    (catalog_jobs.join_many_to_many, q.ORDER_PARTS),
    (catalog_jobs.trail_points_view, q.POINTS_VIEW),
    (catalog_jobs.trail_points_top100, q.FIRST_POINTS),
    (catalog_jobs.trail_lines_wkt, q.LINES_WKT),
    (catalog_jobs.competitor_places, q.COMPETITORS),
    (catalog_jobs.bike_shops, q.BIKE_SHOPS),
    (catalog_jobs.distance_to_origin, q.DISTANCES),
    (catalog_jobs.places_near_trails, q.SHOPS_NEAR_TRAILS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, where, job, sql):
    assert_same_rows(job(spark, where), where, sql)


def test_order_edits_merge_twice(spark, folder):
    from pyspark.sql import functions as F

    def edits_of(table):
        # Made-up edits for the test: mark the two oldest pending orders as filled.
        pending = table.filter(F.col("order_filled") == F.lit(False)).orderBy("order_uid").limit(2)
        return pending.select("order_uid", F.lit(True).alias("order_filled"))

    before = {r.order_uid: tuple(r) for r in spark.read.parquet(f"{folder}/smoothie_orders.parquet").collect()}
    edited = sorted(u for u, r in before.items() if r[1] is False)[:2]
    after = {r.order_uid: tuple(r) for r in catalog_jobs.order_edits_merge(spark, folder, edits_of).collect()}
    assert set(after) == set(before)
    for uid, row in before.items():
        assert after[uid] == ((uid, True) + row[2:] if uid in edited else row)


def test_function_call_forms_agree(spark, folder):
    rows = catalog_jobs.distance_to_origin(spark, folder).collect()
    assert all(r.from_pair == r.from_point for r in rows)
    spark.sql("SELECT 1").collect()
    d = spark.sql("SELECT distance_to_cafe(-105.00840763333615, 39.754141917497826) AS d").first().d
    assert round(d, 2) == 3246.66


def test_sum_of_three_example(spark, folder):
    catalog_jobs.udf_sum_of_three(spark, folder)
    assert spark.sql("SELECT sum_of_three(12, 36, 204) AS s").first().s == 252


def test_name_initcap_job(spark, folder):
    import pyarrow.parquet as pq2

    rows = {r.order_uid: r.name_initcap for r in catalog_jobs.name_initcap(spark, folder).collect()}

    def cap(text):
        if text is None:
            return None
        return " ".join(w[:1].upper() + w[1:].lower() for w in text.split(" "))

    want = {o["order_uid"]: cap(o["name_on_order"]) for o in pq2.read_table(f"{folder}/smoothie_orders.parquet").to_pylist()}
    assert rows == want
    assert spark.sql("SELECT normalize_case('wHy ArE yOu LIkE tHiS?') AS t").first().t == "Why Are You Like This?"


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(a)))


def _length(pts):
    return float(sum(_hav(*pts[i], *pts[i + 1]) for i in range(len(pts) - 1)))


def test_trails_and_boundaries(spark, where):
    exp = []
    for r in pq.read_table(f"{where}/trail_geojson.parquet").to_pylist():
        try:
            doc = json.loads(r["geojson"])
        except ValueError:
            continue
        feats = doc.get("features") or []
        geom = (feats[0] or {}).get("geometry") if feats else None
        coords = (geom or {}).get("coordinates") if isinstance(geom, dict) else None
        if not coords:
            continue
        pts = [(c[0], c[1]) for c in coords]
        exp.append(("geojson", feats[0].get("properties", {}).get("Name"), min(p[0] for p in pts), max(p[0] for p in pts),
                    min(p[1] for p in pts), max(p[1] for p in pts), _length(pts)))
    trails = {}
    for r in pq.read_table(f"{where}/trail_points.parquet").to_pylist():
        if r["latitude"] is not None and r["longitude"] is not None:
            trails.setdefault(r["trail_name"], []).append((r["sequence_1"], r["latitude"], r["longitude"]))
    for name, rows in trails.items():
        pts = [(lon, lat) for _, lon, lat in sorted(rows)]
        exp.append(("points", name, min(p[0] for p in pts), max(p[0] for p in pts), min(p[1] for p in pts),
                    max(p[1] for p in pts), _length(pts)))
    got = sorted(repr(tuple(canon(v) for v in row)) for row in catalog_jobs.trails_and_boundaries(spark, where).collect())
    want = sorted(repr(tuple(canon(v) for v in row)) for row in exp)
    assert got == want
