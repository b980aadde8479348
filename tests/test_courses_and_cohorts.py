"""Disjoint lookup, strict loads, cohorts, journeys, trail courses, planting guide and fruit sets in plain Python."""

from __future__ import annotations

import datetime as dt
import gzip
import itertools
import json
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from landfall.plans import log_jobs, presence, retention, stage_loads
from landfall.plans.disjoint_lookup import disjoint_ranges
from landfall.sources.strict import load_lines_strictly
from tests.conftest import data_root

RADIUS = 6371008.8


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def test_each_address_has_its_most_specific_range(spark):
    # Made-up ranges around a block's border, some nested, equal, inverted or without a bound.
    rng, border = random.Random(5), 3 * 65536
    bounds = [(border - 70_000, border + 70_000), (border - 9, border + 9), (border, border + 65535), (9, 3), (None, 4), (5, None), (-4, 2), (2**32 - 2, 2**32 - 1), (7, 2**32)]
    for _ in range(150):
        low = border + rng.randint(-200, 200)
        bounds.append((low, low + rng.choice([0, 1, 5, 30, 120])))
    rows = [(f"r{i:03}", low, high, f"c{i}", None if i % 3 else 1.5) for i, (low, high) in enumerate(bounds)]
    rows.append(("a-first", border, border + 65535, "tie", None))
    table = spark.createDataFrame(rows, "start_ip string, start_ip_int long, end_ip_int long, city string, lat double")
    table = table.selectExpr("*", "null region", "'x' country", "null postal", "2.0D lng", "'UTC' timezone", "'clash' block")
    want = {}
    for name, low, high, city, lat in rows:
        if low is not None and high is not None and 0 <= low <= high < 2**32:
            for address in range(low, high + 1):
                rank = (high - low, -low, name, city, lat)
                want[address] = min(want.get(address, rank), rank, key=lambda r: r[:3])
    found, pieces = {}, sorted(disjoint_ranges(table).collect())
    for p in pieces:
        assert p.join_key == p.start_ip_int // 65536 * 65536 == p.end_ip_int // 65536 * 65536
        for address in range(p.start_ip_int, p.end_ip_int + 1):
            assert address not in found
            found[address] = (p.source_start_ip, p.city, p.lat)
    assert found == {address: rank[2:] for address, rank in want.items()}
    for a, b in itertools.pairwise(pieces):  # no piece could be longer
        assert a.end_ip_int + 1 < b.start_ip_int or a.source_start_ip != b.source_start_ip or a.join_key != b.join_key
    assert disjoint_ranges(table.limit(0)).count() == 0


def test_strict_load_writes_all_or_nothing(spark, tmp_path):
    # Made-up files; some hold deliberately broken bytes.
    files = {
        "good": "é�\n".encode(), "empty": b"", "overlong": b"a\nb\xc0\xaf", "surrogate": b"\n\n\xed\xa0\x80x",
        "cut": b"ok \xf0\x9f\x98", "high": b"\xf4\x90\x80\x80\n", "zip.gz": gzip.compress(b"x\n\xff\n\xfe"), "good.gz": gzip.compress(b"x"),
    }
    stage = spark.createDataFrame([(name, bytearray(content)) for name, content in files.items()], "file_name string, content binary")
    found = {r.file_name: tuple(r)[1:] for r in load_lines_strictly(stage, f"{tmp_path}/all").collect()}
    want = {}
    for name, content in files.items():
        content = gzip.decompress(content) if name.endswith(".gz") else content
        try:
            content.decode()
        except UnicodeDecodeError as error:
            want[name] = (error.start, content[: error.start].count(b"\n") + 1, content.decode(errors="replace").count("�"))
    assert found == want and len(want) == 5
    assert not os.path.exists(f"{tmp_path}/all")
    assert load_lines_strictly(stage.filter("file_name like 'good%'"), f"{tmp_path}/good").isEmpty()
    assert sorted(r.record for r in spark.read.parquet(f"{tmp_path}/good").collect()) == ["x", "é�"]


def test_weekly_cohorts(spark, tables):
    records = spark.read.parquet(f"{tables}/game_logs.parquet")
    weeks = defaultdict(set)
    for event in presence.gamer_events(records).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=event.at)
        weeks[event.gamer].add(day - dt.timedelta(days=day.weekday()))
    active = set().union(*weeks.values())
    want = set()
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for week in active:
            if week >= cohort:
                back = sum(week in w for w in members)
                want.add((cohort, week, (week - cohort).days // 7, len(members), back, back / len(members)))
    found = [tuple(r) for r in retention.weekly_retention(records).collect()]
    assert len(found) == len(want) and set(found) == want


def _meters(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(np.radians, (lon1, lat1, lon2, lat2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(a, 1)))


def test_impossible_travel(spark, tables):
    ranges = [r for r in pq.read_table(f"{tables}/ip_locations.parquet").to_pylist() if r["start_ip_int"] is not None and r["end_ip_int"] is not None]
    events = log_jobs.merged_events(spark, tables).select("gamer_name", "game_event_utc", "ip_address").distinct().collect()
    places = {}
    for ip in {e.ip_address for e in events}:
        number = int.from_bytes(map(int, ip.split(".")))
        fits = [r for r in ranges if r["start_ip_int"] <= number <= r["end_ip_int"] and r["join_key"] == number // 65536 * 65536]
        places[ip] = min(fits, key=lambda r: r["start_ip"])
    want = {}
    for a, b in itertools.pairwise(sorted(tuple(e) for e in events)):
        start, end = places[a[2]], places[b[2]]
        if a[0] == b[0] and None not in (start["lat"], start["lng"], end["lat"], end["lng"]):
            meters = _meters(start["lng"], start["lat"], end["lng"], end["lat"])
            if meters > (b[1] - a[1]).total_seconds() / 3.6 * 1000:
                want[a[0], a[1], a[2], start["city"], b[1], b[2], end["city"]] = meters
    found = {tuple(r)[:7]: r.distance_m for r in log_jobs.impossible_travel(spark, tables).collect()}
    assert found == pytest.approx(want) and want


def test_planting_guide(spark):
    # Made-up files in the landed formats.
    day = dt.datetime(2025, 1, 1)
    files = {
        "plants/soil_types/a": ("plant_name|soil_type\nBean|1\nBean|1\nBean|2\nLeek|9\n", day),
        "plants/heights/a": ('name,uom,low,high\n"Bean","in","10","20"\n"Bean","ft","1","3"\n"Bean","cm","1","999"\n"Kale, red","in","4","5"\n"Moss","mm","1","2"\n', day),
        "plants/soil_lookup/a": ("id\ttype\tdescription\n1\tSand\told\n2\tClay\t\\N\n", day),
        "plants/soil_lookup/b": ("id\ttype\tdescription\n1\tSand\tnew\n", day + dt.timedelta(days=1)),
    }
    stage = spark.createDataFrame([(n, bytearray(c.encode()), t) for n, (c, t) in files.items()], "file_name string, content binary, landed_utc timestamp")
    assert {tuple(r) for r in stage_loads.plant_guide(stage).collect()} == {
        ("Bean", 1, "Sand", "new", 10, 36), ("Bean", 2, "Clay", None, 10, 36), ("Leek", 9, None, None, None, None), ("Kale, red", None, None, None, 4, 5)
    }
