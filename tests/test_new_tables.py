"""Raw documents, library tables, log archive, players online and order nutrition in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.functions.canonical_json import array_elements
from landfall.plans import catalog_jobs, library, log_archive, log_jobs, presence, raw_documents, stage_jobs
from landfall.streaming import log_pipeline
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- raw documents


def test_canonical_text():
    # Made-up documents.
    text = '[ {"b":12.50,"a":null,"é\\u0041/":"\\u00e9\\n\\u0001\\ud83d\\ude00\\ud800"} , [1e3,-0.0,1E-2,100], "x", true ]'
    want = ['{"a":null,"b":12.5,"éA/":"é\\n\\u0001😀\\ud800"}', "[1000,0,0.01,100]", '"x"', "true"]
    assert array_elements(text.encode()) == (want, None)
    assert array_elements(b'{"k":[]}') == (['{"k":[]}'], None) and array_elements(b"[]") == ([], None)
    long = b"123456789012345678901234567890.1234567890123456789012345678901234567890"
    assert array_elements(long)[0] == [long.decode().rstrip("0")]
    bad = {b"[1,]": "invalid_json", b"": "invalid_json", b"[NaN]": "invalid_json", b'["\xff"]': "invalid_utf8", b'[{"a":1,"a":1}]': "repeated_key"}
    bad |= {b"[1e999999999]": "number_too_long", b"[" * 200_000: "nested_too_deep"}
    assert {content: array_elements(content)[1] for content in bad} == bad


def test_every_value_is_in_the_raw_documents(spark, tables):
    found = defaultdict(list)
    for r in stage_jobs.json_raw_load(spark, tables).orderBy("file_name", "element_no").collect():
        assert r.element_no == len(found[r.file_name]) + 1
        found[r.file_name].append(json.loads(r.raw_document))
    for row in _rows(tables, "landed_files"):
        if row["file_name"].startswith(("posts/", "books/")):
            try:
                want = json.loads(row["content"])
            except ValueError:
                want = []
            assert found.pop(row["file_name"], []) == want
    assert not found


def test_files_load_once_and_whole(spark, tmp_path):
    # Made-up files, one of them broken.
    def load(files):
        stage = spark.createDataFrame([(name, bytearray(content)) for name, content in files], "file_name string, content binary")
        return raw_documents.load_documents(stage, f"{tmp_path}/raw", f"{tmp_path}/rejected").count()

    assert load([("a", b"[1,2]"), ("b", b"[1,")]) == 2
    assert load([("a", b"[1,2]"), ("b", b"[1,"), ("c", b"[3]")]) == 3
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == [("b", "invalid_json")]


# ---------------------------------------------------------------- library


def _books(rows):
    return [{"file_name": f"books/{i}.json", "content": bytearray(json.dumps(books).encode())} for i, books in enumerate(rows)]


def test_library_keeps_keys_over_two_loads(spark, tmp_path):
    # Made-up books: the same ones again, NULL names, and one without authors.
    ann, bo, none = {"first_name": "Ann", "last_name": "A"}, {"first_name": "Bo", "middle_name": "B", "last_name": "A"}, {}
    first = [[{"book_title": "X", "year_published": 1, "authors": [ann, bo]}, {"book_title": "Y", "authors": []}], [{"book_title": "X", "year_published": 1, "authors": [none, ann]}]]
    second = [*first, [{"book_title": "X", "year_published": 2, "authors": [ann]}, {"book_title": "Y", "authors": [bo, {"first_name": "Cy"}]}]]
    schema, root = "file_name string, content binary", str(tmp_path)
    before = {tuple(r) for r in library.load_books(spark.createDataFrame(_books(first), schema), root).collect()}
    assert {r[1:3] + r[4:] for r in before} == {("X", 1, "Ann", None, "A"), ("X", 1, "Bo", "B", "A"), ("X", 1, None, None, None)}
    after = [tuple(r) for r in library.load_books(spark.createDataFrame(_books(second), schema), root).collect()]
    assert before <= set(after) and len(after) == len(set(after)) == 6
    for name, key, n in (("books", "book_uid", 3), ("authors", "author_uid", 4)):
        assert sorted(r[key] for r in spark.read.parquet(f"{root}/{name}").collect()) == list(range(1, n + 1))


def test_library_equals_the_flat_books(spark, tables):
    found = stage_jobs.library_load(spark, tables)
    flat = stage_jobs.book_authors_flatten(spark, tables).drop("author_position").distinct()
    assert sorted(map(repr, found.select(*flat.columns).collect())) == sorted(map(repr, flat.collect()))
    assert found.select("book_uid").distinct().count() == found.select("book_title", "year_published").distinct().count()


# ---------------------------------------------------------------- log archive


def test_archive_sums_per_day(spark, tables):
    want = defaultdict(lambda: [set(), 0, 0])
    for r in {(r["log_file_name"], r["log_file_row_id"]): r for r in _rows(tables, "game_logs")}.values():
        day = want[r["file_landed_utc"].astimezone(dt.timezone.utc).date() if r["file_landed_utc"].tzinfo else r["file_landed_utc"].date()]
        day[0].add(r["log_file_name"])
        day[1] += 1
        day[2] += len(r["raw_log"].encode())
    found = {r.landed_date: (r.source_files, r.records, r.raw_bytes) for r in log_jobs.compact_days(spark, tables).collect()}
    assert found == {day: (len(files), n, size) for day, (files, n, size) in want.items()}


def test_archiving_a_day_replaces_only_that_day(spark, tmp_path):
    # Made-up records of two days.
    rows = [("f", i, dt.datetime(2025, 1, 1 + i % 2, 12), f"text {i}") for i in range(200)]
    schema = "log_file_name string, log_file_row_id long, file_landed_utc timestamp, raw_log string"
    path = f"{tmp_path}/archive"
    archive = log_archive.archive_days(spark.createDataFrame(rows + rows[:50], schema), path, file_bytes=200)
    assert archive.count() == 200
    assert 1 < archive.select(F.input_file_name()).distinct().count() <= 10
    again = spark.createDataFrame([(*r[:3], "new") for r in rows if r[1] % 2], schema)
    texts = {r.log_file_row_id: r.raw_log for r in log_archive.archive_days(again, path).collect()}
    assert texts == {i: "new" if i % 2 else f"text {i}" for i in range(200)}


def test_an_old_log_file_that_lands_late_is_loaded(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    p = log_pipeline.Pipeline(str(tmp_path / "pipe"))
    for name, years in (("new.json", 0), ("old.json", 20)):
        (landing / name).write_text('{"user_login": "made-up", "user_event": "login"}\n')
        stamp = dt.datetime.now().timestamp() - years * 365.25 * 86400
        os.utime(landing / name, (stamp, stamp))
        log_pipeline.start_ingest(spark, str(landing), p).awaitTermination()
    assert {r.log_file_name for r in log_pipeline.raw_table(spark, p).collect()} == {"new.json", "old.json"}


# ---------------------------------------------------------------- players online


def _online(records):
    """Players and peak per hour, by looking at every moment at which someone comes."""
    events = defaultdict(set)
    for text in records:
        try:
            r = json.loads(text)
        except ValueError:
            continue
        gamer, time, event = (r.get(k) if isinstance(r, dict) else None for k in ("user_login", "datetime_iso8601", "user_event"))
        event = (event or "").strip(" ").lower()
        if gamer and gamer.strip(" ") and event in ("login", "logoff") and re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?", time or ""):
            events[gamer].add((dt.datetime.fromisoformat(time), event == "login"))
    spells = []
    for gamer, found in events.items():
        found = sorted(found)
        spells += [(a, b, gamer) for (a, login), (b, again) in zip(found, found[1:]) if login and not again]
    hours, hour = defaultdict(list), dt.timedelta(hours=1)
    for start, end, gamer in spells:
        at = start.replace(minute=0, second=0, microsecond=0)
        while at < end:
            hours[at].append((max(start, at), end, gamer))
            at += hour
    return {
        at: (len({g for *_, g in parts}), max(sum(a <= moment < b for a, b, _ in parts) for moment, *_ in parts)) for at, parts in hours.items()
    }


def test_players_online_equal_a_plain_count(spark, tables):
    found = {r.hour_utc: (r.players, r.peak_players) for r in log_jobs.players_online(spark, tables).collect()}
    assert found == _online([r["raw_log"] for r in _rows(tables, "game_logs")])


def test_players_online_at_the_edges(spark):
    # Made-up events: a logoff at the moment of another login, at a full hour, and a long stay.
    events = [("a", "10:00:00", "login"), ("a", "10:30:00", "logoff"), ("b", "10:30:00", "login"), ("b", "11:00:00", "logoff"), ("a", "10:30:00", "login"), ("a", "13:00:00.000001", " LOGOFF "), ("c", "10:05:00", "login"), ("c", "10:06:00", "login")]
    texts = [json.dumps({"user_login": g, "datetime_iso8601": f"2025-03-30 {t}", "user_event": e}) for g, t, e in events]
    records = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts * 2)], "log_file_name string, log_file_row_id long, raw_log string")
    want = {10: (2, 2), 11: (1, 1), 12: (1, 1), 13: (1, 1)}
    for zone in ("Europe/Berlin", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert {r.hour_utc.hour: (r.players, r.peak_players) for r in presence.players_online(records).collect()} == want
    assert _online(texts) == {dt.datetime(2025, 3, 30, h): v for h, v in want.items()}


# ---------------------------------------------------------------- order nutrition


def test_order_nutrition_in_plain_python(spark, tables):
    amounts = {}
    files = {r["file_name"]: r["content"] for r in _rows(tables, "landed_files")}
    for fruit in _rows(tables, "fruit_options"):
        term = fruit["search_on"] if fruit["search_on"] is not None else fruit["fruit_name"]
        try:
            answer = json.loads(files.get(f"api/fruit/{term.lower().replace(' ', '%20')}.json", b"{}")).get("nutritions") or {}
        except ValueError:
            answer = {}
        amounts[fruit["fruit_name"].lower()] = (answer.get("calories"), answer.get("sugar"))
    orders = defaultdict(dict)
    for pick in _rows(tables, "order_picks"):
        orders[pick["order_ref"]][pick["pick_no"]] = amounts.get((pick["fruit_name"] or "").strip(" ").lower())
    want = {}
    for ref, picks in orders.items():
        if len(picks) <= 5 and None not in picks.values():
            calories, sugar = ([v for v in values if v is not None] for values in zip(*picks.values()))
            unknown = sum(None in pair for pair in picks.values())
            want[ref] = (len(picks), sum(calories) if calories else None, pytest.approx(sum(sugar)) if sugar else None, unknown)
    found = {r.order_ref: tuple(r)[1:] for r in catalog_jobs.order_nutrition(spark, tables).collect()}
    assert found and found == want
