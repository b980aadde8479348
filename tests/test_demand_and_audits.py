"""Jobs compared with a plain reading of the same rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from landfall.operators.pairing import with_next_row
from landfall.plans import catalog_jobs, log_jobs, logs, shop, stage_loads


def _portions(text, names):
    """Fruit names that stand in an ingredient text, read from left to right."""
    found, at = [], 0
    while at < len(text or ""):
        name = next((n for n in names if text.startswith(n + " ", at)), None)
        if name is None:
            at = text.find(" ", at) + 1 or len(text)
        else:
            found.append(name)
            at += len(name) + 1
    return found


def test_image_audit(spark):
    products = spark.createDataFrame([("a", "url/x.png"), ("b", "url/y.png"), ("c", "url/z.png"), ("d", "u")], "color_or_style string, direct_url string")
    images = spark.createDataFrame([("x.png",), ("old/x.png",), ("old/y.png",), ("archive/y.png",)], "relative_path string")
    got = {r[0]: tuple(r)[1:] for r in shop.image_audit(products, images, 5, 50).collect()}
    assert got == {
        "a": ("x.png", "found", "x.png"), "b": ("y.png", "other_folder", "archive/y.png"),
        "c": ("z.png", "missing", None), "d": ("", "missing", None),
    }


def test_insert_orders(spark, small_folder):
    before = spark.read.parquet(f"{small_folder}/smoothie_orders.parquet")
    top = before.agg(F.max("order_uid")).first()[0]
    after = catalog_jobs.insert_orders(spark, small_folder, [("Kiwi ", None), ("Figs ", "Ann O'Hara")], ["ingredients", "name_on_order"])
    new = after.filter(F.col("order_uid") > top).orderBy("order_uid").collect()
    assert [tuple(r)[:4] for r in new] == [(top + 1, False, None, "Kiwi "), (top + 2, False, "Ann O'Hara", "Figs ")]
    assert all(r.order_ts for r in new)
    assert after.exceptAll(before).count() == 2 and before.exceptAll(after).isEmpty()


def test_feed_keys(spark, small_folder):
    records = spark.read.parquet(f"{small_folder}/game_logs.parquet")
    want, sizes, seen = {}, {}, set()
    for r in records.collect():
        try:
            doc = json.loads(r.raw_log)
        except ValueError:
            continue
        if (r.log_file_name, r.log_file_row_id) in seen or not isinstance(doc, dict):
            continue
        seen.add((r.log_file_name, r.log_file_row_id))
        feed = r.log_file_name.split("/")[0]
        sizes[feed] = sizes.get(feed, 0) + 1
        for key, value in doc.items():
            uses = want.setdefault((feed, key), [0, 0, r.file_landed_utc, r.file_landed_utc])
            uses[:2] = uses[0] + 1, uses[1] + (value is None)
            uses[2:] = min(uses[2], r.file_landed_utc), max(uses[3], r.file_landed_utc)
    got = {(r.feed, r.key_name): [r.records, r.null_records, r.first_landed_utc, r.last_landed_utc] for r in logs.feed_keys(records).collect()}
    assert got == want
    assert all(r.feed_records == sizes[r.feed] for r in logs.feed_keys(records).collect())


def test_blank_and_doubly_wrong_fruit_records(spark):
    text = "h\nh\nFig%1\n\nKiwi%x%3\nKiwi%x\n"  # made up: a blank record and one with two problems
    stage = spark.createDataFrame([("fruits/a", bytearray(text, "utf-8"))], "file_name string, content binary")
    got = sorted(tuple(r)[1:] for r in stage_loads.fruit_errors(stage).collect())
    assert got == [(4, "field_count", None, None), (5, "field_count", None, None), (5, "not_integer", "id", "x"), (6, "not_integer", "id", "x")]


def test_fruit_files_load_when_all_are_valid(spark, tmp_path):
    stage = spark.createDataFrame([("fruits/a", bytearray(b"h\nh\nFig%1\nKiwi%2\n"))], "file_name string, content binary")
    assert tuple(stage_loads.load_fruit_files_all_or_nothing(stage, f"{tmp_path}/fruit").first()) == ("loaded", 2, 0)
    assert spark.read.parquet(f"{tmp_path}/fruit").count() == 2


def test_escapes_of_the_soil_lookup(spark):
    # Made up: control characters, escaped tabs and backslashes, an empty field, and a NULL.
    text = "id\ttype\tnote\n1\ta\u0001\u0002\tb\\\\\tno\n2\tx\\\ty\tz\\\\t\\t.\n3\t\t\\N\n"
    stage = spark.createDataFrame([("plants/soil_lookup/a", bytearray(text, "utf-8"))], "file_name string, content binary")
    got = sorted(tuple(r)[1:] for r in stage_loads.soil_lookup(stage).collect())
    assert got == [(1, "a\u0001\u0002", "b\\"), (2, "x\ty", "z\\t\t."), (3, "", None)]


def test_pairing_shuffles_rows_once(spark, small_folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        paired = log_jobs.session_lengths(spark, small_folder)
        assert "ReusedExchange" in paired._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_pairing_of_equal_rows(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 5), ("b", None), ("b", 2)], "who string, at long")
    got = with_next_row(rows, ["who"], ["at"], ["at"], "next", F.floor(F.col("at") / 2))
    found = sorted((str(r.who), r.at is not None, r.at or 0, r.next and r.next.at) for r in got.collect())
    assert found[:3] == [("a", True, 1, 1), ("a", True, 1, 5), ("a", True, 5, None)]
    assert found[3:] == [("b", False, 0, 2), ("b", True, 2, None)]
