"""Operators and column functions on small rows built here, odd cases included, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.functions.ip import ip_fields
from landfall.functions.temporal import minutes_crossed, parse_log_time
from landfall.operators.keys import with_sequence_ids
from landfall.operators.merge import delete_rows, merge_insert, merge_update
from landfall.operators.pairing import with_next_event
from landfall.operators.range_join import binned_range_join, keyed_range_join


def test_binned_range_join_equals_brute_force(spark):
    rnd = random.Random(7)
    ranges = []
    for i in range(300):
        lo = rnd.randrange(0, 2**24)
        span = rnd.choice([0, 1, 255, 256, 3000, 65535, 65536, 200_000, 5_000_000])
        ranges.append((i, lo, lo + span))
    ranges += [(900, 10, 5), (901, None, 50), (902, 0, 0), (903, 2**32 - 1, 2**32 - 1)]  # inverted, NULL, edges
    values = [(j, rnd.randrange(0, 2**24)) for j in range(2000)] + [(5000, 0), (5001, 2**32 - 1), (5002, None)]
    values += [(6000 + k, lo) for k, (_, lo, hi) in enumerate(ranges[:50]) if lo is not None]
    want = sorted(
        (v, r) for v, x in values for r, lo, hi in ranges if x is not None and lo is not None and hi is not None and lo <= x <= hi
    )
    vdf = spark.createDataFrame(values, "vid long, x long")
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    got = sorted(tuple(r) for r in binned_range_join(vdf, rdf, "x", "lo", "hi").select("vid", "rid").collect())
    assert got == want


def test_keyed_range_join_respects_the_key(spark):
    values = spark.createDataFrame([(1, 70000, 65536), (2, 70000, 0)], "vid long, x long, k long")
    ranges = spark.createDataFrame([(10, 60000, 80000, 0)], "rid long, lo long, hi long, key long")
    got = [tuple(r) for r in keyed_range_join(values, ranges, "x", "k", "lo", "hi", "key").select("vid", "rid").collect()]
    assert got == [(2, 10)]


def test_next_event_equals_plain_window_with_a_hot_entity(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(3000):
        who = "hot" if i % 3 == 0 else f"g{rnd.randrange(40)}"
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 40 * 86400))
        rows.append((who, ts, rnd.choice(["A", "B", None])))
    rows += [("tie", base, "B"), ("tie", base, "A"), ("tie", base, None), ("solo", base, "A")]
    df = spark.createDataFrame(rows, "who string, ts timestamp_ntz, c string")
    got = with_next_event(df, ["who"], "ts", "nxt", tiebreak=["c"], bucket_minutes=60)
    w = Window.partitionBy("who").orderBy(F.col("ts"), F.col("c").asc_nulls_first())
    want = df.withColumn("nxt", F.lead("ts").over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_merge_insert_is_idempotent_and_rejects_null_keys(spark):
    schema = "k1 string, k2 long, v string"
    target = spark.createDataFrame([("a", 1, "old")], schema)
    source = spark.createDataFrame(
        [("a", 1, "new"), ("b", 2, "x"), ("b", 2, "x"), ("b", 2, "y"), (None, 3, "n"), ("c", None, "n")], schema
    )
    inserts, rejects = merge_insert(source, target, ["k1", "k2"])
    assert sorted(tuple(r) for r in inserts.collect()) == [("b", 2, "x"), ("b", 2, "y")]
    assert rejects.count() == 2
    after = target.unionByName(inserts)
    again, _ = merge_insert(source, after, ["k1", "k2"])
    assert again.count() == 0


def test_merge_update_and_delete(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    source = spark.createDataFrame([(1, "z"), (1, "z"), (None, "q")], "sk long, nv string")
    out = merge_update(target, source, [("k", "sk")], {"v": F.col("nv")}).drop("_matched")
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k)) == [(1, "z"), (2, "b"), (None, "c")]
    assert sorted(tuple(r) for r in delete_rows(target, F.col("k") == 2).collect() if r.k is not None) == [(1, "a")]
    assert delete_rows(target, F.col("k") == 2).count() == 2  # NULL predicate keeps the row


def test_sequence_ids_are_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("key"))
    prior = spark.createDataFrame([(41,)], "order_uid long")
    out = with_sequence_ids(df, ["key"], "uid", after=prior, after_col="order_uid", partitions=5)
    rows = sorted((r.key, r.uid) for r in out.collect())
    assert [u for _, u in rows] == list(range(42, 1042))


def test_ip_fields(spark):
    cases = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "01.2.3.4", "1.2.3", " 1.2.3.4", "", "2001:db8::17", "::1",
             "::ffff:1.2.3.4", "2001:db8:::1", "fe80::1::2", "unknown", None]
    df = spark.createDataFrame([(c,) for c in cases], "ip string")
    got = {r.ip: (r.f.family, r.f.ipv4, r.f.join_key) for r in df.select("ip", ip_fields(F.col("ip")).alias("f")).collect()}
    assert got["1.2.3.4"] == (4, 16909060, 16908288)
    assert got["255.255.255.255"] == (4, 4294967295, 4294901760)
    assert got["01.2.3.4"][0] == 4
    for bad in ["256.1.1.1", "1.2.3", " 1.2.3.4", "", "unknown", "2001:db8:::1", "fe80::1::2"]:
        assert got[bad] == (None, None, None), bad
    for v6 in ["2001:db8::17", "::1", "::ffff:1.2.3.4"]:
        assert got[v6] == (6, None, None), v6


def test_time_parsing_and_minutes(spark):
    texts = ["2025-01-06 10:00:00.123", "2025-01-06T10:00:00", "2025-01-06 10:00:00", "01/03/2025 08:46",
             "2025-02-30 10:00:00", "2025-01-06 10:00:00Z", " 2025-01-06 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.p for r in df.select("t", parse_log_time(F.col("t")).alias("p")).collect()}
    assert got["2025-01-06 10:00:00.123"] == dt.datetime(2025, 1, 6, 10, 0, 0, 123000)
    assert got["2025-01-06T10:00:00"] == dt.datetime(2025, 1, 6, 10)
    for bad in ["01/03/2025 08:46", "2025-02-30 10:00:00", "2025-01-06 10:00:00Z", " 2025-01-06 10:00:00"]:
        assert got[bad] is None, bad
    pairs = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 10, 0, 59), dt.datetime(2025, 1, 1, 10, 1, 1)),
         (dt.datetime(2025, 1, 1, 23, 59, 59), dt.datetime(2025, 1, 2, 0, 0, 0)),
         (dt.datetime(2025, 1, 1, 10, 0, 0), dt.datetime(2025, 1, 1, 10, 40, 59))], "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in pairs.select(minutes_crossed(F.col("a"), F.col("b")).alias("m")).collect()] == [1, 1, 40]


def test_numbered_records_across_splits(spark, tmp_path):
    import gzip

    from landfall.sources.lines import read_numbered_records

    # Made-up files: one larger than the split size, one gzip, one with invalid bytes and no final LF.
    big = "".join(f"row {i:06d} {'x' * (i % 50)}\n" for i in range(40000)).encode()
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "big.txt").write_bytes(big)
    (tmp_path / "a" / "small.txt.gz").write_bytes(gzip.compress(b"h1\nh2\nKiwi%18\n"))
    (tmp_path / "bad.txt").write_bytes(b"ok\nKiw\xff%18\nlast")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = read_numbered_records(spark, str(tmp_path))
        got = numbered.collect()
        # Only the table of splits is sorted and shuffled, behind the broadcast; records stay in place.
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("a/big.txt", i + 1, line) for i, line in enumerate(big.decode().split("\n")[:-1])]
    want += [("a/small.txt.gz", 1, "h1"), ("a/small.txt.gz", 2, "h2"), ("a/small.txt.gz", 3, "Kiwi%18")]
    want += [("bad.txt", 1, "ok"), ("bad.txt", 2, "Kiw�%18"), ("bad.txt", 3, "last")]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_sequence_never_reuses_ids(spark, tmp_path):
    from landfall.operators.keys import Sequence

    seq = Sequence(spark, str(tmp_path / "seq"))
    table = spark.createDataFrame([(5,), (9,)], "uid long")
    first = seq.next_value(table, "uid")
    assert first == 10
    seq.advance(3, first)
    shrunk = spark.createDataFrame([(5,)], "uid long")  # the rows with the top ids were deleted
    assert seq.next_value(shrunk, "uid") == 13


def test_update_rows(spark):
    from landfall.operators.merge import update_rows

    t = spark.createDataFrame([(1, False, "a"), (2, None, "b"), (3, True, "c")], "k long, filled boolean, v string")
    out = update_rows(t, {"v": F.lit("x")}, where=F.col("filled") == F.lit(False))
    assert sorted(tuple(r) for r in out.collect()) == [(1, False, "x"), (2, None, "b"), (3, True, "c")]
    assert {r.v for r in update_rows(t, {"v": F.lit("y")}).collect()} == {"y"}


def test_insert_values_with_defaults(spark):
    from landfall.operators.merge import insert_values

    table = spark.createDataFrame([(1, False, "Ana", None)], "order_uid long, order_filled boolean, name string, note string")
    out = insert_values(table, [(2, "Bo"), (3, None)], ["order_uid", "name"], {"order_filled": F.lit(False)})
    assert sorted(tuple(r) for r in out.collect()) == [(1, False, "Ana", None), (2, False, "Bo", None), (3, False, None, None)]


def test_image_matches_by_slice(spark):
    from landfall.plans.shop import image_matches_by_slice

    # Made-up catalog rows and image listing.
    products = spark.createDataFrame(
        [("Red", "https://img.example/x/red.png"), ("Blue", "https://img.example/x/blue.png"), ("Odd", "short")],
        "color_or_style string, direct_url string",
    )
    images = spark.createDataFrame([("/red.png", 10), ("red.png", 11), ("/blue.png", 12)], "relative_path string, size long")
    got = sorted(tuple(r) for r in image_matches_by_slice(products, images, 22, 50).collect())
    assert got == [("Blue", "/blue.png", 12), ("Red", "/red.png", 10)]


def test_large_lookup_is_shuffled_with_equal_rows(spark, monkeypatch):
    """Few fields of parsed JSON look small to the planner; their rows must not be broadcast."""
    from landfall.operators import range_join, sizing
    from landfall.plans import logs
    from landfall.sources import game_logs

    # Records and ranges made up for the test.
    text = '{"datetime_iso8601":"2025-01-06 10:00:0%d","ip_address":"%s","user_event":"login","user_login":"a"}'
    addresses = ["1.0.0.7", "1.0.0.7", "1.0.1.9", "9.9.9.9", "no address", "1.1.0.1"]
    records = spark.createDataFrame([(text % (i % 3, a),) for i, a in enumerate(addresses)], "raw_log string")
    ranges = spark.createDataFrame(
        [(16777216, 16777983, 16777216, "A", "R", "US", "UTC"), (16777300, 16777983, 16777216, "B", None, "US", "UTC"),
         (16842752, 16842800, 16842752, None, "R", "DE", "Europe/Berlin")],
        "start_ip_int long, end_ip_int long, join_key long, city string, region string, country string, timezone string",
    )
    small = logs.enhance(game_logs.parsed_rows(records), ranges)
    monkeypatch.setattr(logs, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(range_join, "broadcast_if_small", lambda df: sizing.broadcast_if_small(df, 0))
    large = logs.enhance(game_logs.parsed_rows(records), ranges)
    assert "Broadcast" not in large._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, large.collect())) == sorted(map(str, small.collect()))
    assert small.count() == 5
