"""Streaming merge batches: replays add nothing, late events re-pair their neighbours."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landfall.plans import sessions
from landfall.streaming import log_pipeline as lp


def _raw(spark, rows, batch_id):
    # Made-up raw log rows: (file, row, time text, event, gamer, address).
    data = [
        (f, r, dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime.fromisoformat(t), e, g, ip, batch_id)
        for f, r, t, e, g, ip in rows
    ]
    return spark.createDataFrame(data, lp.RAW_SCHEMA)


def _ranges(spark):
    # Made-up lookup: 1.0.0.0 - 1.0.0.255 in UTC, 1.0.1.0 - 1.0.1.255 in Kolkata (+05:30).
    return spark.createDataFrame(
        [("1.0.0.0", 16777216, 16777471, 16777216, "A", "RA", "AA", "UTC"),
         ("1.0.1.0", 16777472, 16777727, 16777216, "B", "RB", "BB", "Asia/Kolkata")],
        "start_ip string, start_ip_int long, end_ip_int long, join_key long, city string, region string, country string, timezone string",
    )


def test_replay_and_late_events(spark, tmp_path):
    p = lp.Pipeline(str(tmp_path / "pipe"))
    ranges = _ranges(spark)
    first = _raw(spark, [
        ("f1", 1, "2025-01-06 10:00:00", "login", "ana", "1.0.0.5"),
        ("f1", 2, "2025-01-06 11:00:00", "logoff", "ana", "1.0.0.5"),
        ("f1", 3, "2025-01-06 10:30:00", "login", "bo", "1.0.1.9"),
        ("f1", 4, "2025-01-06 10:31:00", "login", None, "1.0.1.9"),
    ], 0)
    lp.merge_batch(first, 0, p, ranges, keep_sessions=True)
    once = lp.enhanced_table(spark, p).collect()
    lp.merge_batch(first, 0, p, ranges, keep_sessions=True)  # the same batch replayed
    assert sorted(map(tuple, lp.enhanced_table(spark, p).collect())) == sorted(map(tuple, once))
    assert lp.session_table(spark, p).count() == 3
    assert spark.read.parquet(p.rejects).count() == 1  # NULL gamer

    late = _raw(spark, [
        ("f2", 1, "2025-01-06 10:20:00", "logoff", "ana", "1.0.0.5"),  # falls between ana's events
        ("f2", 2, "2025-01-06 10:00:00", "login", "ana", "1.0.0.5"),  # same key as a merged row
    ], 1)
    lp.merge_batch(late, 1, p, ranges, keep_sessions=True)
    events = lp.enhanced_table(spark, p)
    assert events.count() == 4
    want = sessions.paired_sessions(events).select("gamer_name", "login", "logout", "game_session_length")
    got = lp.session_table(spark, p)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    ana = {r.login.hour * 60 + r.login.minute: r.game_session_length for r in got.filter(F.col("gamer_name") == "ana").collect()}
    assert ana == {600: 20, 620: 40, 660: 0}
    counts = {(r.session_length, r.tod_name): r.sessions for r in lp.heatgrid_table(spark, p).collect()}
    assert sum(counts.values()) == 2


def test_pending_rows_and_idle_merge(spark, tmp_path):
    p = lp.Pipeline(str(tmp_path / "pipe"))
    rows = _raw(spark, [("f1", 1, "2025-01-06 10:00:00", "login", "ana", "1.0.0.5")], 0)
    rows.drop("batch_id").write.parquet(f"{p.raw}/batch_id=0")
    assert lp.has_pending(spark, p)
    assert lp.pending_rows(spark, p).count() == 1 and lp.pending_rows(spark, p).count() == 1
    lp.start_merge(spark, p, _ranges(spark)).awaitTermination()
    assert not lp.has_pending(spark, p)
    before = lp.enhanced_table(spark, p).count()
    q = lp.start_merge(spark, p, _ranges(spark))
    q.awaitTermination()
    assert lp.enhanced_table(spark, p).count() == before == 1


def test_load_keeps_each_log_file_together(spark, tmp_path):
    # Made-up log files of ten records each.
    record = '{"datetime_iso8601":"2025-01-06 10:00:00","ip_address":"1.0.0.5","user_event":"login","user_login":"ana"}'
    names = {f"day/logs_{i}.json" for i in range(12)}
    (tmp_path / "landing" / "day").mkdir(parents=True)
    for name in names:
        (tmp_path / "landing" / name).write_text(f"{record}\n" * 9 + "broken\n")
    p = lp.Pipeline(str(tmp_path / "pipe"))
    lp.start_ingest(spark, str(tmp_path / "landing"), p).awaitTermination()
    raw = spark.read.parquet(p.raw).select("log_file_name", "log_file_row_id", F.col("_metadata.file_path").alias("part"))
    raw = raw.groupBy("log_file_name").agg(F.countDistinct("part"), F.countDistinct("log_file_row_id"), F.count("*"))
    assert {tuple(r) for r in raw.collect()} == {(name, 1, 9, 9) for name in names}
    assert spark.read.parquet(p.quarantine).count() == 12
    assert sorted(r.log_file_name for r in spark.read.parquet(p.loaded_files).collect()) == sorted(names)


def test_refreshed_buckets_hold_one_file(spark, tmp_path):
    p = lp.Pipeline(str(tmp_path / "pipe"))
    rows = [("f", i, f"2025-01-{6 + i % 9:02} {i % 24:02}:{i % 60:02}:00", "login", f"gamer {i % 7}", "1.0.0.5") for i in range(300)]
    tasks_merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(tasks_merge)
    spark.conf.set(tasks_merge, "false")  # large batches keep several tasks
    try:
        lp.merge_batch(_raw(spark, rows, 0), 0, p, _ranges(spark), keep_sessions=True)
    finally:
        spark.conf.set(tasks_merge, before)
    for table in (p.sessions, p.heatgrid):
        files = [len(list(bucket.glob("*.parquet"))) for bucket in Path(table).glob("gamer_bucket=*")]
        assert files and set(files) == {1}


def test_materialized_refresh_cycle(spark, tmp_path):
    import shutil

    from landfall.streaming import materialized

    source, table = str(tmp_path / "src"), str(tmp_path / "mv")
    base = spark.range(0, 30).select(F.col("id"), (F.col("id") % 3).alias("g"))

    def view(df):
        return df.select("id", (F.col("g") * 10).alias("g10"))

    def read(paths):
        return spark.read.option("recursiveFileLookup", "true").parquet(*paths)

    base.filter("id < 10").write.parquet(f"{source}/a")
    assert materialized.refresh(spark, source, table, view, read).action == "built"
    base.filter("id >= 10 AND id < 20").write.parquet(f"{source}/b")
    assert materialized.refresh(spark, source, table, view, read).action == "appended"
    assert materialized.refresh(spark, source, table, view, read).action == "unchanged"
    shutil.rmtree(f"{source}/a")  # files made by this test
    base.filter("id >= 20").write.parquet(f"{source}/c")
    assert materialized.refresh(spark, source, table, view, read).action == "rebuilt"
    got = sorted(r.id for r in materialized.stored(spark, table).collect())
    assert got == list(range(10, 30))
    shutil.rmtree(source)  # files made by this test
    (tmp_path / "src").mkdir()
    assert materialized.refresh(spark, source, table, view, read).action == "rebuilt"
    assert materialized.stored(spark, table).count() == 0


@pytest.mark.parametrize("stops_at", ["files", "commits"])
def test_stopped_refresh_adds_no_row_twice(spark, tmp_path, monkeypatch, stops_at):
    from pyspark.sql import DataFrameWriter

    from landfall.streaming import materialized

    source, table = str(tmp_path / "src"), str(tmp_path / "mv")

    def refresh():
        return materialized.refresh(spark, source, table, lambda rows: rows, lambda paths: spark.read.parquet(*paths)).action

    def ids():
        return sorted(r.id for r in materialized.stored(spark, table).collect())

    spark.range(5).write.parquet(f"{source}/a")
    assert refresh() == "built"
    spark.range(5, 9).write.parquet(f"{source}/b")
    write = DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if path.endswith(stops_at):
            raise OSError("storage is gone")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(DataFrameWriter, "parquet", failing)
        refresh()
    assert ids() == list(range(5))
    assert refresh() == "appended"
    assert ids() == list(range(9))
    assert refresh() == "unchanged"


def test_read_stage_names_files_relative_to_the_folder(spark, tmp_path):
    from landfall.sources.stage import read_stage

    (tmp_path / "plants" / "x").mkdir(parents=True)
    (tmp_path / "plants" / "x" / "a.txt").write_bytes(b"h\n1\n")
    (tmp_path / "top.csv").write_bytes(b"")
    got = sorted((r.file_name, bytes(r.content)) for r in read_stage(spark, str(tmp_path)).collect())
    # Spark's binaryFile source does not return zero-length files.
    assert got == [("plants/x/a.txt", b"h\n1\n")]
