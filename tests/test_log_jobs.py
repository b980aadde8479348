"""The log pipeline jobs against reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from landfall.plans import log_jobs
from landfall.plans import log_sql as q
from tests.oracle import assert_same_rows

CASES = [
    (log_jobs.parsed, q.LOGS_PARSED, ()),
    (log_jobs.raw_load, q.RAW_RECORDS, ("load_ltz",)),
    (log_jobs.quarantine, q.QUARANTINE_REASONS, ()),
    (log_jobs.delete_matching, q.DELETE_MATCHING, ()),
    (log_jobs.duplicate_records, q.DUPLICATE_EVENTS, ()),
    (log_jobs.late_arrivals, q.LATE_RECORDS, ()),
    (log_jobs.tallies, q.LAYER_COUNTS, ()),
    (log_jobs.address_fields, q.ADDRESS_FIELDS, ()),
    (log_jobs.range_lookup, q.RANGE_MATCHES, ()),
    (log_jobs.validate_ranges, q.RANGE_PROBLEMS, ()),
    (log_jobs.lookup_coverage, q.LOOKUP_COVERAGE, ()),
    (log_jobs.unlocated, q.UNLOCATED_ADDRESSES, ()),
    (log_jobs.enhanced, q.ENHANCED_EVENTS, ()),
    (log_jobs.enhanced_reload, q.ENHANCED_EVENTS, ()),
    (log_jobs.enhanced_merge, q.MERGED_EVENTS, ()),
    (log_jobs.snapshot, q.MERGED_EVENTS, ()),
    (log_jobs.events_in_zone, q.EVENTS_IN_DENVER, ()),
    (log_jobs.session_lengths, q.SESSION_LENGTHS, ()),
    (log_jobs.session_heatgrid, q.SESSION_HEATGRID, ()),
    (log_jobs.session_heatgrid_counts, q.HEATGRID_COUNTS, ()),
    (log_jobs.minutes_by_country, q.MINUTES_BY_COUNTRY, ()),
    (log_jobs.sessions_by_weekday, q.SESSIONS_BY_WEEKDAY, ()),
    (log_jobs.gamer_event_times, q.EVENT_TIMES, ()),
    (log_jobs.unclosed_logins, q.UNCLOSED_LOGINS, ()),
    (log_jobs.gamer_daily_activity, q.DAILY_ACTIVITY, ()),
    (log_jobs.distinct_gamers_approx, q.GAMERS_PER_COUNTRY_DAY, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, folder, job, sql, ignore):
    assert_same_rows(job(spark, folder), folder, sql, ignore)


def test_raw_load_rerun_skips_loaded_files(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from landfall.plans import logs

    records = spark.read.parquet(f"{folder}/game_logs.parquet")
    raw, quarantine = str(tmp_path / "raw"), str(tmp_path / "quarantine")
    some = records.filter(F.col("log_file_name") < "pipeline/2025_02")
    first = logs.raw_load(some, raw, quarantine).count()
    assert logs.raw_load(some, raw, quarantine).count() == first
    total = logs.raw_load(records, raw, quarantine).count()
    assert total == log_jobs.raw_load(spark, folder).count()
    not_json = spark.read.parquet(quarantine).select("log_file_name", "log_file_row_id").distinct().count()
    assert not_json == log_jobs.quarantine(spark, folder).filter(F.col("reason") == "not_json").count()


def test_enhance_with_a_lookup_too_large_to_broadcast(spark, folder, monkeypatch):
    from landfall.operators import sizing
    from landfall.plans import logs

    parsed = spark.read.parquet(f"{folder}/game_logs.parquet")
    ranges = spark.read.parquet(f"{folder}/ip_locations.parquet")
    from landfall.sources import game_logs as gl

    rows = gl.parsed_rows(parsed)
    small = logs.enhance(rows, ranges)
    expected = sorted(repr(tuple(r)) for r in small.collect())
    monkeypatch.setattr(sizing, "BROADCAST_MAX_ROWS", 10)
    monkeypatch.setattr(logs, "fits_broadcast", lambda df, max_rows=10: sizing.fits_broadcast(df, max_rows))
    large = logs.enhance(rows, ranges)
    assert sorted(repr(tuple(r)) for r in large.collect()) == expected
