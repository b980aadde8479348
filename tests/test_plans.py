"""Physical plan checks, read from ``explain()``: the plans Spark picks are the intended ones."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from landfall.operators import range_join, sizing
from landfall.plans import catalog_jobs, log_jobs, logs


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def enhance_plan(spark, folder):
    """The enrichment itself, before it is stored."""
    return log_jobs.enhanced_rows(spark, folder)


RANGE_JOBS = [log_jobs.range_lookup, enhance_plan, log_jobs.unlocated, log_jobs.lookup_coverage, log_jobs.tallies]


@pytest.mark.parametrize("job", RANGE_JOBS, ids=[j.__name__ for j in RANGE_JOBS])
def test_range_joins_are_equi_joins(spark, small_folder, job, capsys):
    plan = _plan(job(spark, small_folder), capsys)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


LOG_JOBS = [log_jobs.parsed, log_jobs.quarantine, enhance_plan, log_jobs.session_lengths,
            log_jobs.session_heatgrid_counts, log_jobs.duplicate_records, log_jobs.late_arrivals]


@pytest.mark.parametrize("job", LOG_JOBS, ids=[j.__name__ for j in LOG_JOBS])
def test_log_jobs_stay_in_the_jvm(spark, small_folder, job, capsys):
    plan = _plan(job(spark, small_folder), capsys)
    assert "EvalPython" not in plan


@pytest.mark.parametrize("job", [log_jobs.session_lengths, log_jobs.session_heatgrid_counts, log_jobs.minutes_by_country])
def test_session_windows_are_partitioned(spark, small_folder, job, capsys):
    plan = _plan(job(spark, small_folder), capsys)
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_raw_log_scan_reads_one_column(spark, small_folder, capsys):
    plan = _plan(log_jobs.parsed(spark, small_folder).select("ip_address", "user_login"), capsys)
    assert "ReadSchema: struct<raw_log:string>" in plan


def test_lookup_scan_is_pruned_and_filtered(spark, small_folder, capsys):
    plan = _plan(log_jobs.range_lookup(spark, small_folder), capsys)
    assert "PushedFilters: [IsNotNull(start_ip_int), IsNotNull(end_ip_int)" in plan
    assert "postal" not in plan.split("ip_locations.parquet")[1].split("\n\n")[0]


def test_shared_table_join_pushes_columns(spark, small_folder, capsys):
    plan = _plan(catalog_jobs.join_many_to_many(spark, small_folder), capsys)
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint,l_linenumber:int>" in plan


LOOKUP_JOBS = [log_jobs.distinct_gamers_approx, log_jobs.gamer_event_times, log_jobs.session_heatgrid, log_jobs.tallies,
               log_jobs.unclosed_logins, log_jobs.enhanced, log_jobs.enhanced_reload, log_jobs.merge_update]


@pytest.mark.parametrize("job", LOOKUP_JOBS, ids=[j.__name__ for j in LOOKUP_JOBS])
def test_a_large_lookup_broadcasts_nothing(spark, small_folder, job, monkeypatch):
    """Neither the log rows nor the lookup may pass through the driver, in what is returned or written."""
    plans, write = [], DataFrameWriter.parquet

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def written(self, path, *args, **kwargs):
        planned(self._df)
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(logs, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(range_join, "broadcast_if_small", lambda df: sizing.broadcast_if_small(df, 0))
    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    planned(job(spark, small_folder))
    located = [plan for plan in plans if "start_ip_int" in plan]
    assert located and not any("Broadcast" in plan for plan in located)
