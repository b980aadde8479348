"""Results must not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.plans import catalog_jobs, log_jobs, stage_jobs

JOBS = [
    log_jobs.late_arrivals,
    log_jobs.events_in_zone,
    log_jobs.enhanced,
    log_jobs.session_heatgrid_counts,
    log_jobs.gamer_daily_activity,
    log_jobs.quarantine,
    stage_jobs.posts_dated,
    stage_jobs.stage_list,
    catalog_jobs.pending_orders,
]


def _zone_free(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, small_folder, job):
    base = _zone_free(job(spark, small_folder))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        shifted = _zone_free(job(spark, small_folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
