"""Inputs at the edge of what the column functions accept; all texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.functions import ip, json, temporal
from landfall.sources import stage


def test_text_before_a_line_break_is_not_enough(spark):
    row = spark.createDataFrame([("1.2.3.4\n", "::1\n", "2025-01-06 10:00:00\n", "12\r")], "a string, b string, t string, n string")
    found = row.select(ip.ipv4_number(F.col("a")), ip.is_ipv6(F.col("b")), temporal.parse_log_time(F.col("t")), stage.as_int(F.col("n")))
    assert tuple(found.first()) == (None, False, None, None)


def test_utc_time_does_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instant = F.timestamp_seconds(F.lit(1762065000))  # 01:30 local time, for the second time that night
        found = spark.range(1).select(temporal.as_utc_ntz(instant).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == str(dt.datetime(2025, 11, 2, 6, 30))


def test_document_too_large_to_parse_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(json, "MAX_DOCUMENT_BYTES", 20)
    for text, fits in (("[1]", True), ("[" + "1," * 20 + "1]", False)):
        parsed = spark.createDataFrame([(text,)], "text string").select(json.parse_json(F.col("text")).cast("string"))
        if fits:
            assert parsed.first()[0] == text
        else:
            with pytest.raises(Exception, match="JSON document of more than 20 bytes"):
                parsed.collect()
