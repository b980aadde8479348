"""Reusable SQL functions registered on a session; their bodies are SQL, so Catalyst inlines them.

Spark allows one signature per function name, so a function with two call forms is registered
under two names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from landfall.functions.geo import EARTH_RADIUS_M

SUM_OF_THREE = "sum_of_three"
NORMALIZE_CASE = "normalize_case"
DISTANCE_FROM_PAIR = "distance_to_cafe"
DISTANCE_FROM_POINT = "distance_to_cafe_point"


def _haversine_sql(lon: str, lat: str, lon0: float, lat0: float) -> str:
    a = (
        f"pow(sin((radians({lat}) - radians({lat0!r})) / 2), 2) + "
        f"cos(radians({lat0!r})) * cos(radians({lat})) * pow(sin((radians({lon}) - radians({lon0!r})) / 2), 2)"
    )
    root = f"sqrt({a})"
    return f"{2.0 * EARTH_RADIUS_M!r} * asin(CASE WHEN {root} > 1.0 THEN 1.0 ELSE {root} END)"


def register_sum_of_three(spark: SparkSession) -> str:
    """Register ``sum_of_three(a, b, c)``: the sum of three numbers as a double."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SUM_OF_THREE}(a DOUBLE, b DOUBLE, c DOUBLE) "
        "RETURNS DOUBLE RETURN a + b + c"
    )
    return SUM_OF_THREE


def register_normalize_case(spark: SparkSession) -> str:
    """Register ``normalize_case(text)``: each space-separated word capitalized, the rest lower-cased."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {NORMALIZE_CASE}(input_text STRING) "
        "RETURNS STRING RETURN initcap(input_text)"
    )
    return NORMALIZE_CASE


def register_distance_to_point(spark: SparkSession, lon0: float, lat0: float) -> tuple[str, str]:
    """Register meters from a fixed origin, callable with (lon, lat) or with a point struct."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {DISTANCE_FROM_PAIR}(lon DOUBLE, lat DOUBLE) "
        f"RETURNS DOUBLE RETURN {_haversine_sql('lon', 'lat', lon0, lat0)}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {DISTANCE_FROM_POINT}(p STRUCT<lon: DOUBLE, lat: DOUBLE>) "
        f"RETURNS DOUBLE RETURN {_haversine_sql('p.lon', 'p.lat', lon0, lat0)}"
    )
    return DISTANCE_FROM_PAIR, DISTANCE_FROM_POINT
