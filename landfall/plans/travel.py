"""Events of one gamer too far apart for the time between them: a shared or stolen account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.geo import haversine_m
from landfall.functions.temporal import minute_number
from landfall.operators.pairing import with_next_row
from landfall.operators.sizing import shuffled
from landfall.plans.logs import MERGE_KEY, locate_addresses
from landfall.plans.presence import micros

FASTEST_KMH = 1000
PAIRING_MINUTES = 60


def impossible_travel(parsed: DataFrame, ranges: DataFrame, fastest_kmh: float = FASTEST_KMH) -> DataFrame:
    """Successive located events of a gamer that no journey at ``fastest_kmh`` could join.

    Each distinct address is placed once; of several ranges that place it, the smallest ``start_ip``
    counts. Events at the same time are too far apart at any distance above 0. Places without
    coordinates have no distance and are never reported.
    """
    complete = {"gamer_name": "user_login", "game_event_utc": "datetime_iso8601", "game_event_name": "user_event"}
    named = parsed.select("ip_address", *[F.col(complete[name]).alias(name) for name in MERGE_KEY]).dropna()
    events = named.select("gamer_name", "game_event_utc", "ip_address").distinct()
    place = F.min_by(F.struct("city", "lat", "lng"), "start_ip").alias("place")
    places = locate_addresses(events.select("ip_address").distinct(), ranges, keyed=True).groupBy("ip_address").agg(place)
    located = events.join(shuffled(places), "ip_address").select("gamer_name", "game_event_utc", "ip_address", "place.*")

    bucket = F.floor(minute_number(F.col("game_event_utc")) / PAIRING_MINUTES)
    payload = ["game_event_utc", "ip_address", "city", "lat", "lng"]
    moves = with_next_row(located, ["gamer_name"], ["game_event_utc", "ip_address"], payload, "next", bucket)
    moves = moves.withColumn("distance_m", haversine_m(F.col("lng"), F.col("lat"), F.col("next.lng"), F.col("next.lat")))
    hours = (micros(F.col("next.game_event_utc")) - micros(F.col("game_event_utc"))) / 3_600_000_000
    return moves.filter(F.col("distance_m") > hours * fastest_kmh * 1000).select(
        "gamer_name",
        F.col("game_event_utc").alias("from_utc"),
        F.col("ip_address").alias("from_ip"),
        F.col("city").alias("from_city"),
        F.col("next.game_event_utc").alias("to_utc"),
        F.col("next.ip_address").alias("to_ip"),
        F.col("next.city").alias("to_city"),
        "distance_m",
    )
