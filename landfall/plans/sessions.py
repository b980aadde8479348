"""Game sessions from enhanced log events: each event paired with the gamer's next one.

Every event pairs with the next event of the same gamer in local time, whatever the event names;
the session length is the number of minute boundaries crossed. Sessions feed a heat grid of
length band by local time of day, and per-country, per-weekday and quantile summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.temporal import minute_number, minutes_crossed, session_band
from landfall.operators.pairing import with_next_event, with_next_row

# Within equal local times, events follow each other by place so each pairing is fixed.
TIE_ORDER = ["country", "city"]

# Sessions of at least this many minutes count as long.
LONG_SESSION_MINUTES = 40


def paired_sessions(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Merged enhanced events with ``login``, ``logout`` and ``game_session_length`` added."""
    paired = with_next_event(
        events, by=["gamer_name"], ts="game_event_ltz", out="logout", tiebreak=TIE_ORDER, bucket_minutes=bucket_minutes
    )
    return paired.withColumn("login", F.col("game_event_ltz")).withColumn(
        "game_session_length",
        F.coalesce(minutes_crossed(F.col("login"), F.col("logout")), F.lit(0)).cast("long"),
    )


def session_lengths(events: DataFrame) -> DataFrame:
    """(gamer_name, login, logout, game_session_length), longest first."""
    return (
        paired_sessions(events.select("gamer_name", "game_event_ltz", *TIE_ORDER))
        .select("gamer_name", "login", "logout", "game_session_length")
        .orderBy(F.col("game_session_length").desc())
    )


def closed_sessions(events: DataFrame) -> DataFrame:
    """Sessions with a logout, carrying the starting event's place, weekday and time of day."""
    needed = events.select("gamer_name", "game_event_ltz", *TIE_ORDER, "dow_name", "tod_name")
    return paired_sessions(needed).filter(F.col("logout").isNotNull())


def heatgrid(events: DataFrame) -> DataFrame:
    """One row per closed session: its length band and time of day (not aggregated)."""
    return closed_sessions(events).select(
        session_band(F.col("game_session_length")).alias("session_length"), "tod_name"
    )


def heatgrid_counts_of(closed: DataFrame) -> DataFrame:
    """Sessions and minutes per (band, time of day) of closed-session rows."""
    return (
        closed.groupBy(session_band(F.col("game_session_length")).alias("session_length"), "tod_name")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("game_session_length").cast("long").alias("total_minutes"))
    )


def heatgrid_counts(events: DataFrame) -> DataFrame:
    """Closed sessions and their minutes by length band and local time of day."""
    return heatgrid_counts_of(closed_sessions(events))


def minutes_by_country(events: DataFrame) -> DataFrame:
    """Closed sessions, minutes and average minutes by country and time of day."""
    return (
        closed_sessions(events)
        .groupBy("country", "tod_name")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("game_session_length").cast("long").alias("total_minutes"))
        .withColumn("avg_minutes", (F.col("total_minutes") / F.col("sessions")).cast("double"))
    )


def by_weekday(events: DataFrame) -> DataFrame:
    """Closed sessions, minutes and long sessions by local weekday and time of day."""
    return (
        closed_sessions(events)
        .groupBy("dow_name", "tod_name")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("game_session_length").cast("long").alias("total_minutes"),
            F.count(F.when(F.col("game_session_length") >= LONG_SESSION_MINUTES, F.lit(1))).alias("long_sessions"),
        )
    )


def length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th, 99th percentile session length per time of day.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side, with rank error
    about 1 / ``accuracy`` of the group size.
    """
    q = F.percentile_approx("game_session_length", [0.5, 0.9, 0.99], accuracy)
    return (
        closed_sessions(events)
        .groupBy("tod_name")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "tod_name",
            "sessions",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def event_times(events: DataFrame) -> DataFrame:
    """Each gamer's local event times, oldest first, as one ' / '-joined text, and their count."""
    return events.groupBy("gamer_name").agg(
        F.expr("listagg(cast(game_event_ltz as string), ' / ') within group (order by game_event_ltz)").alias(
            "login_and_logout"
        ),
        F.count(F.lit(1)).alias("event_count"),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Per gamer and local date: events, logins, logoffs, first and last event, distinct places."""
    return events.groupBy("gamer_name", F.to_date("game_event_ltz").alias("local_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("game_event_name") == "login", F.lit(1))).alias("logins"),
        F.count(F.when(F.col("game_event_name") == "logoff", F.lit(1))).alias("logoffs"),
        F.min("game_event_ltz").alias("first_event_ltz"),
        F.max("game_event_ltz").alias("last_event_ltz"),
        F.countDistinct("city").alias("places"),
    )


def distinct_gamers_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct gamers per country and UTC day (HyperLogLog++, relative error ``rsd``)."""
    return events.groupBy("country", F.to_date("game_event_utc").alias("event_date")).agg(
        F.approx_count_distinct("gamer_name", rsd).cast("double").alias("gamers_approx")
    )


def unclosed_logins(events: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per gamer: logins, and logins whose next event is not a logoff (or that have none).

    Event names compare exactly ('LOGIN' is not a login). Pairing follows session_lengths; events
    at the same time and place follow each other by name, so the next event is always defined.
    """
    bucket = F.floor(minute_number(F.col("game_event_ltz")) / bucket_minutes)
    order = ["game_event_ltz", *TIE_ORDER, "game_event_name"]
    paired = with_next_row(events.select("gamer_name", *order), ["gamer_name"], order, ["game_event_name"], "_next", bucket)
    is_login = F.col("game_event_name") == "login"
    unclosed = is_login & ~F.coalesce(F.col("_next.game_event_name") == "logoff", F.lit(False))
    return (
        paired.groupBy("gamer_name")
        .agg(F.count(F.when(is_login, F.lit(1))).alias("logins"), F.count(F.when(unclosed, F.lit(1))).alias("unclosed_logins"))
        .filter(F.col("logins") > 0)
    )
