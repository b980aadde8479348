"""How many gamers are online at the same time.

A gamer is online from a login up to the logoff that follows it. The spells are cut at full hours, so
every hour can be counted on its own, however many gamers it has and however long they stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.temporal import minute_number
from landfall.operators.pairing import with_next_row
from landfall.sources import game_logs as gl

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970-01-01 to a zoneless time."""
    seconds = F.date_part(F.lit("SECOND"), ts_ntz)
    return minute_number(ts_ntz) * MINUTE + (seconds * 1_000_000).cast("long")


def gamer_events(records: DataFrame) -> DataFrame:
    """Distinct (gamer, at, is_login) of the records that pass validation, ``at`` in microseconds."""
    docs = gl.with_document(records)
    fields = docs.filter(gl.validation_reason(F.col("_doc")).isNull()).select(*gl.typed_fields(F.col("_doc")))
    return fields.select(
        F.col("user_login").alias("gamer"),
        micros(F.col("datetime_iso8601")).alias("at"),
        (F.lower(F.trim("user_event")) == "login").alias("is_login"),
    ).distinct()


def online_spells(records: DataFrame) -> DataFrame:
    """(gamer, start, end) in microseconds: each login whose gamer's next event is a logoff.

    At equal times a logoff comes before a login.
    """
    paired = with_next_row(gamer_events(records), ["gamer"], ["at", "is_login"], ["at", "is_login"], "next", F.floor(F.col("at") / HOUR))
    return paired.filter("is_login and not next.is_login").select("gamer", F.col("at").alias("start"), F.col("next.at").alias("end"))


def players_online(records: DataFrame) -> DataFrame:
    """Per UTC hour with anyone online: the distinct gamers and the most at one moment.

    Changes are summed per moment, then followed within each minute, and the minutes are put
    together last, so the events of a busy hour are spread over sixty windows.
    """
    spells = online_spells(records)
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    parts = spells.select("*", F.explode(hours).alias("hour")).select(
        "gamer", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"), "end"
    )
    players = parts.groupBy("hour").agg(F.count_distinct("gamer").alias("players"))

    comes = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"))
    goes = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    within_hour = F.floor(F.col("end") / HOUR) == F.col("hour")
    moves = parts.select("hour", F.inline(F.array_compact(F.array(comes, F.when(within_hour, goes)))))
    moves = moves.groupBy("hour", "at").agg(F.sum("change").alias("change")).withColumn("minute", F.floor(F.col("at") / MINUTE))
    online = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    minutes = moves.withColumn("online", online).groupBy("hour", "minute").agg(F.max("online").alias("high"), F.sum("change").alias("change"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    at_start = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = minutes.withColumn("high", F.col("high") + at_start).groupBy("hour").agg(F.max("high").alias("peak_players"))

    hour_utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour").cast("int"))
    return players.join(peaks, "hour").select(hour_utc.alias("hour_utc"), "players", "peak_players")
