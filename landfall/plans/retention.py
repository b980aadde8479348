"""How many gamers come back: weekly cohorts by first event, followed through later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.presence import HOUR, gamer_events


def weekly_retention(records: DataFrame) -> DataFrame:
    """Per cohort and each later week with any events: the cohort's gamers and those active.

    A gamer's cohort is the week of the first event. Weeks start on Monday 00:00 UTC.
    """
    day = F.date_from_unix_date(F.floor(F.col("at") / (24 * HOUR)).cast("int"))
    active = gamer_events(records).select("gamer", F.date_sub(day, F.weekday(day)).alias("active_week")).distinct()
    cohorts = active.groupBy("gamer").agg(F.min("active_week").alias("cohort_week"))
    counts = active.join(cohorts, "gamer").groupBy("cohort_week", "active_week").agg(F.count(F.lit(1)).alias("active_gamers"))
    sizes = counts.filter("cohort_week = active_week").select("cohort_week", F.col("active_gamers").alias("cohort_gamers"))
    # The calendar's weeks, at most some thousands, go to every cohort as one array.
    weeks = active.agg(F.collect_set("active_week").alias("weeks")).withColumn("one", F.lit(1))
    later = F.filter("weeks", lambda week: week >= F.col("cohort_week"))
    grid = sizes.withColumn("one", F.lit(1)).join(F.broadcast(weeks), "one").select(
        "cohort_week", "cohort_gamers", F.explode(later).alias("active_week")
    )
    returned = F.coalesce("active_gamers", F.lit(0))
    return grid.join(counts, ["cohort_week", "active_week"], "left").select(
        "cohort_week",
        "active_week",
        (F.date_diff("active_week", "cohort_week") / 7).cast("int").alias("week_no"),
        "cohort_gamers",
        returned.alias("active_gamers"),
        (returned / F.col("cohort_gamers")).alias("retained_share"),
    )
