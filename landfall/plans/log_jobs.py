"""Log pipeline jobs over a folder of tables (``game_logs``, ``ip_locations``).

Each function takes a session and the folder holding the tables and returns the job's result.
Jobs that maintain tables write them under a fresh run folder in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.merge import delete_rows
from landfall.plans import disjoint_lookup, log_archive, logs, presence, retention, sessions, travel
from landfall.sources import game_logs as gl
from landfall.storage import read_table, replace_table, run_folder, write_table

# Gamer removed from the live table after the snapshot is taken.
SNAPSHOT_DELETED_GAMER = "lucky_lynx"

# Marker whose records are deleted from the raw table.
DELETE_MARKER = "ConsoleClient"

# Folder of records replayed under new file names.
REPLAY_PREFIX = "pipeline/replay/"

# Zone used to show event times.
DISPLAY_ZONE = "America/Denver"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "game_logs")


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_locations")


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return gl.parsed_rows(_records(spark, folder))


def _stored_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed current-feed layer written once, for jobs that read it along several branches."""
    run = run_folder(spark, "parsed")
    return write_table(_parsed(spark, folder).drop("raw_log"), f"{run}/parsed")


def enhanced_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enhanced log rows computed from the tables, not yet stored."""
    return logs.enhance(_parsed(spark, folder), _ranges(spark, folder))


def merged_events(spark: SparkSession, folder: str) -> DataFrame:
    """What an insert-only merge of the enhanced logs leaves in an empty table, not stored."""
    return logs.merged_events(enhanced_rows(spark, folder))


def raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the records into a raw table (run twice: the rerun adds nothing)."""
    run = run_folder(spark, "raw-load")
    records = _records(spark, folder)
    logs.raw_load(records, f"{run}/raw", f"{run}/quarantine")
    return logs.raw_load(records, f"{run}/raw", f"{run}/quarantine")


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Current-feed view of the raw records."""
    return _parsed(spark, folder)


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Record positions failing validation, with the first failed check."""
    return logs.quarantine(_records(spark, folder))


def delete_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The raw record table after deleting records that contain the marker."""
    run = run_folder(spark, "delete-matching")
    table = write_table(_records(spark, folder), f"{run}/records")
    return replace_table(logs.delete_matching(table, DELETE_MARKER), f"{run}/records").select(
        "log_file_name", "log_file_row_id", "file_landed_utc", "raw_log"
    )


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Gamer events recorded at several file positions."""
    return logs.duplicate_records(_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose file landed over a day after their event."""
    return logs.late_arrivals(_records(spark, folder))


def feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """JSON keys of each log feed over time, to see whether a new feed needs table changes."""
    return logs.feed_keys(_records(spark, folder))


def tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the log layers."""
    return logs.layer_tallies(_records(spark, folder), _ranges(spark, folder))


def address_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields of each distinct logged address."""
    return logs.address_fields(_parsed(spark, folder))


def range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every range holding each valid logged IPv4 address."""
    return logs.range_lookup(_parsed(spark, folder), _ranges(spark, folder))


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of current-feed rows the IP range lookup locates."""
    return logs.lookup_coverage(_stored_parsed(spark, folder), _ranges(spark, folder))


def validate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found in the IP range lookup."""
    return logs.validate_ranges(_ranges(spark, folder))


def unlocated(spark: SparkSession, folder: str) -> DataFrame:
    """Logged addresses that cannot be placed, with the reason."""
    return logs.unlocated(_stored_parsed(spark, folder), _ranges(spark, folder))


def enhanced(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enhanced table, replacing its contents, and return it."""
    run = run_folder(spark, "enhanced")
    return write_table(enhanced_rows(spark, folder), f"{run}/enhanced").select(*logs.ENHANCED_COLUMNS)


def enhanced_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the enhanced table, keep its schema and refill it (twice: the same rows)."""
    run = run_folder(spark, "enhanced-reload")
    source = enhanced_rows(spark, folder)
    logs.reload_table(source, f"{run}/enhanced")
    return logs.reload_table(source, f"{run}/enhanced").select(*logs.ENHANCED_COLUMNS)


def _merged_table(spark: SparkSession, folder: str, run: str) -> DataFrame:
    # The source is the stored enhanced table, so each merge run reads it instead of parsing again.
    source = write_table(enhanced_rows(spark, folder), f"{run}/source")
    target = f"{run}/enhanced"
    logs.merge_into(source, target, logs.MERGE_KEY, f"{run}/rejects")
    return logs.merge_into(source, target, logs.MERGE_KEY, f"{run}/rejects")


def enhanced_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only merge of the enhanced rows into the enhanced table, run twice."""
    return _merged_table(spark, folder, run_folder(spark, "enhanced-merge")).select(*logs.ENHANCED_COLUMNS)


def merge_update(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite addresses of enhanced rows matched by replayed records."""
    run = run_folder(spark, "merge-update")
    target = _merged_table(spark, folder, run)
    replayed = gl.parsed_rows(_records(spark, folder).filter(F.col("log_file_name").startswith(REPLAY_PREFIX)))
    updated = logs.update_matching_addresses(target, replayed)
    return replace_table(updated, f"{run}/enhanced").select(*logs.ENHANCED_COLUMNS)


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the enhanced table, then delete one gamer from the live table; returns the snapshot."""
    run = run_folder(spark, "snapshot")
    live = _merged_table(spark, folder, run)
    copy = write_table(live, f"{run}/snapshot")
    replace_table(delete_rows(live, F.col("gamer_name") == SNAPSHOT_DELETED_GAMER), f"{run}/enhanced")
    return copy.select(*logs.ENHANCED_COLUMNS)


def events_in_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed event times shown in the display zone."""
    return logs.events_in_zone(_parsed(spark, folder), DISPLAY_ZONE)


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from each event to the gamer's next event, longest first."""
    return sessions.session_lengths(merged_events(spark, folder))


def session_heatgrid(spark: SparkSession, folder: str) -> DataFrame:
    """One row per closed session with its band and time of day."""
    return sessions.heatgrid(merged_events(spark, folder))


def session_heatgrid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sessions and minutes by band and time of day."""
    return sessions.heatgrid_counts(merged_events(spark, folder))


def gamer_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each gamer's local event times as one text."""
    return sessions.event_times(merged_events(spark, folder))


def gamer_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity per gamer in local time."""
    return sessions.daily_activity(merged_events(spark, folder))


def minutes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sessions and minutes by country and time of day."""
    return sessions.minutes_by_country(merged_events(spark, folder))


def sessions_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sessions and minutes by weekday and time of day."""
    return sessions.by_weekday(merged_events(spark, folder))


def unclosed_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Per gamer, logins never followed by a logoff."""
    return sessions.unclosed_logins(merged_events(spark, folder))


def distinct_gamers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct gamers per country and UTC day."""
    return sessions.distinct_gamers_approx(merged_events(spark, folder))


def session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate session length percentiles per time of day."""
    return sessions.length_quantiles(merged_events(spark, folder))




def players_online(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, how many gamers were online and the most at one moment."""
    return presence.players_online(_records(spark, folder))


def compact_days(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the landed records by landing day and sum up what each day holds."""
    archive = log_archive.archive_days(_records(spark, folder), run_folder(spark, "log-archive"))
    return log_archive.archived_days(archive)


def lookup_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Write a lookup in which each address belongs to its most specific range alone."""
    return write_table(disjoint_lookup.disjoint_ranges(_ranges(spark, folder)), f"{run_folder(spark, 'disjoint-lookup')}/ranges")


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the gamers who first play in a week come back in each later week."""
    return retention.weekly_retention(_records(spark, folder))


def impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Successive events of a gamer too far apart for the time between them."""
    return travel.impossible_travel(_parsed(spark, folder), _ranges(spark, folder))
