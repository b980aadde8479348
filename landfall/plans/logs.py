"""The game log pipeline: raw load, parsed view, quarantine, IP location and enrichment.

Layers: landed records -> raw table (typed, with lineage) -> parsed current-feed view ->
enhanced table (place, zone, local time, weekday, time of day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.ip import block_key, ip_fields, ipv4_number
from landfall.functions.temporal import local_wall_time, time_of_day, utc_ntz_as_instant
from landfall.operators import computed_once
from landfall.operators.merge import delete_rows, merge_insert, merge_update, null_key
from landfall.operators.range_join import binned_range_join, keyed_range_join
from landfall.operators.sizing import fits_broadcast, shuffled
from landfall.sources import game_logs as gl
from landfall.storage import read_or_none, run_folder, shared_root, write_table

ENHANCED_COLUMNS = [
    "ip_address",
    "gamer_name",
    "game_event_name",
    "game_event_utc",
    "city",
    "region",
    "country",
    "gamer_ltz_name",
    "game_event_ltz",
    "dow_name",
    "tod_name",
]

MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]

# Text written over the address of enhanced rows that a replayed record matches.
UPDATED_ADDRESS = "Hey, I updated matching rows!"


# ---------------------------------------------------------------- raw layer


def raw_load(records: DataFrame, raw_dir: str, quarantine_dir: str) -> DataFrame:
    """Append records of files not loaded before to the raw table; quarantine non-objects.

    A rerun skips every file already present in the raw table or its quarantine.
    """
    spark = records.sparkSession
    seen = [t.select("log_file_name") for t in (read_or_none(spark, raw_dir), read_or_none(spark, quarantine_dir)) if t is not None]
    new = records
    if seen:
        loaded = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
        new = records.join(loaded.distinct(), "log_file_name", "left_anti")
    # Pinned by a checkpoint, not a cache: Spark refreshes cached plans that read a path it has
    # just written, which would recompute the new files against the grown raw table.
    shared_root(spark)
    # Repeats go after the parse: only rejected records take their text through the shuffle.
    doc = F.col("_doc")
    new = gl.with_document(new).select(
        "log_file_name", F.col("log_file_row_id").cast("long").alias("log_file_row_id"), "file_landed_utc",
        *gl.typed_fields(doc), doc.isNotNull().alias("_loads"), F.when(doc.isNull(), F.col("raw_log")).alias("raw_log"),
    ).dropDuplicates(gl.POSITION).checkpoint(eager=True)
    loaded = new.filter("_loads").withColumn("load_ltz", gl.load_time()).select(*gl.RAW_COLUMNS)
    loaded.write.mode("append").parquet(raw_dir)
    rejected = new.filter("not _loads").select(*gl.POSITION, "file_landed_utc", "raw_log", F.lit("not_json").alias("reason"))
    rejected.write.mode("append").parquet(quarantine_dir)
    return spark.read.parquet(raw_dir).select(*gl.RAW_COLUMNS)


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct record positions failing validation, with the first failed check as reason."""
    docs = gl.with_document(records)
    return (
        docs.select("log_file_name", F.col("log_file_row_id").cast("long").alias("log_file_row_id"),
                    gl.validation_reason(F.col("_doc")).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(gl.POSITION)
    )


def delete_matching(records: DataFrame, marker: str) -> DataFrame:
    """Records whose raw text does not contain ``marker`` (case-sensitive substring)."""
    return delete_rows(records, F.col("raw_log").contains(marker))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Gamer events recorded at more than one file position (replays, files listed twice)."""
    docs = gl.with_document(records)
    typed = docs.filter(F.col("_doc").isNotNull()).select(*gl.POSITION, *gl.typed_fields(F.col("_doc")))
    keys = ["user_login", "user_event", "datetime_iso8601"]
    return (
        typed.filter(~null_key(keys))
        .dropDuplicates(gl.POSITION)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("log_file_name").alias("files"))
        .filter(F.col("copies") > 1)
        .select(
            F.col("user_login").alias("gamer_name"),
            F.col("user_event").alias("game_event_name"),
            F.col("datetime_iso8601").alias("game_event_utc"),
            "copies",
            "files",
        )
    )


def late_arrivals(records: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Records whose file landed more than ``threshold_hours`` after the event it records."""
    docs = gl.with_document(records).filter(F.col("_doc").isNotNull())
    typed = docs.select("log_file_name", F.col("log_file_row_id").cast("long").alias("log_file_row_id"),
                        "file_landed_utc", *gl.typed_fields(F.col("_doc")))
    event_us = F.unix_micros(utc_ntz_as_instant(F.col("datetime_iso8601")))
    late_us = F.unix_micros(F.col("file_landed_utc")) - event_us
    return (
        typed.filter(F.col("datetime_iso8601").isNotNull())
        .withColumn("_late_us", late_us)
        .filter(F.col("_late_us") > F.lit(threshold_hours * 3600 * 1_000_000))
        .dropDuplicates(gl.POSITION)
        .select(
            "log_file_name",
            "log_file_row_id",
            F.col("user_login").alias("gamer_name"),
            F.col("datetime_iso8601").alias("game_event_utc"),
            "file_landed_utc",
            F.floor(F.col("_late_us") / 60_000_000).cast("long").alias("minutes_late"),
        )
    )


def feed_keys(records: DataFrame) -> DataFrame:
    """The top-level JSON keys of each feed (the first folder of the file name) and their use.

    Every record adds a row with a NULL key too, which counts the feed's records in the same pass.
    """
    pairs = F.map_entries(F.col("_doc").cast("map<string,variant>"))
    keys = F.transform(pairs, lambda p: F.struct(p["key"].alias("key_name"), F.is_variant_null(p["value"]).alias("is_null")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key_name"), F.lit(False).alias("is_null")))
    found = gl.with_document(records).filter(F.col("_doc").isNotNull()).select(*gl.POSITION, "file_landed_utc", keys.alias("keys"))
    found = found.dropDuplicates(gl.POSITION).select(
        F.split_part("log_file_name", F.lit("/"), F.lit(1)).alias("feed"), "file_landed_utc", F.inline(F.concat("keys", whole))
    )
    counted = found.groupBy("feed", "key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_null").alias("null_records"),
        F.min("file_landed_utc").alias("first_landed_utc"),
        F.max("file_landed_utc").alias("last_landed_utc"),
    )
    of_feed = F.max(F.when(F.col("key_name").isNull(), F.col("records"))).over(Window.partitionBy("feed"))
    return counted.withColumn("feed_records", of_feed).filter("key_name is not null").select(
        "feed", "key_name", "records", "null_records", "feed_records", "first_landed_utc", "last_landed_utc"
    )


# ---------------------------------------------------------------- addresses


def address_fields(parsed: DataFrame) -> DataFrame:
    """One row per distinct non-null address text with host, family, ipv4 and join key."""
    return (
        parsed.select("ip_address").filter(F.col("ip_address").isNotNull()).distinct()
        .select("ip_address", ip_fields(F.col("ip_address")).alias("f"))
        .select("ip_address", "f.host", "f.family", "f.ipv4", "f.join_key")
    )


def locate_addresses(addresses: DataFrame, ranges: DataFrame, keyed: bool) -> DataFrame:
    """Join distinct valid IPv4 addresses to the ranges holding them.

    ``keyed`` also requires the range's join_key to equal the address's block key, as the lookup's
    own key does; otherwise every range holding the address matches.
    """
    # Computed once: as a plain column, the filter would read the number of every row before the distinct.
    v4 = computed_once(addresses.select("ip_address"), _ipv4=ipv4_number(F.col("ip_address"))).filter(F.col("_ipv4").isNotNull())
    if keyed:
        return keyed_range_join(v4.withColumn("_key", block_key(F.col("_ipv4"))), ranges.filter(F.col("join_key").isNotNull()),
                                "_ipv4", "_key", "start_ip_int", "end_ip_int", "join_key")
    return binned_range_join(v4, ranges, "_ipv4", "start_ip_int", "end_ip_int")


def range_lookup(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every (distinct valid IPv4 address, range holding it), whatever the range's join_key."""
    addresses = parsed.select("ip_address").filter(F.col("ip_address").isNotNull()).distinct()
    return locate_addresses(addresses, ranges, keyed=False).select(
        "ip_address", "start_ip", "city", "region", "country", "timezone"
    )


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """(start_ip, problem) for inverted, mis-keyed, block-crossing and overlapping ranges."""
    r = ranges.filter(F.col("start_ip_int").isNotNull() & F.col("end_ip_int").isNotNull())
    lo, hi, key = F.col("start_ip_int"), F.col("end_ip_int"), F.col("join_key")
    single = r.select(
        "start_ip",
        F.array_compact(F.array(
            F.when(lo > hi, F.lit("inverted")),
            F.when(key.isNull() | (key != block_key(lo)), F.lit("bad_join_key")),
            F.when(F.floor(lo / 65536) != F.floor(hi / 65536), F.lit("crosses_key")),
        )).alias("problems"),
    ).select("start_ip", F.explode("problems").alias("problem"))
    return single.unionByName(overlapping_ranges(r)).distinct()


def overlapping_ranges(ranges: DataFrame, width: int = 65536) -> DataFrame:
    """(start_ip, 'overlap') for every range sharing an address with another row's range.

    Ranges are spread over the blocks they touch and compared only within a block. Sorting each
    block's ranges by start, a range overlaps an earlier one exactly when its start is at most
    the greatest end before it, so no block compares all pairs.
    """
    r = ranges.filter(F.col("start_ip_int") <= F.col("end_ip_int")).select(
        "start_ip", F.col("start_ip_int").alias("_lo"), F.col("end_ip_int").alias("_hi")
    )
    spread = r.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_lo") / width).cast("long"),
                                                        F.floor(F.col("_hi") / width).cast("long"))))
    # Clip each range to the block so comparisons stay inside it.
    spread = spread.withColumn("_clo", F.greatest(F.col("_lo"), F.col("_bin") * width)).withColumn(
        "_chi", F.least(F.col("_hi"), F.col("_bin") * width + (width - 1))
    )
    order = Window.partitionBy("_bin").orderBy("_clo", "_chi", "start_ip")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, 1)
    flagged = spread.select(
        "start_ip",
        (F.col("_clo") <= F.max("_chi").over(before)).alias("_hits_earlier"),
        (F.first("_clo").over(after) <= F.col("_chi")).alias("_hit_by_next"),
    )
    return (
        flagged.filter(F.coalesce("_hits_earlier", F.lit(False)) | F.coalesce("_hit_by_next", F.lit(False)))
        .select("start_ip", F.lit("overlap").alias("problem"))
    )


def unlocated(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Why addresses cannot be placed, with their row count and distinct gamers."""
    usage = (
        parsed.filter(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("user_login").alias("gamers"))
    )
    fields = usage.select("ip_address", ip_fields(F.col("ip_address")).alias("f"))
    any_range = locate_addresses(usage.select("ip_address"), ranges, keyed=False).select("ip_address").distinct()
    by_key = locate_addresses(usage.select("ip_address"), ranges, keyed=True).select("ip_address").distinct()
    reasons = (
        fields.join(any_range.withColumn("_any", F.lit(True)), "ip_address", "left")
        .join(by_key.withColumn("_keyed", F.lit(True)), "ip_address", "left")
        .select(
            "ip_address",
            F.when(F.col("f.family").isNull(), "malformed")
            .when(F.col("f.family") == 6, "ipv6")
            .when(F.col("_any").isNull(), "no_range")
            .when(F.col("_keyed").isNull(), "missed_by_key")
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
    return reasons.join(usage, "ip_address").select("ip_address", "reason", "row_count", "gamers")


# ---------------------------------------------------------------- enhanced layer


def _enhanced_columns(joined: DataFrame) -> DataFrame:
    ltz = local_wall_time(F.col("datetime_iso8601"), F.col("timezone"))
    return joined.select(
        "ip_address",
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        "city",
        "region",
        "country",
        F.col("timezone").alias("gamer_ltz_name"),
        ltz.alias("game_event_ltz"),
    ).select(
        "*",
        F.dayname("game_event_ltz").alias("dow_name"),
        time_of_day(F.hour("game_event_ltz")).alias("tod_name"),
    )


def enhance(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Parsed rows with place, zone, local time, weekday and time of day (repeats kept).

    Rows join each range whose join_key equals their address's block key and whose bounds hold
    the address. The ranges are spread over address bins (see ``binned_range_join``). A lookup
    that passes the size check is broadcast and the log rows are never shuffled; a larger one
    is joined to the distinct addresses first, and the rows then join the located addresses.
    """
    lookup = ranges.select("start_ip_int", "end_ip_int", "join_key", "city", "region", "country", "timezone").filter(
        F.col("join_key").isNotNull()
    )
    rows = parsed.filter(F.col("datetime_iso8601").isNotNull())
    if fits_broadcast(lookup):
        keyed = computed_once(rows, _ipv4=ipv4_number(F.col("ip_address")))
        keyed = keyed.withColumn("_key", block_key(F.col("_ipv4")))
        joined = keyed_range_join(keyed, lookup, "_ipv4", "_key", "start_ip_int", "end_ip_int", "join_key")
    else:
        # A lookup too large to copy everywhere: locate each distinct address once, then join the
        # rows to the located addresses on the address text (one shuffle of the rows at most).
        # Stored first, as the two reads would parse every record twice.
        rows = rows.select("ip_address", "user_login", "user_event", "datetime_iso8601")
        rows = write_table(rows, f"{run_folder(rows.sparkSession, 'timed-rows')}/rows")
        located = locate_addresses(rows.select("ip_address").distinct(), lookup, keyed=True).select(
            "ip_address", "city", "region", "country", "timezone"
        )
        joined = rows.join(shuffled(located), "ip_address")
    return _enhanced_columns(joined)


def merged_events(enhanced: DataFrame) -> DataFrame:
    """What an insert-only merge of ``enhanced`` into an empty table holds: distinct keyed rows."""
    return enhanced.filter(~null_key(MERGE_KEY)).dropDuplicates()


def reload_table(source: DataFrame, path: str) -> DataFrame:
    """Empty the table at ``path`` keeping its schema, then refill it with ``source``."""
    spark = source.sparkSession
    current = read_or_none(spark, path)
    schema = current.schema if current is not None else source.schema
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    source.select(*schema.fieldNames()).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def merge_into(source: DataFrame, target_path: str, keys: list[str], rejects_path: str | None = None) -> DataFrame:
    """Insert-only merge of ``source`` into the table at ``target_path``; returns the target."""
    spark = source.sparkSession
    target = read_or_none(spark, target_path)
    if target is None:
        spark.createDataFrame([], source.schema).write.mode("overwrite").parquet(target_path)
        target = spark.read.parquet(target_path)
    inserts, rejects = merge_insert(source, target, keys)
    # The target's file list is fixed when the append is planned, so the files it adds are not
    # read back by the anti-join, even when a task is retried.
    inserts.write.mode("append").parquet(target_path)
    if rejects_path is not None:
        rejects.write.mode("append").parquet(rejects_path)
    return spark.read.parquet(target_path)


def update_matching_addresses(target: DataFrame, replayed: DataFrame) -> DataFrame:
    """Enhanced rows with the address overwritten where a replayed record matches the key."""
    return merge_update(
        target,
        replayed,
        on=[("gamer_name", "user_login"), ("game_event_utc", "datetime_iso8601"), ("game_event_name", "user_event")],
        assignments={"ip_address": F.lit(UPDATED_ADDRESS)},
    ).drop("_matched")


def events_in_zone(parsed: DataFrame, zone: str) -> DataFrame:
    """Each parsed event's UTC time as wall-clock time in ``zone``, whatever the session zone."""
    return parsed.filter(F.col("datetime_iso8601").isNotNull()).select(
        F.col("user_login").alias("gamer_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        local_wall_time(F.col("datetime_iso8601"), F.lit(zone)).alias("event_time_in_zone"),
    )


def layer_tallies(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Row counts per log layer: files, raw records, parsed rows, enhanced rows."""
    docs = gl.with_document(records)
    is_obj = F.col("_doc").isNotNull()
    has_ip = is_obj & F.try_variant_get(F.col("_doc"), "$.ip_address", "string").isNotNull()
    counts = docs.agg(
        F.countDistinct("log_file_name").alias("files"),
        F.countDistinct(F.when(is_obj, F.struct("log_file_name", "log_file_row_id"))).alias("raw"),
        F.count(F.when(has_ip, F.lit(1))).alias("parsed"),
    )
    layers = counts.select(
        F.expr("stack(3, 'files', files, 'raw', raw, 'parsed', parsed) as (layer, row_count)")
    )
    enhanced = enhance(gl.parsed_rows(records), ranges).agg(F.count(F.lit(1)).alias("row_count"))
    return layers.unionByName(enhanced.select(F.lit("enhanced").alias("layer"), "row_count")).select(
        "layer", F.col("row_count").cast("long")
    )


def lookup_coverage(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per UTC event date: parsed rows, rows the keyed lookup locates, and the located share.

    A falling share means the IP range lookup has gone stale for new addresses. Addresses are
    located once each (distinct addresses against the ranges), then rows are matched to the
    located addresses with a semi-join, so overlapping ranges do not count a row twice.
    """
    rows = parsed.filter(F.col("datetime_iso8601").isNotNull()).withColumn("event_date", F.to_date("datetime_iso8601"))
    addresses = rows.select("ip_address").filter(F.col("ip_address").isNotNull()).distinct()
    located = locate_addresses(addresses, ranges.filter(F.col("join_key").isNotNull()), keyed=True).select("ip_address").distinct()
    flagged = rows.join(located.withColumn("_located", F.lit(1)), "ip_address", "left")
    return (
        flagged.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("_located").alias("located_rows"))
        .withColumn("located_share", F.col("located_rows") / F.col("rows"))
    )
