"""The log pipeline as two streaming hops that share their transforms with the batch jobs.

Hop one (``start_ingest``) watches a landing folder of log files (JSON lines, one record per
line) and appends each new file's records to the raw table; records that are not JSON objects go
to a quarantine table and every loaded file is recorded. Hop two (``start_merge``) streams only
the raw rows added since its last run, enriches them and insert-merges them into the enhanced
table; it can also keep session lengths and heat-grid counts current.

Layout under the pipeline folder::

    raw/batch_id=N/            raw rows appended by ingest batch N
    quarantine/batch_id=N/     records of batch N that are not JSON objects
    loaded_files/batch_id=N/   file names loaded by batch N, with the load time
    enhanced/event_date=D/merge_id=M/  rows inserted by merge batch M
    rejects/merge_id=M/        merge source rows with a NULL key part
    consumed/merge_id=M/       raw batch ids merge batch M consumed
    sessions/gamer_bucket=B/   one session row per event of the gamers hashed to bucket B
    heatgrid/gamer_bucket=B/   heat-grid counts of those gamers
    _progress/ingest, _progress/merge   streaming checkpoints

Every batch writes only its own partitions, replacing them, so a replayed batch rewrites the same
rows instead of adding them again. Progress lives in the checkpoints, so a stopped job resumes
where it left off. There is no watermark: late rows are always accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.merge import null_key
from landfall.functions.temporal import session_band
from landfall.plans import logs, sessions
from landfall.sources import game_logs as gl
from landfall.storage import read_or_none

RAW_SCHEMA = T.StructType(
    [
        T.StructField("log_file_name", T.StringType()),
        T.StructField("log_file_row_id", T.LongType()),
        T.StructField("load_ltz", T.TimestampType()),
        T.StructField("datetime_iso8601", T.TimestampNTZType()),
        T.StructField("user_event", T.StringType()),
        T.StructField("user_login", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ENHANCED_SCHEMA = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("gamer_name", T.StringType()),
        T.StructField("game_event_name", T.StringType()),
        T.StructField("game_event_utc", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gamer_ltz_name", T.StringType()),
        T.StructField("game_event_ltz", T.TimestampNTZType()),
        T.StructField("dow_name", T.StringType()),
        T.StructField("tod_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("merge_id", T.LongType()),
    ]
)

# Spark skips files that are older than the newest one by more than this: ten thousand years.
ANY_AGE = "3650000d"

# Tasks for each core that list and read the landed files of a batch, or write a partitioned table, at most.
TASKS_PER_CORE = 4
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Gamers are hashed into this many buckets; a merge batch re-pairs the events of the buckets its
# new rows touch, reading only those partitions of the session table.
SESSION_BUCKETS = 256


@dataclass(frozen=True)
class Pipeline:
    """Folders of one log pipeline."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def loaded_files(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def enhanced(self) -> str:
        return f"{self.root}/enhanced"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def consumed(self) -> str:
        return f"{self.root}/consumed"

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions"

    @property
    def heatgrid(self) -> str:
        return f"{self.root}/heatgrid"

    def progress(self, hop: str) -> str:
        return f"{self.root}/_progress/{hop}"


def _trigger(writer, trigger: str | None):
    """``None`` runs once over everything available; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _tasks(spark: SparkSession) -> int:
    """Tasks for work on many small files, which costs by the file more than by the row."""
    return TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _write_partition(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- hop one: ingest


def landed_records(spark: SparkSession, landing: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Stream of log records from files landing under ``landing``, each file read whole once.

    Columns: log_file_name (path below ``landing``), log_file_row_id (1-based line), raw_log.
    Blank lines are skipped but counted, so a record keeps its line number.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    files = reader.load(landing)
    root = landing.rstrip("/") + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    bare_root = F.lit(root.split(":", 1)[1] if root.startswith("file:") else root)
    name = F.when(path.startswith(bare_root), path.substr(F.length(bare_root) + 1, F.length(path))).otherwise(path)
    lines = F.split(F.col("value"), "\n", -1)
    exploded = files.select(name.alias("log_file_name"), F.posexplode(lines).alias("pos", "raw_log"), F.size(lines).alias("_n"))
    # Blank lines are not records (as in JSON Lines); line numbers still count them.
    return exploded.filter(F.col("raw_log") != "").select(
        "log_file_name", (F.col("pos") + 1).cast("long").alias("log_file_row_id"), "raw_log"
    )


def ingest_batch(batch: DataFrame, batch_id: int, p: Pipeline) -> None:
    """Append one batch of landed records: typed rows, quarantine and the loaded file list."""
    loaded_at = gl.load_time()
    # Spark puts only a few files in a task however small they are; log files are tiny and many.
    # A batch lists each file once and a task reads it whole, so no record comes twice.
    tasks = _tasks(batch.sparkSession)
    docs = gl.with_document(batch.coalesce(tasks)).cache()
    try:
        _write_partition(gl.raw_table_rows(docs, loaded_at), f"{p.raw}/batch_id={batch_id}")
        _write_partition(gl.quarantine_rows(docs), f"{p.quarantine}/batch_id={batch_id}")
        files = docs.select("log_file_name").repartition(tasks, "log_file_name").distinct().withColumn("load_ltz", loaded_at)
        _write_partition(files, f"{p.loaded_files}/batch_id={batch_id}")
    finally:
        docs.unpersist()


def start_ingest(
    spark: SparkSession, landing: str, p: Pipeline, trigger: str | None = None, max_files_per_batch: int | None = None
) -> StreamingQuery:
    """Start hop one. With ``trigger=None`` it loads every file available now and stops."""
    writer = (
        landed_records(_listing_session(spark), landing, max_files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, p))
        .option("checkpointLocation", p.progress("ingest"))
    )
    return _trigger(writer, trigger).start()


def _listing_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings, but few tasks to look up a batch's files, not one for each."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(LISTING_TASKS, _tasks(spark))
    return session


def raw_table(spark: SparkSession, p: Pipeline) -> DataFrame:
    """The raw table as loaded so far (empty before the first load)."""
    t = read_or_none(spark, p.raw)
    if t is None:
        return spark.createDataFrame([], RAW_SCHEMA).select(*gl.RAW_COLUMNS)
    return t.select(*gl.RAW_COLUMNS)


# ---------------------------------------------------------------- hop two: merge


def _gamer_bucket(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(SESSION_BUCKETS)).cast("int")


def _enhanced_target(spark: SparkSession, p: Pipeline) -> DataFrame:
    t = read_or_none(spark, p.enhanced)
    if t is None:
        return spark.createDataFrame([], ENHANCED_SCHEMA)
    return spark.read.schema(ENHANCED_SCHEMA).parquet(p.enhanced)


def merge_batch(batch: DataFrame, merge_id: int, p: Pipeline, ranges: DataFrame, keep_sessions: bool) -> None:
    """Enrich one batch of new raw rows and insert the rows with unseen keys."""
    spark = batch.sparkSession
    batch = batch.cache()
    try:
        consumed = batch.select("batch_id").distinct()
        source = logs.enhance(batch.filter(F.col("ip_address").isNotNull()), ranges)
        source = source.withColumn("event_date", F.to_date("game_event_utc")).cache()
        dates = [r[0] for r in source.filter(~null_key(logs.MERGE_KEY)).select("event_date").distinct().collect()]
        # Only the target's partitions for the batch's event dates can hold its keys; rows this
        # same batch wrote before a replay are left out so the replay inserts them again.
        target = _enhanced_target(spark, p).filter(F.col("event_date").isin(dates) & (F.col("merge_id") != merge_id))
        keys = logs.MERGE_KEY
        inserts = (
            source.filter(~null_key(keys))
            .dropDuplicates()
            .join(target.select(*keys), keys, "left_anti")
            .withColumn("merge_id", F.lit(merge_id).cast("long"))
        )
        (
            inserts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "merge_id")
            .parquet(p.enhanced)
        )
        _write_partition(source.filter(null_key(keys)), f"{p.rejects}/merge_id={merge_id}")
        if keep_sessions:
            refresh_sessions(spark, p, spark.read.schema(ENHANCED_SCHEMA).parquet(p.enhanced).filter(
                F.col("merge_id") == merge_id), merge_id)
        _write_partition(consumed, f"{p.consumed}/merge_id={merge_id}")
        source.unpersist()
    finally:
        batch.unpersist()



SESSION_SCHEMA = T.StructType(
    [
        T.StructField("gamer_name", T.StringType()),
        T.StructField("login", T.TimestampNTZType()),
        T.StructField("logout", T.TimestampNTZType()),
        T.StructField("game_session_length", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("tod_name", T.StringType()),
        T.StructField("merge_id", T.LongType()),
        T.StructField("gamer_bucket", T.IntegerType()),
    ]
)


def refresh_sessions(spark: SparkSession, p: Pipeline, inserted: DataFrame, merge_id: int) -> None:
    """Re-pair the events of the gamer buckets that got new rows, and their heat-grid counts.

    The session table holds one row per event (its login) and is partitioned by gamer bucket, so
    a batch reads only the partitions of the buckets it touches, adds its new events, pairs them
    again (a late event re-pairs its neighbours) and replaces those partitions. Rows this same
    batch added before a replay are dropped first, so a replay changes nothing.
    """
    new_events = inserted.select(
        "gamer_name", F.col("game_event_ltz"), "country", "city", "tod_name",
        F.lit(merge_id).cast("long").alias("merge_id"), _gamer_bucket(F.col("gamer_name")).alias("gamer_bucket"),
    ).cache()
    try:
        buckets = [r[0] for r in new_events.select("gamer_bucket").distinct().collect()]
        if not buckets:
            return
        known = read_or_none(spark, p.sessions)
        events = new_events
        if known is not None:
            old = (
                spark.read.schema(SESSION_SCHEMA).parquet(p.sessions)
                .filter(F.col("gamer_bucket").isin(buckets) & (F.col("merge_id") != merge_id))
                .select("gamer_name", F.col("login").alias("game_event_ltz"), "country", "city", "tod_name",
                        "merge_id", "gamer_bucket")
            )
            events = old.unionByName(new_events)
        paired = sessions.paired_sessions(events).checkpoint(eager=True)
        # Else every task would write a file for every bucket. By quarter too, as one gamer may have most rows.
        tasks, quarter = _tasks(spark), F.date_trunc("quarter", "login")
        (
            paired.select(*[f.name for f in SESSION_SCHEMA.fields]).repartition(tasks, "gamer_bucket", quarter)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("gamer_bucket").parquet(p.sessions)
        )
        closed = paired.filter(F.col("logout").isNotNull())
        counts = closed.groupBy(
            "gamer_bucket", session_band(F.col("game_session_length")).alias("session_length"), "tod_name"
        ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("game_session_length").cast("long").alias("total_minutes"))
        (
            counts.repartition(tasks, "gamer_bucket")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("gamer_bucket").parquet(p.heatgrid)
        )
    finally:
        new_events.unpersist()


def ensure_raw_table(spark: SparkSession, p: Pipeline) -> None:
    """Create the raw table with its schema and no rows, so the merge can start before any load."""
    if read_or_none(spark, p.raw) is None:
        empty = spark.createDataFrame([], RAW_SCHEMA).drop("batch_id")
        _write_partition(empty, f"{p.raw}/batch_id=-1")


def new_raw_rows(spark: SparkSession, p: Pipeline) -> DataFrame:
    """Stream of raw rows added since the merge hop last ran."""
    ensure_raw_table(spark, p)
    return spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", ANY_AGE).parquet(p.raw)


def start_merge(
    spark: SparkSession, p: Pipeline, ranges: DataFrame, trigger: str | None = None, keep_sessions: bool = False
) -> StreamingQuery:
    """Start hop two over the raw rows not merged yet. ``trigger=None`` runs once and stops."""
    writer = (
        new_raw_rows(spark, p)
        .writeStream.foreachBatch(lambda df, mid: merge_batch(df, mid, p, ranges, keep_sessions))
        .option("checkpointLocation", p.progress("merge"))
    )
    return _trigger(writer, trigger).start()


def enhanced_table(spark: SparkSession, p: Pipeline) -> DataFrame:
    """The enhanced table as merged so far, with its eleven columns."""
    return _enhanced_target(spark, p).select(*logs.ENHANCED_COLUMNS)


def pending_rows(spark: SparkSession, p: Pipeline) -> DataFrame:
    """Raw rows loaded since the last merge; reading them consumes nothing."""
    raw = read_or_none(spark, p.raw)
    if raw is None:
        return raw_table(spark, p)
    consumed = read_or_none(spark, p.consumed)
    if consumed is not None:
        raw = raw.join(consumed.select("batch_id").distinct(), "batch_id", "left_anti")
    return raw.select(*gl.RAW_COLUMNS)


def has_pending(spark: SparkSession, p: Pipeline) -> bool:
    """True when some raw rows are waiting for the merge."""
    return not pending_rows(spark, p).isEmpty()


def session_table(spark: SparkSession, p: Pipeline) -> DataFrame:
    """Session rows kept current by the merge hop."""
    t = read_or_none(spark, p.sessions)
    if t is None:
        return spark.createDataFrame([], "gamer_name string, login timestamp_ntz, logout timestamp_ntz, game_session_length bigint")
    return t.select("gamer_name", "login", "logout", "game_session_length")


def heatgrid_table(spark: SparkSession, p: Pipeline) -> DataFrame:
    """Heat-grid counts kept current by the merge hop, summed over gamer buckets."""
    t = read_or_none(spark, p.heatgrid)
    if t is None:
        return spark.createDataFrame([], "session_length string, tod_name string, sessions bigint, total_minutes bigint")
    return t.groupBy("session_length", "tod_name").agg(
        F.sum("sessions").cast("long").alias("sessions"), F.sum("total_minutes").cast("long").alias("total_minutes")
    )
