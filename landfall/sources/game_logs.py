"""Game log records: one JSON object per record of a landed log file.

The record table has ``log_file_name``, ``log_file_row_id``, ``file_landed_utc`` and ``raw_log``.
Two feeds share it: the old one carries ``agent``, the current one ``ip_address``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import field_text, parse_json_object
from landfall.operators import computed_once
from landfall.functions.temporal import parse_log_time

POSITION = ["log_file_name", "log_file_row_id"]

RAW_COLUMNS = [
    "log_file_name",
    "log_file_row_id",
    "load_ltz",
    "datetime_iso8601",
    "user_event",
    "user_login",
    "ip_address",
]


def with_document(records: DataFrame, text: str = "raw_log") -> DataFrame:
    """Add ``_doc``: the record parsed as a VARIANT object, NULL when it is not a JSON object.

    The document comes out of a one-row generator. The optimizer pushes filters on columns
    derived from a projection below it by repeating the column's expression in each predicate,
    which would parse the JSON once per predicate; filters on a generator's output stay above
    it, so each record is parsed once.
    """
    return computed_once(records, _doc=parse_json_object(F.col(text)))


def typed_fields(doc: Column) -> list[Column]:
    """The typed log fields of a parsed record."""
    return [
        parse_log_time(field_text(doc, "datetime_iso8601")).alias("datetime_iso8601"),
        field_text(doc, "user_event").alias("user_event"),
        field_text(doc, "user_login").alias("user_login"),
        field_text(doc, "ip_address").alias("ip_address"),
    ]


def load_time() -> Column:
    """The statement time in whole seconds."""
    return F.date_trunc("second", F.current_timestamp())


def raw_table_rows(docs: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Raw-table rows of parsed records (``with_document`` output) that are JSON objects."""
    return docs.filter(F.col("_doc").isNotNull()).select(
        "log_file_name",
        F.col("log_file_row_id").cast("long").alias("log_file_row_id"),
        (loaded_at if loaded_at is not None else load_time()).alias("load_ltz"),
        *typed_fields(F.col("_doc")),
    )


def quarantine_rows(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records that are not JSON objects, with their position and text."""
    return docs.filter(F.col("_doc").isNull()).select(
        "log_file_name", "log_file_row_id", *extra, "raw_log", F.lit("not_json").alias("reason")
    )


def parsed_rows(records: DataFrame) -> DataFrame:
    """Current-feed rows: every record (repeats kept) that is an object with a non-null address."""
    docs = with_document(records)
    doc = F.col("_doc")
    texts = docs.filter(field_text(doc, "ip_address").isNotNull()).select(
        field_text(doc, "ip_address").alias("ip_address"),
        field_text(doc, "user_event").alias("user_event"),
        field_text(doc, "user_login").alias("user_login"),
        field_text(doc, "datetime_iso8601").alias("_time"),
        "raw_log",
    )
    timed = computed_once(texts, datetime_iso8601=parse_log_time(F.col("_time")))
    return timed.select("ip_address", "user_event", "user_login", "datetime_iso8601", "raw_log")


def validation_reason(doc: Column) -> Column:
    """First failed check of a record: not_json, no_gamer, bad_time, bad_event; NULL when valid."""
    login = field_text(doc, "user_login")
    when = parse_log_time(field_text(doc, "datetime_iso8601"))
    event = F.lower(F.trim(field_text(doc, "user_event")))
    return (
        F.when(doc.isNull(), "not_json")
        .when(login.isNull() | (F.trim(login) == ""), "no_gamer")
        .when(when.isNull(), "bad_time")
        .when(~F.coalesce(event.isin("login", "logoff"), F.lit(False)), "bad_event")
    )
