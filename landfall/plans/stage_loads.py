"""Loads of landed delimited files: plant tables, fruit lists, merchandise lists, and previews.

Each loader returns the rows to store and, where records can fail, the rejected records with the
reason. Line numbers are 1-based and count header records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources import stage as st

SOIL_TYPES = "plants/soil_types/"
HEIGHTS = "plants/heights/"
SOIL_LOOKUP = "plants/soil_lookup/"
FRUITS = "fruits/"
SIZES = "merch/sizes/"
PRODUCT_LINE = "merch/product_line/"
COORDINATION = "merch/coordination/"


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


# ---------------------------------------------------------------- plants


def plant_soil(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """'|'-separated (plant_name, soil_type) records after one header; (loaded, rejected)."""
    recs = st.lines(st.under(stage, SOIL_TYPES), decompress=False).filter(
        (F.col("line_number") > 1) & (F.col("record") != "")
    )
    f = recs.withColumn("_f", st.split_fields(F.col("record"), "|"))
    soil = st.as_int(_field(F.col("_f"), 1))
    ok = (F.size("_f") == 2) & soil.isNotNull()
    loaded = f.filter(ok).select(
        "file_name", "line_number", _field(F.col("_f"), 0).alias("plant_name"), soil.alias("soil_type")
    )
    rejected = f.filter(~ok).select(
        "file_name",
        "line_number",
        "record",
        F.when(F.size("_f") != 2, "field_count").otherwise("not_integer").alias("error"),
    )
    return loaded, rejected


def plant_heights(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quoted CSV (name, uom, low, high) after one header; CRLF or LF endings."""
    recs = st.lines(st.under(stage, HEIGHTS), decompress=False).filter(
        (F.col("line_number") > 1) & (F.col("record") != "")
    )
    f = recs.withColumn("_f", st.split_quoted_csv(F.col("record")))
    low, high = st.as_int(_field(F.col("_f"), 2)), st.as_int(_field(F.col("_f"), 3))
    ok = (F.size("_f") == 4) & low.isNotNull() & high.isNotNull()
    loaded = f.filter(ok).select(
        "file_name",
        "line_number",
        _field(F.col("_f"), 0).alias("plant_name"),
        _field(F.col("_f"), 1).alias("uom"),
        low.alias("low_end_of_range"),
        high.alias("high_end_of_range"),
    )
    rejected = f.filter(~ok).select(
        "file_name",
        "line_number",
        "record",
        F.when(F.size("_f") != 4, "field_count").otherwise("not_integer").alias("error"),
    )
    return loaded, rejected


# A field after a tab: ends at the next tab without a backslash before it.
_ESCAPED_FIELD = r"\t([^\\\t]*+(?:\\[\s\S]?[^\\\t]*+)*+)"


def _unescape(field: Column) -> Column:
    """NULL for exactly \\N; otherwise \\t becomes a tab and a backslash keeps the next character."""
    # Between escaped backslashes, every other backslash starts an escape of its own.
    parts = F.transform(
        F.split(field, r"\\\\", -1),
        lambda p: F.regexp_replace(F.regexp_replace(p, r"\\t", "\t"), r"\\([\s\S])", "$1"),
    )
    return F.when(field == F.lit("\\N"), F.lit(None).cast("string")).otherwise(F.array_join(parts, "\\"))


def soil_lookup(stage: DataFrame) -> DataFrame:
    """Tab-separated (id, type, description) with \\N nulls and backslash escapes, one header."""
    recs = st.records(st.under(stage, SOIL_LOOKUP), "\n", decompress=False).filter(
        (F.col("line_number") > 1) & (F.col("record") != "")
    )
    f = recs.withColumn("_f", F.regexp_extract_all(F.concat(F.lit("\t"), "record"), F.lit(_ESCAPED_FIELD), F.lit(1)))
    return f.select(
        "file_name",
        st.as_int(_unescape(_field(F.col("_f"), 0))).alias("soil_type_id"),
        _unescape(_field(F.col("_f"), 1)).alias("soil_type"),
        _unescape(_field(F.col("_f"), 2)).alias("soil_description"),
    )


def plant_guide(stage: DataFrame) -> DataFrame:
    """Soil and height of every plant that the soil or height files name.

    Heights are in inches, from rows in inches or feet. The lookup file that landed last describes a
    soil. Plants without a soil or a height have NULL there.
    """
    per_unit = F.when(F.col("uom") == "in", 1).when(F.col("uom") == "ft", 12)
    heights = plant_heights(stage)[0].filter(per_unit.isNotNull()).groupBy("plant_name").agg(
        F.min(F.col("low_end_of_range") * per_unit).alias("min_height_in"),
        F.max(F.col("high_end_of_range") * per_unit).alias("max_height_in"),
    )
    landed = stage.select("file_name", "landed_utc")
    described = F.max_by(F.struct("soil_type", "soil_description"), F.struct("landed_utc", "file_name")).alias("soil")
    soils = soil_lookup(stage).dropna(subset=["soil_type_id"]).join(landed, "file_name").groupBy("soil_type_id").agg(described)
    plants = plant_soil(stage)[0].select("plant_name", F.col("soil_type").alias("soil_type_id")).distinct()
    return plants.join(heights, "plant_name", "full").join(soils, "soil_type_id", "left").select(
        "plant_name",
        F.col("soil_type_id").alias("soil_type"),
        F.col("soil.soil_type").alias("soil_name"),
        F.col("soil.soil_description").alias("soil_description"),
        "min_height_in",
        "max_height_in",
    )


def rows_per_file(stage: DataFrame, prefixes: tuple[str, ...] = (SOIL_TYPES, HEIGHTS)) -> DataFrame:
    """Non-empty records after the one header record, per file (0 for a header-only file)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("file_name").startswith(p)
    files = st.plain_bytes(stage.filter(cond))
    parts = F.split(st.as_text(F.col("content")), "\n", -1)
    data = F.filter(parts, lambda x, i: (i > 0) & (F.regexp_replace(x, "\r$", "") != ""))
    return files.select("file_name", F.size(data).cast("long").alias("records"))


def default_text_preview(stage: DataFrame, prefix: str = HEIGHTS) -> DataFrame:
    """Default format: LF records (CR dropped), comma fields, no header, quotes ordinary."""
    recs = st.lines(st.under(stage, prefix)).filter(F.col("record") != "")
    f = F.split(F.col("record"), ",", 3)
    return recs.select("file_name", "line_number", _field(f, 0).alias("c1"), _field(f, 1).alias("c2"))


def positional_preview(stage: DataFrame, prefix: str = SOIL_TYPES) -> DataFrame:
    """'|' fields by position after one header; missing or empty positions are NULL."""
    recs = st.records(st.under(stage, prefix), "\n").filter((F.col("line_number") > 1) & (F.col("record") != ""))
    f = st.split_fields(F.col("record"), "|")
    cols = [F.nullif(_field(f, i), F.lit("")).alias(f"c{i + 1}") for i in range(3)]
    return recs.select("file_name", "line_number", *cols)


# ---------------------------------------------------------------- fruit lists


def fruit_records(stage: DataFrame) -> DataFrame:
    """Data records of the fruit lists: '%'-separated name and id after two header records.

    ``stage`` is a stage of files, or records already numbered (file_name, line_number, record).
    """
    recs = stage if "record" in stage.columns else st.records(st.under(stage, FRUITS), "\n")
    recs = recs.filter(F.col("line_number") > 2)
    return recs.withColumn("_f", st.split_fields(F.col("record"), "%"))


def fruit_errors(stage: DataFrame) -> DataFrame:
    """(file_name, line_number, error, column_name, value): a row for each problem of a record.

    A blank record has one field, so it fails too.
    """
    f = fruit_records(stage)
    raw_id, none = _field(F.col("_f"), 1), F.lit(None).cast("string")

    def problem(error: str, column: Column, value: Column) -> Column:
        return F.struct(F.lit(error).alias("error"), column.alias("column_name"), value.alias("value"))

    problems = F.array_compact(F.array(
        F.when(F.size("_f") != 2, problem("field_count", none, none)),
        F.when(raw_id.isNotNull() & st.as_int(raw_id).isNull(), problem("not_integer", F.lit("id"), raw_id)),
    ))
    return f.select("file_name", "line_number", F.inline(problems))


def fruit_rows(stage: DataFrame) -> DataFrame:
    """(file_name, line_number, fruit_id, fruit_name) for records that load."""
    f = fruit_records(stage)
    fid = st.as_int(_field(F.col("_f"), 1))
    return f.filter((F.size("_f") == 2) & fid.isNotNull()).select(
        "file_name", "line_number", fid.alias("fruit_id"), _field(F.col("_f"), 0).alias("fruit_name")
    )


def fruit_files(stage: DataFrame) -> DataFrame:
    """Names of the fruit list files a load reads (what a purge removes once it commits)."""
    if "record" in stage.columns:
        return stage.select("file_name").distinct()
    return st.under(stage, FRUITS).select("file_name")


def load_fruit_files(stage: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Append loadable fruit records to ``target``; returns (rejected records, loaded file names)."""
    fruit_rows(stage).write.mode("append").parquet(target)
    return fruit_errors(stage), fruit_files(stage)


def load_fruit_files_all_or_nothing(stage: DataFrame, target: str) -> DataFrame:
    """Load every fruit record only when none fails; one row of (status, rows_loaded, error_count)."""
    spark = stage.sparkSession
    errors = fruit_errors(stage).select("file_name", "line_number").distinct().count()
    loaded = 0
    if errors == 0:
        rows = fruit_rows(stage).cache()
        loaded = rows.count()
        rows.write.mode("append").parquet(target)
        rows.unpersist()
    status = "loaded" if errors == 0 else "aborted"
    return spark.createDataFrame([(status, loaded, errors)], "status string, rows_loaded bigint, error_count bigint")


def checked_fruit_lines(stage: DataFrame) -> DataFrame:
    """Non-empty fruit file lines decoded with bad bytes replaced, flagged when not valid UTF-8."""
    lines = st.checked_lines(st.under(stage, FRUITS))
    return lines.filter(F.length("text") > 0).select("file_name", "line_number", "text", "was_valid")


def compressed_files(stage: DataFrame) -> DataFrame:
    """gzip files (by name) with compressed size, decompressed size and LF-ended record count."""
    gz = stage.filter(st.is_gzip_name(F.col("file_name")))
    plain = gz.select("file_name", F.length("content").cast("long").alias("compressed_bytes"),
                      st.gunzip(F.col("content")).alias("_plain"))
    text = F.col("_plain").cast("string")
    newlines = F.size(F.split(text, "\n", -1)) - 1
    tail = F.when((F.length("_plain") > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return plain.select(
        "file_name", "compressed_bytes", F.length("_plain").cast("long").alias("bytes"),
        (newlines + tail).cast("long").alias("records"),
    )


# ---------------------------------------------------------------- merchandise


def _clean_records(stage: DataFrame, prefix: str, sep: str) -> DataFrame:
    recs = st.records(st.under(stage, prefix), sep)
    cleaned = F.regexp_replace(F.col("record"), "[\r\n]", "")
    return recs.withColumn("record", cleaned).filter(F.col("record") != "")


def sizes(stage: DataFrame) -> DataFrame:
    """Distinct size texts from ';'-ended records with CR/LF removed."""
    return _clean_records(stage, SIZES, ";").select(F.col("record").alias("size")).distinct()


def product_lines(stage: DataFrame) -> DataFrame:
    """(product_code, headband, wristband) from '|'-separated, ';'-ended records."""
    recs = _clean_records(stage, PRODUCT_LINE, ";").withColumn("_f", st.split_fields(F.col("record"), "|"))
    recs = recs.filter(F.trim("record") != "")
    return recs.select(
        F.trim(_field(F.col("_f"), 0)).alias("product_code"),
        F.trim(_field(F.col("_f"), 1)).alias("headband_description"),
        F.trim(_field(F.col("_f"), 2)).alias("wristband_description"),
    )


def coordination(stage: DataFrame) -> DataFrame:
    """(product_code, has_matching_sweatsuit) from '='-separated, '^'-ended records."""
    recs = _clean_records(stage, COORDINATION, "^").filter(F.trim("record") != "")
    f = st.split_fields(F.col("record"), "=")
    return recs.select(F.trim(_field(f, 0)).alias("product_code"), F.trim(_field(f, 1)).alias("has_matching_sweatsuit"))
