"""Jobs over the stage of landed files (table ``landed_files``) and the fruit options.

Jobs that store a table write it under a fresh run folder and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import documents, library, raw_documents, stage_loads
from landfall.sources.strict import load_lines_strictly
from landfall.storage import read_table, run_folder, write_table


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """The stage of landed files as (file_name, content, landed_utc)."""
    return read_table(spark, folder, "landed_files").select("file_name", "content", "landed_utc")


def stage_list(spark: SparkSession, folder: str, prefix: str = "plants/") -> DataFrame:
    """Landed files under a prefix with their size in bytes and landing time."""
    files = landed(spark, folder)
    return files.filter(F.col("file_name").startswith(prefix)).select(
        "file_name", F.length("content").cast("long").alias("size"), "landed_utc"
    )


def plant_soil_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "plant-soil")
    loaded, rejected = stage_loads.plant_soil(landed(spark, folder))
    rejected.write.mode("append").parquet(f"{run}/rejected")
    return write_table(loaded, f"{run}/plant_soil", "append")


def plant_heights_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "plant-heights")
    loaded, rejected = stage_loads.plant_heights(landed(spark, folder))
    rejected.write.mode("append").parquet(f"{run}/rejected")
    return write_table(loaded, f"{run}/plant_heights", "append")


def soil_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "soil-lookup")
    return write_table(stage_loads.soil_lookup(landed(spark, folder)), f"{run}/soil_lookup", "append")


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return stage_loads.rows_per_file(landed(spark, folder))


def scan_default_text(spark: SparkSession, folder: str) -> DataFrame:
    return stage_loads.default_text_preview(landed(spark, folder))


def scan_positional_preview(spark: SparkSession, folder: str) -> DataFrame:
    return stage_loads.positional_preview(landed(spark, folder))


def scan_invalid_utf8(spark: SparkSession, folder: str) -> DataFrame:
    return stage_loads.checked_fruit_lines(landed(spark, folder))


def scan_compressed_files(spark: SparkSession, folder: str) -> DataFrame:
    return stage_loads.compressed_files(landed(spark, folder))


def load_validate_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the fruit load: every error, nothing written."""
    return stage_loads.fruit_errors(landed(spark, folder))


def load_abort_on_error(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "fruit-all-or-nothing")
    return stage_loads.load_fruit_files_all_or_nothing(landed(spark, folder), f"{run}/fruit")


def merch_sizes_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "sizes")
    return write_table(stage_loads.sizes(landed(spark, folder)), f"{run}/sizes")


def merch_product_line_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "product-line")
    return write_table(stage_loads.product_lines(landed(spark, folder)), f"{run}/product_line")


def merch_coordination_load(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "coordination")
    return write_table(stage_loads.coordination(landed(spark, folder)), f"{run}/coordination")


def hashtags_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return documents.post_hashtags(landed(spark, folder))


def posts_dated(spark: SparkSession, folder: str) -> DataFrame:
    return documents.dated_posts(landed(spark, folder))


def posts_first_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    return documents.first_hashtags(landed(spark, folder))


def book_authors_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return documents.book_authors(landed(spark, folder))


def fruit_search_terms_update(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "fruit-options")
    return write_table(documents.search_terms(read_table(spark, folder, "fruit_options")), f"{run}/fruit_options")


def fruit_api_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return documents.fruit_answers(read_table(spark, folder, "fruit_options"), landed(spark, folder))


def json_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole post and book documents, with unreadable files reported beside the table."""
    run, stage = run_folder(spark, "raw-documents"), landed(spark, folder)
    stage = stage.filter(F.col("file_name").startswith(documents.POSTS) | F.col("file_name").startswith(documents.BOOKS))
    return raw_documents.load_documents(stage, f"{run}/documents", f"{run}/rejected")


def library_load(spark: SparkSession, folder: str) -> DataFrame:
    """Book, author and link tables from the landed book documents, joined back."""
    return library.load_books(landed(spark, folder), run_folder(spark, "library"))


def plant_guide(spark: SparkSession, folder: str) -> DataFrame:
    """One planting guide from the landed soil, height and soil lookup files."""
    return stage_loads.plant_guide(landed(spark, folder))


def stage_utf8_check(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed files strictly, and return the files whose bytes stopped the load."""
    return load_lines_strictly(landed(spark, folder), f"{run_folder(spark, 'strict-lines')}/lines")
