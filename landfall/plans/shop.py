"""Apparel catalog: product names from image paths, image matching, and the website catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog limits: products cheaper than this price with images smaller than this many bytes.
MAX_PRICE = 200
MAX_IMAGE_BYTES = 1_000_000

# Upsell text when a product has no complete accessory set.
NO_UPSELL_TEXT = "Consider White, Black or Grey Sweat Accessories"


def product_names(images: DataFrame) -> DataFrame:
    """Display name of each image path: upper-cased, '/' removed, '_' to space, '.PNG' removed."""
    name = F.upper("relative_path")
    name = F.replace(name, F.lit("/"), F.lit(""))
    name = F.replace(name, F.lit("_"), F.lit(" "))
    name = F.replace(name, F.lit(".PNG"), F.lit(""))
    return images.select("relative_path", name.alias("product_name"))


def image_matches(products: DataFrame, images: DataFrame) -> DataFrame:
    """Products matched to every image file with the same last path segment (case-sensitive)."""
    p = products.select("color_or_style", F.split_part("direct_url", F.lit("/"), F.lit(-1)).alias("_name"))
    i = images.select(
        "relative_path",
        F.col("size").alias("image_size"),
        F.col("last_modified").alias("image_last_modified"),
        F.split_part("relative_path", F.lit("/"), F.lit(-1)).alias("_name"),
    )
    return p.join(i, "_name").select("color_or_style", "relative_path", "image_size", "image_last_modified")


def web_catalog(
    products: DataFrame,
    images: DataFrame,
    upsell: DataFrame,
    sizes: DataFrame,
    coordination: DataFrame,
    product_lines: DataFrame,
) -> DataFrame:
    """Affordable products with small images, their size list and upsell text.

    The size list is one short text (the distinct sizes in text order) attached to every product;
    it is computed once and joined on a constant key, so the product side is not replicated.
    """
    affordable = products.filter(F.col("price") < MAX_PRICE).withColumn(
        "_file", F.split_part("direct_url", F.lit("/"), F.lit(-1))
    )
    small = images.filter(F.col("size") < MAX_IMAGE_BYTES).select(F.col("relative_path").alias("_file"))
    shown = affordable.join(small, "_file", "left_semi")
    size_list = sizes.distinct().agg(
        F.expr("listagg(size, ' | ') within group (order by size)").alias("size_list")
    ).withColumn("_one", F.lit(1))
    shown = shown.withColumn("_one", F.lit(1)).join(F.broadcast(size_list), "_one", "left")
    up = upsell.select(
        F.col("sweatsuit_color_or_style").alias("color_or_style"), "upsell_product_code"
    )
    coord = coordination.select(F.col("product_code").alias("upsell_product_code"), F.col("product_code").alias("_line_code"))
    lines = product_lines.select(F.col("product_code").alias("_line_code"), "headband_description", "wristband_description")
    joined = shown.join(up, "color_or_style", "left").join(coord, "upsell_product_code", "left").join(lines, "_line_code", "left")
    desc = F.coalesce(
        F.concat(F.lit("BONUS: "), F.col("headband_description"), F.lit(" & "), F.col("wristband_description")),
        F.lit(NO_UPSELL_TEXT),
    )
    return joined.select("color_or_style", "price", "direct_url", "size_list", desc.alias("upsell_product_desc"))


def image_matches_by_slice(products: DataFrame, images: DataFrame, start: int, length: int) -> DataFrame:
    """Products matched to image files whose whole relative path equals a fixed slice of the URL.

    ``start`` is 1-based; a slice that runs past the end of the URL takes what is there. This is
    an equi-join on the computed slice, so Spark hashes or broadcasts it like any key.
    """
    p = products.select("color_or_style", F.substring("direct_url", start, length).alias("_slice"))
    i = images.select(F.col("relative_path").alias("_slice"), "relative_path", F.col("size").alias("image_size"))
    return p.join(i, "_slice").select("color_or_style", "relative_path", "image_size")


def image_audit(products: DataFrame, images: DataFrame, start: int, length: int) -> DataFrame:
    """Whether each product's image exists, lies in another folder, or is missing.

    The expected path is a fixed slice of the URL (``start`` is 1-based). A file with that whole
    path is ``found``; one with that name in some folder gives ``other_folder``.
    """
    expected = products.select("color_or_style", F.substring("direct_url", start, length).alias("expected_path"))
    whole = images.select(F.col("relative_path").alias("expected_path"), F.col("relative_path").alias("_whole")).distinct()
    name = F.split_part("relative_path", F.lit("/"), F.lit(-1)).alias("expected_path")
    named = images.groupBy(name).agg(F.min("relative_path").alias("_named"))
    status = F.when(F.col("_whole").isNotNull(), "found").when(F.col("_named").isNotNull(), "other_folder").otherwise("missing")
    return expected.join(whole, "expected_path", "left").join(named, "expected_path", "left").select(
        "color_or_style", "expected_path", status.alias("image_status"), F.coalesce("_whole", "_named").alias("image_path")
    )
