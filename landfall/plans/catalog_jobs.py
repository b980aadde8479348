"""Jobs over the shop, order, trail and place tables, and the shared order/line item/part tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sql_functions import (
    register_distance_to_point,
    register_normalize_case,
    register_sum_of_three,
)
from landfall.operators.keys import Sequence
from landfall.operators.merge import literal_rows
from landfall.plans import documents, geo_trails, orders, shop, stage_loads, trail_course
from landfall.plans.stage_jobs import landed
from landfall.storage import read_table, replace_table, run_folder, write_table

# Where an image's path stands in a product URL: after the 42 characters of the image folder's address.
IMAGE_PATH_START, IMAGE_PATH_LENGTH = 43, 50
# First day of the week that the kitchen buys fruit for.
FORECAST_FROM = dt.date(2025, 3, 24)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- shop


def product_names_from_files(spark: SparkSession, folder: str) -> DataFrame:
    return shop.product_names(_t(spark, folder, "image_files"))


def catalog_image_match(spark: SparkSession, folder: str) -> DataFrame:
    return shop.image_matches(_t(spark, folder, "sweatsuits"), _t(spark, folder, "image_files"))


def web_catalog(spark: SparkSession, folder: str) -> DataFrame:
    stage = landed(spark, folder)
    return shop.web_catalog(
        _t(spark, folder, "sweatsuits"),
        _t(spark, folder, "image_files"),
        _t(spark, folder, "upsell_mapping"),
        stage_loads.sizes(stage),
        stage_loads.coordination(stage),
        stage_loads.product_lines(stage),
    )


# ---------------------------------------------------------------- orders


def order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted orders to a copy of the order table; return the appended orders."""
    run = run_folder(spark, "order-intake")
    table = write_table(_t(spark, folder, "smoothie_orders"), f"{run}/orders")
    sequence = Sequence(spark, f"{run}/order_sequence")
    first = sequence.next_value(table, "order_uid")
    new, rejected = orders.intake(_t(spark, folder, "order_picks"), _t(spark, folder, "fruit_options"), table, first)
    new = new.checkpoint(eager=True)
    rejected.write.mode("overwrite").parquet(f"{run}/rejected")
    new.drop("order_ref").write.mode("append").parquet(f"{run}/orders")
    sequence.advance(new.count(), first)
    return new


def order_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    """Calories and sugar of every submitted order that the intake accepts."""
    fruits = _t(spark, folder, "fruit_options")
    answers = documents.fruit_answers(fruits, _t(spark, folder, "landed_files"))
    return orders.order_nutrition(_t(spark, folder, "order_picks"), fruits, answers)


def insert_orders(spark: SparkSession, folder: str, rows: list[tuple], columns: list[str]) -> DataFrame:
    """Append orders given as literal values to a copy of the order table; return the table.

    Keys continue after the greatest one; other columns left out take their defaults.
    """
    run = run_folder(spark, "insert-orders")
    table = write_table(_t(spark, folder, "smoothie_orders"), f"{run}/orders")
    first = Sequence(spark, f"{run}/order_sequence").next_value(table, "order_uid")
    keyed = [(first + i, *row) for i, row in enumerate(rows)]
    defaults = {"order_filled": F.lit(False), "order_ts": F.current_timestamp()}
    return write_table(literal_rows(table, keyed, ["order_uid", *columns], defaults), f"{run}/orders", "append")


def fruit_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Portions of each fruit that the kitchen still has to prepare."""
    return orders.fruit_demand(_t(spark, folder, "smoothie_orders"), _t(spark, folder, "fruit_options"))


def fruit_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Portions of each fruit expected on each day of the week to buy for."""
    return orders.fruit_forecast(_t(spark, folder, "smoothie_orders"), _t(spark, folder, "fruit_options"), FORECAST_FROM)


def image_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the image of each catalog product exists where its URL points."""
    return shop.image_audit(_t(spark, folder, "sweatsuits"), _t(spark, folder, "image_files"), IMAGE_PATH_START, IMAGE_PATH_LENGTH)


def pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pending(_t(spark, folder, "smoothie_orders"))


def order_edits_merge(spark: SparkSession, folder: str, edits_of) -> DataFrame:
    """Merge kitchen edits into a copy of the order table twice; the second merge changes nothing.

    ``edits_of`` builds the edits (order_uid, order_filled) from the stored order table.
    """
    run = run_folder(spark, "order-edits")
    table = write_table(_t(spark, folder, "smoothie_orders"), f"{run}/orders")
    edits = edits_of(table).checkpoint(eager=True)
    once = replace_table(orders.apply_edits(table, edits), f"{run}/orders")
    return replace_table(orders.apply_edits(once, edits), f"{run}/orders")


def pick_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pick_duplicates(_t(spark, folder, "order_picks"))


def orders_conform_types(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "orders-conform")
    fitting, rejected = orders.conform(_t(spark, folder, "smoothie_orders"))
    rejected.write.mode("overwrite").parquet(f"{run}/rejected")
    return write_table(fitting, f"{run}/orders")


def name_initcap(spark: SparkSession, folder: str) -> DataFrame:
    """Names on orders in normalized case, through the registered SQL function."""
    fn = register_normalize_case(spark)
    return _t(spark, folder, "smoothie_orders").selectExpr("order_uid", "name_on_order", f"{fn}(name_on_order) AS name_initcap")


# ---------------------------------------------------------------- shared tables


def udf_sum_of_three(spark: SparkSession, folder: str) -> DataFrame:
    name = register_sum_of_three(spark)
    return _t(spark, folder, "lineitem").selectExpr(
        "l_orderkey", "l_linenumber", f"{name}(l_quantity, l_extendedprice, l_tax) AS total"
    )


def join_many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Orders linked to parts through their line items (inner equi-joins; NULL keys never match)."""
    o = _t(spark, folder, "orders").select("o_orderkey", "o_orderdate")
    li = _t(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_linenumber")
    p = _t(spark, folder, "part").select("p_partkey", "p_name")
    return (
        li.join(o, li["l_orderkey"] == o["o_orderkey"])
        .join(p, li["l_partkey"] == p["p_partkey"])
        .select("o_orderkey", "o_orderdate", "l_linenumber", "p_partkey", "p_name")
    )


# ---------------------------------------------------------------- trails and places


def trail_points_view(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.points_view(_t(spark, folder, "trail_points"))


def trail_points_top100(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.first_points(geo_trails.points_view(_t(spark, folder, "trail_points")), 100)


def trail_lines_wkt(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.lines_wkt(geo_trails.points_view(_t(spark, folder, "trail_points")))


def trail_features(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.features(_t(spark, folder, "trail_geojson"))


def trails_and_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.trails_and_boundaries(_t(spark, folder, "trail_geojson"), _t(spark, folder, "trail_points"))


def trails_bounding_polygon(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.bounding_polygon(trails_and_boundaries(spark, folder))


def trail_geojson_lines(spark: SparkSession, folder: str) -> DataFrame:
    points = _t(spark, folder, "trail_points")
    return geo_trails.geojson_from_points(geo_trails.points_view(points), points)


def json_subtree_text(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.subtrees(_t(spark, folder, "trail_geojson"))


def competitor_places(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.competitors(_t(spark, folder, "map_places"))


def bike_shops(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.bike_shops(_t(spark, folder, "map_places"))


def distance_to_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Distance to the cafe through both registered call forms of the function."""
    pair, point = register_distance_to_point(spark, geo_trails.CAFE_LON, geo_trails.CAFE_LAT)
    return _t(spark, folder, "map_places").selectExpr(
        "osm_id",
        f"{pair}(coordinates.lon, coordinates.lat) AS from_pair",
        f"{point}(coordinates) AS from_point",
    )


def places_near_trails(spark: SparkSession, folder: str) -> DataFrame:
    return geo_trails.shops_near_trails(_t(spark, folder, "trail_points"), _t(spark, folder, "map_places"))


def shops_along_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Bicycle shops near the whole course of each trail, and where along it they lie."""
    return trail_course.shops_along_trails(
        _t(spark, folder, "trail_geojson"), _t(spark, folder, "trail_points"), _t(spark, folder, "map_places")
    )


def fruit_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Fruits that customers like to order together."""
    return orders.fruit_combinations(_t(spark, folder, "smoothie_orders"), _t(spark, folder, "fruit_options"))
