"""Reference SQL (DuckDB dialect) stating what the shop, order, trail and place jobs return."""

from landfall.functions.geo import EARTH_RADIUS_M
from landfall.plans.geo_trails import CAFE_LAT, CAFE_LON


def _haversine(lon: str, lat: str, lon0: str, lat0: str) -> str:
    a = (
        f"pow(sin((radians({lat}) - radians({lat0})) / 2), 2) + "
        f"cos(radians({lat0})) * cos(radians({lat})) * pow(sin((radians({lon}) - radians({lon0})) / 2), 2)"
    )
    return f"2 * {EARTH_RADIUS_M} * asin(CASE WHEN sqrt({a}) > 1.0 THEN 1.0 ELSE sqrt({a}) END)"


_TO_CAFE = _haversine("coordinates.lon", "coordinates.lat", repr(CAFE_LON), repr(CAFE_LAT))

PRODUCT_NAMES = """
SELECT relative_path, replace(replace(replace(upper(relative_path), '/', ''), '_', ' '), '.PNG', '') AS product_name
FROM image_files"""

IMAGE_MATCHES = """
SELECT s.color_or_style, i.relative_path, i.size AS image_size, i.last_modified AS image_last_modified
FROM sweatsuits s JOIN image_files i
  ON string_split(s.direct_url, '/')[-1] = string_split(i.relative_path, '/')[-1]"""

PENDING_QUEUE = """
SELECT order_uid, name_on_order, ingredients, order_ts,
       row_number() OVER (ORDER BY order_ts ASC NULLS LAST, order_uid) AS queue_position
FROM smoothie_orders WHERE order_filled = false"""

PICK_DUPLICATES = """
SELECT order_ref, pick_no, count(*) AS copies, count(DISTINCT fruit_name) AS fruit_names
FROM order_picks GROUP BY 1, 2 HAVING count(*) > 1"""

FITTING_ORDERS = """
SELECT CAST(order_uid AS DECIMAL(38,0)) AS order_uid, order_filled, name_on_order, ingredients, order_ts
FROM smoothie_orders
WHERE coalesce(length(name_on_order) <= 100, true) AND coalesce(length(ingredients) <= 200, true)"""

LINE_TOTALS = """
SELECT l_orderkey, l_linenumber, l_quantity + l_extendedprice + l_tax AS total FROM lineitem"""

ORDER_PARTS = """
SELECT o.o_orderkey, o.o_orderdate, l.l_linenumber, p.p_partkey, p.p_name
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey"""

POINTS_VIEW = """
SELECT sequence_1 AS point_id, trail_name, CAST(latitude AS DECIMAL(11,8)) AS lng, CAST(longitude AS DECIMAL(11,8)) AS lat,
       CAST(CAST(latitude AS DECIMAL(11,8)) AS VARCHAR) || ' ' || CAST(CAST(longitude AS DECIMAL(11,8)) AS VARCHAR) AS coord_pair
FROM trail_points"""

FIRST_POINTS = "WITH v AS (" + POINTS_VIEW + """)
SELECT point_id, coord_pair, 'POINT(' || coord_pair || ')' AS trail_point FROM v ORDER BY point_id LIMIT 100"""

LINES_WKT = "WITH v AS (" + POINTS_VIEW + """)
SELECT trail_name, 'LINESTRING(' || string_agg(coord_pair, ',' ORDER BY point_id) || ')' AS my_linestring
FROM v WHERE coord_pair IS NOT NULL GROUP BY 1"""

COMPETITORS = f"""
WITH kept AS (
  SELECT osm_id, name, cuisine, {_TO_CAFE} AS distance_m FROM map_places
  WHERE coalesce((amenity IN ('fast_food', 'cafe', 'restaurant', 'juice_bar')
                  AND (name ILIKE '%jamba%' OR name ILIKE '%juice%' OR name ILIKE '%superfruit%')), false)
     OR coalesce(contains(cuisine, 'smoothie') OR contains(cuisine, 'juice'), false))
SELECT *, CAST(row_number() OVER (ORDER BY distance_m ASC NULLS LAST, osm_id) AS INTEGER) AS place_rank FROM kept"""

BIKE_SHOPS = f"""
SELECT osm_id, name, {_TO_CAFE} AS distance_to_cafe,
       'POINT(' || CAST(CAST(coordinates.lon AS DECIMAL(38,8)) AS VARCHAR) || ' '
                || CAST(CAST(coordinates.lat AS DECIMAL(38,8)) AS VARCHAR) || ')' AS coordinates_wkt
FROM map_places WHERE lower(shop) = 'bicycle'"""

DISTANCES = f"""
SELECT osm_id, {_TO_CAFE} AS from_pair, {_TO_CAFE} AS from_point FROM map_places"""

SHOPS_NEAR_TRAILS = f"""
WITH v AS (SELECT DISTINCT trail_name, latitude AS lon, longitude AS lat FROM trail_points
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
s AS (SELECT osm_id, name, coordinates.lon AS slon, coordinates.lat AS slat FROM map_places
      WHERE lower(shop) = 'bicycle' AND coordinates.lon IS NOT NULL AND coordinates.lat IS NOT NULL),
d AS (SELECT trail_name, osm_id, name, {_haversine('slon', 'slat', 'lon', 'lat')} AS dist FROM v CROSS JOIN s)
SELECT trail_name, osm_id, name, min(dist) AS min_distance_m FROM d GROUP BY 1, 2, 3 HAVING min(dist) <= 1000"""
