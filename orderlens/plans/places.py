"""How far goods travel: places of zip prefixes, distances of shipments, and nearer sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import calendar_days
from orderlens.functions.geo import great_circle_km, unit_vector
from orderlens.operators.nearest import nearest_km
from orderlens.operators.versions import current_orders
from orderlens.sources.tables import RawTables


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix (zip, at) the mean position of its addresses; rows outside the globe are ignored."""
    valid = F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180)
    return geolocation.where(valid).groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        unit_vector(F.avg("geolocation_lat"), F.avg("geolocation_lng")).alias("at"))


def _with_places(df: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """``df`` with the places ``customer_at`` and ``seller_at`` of its two prefixes."""
    for side in ("customer", "seller"):
        df = df.join(places.select(F.col("zip").alias(f"{side}_zip"), F.col("at").alias(f"{side}_at")), f"{side}_zip", how)
    return df


def _seller_zips(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))


def shipment_distances(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                       geolocation: DataFrame) -> DataFrame:
    """Per order and seller: distance to the customer, summed freight and delivery days.

    The distance is NULL where either place is unknown, and the days are NULL until the order is delivered.
    """
    lines = items.where(F.col("seller_id").isNotNull()).select("order_id", "order_item_id", "seller_id", "freight_value")
    shipments = lines.distinct().groupBy("order_id", "seller_id").agg(
        F.sum("freight_value").cast(schemas.TOTAL).alias("freight"))
    current = current_orders(orders, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date").select(
        "order_id", "customer_id",
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"))
    buyers = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")).distinct()
    return (
        shipments.join(current, "order_id")
        .join(buyers, "customer_id", "left")
        .join(_seller_zips(sellers), "seller_id", "left")
        .transform(_with_places, prefix_places(geolocation), "left")
        .select("order_id", "seller_id", F.round(great_circle_km("seller_at", "customer_at"), 3).alias("distance_km"),
                "freight", "delivery_days")
    )


def nearest_seller_gaps(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame,
                        sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per customer state and category: how far lines travel, and how far the category's nearest seller is.

    Lines without a category or a known place on either side are left out.  Lines between the same two prefixes
    are counted together before any distance is computed.
    """
    current = current_orders(orders, "customer_id").select("order_id", "customer_id")
    buyers = customers.select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("customer_zip")).distinct()
    known = products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", F.col("product_category_name").alias("category"))
    routes = (
        items.select("order_id", "order_item_id", "product_id", "seller_id").distinct()
        .join(current, "order_id").join(known, "product_id").join(_seller_zips(sellers), "seller_id")
        .join(buyers, "customer_id")
        .groupBy("customer_state", "category", "customer_zip", "seller_zip").agg(F.count("*").alias("n"))
        .transform(_with_places, prefix_places(geolocation), "inner")
        .checkpoint()  # asked for its buyers, its sellers and its distances
    )
    buying, selling = (routes.select("category", F.col(f"{side}_at").alias("at")) for side in ("customer", "seller"))
    nearest = nearest_km(buying, selling, "category").withColumnRenamed("at", "customer_at")

    def mean(km: str) -> F.Column:
        return F.round(F.sum(F.col(km) * F.col("n")) / F.sum("n"), 3)

    return (
        routes.withColumn("km", great_circle_km("seller_at", "customer_at"))
        .join(nearest, ["category", "customer_at"])
        .groupBy("customer_state", "category")
        .agg(F.sum("n").alias("n_lines"), mean("km").alias("avg_km"), mean("nearest_km").alias("avg_nearest_km"))
    )


def run_shipment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return shipment_distances(t.shop_orders, t.order_items, t.customers, t.sellers, t.geolocation)


def run_nearest_seller_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return nearest_seller_gaps(t.shop_orders, t.order_items, t.products, t.customers, t.sellers, t.geolocation)


_PLACES_SQL = """
places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM geolocation WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 GROUP BY 1
),
current_orders AS (
  SELECT DISTINCT * FROM shop_orders QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
)"""

#: Haversine distance between the places ``a`` and ``b``.
_KM_SQL = """12742 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
    + cos(a.lat) * cos(b.lat) * pow(sin((a.lng - b.lng) / 2), 2)))"""

SHIPMENT_DISTANCES_SQL = f"""
WITH {_PLACES_SQL},
shipments AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight FROM (SELECT DISTINCT * FROM order_items)
  WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, seller_id, round({_KM_SQL}, 3) AS distance_km, CAST(freight AS DECIMAL(18, 2)) AS freight,
  date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INT AS delivery_days
FROM shipments JOIN current_orders USING (order_id)
LEFT JOIN (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers) USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN places AS a ON a.zip = customer_zip_code_prefix
LEFT JOIN places AS b ON b.zip = seller_zip_code_prefix
"""

NEAREST_SELLER_GAPS_SQL = f"""
WITH {_PLACES_SQL},
lines AS (
  SELECT customer_state, product_category_name AS category, a.zip AS buyer, b.zip AS seller, {_KM_SQL} AS km
  FROM (SELECT DISTINCT * FROM order_items) JOIN current_orders USING (order_id) JOIN products USING (product_id)
  JOIN (SELECT DISTINCT * FROM customers) USING (customer_id) JOIN sellers USING (seller_id)
  JOIN places AS a ON a.zip = customer_zip_code_prefix JOIN places AS b ON b.zip = seller_zip_code_prefix
  WHERE product_category_name IS NOT NULL
),
nearest AS (
  SELECT category, buyer, min({_KM_SQL}) AS nearest_km
  FROM (SELECT DISTINCT category, buyer FROM lines) JOIN (SELECT DISTINCT category, seller FROM lines) USING (category)
  JOIN places AS a ON a.zip = buyer JOIN places AS b ON b.zip = seller GROUP BY ALL
)
SELECT customer_state, category, count(*) AS n_lines, round(avg(km), 3) AS avg_km,
  round(avg(nearest_km), 3) AS avg_nearest_km
FROM lines JOIN nearest USING (category, buyer) GROUP BY ALL
"""
