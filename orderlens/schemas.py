"""Declared column types of the raw tables and of the order facts.

Raw CSV and zip readers bind columns by header name and cast to these types,
so no inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
    ("extracted_at", TS),
)

ORDER_ITEMS = _struct(
    ("order_id", STRING),
    ("order_item_id", INT),
    ("product_id", STRING),
    ("seller_id", STRING),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", STRING),
    ("payment_sequential", INT),
    ("payment_type", STRING),
    ("payment_installments", INT),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", STRING),
    ("order_id", STRING),
    ("review_score", INT),
    ("review_comment_title", STRING),
    ("review_comment_message", STRING),
    ("review_creation_date", TS),
    ("review_answer_timestamp", STRING),
)

CUSTOMERS = _struct(
    ("customer_id", STRING),
    ("customer_unique_id", STRING),
    ("customer_zip_code_prefix", INT),
    ("customer_city", STRING),
    ("customer_state", STRING),
)

PRODUCTS = _struct(
    ("product_id", STRING),
    ("product_category_name", STRING),
    ("product_name_length", INT),
    ("product_description_length", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
)

SELLERS = _struct(
    ("seller_id", STRING),
    ("seller_zip_code_prefix", INT),
    ("seller_city", STRING),
    ("seller_state", STRING),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", STRING),
    ("product_category_name_english", STRING),
)

GEOLOCATION = _struct(
    ("geolocation_id", T.LongType()),
    ("geolocation_zip_code_prefix", INT),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "geolocation": GEOLOCATION,
}

ORDER_FACTS = T.StructType(
    list(SHOP_ORDERS.fields)
    + list(
        _struct(
            ("payment_value", MONEY),
            ("payment_type", STRING),
            ("customer_city", STRING),
            ("customer_state", STRING),
            ("review_score", INT),
            ("seller_id", STRING),
            ("price", MONEY),
            ("freight_value", MONEY),
            ("order_purchase_date", T.DateType()),
            ("order_year", INT),
            ("order_month", INT),
            ("delivery_delay_days", INT),
            ("is_late", INT),
            ("total_order_value", TOTAL),
        ).fields
    )
)

FACT_PARTITIONS = ["order_year", "order_month"]
