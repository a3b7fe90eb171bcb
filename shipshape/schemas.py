"""Declared schemas of the raw layer and of the modelled tables.

Raw tables load by column position, so the order of fields below is part of
the agreement with the staged CSV files. Money and sizes are 64-bit doubles and
timestamps are zone-less (``timestamp_ntz``) from end to end.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
    ("customer_city", S), ("customer_state", S),
)

SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_weight_g", D),
    ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS),
)

# The order change feed: one row per change, later change_seq = later change.
ORDER_CHANGES = _schema(
    ("change_seq", L), ("change_type", S), ("changed_at", TS), *[(f.name, f.dataType) for f in ORDERS.fields],
)

# Order lines and reviews loaded after their order: load_seq numbers the arrivals of each table.
LATE_ORDER_ITEMS = _schema(("load_seq", L), ("loaded_at", TS), *[(f.name, f.dataType) for f in ORDER_ITEMS.fields])
LATE_ORDER_REVIEWS = _schema(("load_seq", L), ("loaded_at", TS),
                             *[(f.name, f.dataType) for f in ORDER_REVIEWS.fields])

# Raw lines of staged CSV files waiting to be loaded.
LANDING_LINES = _schema(("file_path", S), ("line_no", I), ("line", S))

# Raw table name -> declared schema.
RAW_SCHEMAS = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "order_reviews": ORDER_REVIEWS,
}

DIM_CUSTOMER = _schema(("customer_id", S), ("customer_city", S), ("customer_state", S))
DIM_SELLER = _schema(("seller_id", S), ("seller_city", S), ("seller_state", S))
DIM_PRODUCT = _schema(("product_id", S), ("product_category_name", S))
DIM_DATE = _schema(("date_key", DT), ("year", I), ("month", I), ("day", I), ("day_of_week", S))

FLAG_COLUMNS = ("on_time_flag", "satisfied_flag", "perfect_order_flag")

# fact_orders in the status layout (the star-schema build) ...
FACT_STATUS_COLUMNS = (
    "order_id", "customer_id", "product_id", "seller_id", "order_status",
    "order_purchase_timestamp", "order_delivered_customer_date", "price", "freight_value",
    "review_score", *FLAG_COLUMNS,
)
# ... and in the date layout (the incremental refresh).
FACT_DATES_COLUMNS = (
    "order_id", "customer_id", "product_id", "seller_id", "order_date", "delivered_date",
    "estimated_delivery_date", "price", "freight_value", "review_score", *FLAG_COLUMNS,
)
