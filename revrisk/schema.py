"""Declared column types of the raw exports and of the modeling table.

Columns are cast by name, never by position, so reordered or extra columns in
an export do not shift values into the wrong field.
"""

from __future__ import annotations

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The nine inputs of the modeling build, by fixed name.
MODELING_INPUTS = (
    "market_orders",
    "order_reviews",
    "order_items",
    "order_payments",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "geolocation",
)

REQUEST_INPUT = "score_requests"

RAW_TYPES: dict[str, dict[str, str]] = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **{c: "string" for c in ORDER_TIME_COLUMNS},
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}

# Columns a job cannot run without; missing ones fail early, naming the table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_id", "customer_id", *ORDER_TIME_COLUMNS),
    "order_reviews": ("order_id", "review_score"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "customers": ("customer_id", "customer_zip_code_prefix"),
    "sellers": ("seller_id", "seller_zip_code_prefix"),
    "products": ("product_id", "product_category_name"),
    "category_translation": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    "score_requests": ("request_id", "received_at", "body"),
}

MODELING_COLUMNS: tuple[tuple[str, str], ...] = (
    ("order_id", "string"),
    ("customer_id", "string"),
    ("order_status", "string"),
    ("order_purchase_timestamp", "timestamp_ntz"),
    ("order_approved_at", "timestamp_ntz"),
    ("order_delivered_carrier_date", "timestamp_ntz"),
    ("order_delivered_customer_date", "timestamp_ntz"),
    ("order_estimated_delivery_date", "timestamp_ntz"),
    ("review_score", "bigint"),
    ("target", "int"),
    ("order_value", "double"),
    ("freight_value", "double"),
    ("num_items", "bigint"),
    ("product_id", "string"),
    ("seller_id", "string"),
    ("payment_type", "string"),
    ("payment_installments", "bigint"),
    ("payment_value", "double"),
    ("customer_zip_code_prefix", "bigint"),
    ("customer_city", "string"),
    ("customer_state", "string"),
    ("seller_zip_code_prefix", "bigint"),
    ("seller_city", "string"),
    ("seller_state", "string"),
    ("product_category_name", "string"),
    ("product_weight_g", "double"),
    ("product_length_cm", "double"),
    ("product_height_cm", "double"),
    ("product_width_cm", "double"),
    ("product_category_english", "string"),
    ("customer_lat", "double"),
    ("customer_lng", "double"),
    ("seller_lat", "double"),
    ("seller_lng", "double"),
)

MODELING_TYPES = dict(MODELING_COLUMNS)

# Text values a CSV reload reads as missing, as a pandas reader would.
CSV_NULL_TOKENS = ("", "nan", "NaN", "NA", "N/A", "null", "NULL", "None")
