"""Explicit schemas of the raw inputs and of the four loaded tables."""

from __future__ import annotations

from pyspark.sql import types as T

CATEGORY_NAMES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

PRODUCT_MAP = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("category_code", T.StringType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_list", T.StringType()),
    ]
)

LANDING_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("generation", T.LongType()),
    ]
)

RAW = {
    "category_names": CATEGORY_NAMES,
    "product_map": PRODUCT_MAP,
    "receipts": RECEIPTS,
    "landing_log": LANDING_LOG,
}

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

PRODUCT_CATEGORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_uid", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_list", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
    ]
)

ITEMS = T.StructType(
    [
        T.StructField("transaction_uid", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

CUSTOMER_FEATURES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("total_units", T.LongType()),
        T.StructField("unique_products", T.LongType()),
        T.StructField("unique_categories", T.LongType()),
        T.StructField("avg_basket_size", T.DoubleType()),
    ]
)

FEATURE_NAMES = [
    "frequency",
    "total_units",
    "unique_products",
    "unique_categories",
    "avg_basket_size",
]
