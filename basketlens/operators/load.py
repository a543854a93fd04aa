"""Loading: raw register data to the categories, product_category, transactions
and items tables.

The only shuffle of the load is the deduplication of receipt records on
``(source_file, line_no)``. Exploding baskets and attaching categories are
narrow: the catalog is joined by broadcast when a row count proves it small,
so items keep the hash partitioning of their transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import (
    EXPONENT_NUMERAL,
    ISO_DATETIME,
    NULL_TEXTS,
    PLAIN_WHOLE,
    WHITESPACE_CLASS,
    listed_numbers,
    null_text,
    purchase_timestamp,
    whole_number,
)
from basketlens.operators.common import (
    DEFAULT_BROADCAST_ROWS,
    UNCATEGORIZED,
    broadcast_if_small,
)

RECEIPT_FILE_SUFFIX = "_Tran.csv"


def read_categories(category_names: DataFrame) -> DataFrame:
    """Category list with ids present; repeats and repeated ids are kept."""
    return category_names.filter(F.col("category_id").isNotNull()).select(
        F.col("category_id").cast("long").alias("category_id"),
        null_text(F.col("category_name")).alias("category_name"),
    )


def read_product_category(product_map: DataFrame) -> DataFrame:
    """Product-to-category map with both codes coerced to whole numbers.

    Rows where either code is not a whole number are dropped. Repeated rows and
    products with several categories stay, as the catalog exports them.
    """
    return (
        product_map.select(
            whole_number(F.col("product_code")).alias("product_id"),
            whole_number(F.col("category_code")).alias("category_id"),
        )
        .filter(F.col("product_id").isNotNull() & F.col("category_id").isNotNull())
    )


def single_category_map(product_category: DataFrame) -> DataFrame:
    """One row per product, with its smallest category id (opt-in: removes the
    catalog fan-out that makes a doubly mapped product count twice)."""
    return product_category.groupBy("product_id").agg(F.min("category_id").alias("category_id"))


def receipt_records(receipts: DataFrame) -> DataFrame:
    """One row per record of a ``*_Tran.csv`` file.

    Rows equal in ``(source_file, line_no)`` are copies, so deduplicating on
    the key alone is exact, and columns a query does not use are pruned from
    the scan. The records are hash-partitioned on the key first, so the
    deduplication needs no second exchange (duplicates are rare, so a map-side
    partial step would save nothing) and its output stays partitioned by
    ``(source_file, line_no)``, which later per-basket groupings reuse.
    """
    receipt_rows = receipts.filter(F.col("source_file").endswith(RECEIPT_FILE_SUFFIX))
    return receipt_rows.repartition("source_file", "line_no").dropDuplicates(["source_file", "line_no"])


def transaction_uid(source_file, line_no):
    base = F.regexp_replace(source_file, r"_Tran\.csv$", "")
    return F.concat(base, F.lit("-"), line_no.cast("string"))


def typed_transactions(records: DataFrame, date_format: str | None = None) -> DataFrame:
    """Type already deduplicated records as transactions (no shuffle)."""
    return records.select(
        transaction_uid(F.col("source_file"), F.col("line_no")).alias("transaction_uid"),
        purchase_timestamp(F.col("purchase_date"), date_format).alias("date"),
        null_text(F.col("store_id")).alias("store_id"),
        null_text(F.col("customer_id")).alias("customer_id"),
        null_text(F.col("product_list")).alias("product_list"),
        F.col("source_file"),
        F.col("line_no").alias("transaction_id"),
    )


def read_transactions(receipts: DataFrame, date_format: str | None = None) -> DataFrame:
    """One typed transaction per receipt record, keyed by ``transaction_uid``.
    Dates are ISO dates, or have the additional ``date_format``."""
    return typed_transactions(receipt_records(receipts), date_format)


def explode_units(transactions: DataFrame) -> DataFrame:
    """One row per valid product token of each basket; repeats are extra units."""
    listed = transactions.withColumn("product_ids", listed_numbers(F.col("product_list")))
    # A plain explode would filter out empty lists first, and parse every list again for that.
    return listed.select(
        "transaction_uid",
        "date",
        "store_id",
        "customer_id",
        "source_file",
        "transaction_id",
        F.explode_outer("product_ids").alias("product_id"),
    ).filter(F.col("product_id").isNotNull())


def product_catalog(product_category: DataFrame, categories: DataFrame) -> DataFrame:
    """Every (product, category id, name) row a unit of the product fans out to.

    Left-joining the map to the names first is equivalent to joining units to
    the map and then to the names, and keeps the big side to a single join.
    """
    return product_category.join(F.broadcast(categories), "category_id", "left").select(
        "product_id", "category_id", "category_name"
    )


def attach_categories(
    units: DataFrame,
    product_category: DataFrame,
    categories: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Match each unit with every catalog row of its product.

    Repeated mappings and repeated category ids multiply rows on purpose. A
    product with no mapping keeps a null ``category_id``. Any unit without a
    name reads ``Sin categoría``.
    """
    catalog = broadcast_if_small(product_catalog(product_category, categories), broadcast_rows)
    joined = units.join(catalog, "product_id", "left")
    return joined.select(
        "transaction_uid",
        "date",
        "store_id",
        "customer_id",
        "source_file",
        "product_id",
        "category_id",
        F.coalesce(F.col("category_name"), F.lit(UNCATEGORIZED)).alias("category_name"),
        "transaction_id",
    )


def public_items(items: DataFrame) -> DataFrame:
    """The items table as stored: the loader's basket key column is dropped."""
    return items.drop("transaction_id")


# ---------------------------------------------------------------------------
# DuckDB SQL of the loaded tables, for the tests. The raw tables are views under their own names.
# ---------------------------------------------------------------------------


def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_null_text(x: str) -> str:
    texts = ", ".join(f"'{t}'" for t in NULL_TEXTS)
    return (
        f"CASE WHEN {x} IS NULL OR regexp_matches({x}, '^{WHITESPACE_CLASS}*$') "
        f"OR {x} IN ({texts}) THEN NULL ELSE {x} END"
    )


def _sql_whole_number(x: str) -> str:
    t = _sql_strip(x)
    d = f"TRY_CAST({t} AS DECIMAL(38, 18))"
    return (
        f"CASE WHEN regexp_matches({t}, '{PLAIN_WHOLE}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) "
        f"WHEN regexp_matches({t}, '{EXPONENT_NUMERAL}') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS BIGINT) END"
    )


def _sql_timestamp(x: str) -> str:
    t = _sql_strip(x)
    s = f"replace({t}, 'T', ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '{ISO_DATETIME}') THEN TRY_CAST("
        f"CASE WHEN length({s}) = 10 THEN {s} || ' 00:00:00' "
        f"WHEN length({s}) = 16 THEN {s} || ':00' ELSE {s} END AS TIMESTAMP) END"
    )


LOADED_TABLES_SQL = f"""
WITH categories AS (
    SELECT category_id, {_sql_null_text('category_name')} AS category_name
    FROM category_names WHERE category_id IS NOT NULL
),
product_category AS (
    SELECT product_id, category_id FROM (
        SELECT {_sql_whole_number('product_code')} AS product_id,
               {_sql_whole_number('category_code')} AS category_id
        FROM product_map)
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL
),
records AS (
    SELECT DISTINCT * FROM receipts WHERE ends_with(source_file, '{RECEIPT_FILE_SUFFIX}')
),
transactions AS (
    SELECT regexp_replace(source_file, '_Tran\\.csv$', '') || '-' || CAST(line_no AS VARCHAR)
               AS transaction_uid,
           {_sql_timestamp('purchase_date')} AS date,
           {_sql_null_text('store_id')} AS store_id,
           {_sql_null_text('customer_id')} AS customer_id,
           {_sql_null_text('product_list')} AS product_list,
           source_file,
           line_no AS transaction_id
    FROM records
),
tokens AS (
    SELECT transaction_uid, date, store_id, customer_id, source_file, tok
    FROM (SELECT *, unnest(regexp_split_to_array(product_list, '{WHITESPACE_CLASS}+')) AS tok
          FROM transactions)
),
units AS (
    SELECT transaction_uid, date, store_id, customer_id, source_file,
           {_sql_whole_number('tok')} AS product_id
    FROM tokens
),
items AS (
    SELECT u.transaction_uid, u.date, u.store_id, u.customer_id, u.source_file, u.product_id,
           pc.category_id, coalesce(c.category_name, '{UNCATEGORIZED}') AS category_name
    FROM units u
    LEFT JOIN product_category pc ON pc.product_id = u.product_id
    LEFT JOIN categories c ON c.category_id = pc.category_id
    WHERE u.product_id IS NOT NULL
)
"""


def loaded_sql(select: str) -> str:
    """A complete DuckDB query: the loaded-table CTEs followed by ``select``."""
    return LOADED_TABLES_SQL + select


READ_CATEGORIES_SQL = loaded_sql("SELECT category_id, category_name FROM categories")
READ_PRODUCT_CATEGORY_SQL = loaded_sql("SELECT product_id, category_id FROM product_category")
READ_TRANSACTIONS_SQL = loaded_sql(
    "SELECT transaction_uid, date, store_id, customer_id, product_list, source_file, "
    "transaction_id FROM transactions"
)
LOAD_BASKET_DATASET_SQL = loaded_sql(
    "SELECT transaction_uid, date, store_id, customer_id, source_file, product_id, "
    "category_id, category_name FROM items"
)
