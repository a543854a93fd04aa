"""Headline figures, labels, domains and rankings of products, customers and
categories.

Transaction uids are unique after loading, so counts of baskets over the
transactions table are plain counts (no distinct aggregation, no extra shuffle).
Rankings break ties by key and emit ``rank``; top-n filters run as window group
limits, so each task ships only its local top rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_up, safe_ratio
from basketlens.operators.common import UNCATEGORIZED, attach_single_row, global_rank, per_basket, top_n
from basketlens.operators.load import loaded_sql


def kpi_summary(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """One row: units, transactions, basket size, buying customers, days, stores."""
    tx = transactions.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct(F.to_date("date")).alias("active_days"),
        F.count_distinct("store_id").alias("num_stores"),
    )
    it = items.agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    both = attach_single_row(tx, it)
    return both.select(
        "total_units",
        "total_transactions",
        round_half_up(safe_ratio(F.col("total_units"), F.col("total_transactions")), 1).alias(
            "avg_basket_size"
        ),
        "total_customers",
        "active_days",
        "num_stores",
    )


def _units_and_least_name(items: DataFrame) -> DataFrame:
    """Units and least category name of every sold product.

    A minimum over strings cannot use a hash aggregate, so units are first
    hash-aggregated per (product, name); the string minimum then runs over that
    small result instead of sorting every item row.
    """
    per_name = items.groupBy("product_id", "category_name").agg(F.count(F.lit(1)).alias("units"))
    return per_name.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.min("category_name").alias("name")
    )


def _label(product_id, name):
    return F.format_string("Product %d (%s)", product_id, name)


def product_labels(items: DataFrame) -> DataFrame:
    """``Product <id> (<least category name>)`` for every sold product."""
    return _units_and_least_name(items).select(
        "product_id", _label(F.col("product_id"), F.col("name")).alias("label")
    )


def distinct_products(items: DataFrame) -> DataFrame:
    """Sold products numbered in ascending id order."""
    return global_rank(items.select("product_id").distinct(), "product_id")


def distinct_customers(transactions: DataFrame) -> DataFrame:
    """Known customers (empty baskets included) numbered in byte order of the id."""
    ids = transactions.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return global_rank(ids, "customer_id")


def product_units(items: DataFrame) -> DataFrame:
    """Units per product, catalog fan-out included."""
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))


def top_products(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units, labelled with their least category name."""
    ranked = top_n(_units_and_least_name(items), n, [F.desc("units"), F.asc("product_id")])
    return ranked.select(
        "rank",
        "product_id",
        F.col("units").cast("long").alias("units"),
        _label(F.col("product_id"), F.col("name")).alias("label"),
    )


def customer_baskets(transactions: DataFrame) -> DataFrame:
    """Baskets per known customer (empty baskets count)."""
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def top_customers(transactions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most baskets."""
    ranked = top_n(customer_baskets(transactions), n, [F.desc("transactions"), F.asc("customer_id")])
    return ranked.select(
        "rank",
        "customer_id",
        "transactions",
        F.concat(F.lit("Customer "), F.col("customer_id")).alias("customer_label"),
    )


def category_units(items: DataFrame) -> DataFrame:
    """Units per category name as written, ``Sin categoría`` included."""
    return items.groupBy("category_name").agg(F.count(F.lit(1)).alias("units"))


def top_categories(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` category names with most units."""
    ranked = top_n(category_units(items), n, [F.desc("units"), F.asc("category_name")])
    return ranked.select("rank", "category_name", "units")


def category_share(top: DataFrame) -> DataFrame:
    """Pie shares of the named categories among the given top rows (1 decimal)."""
    named = top.filter(F.col("category_name") != UNCATEGORIZED)
    return named.select(
        "category_name",
        "units",
        round_half_up(
            F.col("units") * F.lit(100.0) / F.sum("units").over(Window.partitionBy()), 1
        ).alias("pct"),
    )


def uncategorized_share(top: DataFrame) -> DataFrame:
    """Units of ``Sin categoría`` and their percentage of the given top rows."""
    shares = top.select(
        "category_name",
        "units",
        round_half_up(
            F.col("units") * F.lit(100.0) / F.sum("units").over(Window.partitionBy()), 1
        ).alias("pct"),
    )
    return shares.filter(F.col("category_name") == UNCATEGORIZED).select("units", "pct")


def category_share_all(items: DataFrame) -> DataFrame:
    """Every category name's share of all units, unrounded."""
    per_name = category_units(items)
    total = items.agg(F.count(F.lit(1)).alias("all_units"))
    return attach_single_row(per_name, total).select(
        "category_name", "units", (F.col("units") * F.lit(100.0) / F.col("all_units")).alias("pct")
    )


def top_products_by_baskets(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products present in most baskets (repeats and fan-out add nothing)."""
    per_product = per_basket(items, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    ranked = top_n(per_product, n, [F.desc("baskets"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "baskets")


def category_frequency(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Share of all baskets (empty ones included) holding each category name."""
    per_name = (
        per_basket(items, "category_name").groupBy("category_name").agg(F.count(F.lit(1)).alias("baskets"))
    )
    total = transactions.agg(F.count(F.lit(1)).alias("total_transactions"))
    return attach_single_row(per_name, total).select(
        "category_name", "baskets", safe_ratio(F.col("baskets"), F.col("total_transactions")).alias("share")
    )


def product_reach(items: DataFrame) -> DataFrame:
    """Units, baskets and known customers of every sold product."""
    per_customer = (
        per_basket(items, "product_id", "customer_id")
        .groupBy("product_id", "customer_id")
        .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("baskets"))
    )
    return per_customer.groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.sum("baskets").alias("baskets"),
        F.count("customer_id").alias("customers"),
    )


def top_products_per_category(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units within each category name."""
    per_pair = items.groupBy("category_name", "product_id").agg(F.count(F.lit(1)).alias("units"))
    ranked = top_n(per_pair, n, [F.desc("units"), F.asc("product_id")], ["category_name"])
    return ranked.select("category_name", "rank", "product_id", "units")


# ---------------------------------------------------------------------------
# DuckDB SQL of the results over the raw tables, for the tests.
# ---------------------------------------------------------------------------

KPI_SUMMARY_SQL = loaded_sql(
    """
SELECT CAST(u.total_units AS BIGINT) AS total_units,
       CAST(t.total_transactions AS BIGINT) AS total_transactions,
       round(u.total_units / nullif(t.total_transactions, 0), 1) AS avg_basket_size,
       CAST(u.total_customers AS BIGINT) AS total_customers,
       CAST(t.active_days AS BIGINT) AS active_days,
       CAST(t.num_stores AS BIGINT) AS num_stores
FROM (SELECT count(*) AS total_transactions, count(DISTINCT CAST(date AS DATE)) AS active_days,
             count(DISTINCT store_id) AS num_stores FROM transactions) t,
     (SELECT count(*) AS total_units, count(DISTINCT customer_id) AS total_customers FROM items) u
"""
)

PRODUCT_LABELS_SQL = loaded_sql(
    """
SELECT product_id, 'Product ' || product_id || ' (' || min(category_name) || ')' AS label
FROM items GROUP BY product_id
"""
)

DISTINCT_PRODUCTS_SQL = loaded_sql(
    """
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT product_id FROM items)
"""
)

DISTINCT_CUSTOMERS_SQL = loaded_sql(
    """
SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT customer_id FROM transactions WHERE customer_id IS NOT NULL)
"""
)

TOP_PRODUCTS_SQL = loaded_sql(
    """
SELECT CAST(rank AS INTEGER) AS rank, product_id, units, label FROM (
    SELECT product_id, CAST(count(*) AS BIGINT) AS units,
           'Product ' || product_id || ' (' || min(category_name) || ')' AS label,
           row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
    FROM items GROUP BY product_id)
WHERE rank <= 10
"""
)

TOP_CUSTOMERS_SQL = loaded_sql(
    """
SELECT CAST(rank AS INTEGER) AS rank, customer_id, transactions,
       'Customer ' || customer_id AS customer_label FROM (
    SELECT customer_id, CAST(count(DISTINCT transaction_uid) AS BIGINT) AS transactions,
           row_number() OVER (ORDER BY count(DISTINCT transaction_uid) DESC, customer_id) AS rank
    FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE rank <= 10
"""
)

TOP_CATEGORIES_SQL = loaded_sql(
    """
SELECT CAST(rank AS INTEGER) AS rank, category_name, units FROM (
    SELECT category_name, CAST(count(*) AS BIGINT) AS units,
           row_number() OVER (ORDER BY count(*) DESC, category_name) AS rank
    FROM items GROUP BY category_name)
WHERE rank <= 10
"""
)

_TOP_CATEGORY_ROWS = """
top AS (
    SELECT category_name, units FROM (
        SELECT category_name, CAST(count(*) AS BIGINT) AS units,
               row_number() OVER (ORDER BY count(*) DESC, category_name) AS rank
        FROM items GROUP BY category_name)
    WHERE rank <= 10)
"""

CATEGORY_SHARE_SQL = loaded_sql(
    f""", {_TOP_CATEGORY_ROWS}
SELECT category_name, units, round(units * CAST(100 AS DOUBLE) / sum(units) OVER (), 1) AS pct
FROM top WHERE category_name <> 'Sin categoría'
"""
)

UNCATEGORIZED_SHARE_SQL = loaded_sql(
    f""", {_TOP_CATEGORY_ROWS}
SELECT units, pct FROM (
    SELECT category_name, units, round(units * CAST(100 AS DOUBLE) / sum(units) OVER (), 1) AS pct FROM top)
WHERE category_name = 'Sin categoría'
"""
)

CATEGORY_SHARE_ALL_SQL = loaded_sql(
    """
SELECT category_name, CAST(count(*) AS BIGINT) AS units,
       count(*) * CAST(100 AS DOUBLE) / (SELECT count(*) FROM items) AS pct
FROM items GROUP BY category_name
"""
)

TOP_PRODUCTS_BY_BASKETS_SQL = loaded_sql(
    """
SELECT CAST(rank AS INTEGER) AS rank, product_id, baskets FROM (
    SELECT product_id, CAST(count(DISTINCT transaction_uid) AS BIGINT) AS baskets,
           row_number() OVER (ORDER BY count(DISTINCT transaction_uid) DESC, product_id) AS rank
    FROM items GROUP BY product_id)
WHERE rank <= 10
"""
)

CATEGORY_FREQUENCY_SQL = loaded_sql(
    """
SELECT category_name, CAST(count(DISTINCT transaction_uid) AS BIGINT) AS baskets,
       count(DISTINCT transaction_uid) / (SELECT count(*) FROM transactions) AS share
FROM items GROUP BY category_name
"""
)

PRODUCT_REACH_SQL = loaded_sql(
    """
SELECT product_id, CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT transaction_uid) AS BIGINT) AS baskets,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM items GROUP BY product_id
"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = loaded_sql(
    """
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
    SELECT category_name, product_id, CAST(count(*) AS BIGINT) AS units,
           row_number() OVER (PARTITION BY category_name ORDER BY count(*) DESC, product_id) AS rank
    FROM items GROUP BY category_name, product_id)
WHERE rank <= 10
"""
)
