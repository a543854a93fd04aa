"""The loaded tables at true volumes: every unit sold counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import load
from basketlens.operators.common import UNCATEGORIZED, broadcast_if_small

DATE_FORMAT = "dd/MM/yyyy HH:mm"


def single_posts(receipts: DataFrame) -> DataFrame:
    """Records of finished receipt files without those posted again later in the file.

    Copies of a record are equal in all columns, so one grouping removes them, too.
    """
    finished = receipts.filter(F.col("source_file").endswith(load.RECEIPT_FILE_SUFFIX))
    content = ["source_file", "purchase_date", "store_id", "customer_id", "product_list"]
    return finished.groupBy(*content).agg(F.min("line_no").alias("line_no"))


def clean_transactions(receipts: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Typed transactions, each posted once, dated also where the date is no ISO date."""
    return load.typed_transactions(single_posts(receipts), date_format)


def one_category(product_category: DataFrame, categories: DataFrame) -> DataFrame:
    """One catalog row for each product: that with the least name, then the least id."""
    catalog = load.product_catalog(product_category, categories)
    name = F.coalesce("category_name", F.lit(UNCATEGORIZED)).alias("category_name")
    least = catalog.groupBy("product_id").agg(F.min(F.struct(name, "category_id")).alias("least"))
    return least.select("product_id", "least.category_id", "least.category_name")


def clean_items(transactions: DataFrame, product_category: DataFrame, categories: DataFrame) -> DataFrame:
    """One row for each valid product of each basket, whatever the catalog repeats."""
    catalog = broadcast_if_small(one_category(product_category, categories))
    return load.explode_units(transactions).join(catalog, "product_id", "left").select(
        "transaction_uid",
        "date",
        "store_id",
        "customer_id",
        "source_file",
        "product_id",
        "category_id",
        F.coalesce("category_name", F.lit(UNCATEGORIZED)).alias("category_name"),
    )


# DuckDB SQL of the items, for the tests. Dates that are no ISO dates are read with the default format.
CLEAN_BASKET_DATASET_SQL = load.loaded_sql(
    f""",
first_posts AS (
    SELECT source_file, min(line_no) AS line_no, purchase_date FROM records
    GROUP BY source_file, purchase_date, store_id, customer_id, product_list
),
names AS (
    SELECT pc.product_id, coalesce(c.category_name, '{UNCATEGORIZED}') AS category_name, pc.category_id
    FROM product_category pc LEFT JOIN categories c ON c.category_id = pc.category_id
),
least AS (
    SELECT product_id, category_name, category_id FROM names
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category_name, category_id) = 1
)
SELECT t.transaction_uid,
       coalesce(t.date, CASE WHEN regexp_matches({load._sql_strip('p.purchase_date')}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}$')
                        THEN try_strptime({load._sql_strip('p.purchase_date')}, '%d/%m/%Y %H:%M') END) AS date,
       t.store_id, t.customer_id, t.source_file, u.product_id, l.category_id,
       coalesce(l.category_name, '{UNCATEGORIZED}') AS category_name
FROM units u JOIN transactions t USING (transaction_uid)
JOIN first_posts p ON p.source_file = t.source_file AND p.line_no = t.transaction_id
LEFT JOIN least l ON l.product_id = u.product_id
WHERE u.product_id IS NOT NULL
"""
)
