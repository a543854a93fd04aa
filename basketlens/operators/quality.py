"""Load monitoring and data-quality reports over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import (
    WHITESPACE_CLASS,
    formatted_timestamp,
    listed_numbers,
    null_text,
    purchase_timestamp,
    split_tokens,
    token_is_valid,
)
from basketlens.operators.load import (
    RECEIPT_FILE_SUFFIX,
    loaded_sql,
    receipt_records,
    transaction_uid,
    _sql_null_text,
    _sql_strip,
    _sql_timestamp,
    _sql_whole_number,
)


def quarantine_bad_receipts(receipts: DataFrame, date_format: str | None = None) -> DataFrame:
    """One row per receipt record and defect found in it.

    Reasons: ``bad_date`` (date given but unreadable; detail is the raw text),
    ``no_date``, ``no_customer``, ``no_store``, ``empty_basket`` (no valid
    token) and ``bad_token`` (detail is the first non-empty invalid token).
    """
    records = receipt_records(receipts).withColumn("numbers", listed_numbers(null_text(F.col("product_list"))))
    raw_date = null_text(F.col("purchase_date"))
    valid = F.coalesce(F.exists("numbers", lambda n: n.isNotNull()), F.lit(False))
    # Tokens are looked at one by one only in the few lists where one of them is no number.
    invalid = F.when(
        F.exists("numbers", lambda n: n.isNull()),
        F.filter(split_tokens(F.col("product_list")), lambda t: (t != F.lit("")) & ~token_is_valid(t)),
    )
    no_text = F.lit(None).cast("string")
    defects = F.array(
        F.struct(
            F.lit("bad_date").alias("reason"),
            F.col("purchase_date").alias("detail"),
            (raw_date.isNotNull() & purchase_timestamp(F.col("purchase_date"), date_format).isNull()).alias("hit"),
        ),
        F.struct(F.lit("no_date").alias("reason"), no_text.alias("detail"), raw_date.isNull().alias("hit")),
        F.struct(
            F.lit("no_customer").alias("reason"),
            no_text.alias("detail"),
            null_text(F.col("customer_id")).isNull().alias("hit"),
        ),
        F.struct(
            F.lit("no_store").alias("reason"),
            no_text.alias("detail"),
            null_text(F.col("store_id")).isNull().alias("hit"),
        ),
        F.struct(
            F.lit("empty_basket").alias("reason"), no_text.alias("detail"), (~valid).alias("hit")
        ),
        F.struct(
            F.lit("bad_token").alias("reason"),
            F.try_element_at(invalid, F.lit(1)).alias("detail"),
            (F.size(invalid) > 0).alias("hit"),
        ),
    )
    found = records.select(
        transaction_uid(F.col("source_file"), F.col("line_no")).alias("transaction_uid"),
        F.inline(defects),
    )
    return found.filter("hit").select("transaction_uid", "reason", "detail")


def skipped_files(receipts: DataFrame) -> DataFrame:
    """Rows of files that are not finished receipt files (``*_Tran.csv``), per
    file name: unfinished uploads and stray files, reported apart from the
    loaded data."""
    return (
        receipts.filter(~F.col("source_file").endswith(RECEIPT_FILE_SUFFIX))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def file_ingest_summary(transactions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Records, undated and empty baskets, units and date range of every file.

    ``sizes`` is the per-transaction unit count (see ``patterns.basket_sizes``).
    """
    return sizes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("date").isNull()).alias("undated"),
        F.count_if(F.col("size") == 0).alias("empty"),
        F.sum("size").cast("long").alias("units"),
        F.min(F.to_date("date")).alias("first_date"),
        F.max(F.to_date("date")).alias("last_date"),
    )


def dedupe_file_arrivals(landing_log: DataFrame) -> DataFrame:
    """One entry per (file, generation), with delivery count and first version."""
    versions = landing_log.groupBy("file_name", "generation").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min("byte_size").alias("byte_size"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    first = Window.partitionBy("file_name").orderBy("arrived_at", "generation")
    return versions.select(
        "file_name",
        "generation",
        "arrived_at",
        "byte_size",
        "deliveries",
        (F.row_number().over(first) == 1).alias("is_first"),
        F.col("file_name").endswith(RECEIPT_FILE_SUFFIX).alias("is_receipt_file"),
    )


def repeated_receipts(receipts: DataFrame) -> DataFrame:
    """Groups of records in one file with identical raw fields (double posts)."""
    records = receipt_records(receipts)
    groups = records.groupBy("source_file", "purchase_date", "store_id", "customer_id", "product_list").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select("source_file", "first_line", "copies")


def catalog_conflicts(product_category: DataFrame) -> DataFrame:
    """Products with two or more catalog rows, with their distinct categories."""
    per_product = product_category.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count_distinct("category_id").alias("categories"),
        F.sort_array(F.collect_set("category_id")).alias("category_ids"),
    )
    return per_product.filter(F.col("map_rows") >= 2)


def uncategorized_products(items: DataFrame) -> DataFrame:
    """Sold products that read ``Sin categoría``, unmapped or mapped to an unnamed id."""
    from basketlens.operators.common import UNCATEGORIZED

    kind = F.when(F.col("category_id").isNull(), F.lit("unmapped")).otherwise(F.lit("unnamed"))
    return (
        items.filter(F.col("category_name") == UNCATEGORIZED)
        .groupBy("product_id", kind.alias("kind"))
        .agg(F.min("category_id").alias("category_id"), F.count(F.lit(1)).alias("units"))
        .select("product_id", "kind", "category_id", "units")
    )


def file_arrival_lag(transactions: DataFrame, landing_log: DataFrame) -> DataFrame:
    """First landing, versions, records and purchase-date range of every file."""
    per_file = transactions.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.to_date("date")).alias("oldest_date"),
        F.max(F.to_date("date")).alias("newest_date"),
    )
    arrivals = landing_log.groupBy(F.col("file_name").alias("source_file")).agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count_distinct("generation").alias("deliveries"),
    )
    joined = per_file.join(arrivals, "source_file")
    return joined.select(
        "source_file",
        "first_arrival",
        "deliveries",
        "records",
        "oldest_date",
        "newest_date",
        F.datediff(F.to_date("first_arrival"), F.col("oldest_date")).alias("lag_days"),
    )


def recovered_dates(receipts: DataFrame, date_format: str) -> DataFrame:
    """Purchase dates that the loader can't read, read again with ``date_format``.

    One row per record with such a date; ``date`` stays null where the text
    doesn't have the format either.
    """
    raw = F.col("purchase_date")
    unread = receipt_records(receipts).filter(null_text(raw).isNotNull() & purchase_timestamp(raw).isNull())
    return unread.select(
        transaction_uid(F.col("source_file"), F.col("line_no")).alias("transaction_uid"),
        "purchase_date",
        formatted_timestamp(raw, date_format).alias("date"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL of the results over the raw tables, for the tests.
# ---------------------------------------------------------------------------

_TOKEN_VALID = f"({_sql_whole_number('t')}) IS NOT NULL"

QUARANTINE_BAD_RECEIPTS_SQL = loaded_sql(
    f""",
r AS (
    SELECT regexp_replace(source_file, '_Tran\\.csv$', '') || '-' || CAST(line_no AS VARCHAR) AS uid,
           purchase_date,
           {_sql_null_text('purchase_date')} AS d,
           {_sql_timestamp('purchase_date')} AS ts,
           {_sql_null_text('customer_id')} AS c,
           {_sql_null_text('store_id')} AS s,
           coalesce(regexp_split_to_array({_sql_null_text('product_list')}, '{WHITESPACE_CLASS}+'),
                    CAST([] AS VARCHAR[])) AS toks
    FROM records
),
q AS (
    SELECT list_filter(toks, lambda t: {_TOKEN_VALID}) AS ok,
           list_filter(toks, lambda t: t <> '' AND NOT ({_TOKEN_VALID})) AS bad, r.*
    FROM r
)
SELECT uid AS transaction_uid, 'bad_date' AS reason, purchase_date AS detail FROM q
    WHERE d IS NOT NULL AND ts IS NULL
UNION ALL SELECT uid, 'no_date', NULL FROM q WHERE d IS NULL
UNION ALL SELECT uid, 'no_customer', NULL FROM q WHERE c IS NULL
UNION ALL SELECT uid, 'no_store', NULL FROM q WHERE s IS NULL
UNION ALL SELECT uid, 'empty_basket', NULL FROM q WHERE len(ok) = 0
UNION ALL SELECT uid, 'bad_token', bad[1] FROM q WHERE len(bad) > 0
"""
)

RECOVER_BAD_DATES_SQL = loaded_sql(
    f""",
r AS (
    SELECT regexp_replace(source_file, '_Tran\\.csv$', '') || '-' || CAST(line_no AS VARCHAR) AS transaction_uid,
           purchase_date, {_sql_strip('purchase_date')} AS stripped
    FROM records
    WHERE ({_sql_null_text('purchase_date')}) IS NOT NULL AND ({_sql_timestamp('purchase_date')}) IS NULL
)
SELECT transaction_uid, purchase_date,
       CASE WHEN regexp_matches(stripped, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}$')
            THEN try_strptime(stripped, '%d/%m/%Y %H:%M') END AS date
FROM r
"""
)

FILE_INGEST_SUMMARY_SQL = loaded_sql(
    """,
sizes AS (
    SELECT t.transaction_uid, t.source_file, t.date, count(i.transaction_uid) AS size
    FROM transactions t LEFT JOIN items i ON i.transaction_uid = t.transaction_uid
    GROUP BY ALL
)
SELECT source_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS undated,
       CAST(count(*) FILTER (WHERE size = 0) AS BIGINT) AS empty,
       CAST(sum(size) AS BIGINT) AS units,
       min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date
FROM sizes GROUP BY source_file
"""
)

DEDUPE_FILE_ARRIVALS_SQL = f"""
SELECT file_name, generation, arrived_at, byte_size, deliveries,
       row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, generation) = 1 AS is_first,
       ends_with(file_name, '{RECEIPT_FILE_SUFFIX}') AS is_receipt_file
FROM (SELECT file_name, generation, min(arrived_at) AS arrived_at, min(byte_size) AS byte_size,
             CAST(count(*) AS BIGINT) AS deliveries
      FROM landing_log GROUP BY file_name, generation)
"""

REPEATED_RECEIPTS_SQL = loaded_sql(
    """
SELECT source_file, min(line_no) AS first_line, CAST(count(*) AS BIGINT) AS copies
FROM records GROUP BY source_file, purchase_date, store_id, customer_id, product_list
HAVING count(*) >= 2
"""
)

CATALOG_CONFLICTS_SQL = loaded_sql(
    """
SELECT product_id, CAST(count(*) AS BIGINT) AS map_rows,
       CAST(count(DISTINCT category_id) AS BIGINT) AS categories,
       list(DISTINCT category_id ORDER BY category_id) AS category_ids
FROM product_category GROUP BY product_id HAVING count(*) >= 2
"""
)

UNCATEGORIZED_PRODUCTS_SQL = loaded_sql(
    """
SELECT product_id, CASE WHEN category_id IS NULL THEN 'unmapped' ELSE 'unnamed' END AS kind,
       min(category_id) AS category_id, CAST(count(*) AS BIGINT) AS units
FROM items WHERE category_name = 'Sin categoría' GROUP BY 1, 2
"""
)

FILE_ARRIVAL_LAG_SQL = loaded_sql(
    """
SELECT t.source_file, l.first_arrival, l.deliveries, t.records, t.oldest_date, t.newest_date,
       CAST(CAST(l.first_arrival AS DATE) - t.oldest_date AS INTEGER) AS lag_days
FROM (SELECT source_file, CAST(count(*) AS BIGINT) AS records,
             min(CAST(date AS DATE)) AS oldest_date, max(CAST(date AS DATE)) AS newest_date
      FROM transactions GROUP BY source_file) t
JOIN (SELECT file_name, min(arrived_at) AS first_arrival,
             CAST(count(DISTINCT generation) AS BIGINT) AS deliveries
      FROM landing_log GROUP BY file_name) l ON l.file_name = t.source_file
"""
)

SKIPPED_RECEIPT_FILES_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows
FROM receipts WHERE NOT ends_with(source_file, '{RECEIPT_FILE_SUFFIX}')
GROUP BY source_file
"""
