"""Daily, weekly, monthly, weekday and per-store purchase patterns.

Per-day and per-store aggregates are computed on transactions and on items
separately and joined afterwards ("aggregate before join"): both sides of each
join are small aggregates, never the raw rows. Unpartitioned windows only run
over bounded aggregates (days, weekdays, eight buckets, two series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even, safe_ratio
from basketlens.operators.common import attach_single_row, per_basket, top_n
from basketlens.operators.load import loaded_sql

# Spanish weekday names, Monday first.
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Customer purchase-frequency buckets: (order, label, lowest count, highest count).
FREQUENCY_BUCKETS = [
    (1, "1", 1, 1),
    (2, "2", 2, 2),
    (3, "3", 3, 3),
    (4, "4", 4, 4),
    (5, "5", 5, 5),
    (6, "6-10", 6, 10),
    (7, "11-20", 11, 20),
    (8, "21+", 21, None),
]

# Points kept at most when thinning a daily series for charting.
MAX_SERIES_POINTS = 260


def _day(c: str = "date"):
    return F.to_date(F.col(c))


def _weekday(c):
    return F.weekday(c)


def _day_name(weekday_col):
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), weekday_col + F.lit(1))


def transactions_per_day(transactions: DataFrame) -> DataFrame:
    """Baskets per calendar day with at least one dated basket."""
    return (
        transactions.filter(F.col("date").isNotNull())
        .groupBy(_day().alias("date"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def units_per_day(items: DataFrame) -> DataFrame:
    """Units per calendar day with at least one dated item."""
    return (
        items.filter(F.col("date").isNotNull())
        .groupBy(_day().alias("date"))
        .agg(F.count(F.lit(1)).alias("units"))
    )


def series_downsample(
    tx_per_day: DataFrame, units_by_day: DataFrame, max_points: int = MAX_SERIES_POINTS
) -> DataFrame:
    """Keep every ``ceil(n / max_points)``-th day of each daily series."""
    series = tx_per_day.select(
        F.lit("transactions").alias("series"), "date", F.col("transactions").alias("value")
    ).unionByName(
        units_by_day.select(F.lit("units").alias("series"), "date", F.col("units").alias("value"))
    )
    by_series = Window.partitionBy("series")
    numbered = series.select(
        "series",
        "date",
        "value",
        (F.row_number().over(by_series.orderBy("date")) - 1).cast("long").alias("position"),
        F.count(F.lit(1)).over(by_series).alias("n"),
    )
    step = F.greatest(F.ceil(F.col("n") / F.lit(float(max_points))), F.lit(1))
    return numbered.filter(F.col("position") % step == 0).select("series", "date", "value", "position")


def series_mean(spark: SparkSession, downsampled: DataFrame) -> DataFrame:
    """Mean of the kept points of each series; 0.0 for a series with none."""
    names = spark.createDataFrame([("transactions",), ("units",)], "series string")
    means = downsampled.groupBy("series").agg(F.avg(F.col("value").cast("double")).alias("mean"))
    return names.join(means, "series", "left").select(
        "series", F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean")
    )


def _daily_activity(transactions: DataFrame, items: DataFrame, keys: list[str]) -> DataFrame:
    """Baskets and units per key and calendar day, over dated rows."""
    tx = (
        transactions.filter(F.col("date").isNotNull())
        .groupBy(*keys, _day().alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    it = (
        items.filter(F.col("date").isNotNull())
        .groupBy(*keys, _day().alias("day"))
        .agg(F.count(F.lit(1)).alias("units"))
    )
    joined = tx.join(it, [*keys, "day"], "left")
    return joined.select(*keys, "day", "transactions", F.coalesce("units", F.lit(0)).alias("units"))


def _weekday_profile(daily: DataFrame, keys: list[str]) -> DataFrame:
    by = daily.groupBy(*keys, _weekday(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("num_days"),
        F.sum("transactions").alias("total_transactions"),
        F.sum("units").alias("total_units"),
    )
    return by.select(
        *keys,
        F.col("weekday").cast("int").alias("weekday"),
        _day_name(F.col("weekday")).alias("day_name"),
        round_half_even(safe_ratio(F.col("total_transactions"), F.col("num_days")), 1).alias(
            "avg_transactions"
        ),
        round_half_even(safe_ratio(F.col("total_units"), F.col("num_days")), 1).alias("avg_units"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
    )


def weekday_profile(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Average baskets and units per calendar day of each weekday seen."""
    return _weekday_profile(_daily_activity(transactions, items, []), [])


def weekday_intensity(profile: DataFrame) -> DataFrame:
    """Each weekday's average baskets relative to the busiest one, with a tier."""
    divisor = F.greatest(F.max("avg_transactions").over(Window.partitionBy()), F.lit(1.0))
    ratio = F.col("avg_transactions") / divisor
    tier = (
        F.when(ratio >= 0.85, 3).when(ratio >= 0.65, 2).when(ratio >= 0.45, 1).otherwise(0)
    )
    return profile.select("weekday", ratio.alias("ratio"), tier.cast("int").alias("tier"))


def units_per_week(items: DataFrame) -> DataFrame:
    """Units and baskets per Monday-starting week."""
    return (
        per_basket(items.filter(F.col("date").isNotNull()), "date")
        .groupBy(F.trunc(_day(), "week").alias("week"))
        .agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("transactions"))
    )


def units_per_month(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets and units per calendar month and store (a null store is a group)."""
    tx = (
        transactions.filter(F.col("date").isNotNull())
        .groupBy(F.trunc(_day(), "month").alias("month"), "store_id")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    it = (
        items.filter(F.col("date").isNotNull())
        .groupBy(F.trunc(_day(), "month").alias("month"), F.col("store_id").alias("item_store"))
        .agg(F.count(F.lit(1)).alias("units"))
    )
    joined = tx.join(
        it, (tx["month"] == it["month"]) & tx["store_id"].eqNullSafe(it["item_store"]), "left"
    )
    return joined.select(
        tx["month"], "store_id", "transactions", F.coalesce("units", F.lit(0)).alias("units")
    )


def peak_days(tx_per_day: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with most baskets."""
    ranked = top_n(tx_per_day, n, [F.desc("transactions"), F.asc("date")])
    return ranked.select("rank", "date", "transactions")


def daily_heatmap(tx_per_day: DataFrame) -> DataFrame:
    """Week and weekday of every active day, with its basket count."""
    return tx_per_day.select(
        F.trunc("date", "week").alias("week"),
        _weekday(F.col("date")).cast("int").alias("weekday"),
        "transactions",
    )


def store_totals(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets and units of every known store."""
    tx = (
        transactions.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    it = (
        items.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return tx.join(it, "store_id", "left").select(
        "store_id", "transactions", F.coalesce("units", F.lit(0)).alias("units")
    )


def store_activity(transactions: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stores with most baskets, with their units."""
    ranked = top_n(
        store_totals(transactions, items), n, [F.desc("transactions"), F.asc("store_id")]
    )
    return ranked.select("rank", "store_id", "transactions", "units")


def _bucket_of(n):
    expr = None
    for order, _label, low, high in FREQUENCY_BUCKETS:
        cond = (n >= low) if high is None else n.between(low, high)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def frequency_histogram(spark: SparkSession, transactions: DataFrame) -> DataFrame:
    """Customers per purchase-count bucket; all eight buckets, zero-filled."""
    per_customer = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_bucket = per_customer.groupBy(_bucket_of(F.col("n")).alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    buckets = spark.createDataFrame(
        [(o, label) for o, label, _lo, _hi in FREQUENCY_BUCKETS], "bucket_order int, bucket string"
    )
    hist = buckets.join(per_bucket, "bucket_order", "left").select(
        "bucket_order", "bucket", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )
    return hist.join(F.broadcast(per_bucket.select().limit(1)), how="left_semi")


def frequency_mode(histogram: DataFrame) -> DataFrame:
    """Height of each bucket relative to the tallest, flagging the tallest ones."""
    divisor = F.greatest(F.max("customers").over(Window.partitionBy()), F.lit(1))
    return histogram.select(
        "bucket_order",
        "bucket",
        (F.col("customers") / divisor).alias("ratio"),
        (F.col("customers") == divisor).alias("is_mode"),
    )


def store_daily_activity(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets and units per known store and day."""
    daily = _daily_activity(
        transactions.filter(F.col("store_id").isNotNull()),
        items.filter(F.col("store_id").isNotNull()),
        ["store_id"],
    )
    return daily.select("store_id", F.col("day").alias("date"), "transactions", "units")


def store_weekday_profile(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Weekday profile computed separately for every known store."""
    daily = _daily_activity(
        transactions.filter(F.col("store_id").isNotNull()),
        items.filter(F.col("store_id").isNotNull()),
        ["store_id"],
    )
    return _weekday_profile(daily, ["store_id"])


def top_products_per_store(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units in every store."""
    per_pair = (
        items.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    ranked = top_n(per_pair, n, [F.desc("units"), F.asc("product_id")], ["store_id"])
    return ranked.select("store_id", "rank", "product_id", "units")


def top_customers_per_store(transactions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most baskets in every store."""
    per_pair = (
        transactions.filter(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_n(per_pair, n, [F.desc("transactions"), F.asc("customer_id")], ["store_id"])
    return ranked.select("store_id", "rank", "customer_id", "transactions")


def store_category_mix(items: DataFrame) -> DataFrame:
    """Units of each category name in each store and its share of the store."""
    per_pair = (
        items.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", "category_name")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    store_total = F.sum("units").over(Window.partitionBy("store_id"))
    return per_pair.select(
        "store_id", "category_name", "units", (F.col("units") * F.lit(100.0) / store_total).alias("pct")
    )


def basket_sizes(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Units of every transaction, 0 for baskets without items.

    Both sides are grouped on the loader's basket key, which is how the loader
    partitioned them, so this join and aggregate add no shuffle of their own.
    """
    sizes = items.groupBy("source_file", "transaction_id").agg(F.count(F.lit(1)).alias("size"))
    return transactions.join(sizes, ["source_file", "transaction_id"], "left").select(
        "transaction_uid",
        "source_file",
        "transaction_id",
        "date",
        "store_id",
        F.coalesce("size", F.lit(0)).alias("size"),
    )


def store_basket_size_profile(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets per store and basket size, and their share of the store's baskets."""
    sizes = items.groupBy("source_file", "transaction_id").agg(F.count(F.lit(1)).alias("size"))
    counted = (
        transactions.filter(F.col("store_id").isNotNull())
        .join(sizes, ["source_file", "transaction_id"], "left")
        .groupBy("store_id", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    of_store = F.sum("transactions").over(Window.partitionBy("store_id"))
    return counted.withColumn("share", F.col("transactions") / of_store)


def basket_size_histogram(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Baskets per basket size in units."""
    return (
        basket_sizes(transactions, items)
        .groupBy("size")
        .agg(F.count(F.lit(1)).alias("transactions"))
        .select(F.col("size").cast("long").alias("size"), "transactions")
    )


def new_customers_per_day(transactions: DataFrame) -> DataFrame:
    """Customers first seen on each day, with the running total."""
    first = (
        transactions.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(_day()).alias("first_day"))
    )
    per_day = first.groupBy(F.col("first_day").alias("date")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date", "new_customers", F.sum("new_customers").over(running).alias("cumulative"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the results over the raw tables, for the tests.
# ---------------------------------------------------------------------------

_DAY_NAMES_SQL = "[" + ", ".join(f"'{n}'" for n in DAY_NAMES) + "]"
# DuckDB numbers weekdays from Sunday = 0; this shifts Monday to 0.
_WEEKDAY_SQL = "CAST((dayofweek({d}) + 6) % 7 AS INTEGER)"

TRANSACTIONS_PER_DAY_SQL = loaded_sql(
    """
SELECT CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS transactions
FROM transactions WHERE date IS NOT NULL GROUP BY 1
"""
)

UNITS_PER_DAY_SQL = loaded_sql(
    """
SELECT CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS units
FROM items WHERE date IS NOT NULL GROUP BY 1
"""
)

_SERIES_SQL = """,
series AS (
    SELECT 'transactions' AS series, CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS value
    FROM transactions WHERE date IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'units', CAST(date AS DATE), CAST(count(*) AS BIGINT)
    FROM items WHERE date IS NOT NULL GROUP BY 2
),
kept AS (
    SELECT series, date, value, position FROM (
        SELECT series, date, value,
               CAST(row_number() OVER (PARTITION BY series ORDER BY date) - 1 AS BIGINT) AS position,
               count(*) OVER (PARTITION BY series) AS n
        FROM series)
    WHERE position % greatest(CAST(ceil(n / 260.0) AS BIGINT), 1) = 0
)
"""

SERIES_DOWNSAMPLE_SQL = loaded_sql(_SERIES_SQL + "SELECT series, date, value, position FROM kept")

SERIES_MEAN_SQL = loaded_sql(
    _SERIES_SQL
    + """
SELECT s.series, coalesce(avg(CAST(k.value AS DOUBLE)), 0.0) AS mean
FROM (VALUES ('transactions'), ('units')) s(series) LEFT JOIN kept k ON k.series = s.series
GROUP BY s.series
"""
)

_DAILY_SQL = """,
tx_daily AS (
    SELECT {keys} CAST(date AS DATE) AS day, count(*) AS transactions
    FROM transactions WHERE date IS NOT NULL {filter} GROUP BY ALL
),
it_daily AS (
    SELECT {keys} CAST(date AS DATE) AS day, count(*) AS units
    FROM items WHERE date IS NOT NULL {filter} GROUP BY ALL
),
daily AS (
    SELECT {tkeys} t.day, t.transactions, coalesce(i.units, 0) AS units
    FROM tx_daily t LEFT JOIN it_daily i ON t.day = i.day {join}
),
profile AS (
    SELECT {keys} {weekday} AS weekday, count(*) AS num_days,
           sum(transactions) AS total_transactions, sum(units) AS total_units
    FROM daily GROUP BY ALL
)
"""

_PROFILE_SELECT = f"""
SELECT {{keys}} weekday, {_DAY_NAMES_SQL}[weekday + 1] AS day_name,
       round_even(total_transactions / num_days * 10, 0) / 10 AS avg_transactions,
       round_even(total_units / num_days * 10, 0) / 10 AS avg_units,
       CAST(total_transactions AS BIGINT) AS total_transactions
FROM profile
"""

WEEKDAY_PROFILE_SQL = loaded_sql(
    _DAILY_SQL.format(keys="", tkeys="", filter="", join="", weekday=_WEEKDAY_SQL.format(d="day"))
    + _PROFILE_SELECT.format(keys="")
)

WEEKDAY_INTENSITY_SQL = loaded_sql(
    _DAILY_SQL.format(keys="", tkeys="", filter="", join="", weekday=_WEEKDAY_SQL.format(d="day"))
    + f""", shown AS ({_PROFILE_SELECT.format(keys="")})
SELECT weekday, avg_transactions / greatest(max(avg_transactions) OVER (), 1.0) AS ratio,
       CAST(CASE WHEN avg_transactions / greatest(max(avg_transactions) OVER (), 1.0) >= 0.85 THEN 3
                 WHEN avg_transactions / greatest(max(avg_transactions) OVER (), 1.0) >= 0.65 THEN 2
                 WHEN avg_transactions / greatest(max(avg_transactions) OVER (), 1.0) >= 0.45 THEN 1
                 ELSE 0 END AS INTEGER) AS tier
FROM shown
"""
)

STORE_WEEKDAY_PROFILE_SQL = loaded_sql(
    _DAILY_SQL.format(
        keys="store_id,",
        tkeys="t.store_id,",
        filter="AND store_id IS NOT NULL",
        join="AND t.store_id = i.store_id",
        weekday=_WEEKDAY_SQL.format(d="day"),
    )
    + _PROFILE_SELECT.format(keys="store_id,")
)

STORE_DAILY_ACTIVITY_SQL = loaded_sql(
    _DAILY_SQL.format(
        keys="store_id,",
        tkeys="t.store_id,",
        filter="AND store_id IS NOT NULL",
        join="AND t.store_id = i.store_id",
        weekday=_WEEKDAY_SQL.format(d="day"),
    )
    + """
SELECT store_id, day AS date, CAST(transactions AS BIGINT) AS transactions,
       CAST(units AS BIGINT) AS units FROM daily
"""
)

UNITS_PER_WEEK_SQL = loaded_sql(
    """
SELECT CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS units,
       CAST(count(DISTINCT transaction_uid) AS BIGINT) AS transactions
FROM items WHERE date IS NOT NULL GROUP BY 1
"""
)

UNITS_PER_MONTH_SQL = loaded_sql(
    """,
t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, count(*) AS transactions
      FROM transactions WHERE date IS NOT NULL GROUP BY ALL),
i AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, store_id, count(*) AS units
      FROM items WHERE date IS NOT NULL GROUP BY ALL)
SELECT t.month, t.store_id, CAST(t.transactions AS BIGINT) AS transactions,
       CAST(coalesce(i.units, 0) AS BIGINT) AS units
FROM t LEFT JOIN i ON t.month = i.month AND t.store_id IS NOT DISTINCT FROM i.store_id
"""
)

PEAK_DAYS_SQL = loaded_sql(
    """
SELECT CAST(rank AS INTEGER) AS rank, date, transactions FROM (
    SELECT CAST(date AS DATE) AS date, CAST(count(*) AS BIGINT) AS transactions,
           row_number() OVER (ORDER BY count(*) DESC, CAST(date AS DATE)) AS rank
    FROM transactions WHERE date IS NOT NULL GROUP BY 1)
WHERE rank <= 10
"""
)

DAILY_HEATMAP_SQL = loaded_sql(
    f"""
SELECT CAST(date_trunc('week', day) AS DATE) AS week, {_WEEKDAY_SQL.format(d='day')} AS weekday,
       CAST(count(*) AS BIGINT) AS transactions
FROM (SELECT CAST(date AS DATE) AS day FROM transactions WHERE date IS NOT NULL)
GROUP BY day
"""
)

STORE_ACTIVITY_SQL = loaded_sql(
    """,
t AS (SELECT store_id, count(*) AS transactions FROM transactions
      WHERE store_id IS NOT NULL GROUP BY store_id),
i AS (SELECT store_id, count(*) AS units FROM items WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT CAST(rank AS INTEGER) AS rank, store_id, transactions, units FROM (
    SELECT t.store_id, CAST(t.transactions AS BIGINT) AS transactions,
           CAST(coalesce(i.units, 0) AS BIGINT) AS units,
           row_number() OVER (ORDER BY t.transactions DESC, t.store_id) AS rank
    FROM t LEFT JOIN i ON t.store_id = i.store_id)
WHERE rank <= 20
"""
)

_HISTOGRAM_SQL = """,
per_customer AS (
    SELECT customer_id, count(*) AS n FROM transactions
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
buckets(bucket_order, bucket, lo, hi) AS (
    VALUES (1, '1', 1, 1), (2, '2', 2, 2), (3, '3', 3, 3), (4, '4', 4, 4), (5, '5', 5, 5),
           (6, '6-10', 6, 10), (7, '11-20', 11, 20), (8, '21+', 21, NULL)
),
hist AS (
    SELECT CAST(b.bucket_order AS INTEGER) AS bucket_order, b.bucket,
           CAST(count(p.customer_id) AS BIGINT) AS customers
    FROM buckets b LEFT JOIN per_customer p ON p.n >= b.lo AND (b.hi IS NULL OR p.n <= b.hi)
    WHERE EXISTS (SELECT 1 FROM per_customer)
    GROUP BY b.bucket_order, b.bucket
)
"""

FREQUENCY_HISTOGRAM_SQL = loaded_sql(_HISTOGRAM_SQL + "SELECT bucket_order, bucket, customers FROM hist")

FREQUENCY_MODE_SQL = loaded_sql(
    _HISTOGRAM_SQL
    + """
SELECT bucket_order, bucket,
       customers / greatest(max(customers) OVER (), 1) AS ratio,
       customers = greatest(max(customers) OVER (), 1) AS is_mode
FROM hist
"""
)

TOP_PRODUCTS_PER_STORE_SQL = loaded_sql(
    """
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
    SELECT store_id, product_id, CAST(count(*) AS BIGINT) AS units,
           row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, product_id) AS rank
    FROM items WHERE store_id IS NOT NULL GROUP BY store_id, product_id)
WHERE rank <= 10
"""
)

TOP_CUSTOMERS_PER_STORE_SQL = loaded_sql(
    """
SELECT store_id, CAST(rank AS INTEGER) AS rank, customer_id, transactions FROM (
    SELECT store_id, customer_id, CAST(count(*) AS BIGINT) AS transactions,
           row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, customer_id) AS rank
    FROM transactions WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY store_id, customer_id)
WHERE rank <= 10
"""
)

STORE_CATEGORY_MIX_SQL = loaded_sql(
    """
SELECT store_id, category_name, CAST(count(*) AS BIGINT) AS units,
       count(*) * CAST(100 AS DOUBLE) / sum(count(*)) OVER (PARTITION BY store_id) AS pct
FROM items WHERE store_id IS NOT NULL GROUP BY store_id, category_name
"""
)

BASKET_SIZE_HISTOGRAM_SQL = loaded_sql(
    """
SELECT CAST(size AS BIGINT) AS size, CAST(count(*) AS BIGINT) AS transactions FROM (
    SELECT t.transaction_uid, count(i.transaction_uid) AS size
    FROM transactions t LEFT JOIN items i ON i.transaction_uid = t.transaction_uid
    GROUP BY t.transaction_uid)
GROUP BY size
"""
)

NEW_CUSTOMERS_PER_DAY_SQL = loaded_sql(
    """
SELECT date, CAST(new_customers AS BIGINT) AS new_customers,
       CAST(sum(new_customers) OVER (ORDER BY date) AS BIGINT) AS cumulative
FROM (SELECT first_day AS date, count(*) AS new_customers FROM (
          SELECT customer_id, min(CAST(date AS DATE)) AS first_day FROM transactions
          WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id)
      GROUP BY first_day)
"""
)

STORE_BASKET_SIZE_PROFILE_SQL = loaded_sql(
    """,
sizes AS (SELECT t.transaction_uid, any_value(t.store_id) AS store_id, count(i.transaction_uid) AS size
          FROM transactions t LEFT JOIN items i ON i.transaction_uid = t.transaction_uid
          WHERE t.store_id IS NOT NULL GROUP BY t.transaction_uid)
SELECT store_id, CAST(size AS BIGINT) AS size, CAST(count(*) AS BIGINT) AS transactions,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM sizes GROUP BY store_id, size
"""
)
