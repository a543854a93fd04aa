"""Customer statistics: units, behaviour features, boxplots and correlations.

The walk-in code holds a large share of all records. Every per-customer
aggregate here is a hash aggregate with a map-side partial step, so the hot
customer is combined inside each task before the exchange and never gathers
its raw rows in one place.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even, safe_ratio
from basketlens.operators.common import attach_single_row, keep_if_any
from basketlens.operators.load import loaded_sql
from basketlens.schemas import FEATURE_NAMES
from basketlens.session import stored

# Boxplot outliers listed at most (the count is never capped).
MAX_LISTED_OUTLIERS = 200


def customer_units(items: DataFrame) -> DataFrame:
    """Units per known customer with at least one item."""
    return (
        items.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_units"))
    )


def customer_features(transactions: DataFrame, items: DataFrame, require_items: bool = True) -> DataFrame:
    """Baskets, units, distinct products, distinct category ids and units per
    basket of every known customer; customers without items get zeros.

    With ``require_items`` the table is empty when ``items`` is. What each customer
    bought is then stored, so that the items are worked out once for both.
    """
    baskets = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    # Units without a customer form a null group, which joins nobody.
    bought = items.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("category_id").alias("unique_categories"),
    )
    if require_items:
        bought = stored(bought, "customer-purchases")
    joined = baskets.join(bought, "customer_id", "left")
    features = joined.select(
        "customer_id",
        "frequency",
        F.coalesce("total_units", F.lit(0)).alias("total_units"),
        F.coalesce("unique_products", F.lit(0)).alias("unique_products"),
        F.coalesce("unique_categories", F.lit(0)).alias("unique_categories"),
        F.coalesce(safe_ratio(F.col("total_units"), F.col("frequency")), F.lit(0.0)).alias(
            "avg_basket_size"
        ),
    )
    return keep_if_any(features, bought) if require_items else features


def tukey_summary(values: DataFrame, value_col: str) -> DataFrame:
    """Quartiles (linear interpolation), clamped 1.5 IQR whiskers, mean, sample
    deviation and count of ``value_col``; no row when there are no values.

    ``percentile`` is exact and keeps one counter per distinct value, which stays
    small for count-valued columns.
    """
    v = F.col(value_col).cast("double")
    stats = values.agg(
        F.percentile(v, [0.25, 0.5, 0.75]).alias("q"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.count(F.lit(1)).alias("n"),
    ).filter(F.col("n") > 0)
    q1, median, q3 = (F.col("q")[i] for i in range(3))
    iqr = q3 - q1
    return stats.select(
        F.greatest(F.col("lo"), q1 - F.lit(1.5) * iqr).alias("whisker_low"),
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.least(F.col("hi"), q3 + F.lit(1.5) * iqr).alias("whisker_high"),
        "mean",
        "std",
        "n",
    )


def boxplot_stats(units: DataFrame) -> DataFrame:
    """Tukey boxplot summary of units per customer."""
    return tukey_summary(units, "total_units").withColumnRenamed("n", "total_customers")


def boxplot_outliers(units: DataFrame, stats: DataFrame, max_listed: int = MAX_LISTED_OUTLIERS) -> DataFrame:
    """Count of customers outside the whiskers and the units of the first
    ``max_listed`` of them in customer-id order.

    The list comes from an ordered limit (each task keeps its own first
    ``max_listed`` rows), never from collecting every outlier in one place.
    """
    bounds = stats.select("whisker_low", "whisker_high")
    flagged = attach_single_row(units, bounds).filter(
        (F.col("total_units") < F.col("whisker_low")) | (F.col("total_units") > F.col("whisker_high"))
    )
    count = flagged.agg(F.count(F.lit(1)).alias("outlier_count"))
    first = flagged.orderBy("customer_id").limit(max_listed)
    listed = first.agg(
        F.array_sort(F.collect_list(F.struct("customer_id", "total_units"))).alias("pairs")
    ).select(F.transform("pairs", lambda p: p["total_units"]).alias("outlier_values"))
    result = attach_single_row(count, listed).select(
        "outlier_count", F.coalesce("outlier_values", F.array().cast("array<bigint>")).alias("outlier_values")
    )
    return keep_if_any(result, stats)


def feature_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation matrix of the five features, one row per feature.

    Computed in one aggregate from population covariances and deviations; a pair
    involving a constant feature is null, as is its diagonal cell.
    """
    cols = {f: F.col(f).cast("double") for f in FEATURE_NAMES}
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURE_NAMES:
        aggs.append(F.stddev_pop(cols[f]).alias(f"sd_{f}"))
    for a, b in combinations(FEATURE_NAMES, 2):
        aggs.append(F.covar_pop(cols[a], cols[b]).alias(f"cov_{a}_{b}"))
    moments = features.agg(*aggs).filter(F.col("n") > 0)

    def cell(a: str, b: str):
        if a == b:
            return F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
        x, y = (a, b) if FEATURE_NAMES.index(a) < FEATURE_NAMES.index(b) else (b, a)
        den = F.col(f"sd_{x}") * F.col(f"sd_{y}")
        return F.when(den > 0, F.col(f"cov_{x}_{y}") / den)

    rows = F.array(
        *[
            F.struct(F.lit(r).alias("feature"), *[cell(r, c).alias(c) for c in FEATURE_NAMES])
            for r in FEATURE_NAMES
        ]
    )
    return moments.select(F.inline(rows))


def correlation_cells(matrix: DataFrame) -> DataFrame:
    """25 heatmap cells; null or non-finite values become 0.0, rounded to 3 places."""
    stacked = matrix.select(
        F.col("feature").alias("y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("x"), F.col(c).alias("v")) for c in FEATURE_NAMES])),
    )
    finite = F.when(F.col("v").isNull() | F.isnan("v") | (F.abs("v") == float("inf")), F.lit(0.0)).otherwise(
        F.col("v")
    )
    return stacked.select("x", "y", round_half_even(finite, 3).alias("value"))


def category_boxplot(items: DataFrame) -> DataFrame:
    """Boxplot of units per category name, with the number of outlying names."""
    per_name = stored(items.groupBy("category_name").agg(F.count(F.lit(1)).alias("units")), "category-units")
    stats = tukey_summary(per_name, "units")
    flagged = attach_single_row(per_name, stats.select("whisker_low", "whisker_high")).filter(
        (F.col("units") < F.col("whisker_low")) | (F.col("units") > F.col("whisker_high"))
    )
    outliers = flagged.agg(F.count(F.lit(1)).alias("outlier_count"))
    return attach_single_row(stats, outliers).select(
        "whisker_low",
        "q1",
        "median",
        "q3",
        "whisker_high",
        "mean",
        "std",
        F.col("n").alias("total_categories"),
        "outlier_count",
    )


def customer_recency(transactions: DataFrame) -> DataFrame:
    """Last dated basket of each known customer, and its distance in days from the
    last day in the data. Both are null for customers without a dated basket."""
    last = transactions.agg(F.max(F.to_date("date")).alias("last_day"))
    seen = (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.to_date("date")).alias("last_date"))
    )
    return attach_single_row(seen, last).select(
        "customer_id", "last_date", F.date_diff("last_day", "last_date").alias("recency_days")
    )


def customer_retention(transactions: DataFrame) -> DataFrame:
    """Customers of each starting month that buy again, by months since the start."""
    months = (
        transactions.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("date"), "month").alias("month"))
        .distinct()
    )
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    offset = F.round(F.months_between("month", "cohort")).cast("int")
    active = first.groupBy("cohort", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone is active in their first month, which has the largest count.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


# ---------------------------------------------------------------------------
# DuckDB SQL of the results over the raw tables, for the tests.
# ---------------------------------------------------------------------------

CUSTOMER_UNITS_SQL = loaded_sql(
    """
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_units
FROM items WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)

_FEATURES_SQL = """,
features AS (
    SELECT t.customer_id, CAST(t.frequency AS BIGINT) AS frequency,
           CAST(coalesce(i.total_units, 0) AS BIGINT) AS total_units,
           CAST(coalesce(i.unique_products, 0) AS BIGINT) AS unique_products,
           CAST(coalesce(i.unique_categories, 0) AS BIGINT) AS unique_categories,
           coalesce(i.total_units / t.frequency, 0.0) AS avg_basket_size
    FROM (SELECT customer_id, count(*) AS frequency FROM transactions
          WHERE customer_id IS NOT NULL GROUP BY customer_id) t
    LEFT JOIN (SELECT customer_id, count(*) AS total_units,
                      count(DISTINCT product_id) AS unique_products,
                      count(DISTINCT category_id) AS unique_categories
               FROM items WHERE customer_id IS NOT NULL GROUP BY customer_id) i
      ON i.customer_id = t.customer_id
    WHERE EXISTS (SELECT 1 FROM items)
)
"""

CUSTOMER_FEATURES_SQL = loaded_sql(
    _FEATURES_SQL
    + "SELECT customer_id, frequency, total_units, unique_products, unique_categories, "
    "avg_basket_size FROM features"
)

_BOX_SQL = """,
vals AS ({values}),
stats AS (
    SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, min(v) AS lo, max(v) AS hi, avg(v) AS mean,
           stddev_samp(v) AS std, count(*) AS n
    FROM vals HAVING count(*) > 0
),
box AS (
    SELECT greatest(lo, q1 - 1.5 * (q3 - q1)) AS whisker_low, q1, median, q3,
           least(hi, q3 + 1.5 * (q3 - q1)) AS whisker_high, mean, std, n
    FROM stats
)
"""

_CUSTOMER_VALUES = (
    "SELECT customer_id AS k, CAST(count(*) AS DOUBLE) AS v FROM items "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id"
)

BOXPLOT_STATS_SQL = loaded_sql(
    _BOX_SQL.format(values=_CUSTOMER_VALUES)
    + """
SELECT whisker_low, q1, median, q3, whisker_high, mean, std, CAST(n AS BIGINT) AS total_customers
FROM box
"""
)

BOXPLOT_OUTLIERS_SQL = loaded_sql(
    _BOX_SQL.format(values=_CUSTOMER_VALUES)
    + """,
outliers AS (SELECT k, CAST(v AS BIGINT) AS v FROM vals, box WHERE v < whisker_low OR v > whisker_high)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM outliers) AS outlier_count,
       coalesce((SELECT list(v ORDER BY k) FROM (SELECT k, v FROM outliers ORDER BY k LIMIT 200)),
                CAST([] AS BIGINT[])) AS outlier_values
FROM box
"""
)

_CORR_CELL = (
    "CASE WHEN stddev_pop({a}) * stddev_pop({b}) > 0 "
    "THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END"
)
_DIAG_CELL = "CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END"


def _corr_row(r: str) -> str:
    cells = []
    for c in FEATURE_NAMES:
        if c == r:
            cells.append(_DIAG_CELL.format(a=f"CAST({r} AS DOUBLE)") + f" AS {c}")
        else:
            a, b = (r, c) if FEATURE_NAMES.index(r) < FEATURE_NAMES.index(c) else (c, r)
            cells.append(
                _CORR_CELL.format(a=f"CAST({a} AS DOUBLE)", b=f"CAST({b} AS DOUBLE)") + f" AS {c}"
            )
    return f"SELECT '{r}' AS feature, " + ", ".join(cells) + " FROM features HAVING count(*) > 0"


_MATRIX_SQL = ", matrix AS (" + " UNION ALL ".join(_corr_row(r) for r in FEATURE_NAMES) + ")\n"

FEATURE_CORRELATION_SQL = loaded_sql(
    _FEATURES_SQL + _MATRIX_SQL + "SELECT feature, " + ", ".join(FEATURE_NAMES) + " FROM matrix"
)

CORRELATION_CELLS_SQL = loaded_sql(
    _FEATURES_SQL
    + _MATRIX_SQL
    + "SELECT x, y, round_even(coalesce(CASE WHEN isfinite(v) THEN v END, 0.0) * 1000, 0) / 1000 AS value "
    + "FROM (SELECT feature AS y, x, v FROM matrix UNPIVOT INCLUDE NULLS (v FOR x IN ("
    + ", ".join(FEATURE_NAMES)
    + ")))"
)

CATEGORY_BOXPLOT_SQL = loaded_sql(
    _BOX_SQL.format(
        values="SELECT category_name AS k, CAST(count(*) AS DOUBLE) AS v FROM items GROUP BY category_name"
    )
    + """
SELECT whisker_low, q1, median, q3, whisker_high, mean, std, CAST(n AS BIGINT) AS total_categories,
       (SELECT CAST(count(*) AS BIGINT) FROM vals, box b2
        WHERE v < b2.whisker_low OR v > b2.whisker_high) AS outlier_count
FROM box
"""
)

CUSTOMER_RECENCY_SQL = loaded_sql(
    """
SELECT customer_id, CAST(max(date) AS DATE) AS last_date,
       CAST((SELECT CAST(max(date) AS DATE) FROM transactions) - CAST(max(date) AS DATE) AS INTEGER) AS recency_days
FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)

CUSTOMER_RETENTION_SQL = loaded_sql(
    """,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month
           FROM transactions WHERE customer_id IS NOT NULL AND date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS customers, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS share
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
"""
)
