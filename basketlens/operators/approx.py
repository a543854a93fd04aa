"""Sketch-based metrics that stay cheap for very large inputs.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge per-task sketches, so no task ever holds
more than a fixed-size sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.common import attach_single_row

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all units that makes a product a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_customers_per_day(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known customers per day with dated baskets."""
    return (
        transactions.filter(F.col("date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.to_date("date").alias("date"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    )


def approx_customer_units_quartiles(units: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of units per customer and the exact customer count."""
    stats = units.agg(
        F.percentile_approx("total_units", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.count(F.lit(1)).alias("total_customers"),
    ).filter(F.col("total_customers") > 0)
    return stats.select(
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
        "total_customers",
    )


def approx_top_products(items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all units.

    Units per product are counted with a map-side partial aggregate in the same
    pass as the total; per-product counts are exact, so every estimate is exact.
    """
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    total = per_product.agg(F.sum("units").alias("all_units"))
    flagged = attach_single_row(per_product, total).filter(
        F.col("units") >= F.lit(share) * F.col("all_units")
    )
    return flagged.select("product_id", F.col("units").cast("double").alias("units_estimate"))


def approx_distinct_products_per_store(items: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct products sold in every known store."""
    return (
        items.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("products"))
    )
