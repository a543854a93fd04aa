"""What customers buy first and come back for on later days (sequential patterns)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import stored

DEFAULT_MIN_SUPPORT = 0.3
# Longer patterns than any history has days and products.
NO_LENGTH_LIMIT = 2**31 - 1


def purchase_histories(items: DataFrame) -> DataFrame:
    """The distinct products of each purchase day of every known customer, in order of the days."""
    dated = items.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    days = dated.groupBy("customer_id", F.to_date("date").alias("day")).agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )
    return days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "products"))).alias("days")).select(
        "customer_id", F.col("days.products").alias("sequence")
    )


def purchase_sequences(histories: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every list of product sets that at least ``min_support`` of all customers bought on
    different days in that order, with the number and share of these customers.

    Products that too few customers bought can be in no pattern; they leave the
    histories first, so that the search exchanges only what can matter.
    """
    histories = stored(histories, "purchase-histories")
    customers = histories.count()
    # The decimal share as written: 0.3 of 10 customers are 3, not a little more.
    enough = -(-Fraction(str(min_support)) * customers // 1)
    bought = histories.select("customer_id", F.explode(F.array_distinct(F.flatten("sequence"))).alias("product"))
    frequent = bought.groupBy("product").count().filter(F.col("count") >= int(enough))
    kept = frequent.agg(F.collect_set("product").alias("frequent"))
    shortened = histories.join(F.broadcast(kept)).select(
        F.filter(F.transform("sequence", lambda s: F.array_intersect(s, "frequent")), lambda s: F.size(s) > 0).alias("sequence")
    )
    found = PrefixSpan(
        # Slightly less, so that rounding never loses a pattern at the border.
        minSupport=max(float(enough) - 0.5, 0.0) / max(customers, 1),
        maxPatternLength=NO_LENGTH_LIMIT,
        sequenceCol="sequence",
    ).findFrequentSequentialPatterns(stored(shortened, "frequent-histories"))
    return found.select(
        # The search numbers products by frequency; the sets come back in that order.
        F.transform("sequence", lambda products: F.sort_array(products)).alias("pattern"),
        F.col("freq").alias("customers"),
        (F.col("freq") / F.lit(customers)).alias("support")
    )
