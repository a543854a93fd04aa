"""How many customers are active in a period, and when those who stay away come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.common import attach_single_row
from basketlens.operators.load import loaded_sql

# Log2 of a sketch's registers: a standard error of 0.8%.
SKETCH_LG_K = 14
PERIODS = (7, 28, 365)


def _customer_days(transactions: DataFrame) -> DataFrame:
    known = transactions.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    return known.select("customer_id", F.to_date("date").alias("date"))


def daily_customer_sketches(transactions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable summary of the different known customers of each day."""
    return _customer_days(transactions).groupBy("date").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))


def customers_in_periods(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated customers in the ``periods`` (in days) that end with each day of ``sketches``.

    Merging a sketch twice changes nothing, so any period is the union of two spans
    whose length is the greatest power of two within it. Spans of each length come from
    those of half the length; every step merges each sketch into two days.
    """
    days = sketches.select("date")
    spans, length, found = sketches, 1, {}
    while True:
        for period in periods:
            if length <= period < 2 * length:
                ends = F.explode(F.array_distinct(F.array(F.col("date"), F.date_add("date", period - length))))
                merged = spans.select(ends.alias("end"), "sketch").groupBy(F.col("end").alias("date"))
                estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                found[period] = merged.agg(estimate.alias(f"customers_{period}d"))
        if len(found) == len(periods):
            break
        both = F.explode(F.array(F.col("date"), F.date_add("date", length)))
        spans = spans.select(both.alias("end"), "sketch").groupBy(F.col("end").alias("date")).agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
        length *= 2
    for period in periods:
        days = days.join(found[period], "date")
    return days


def time_to_next_purchase(transactions: DataFrame) -> DataFrame:
    """Share of customers still away a number of days after a purchase (the
    Kaplan-Meier estimate).

    Every day with a purchase of a known customer starts a gap, which the customer's
    next such day closes. Gaps still open on the last day of the data count among those
    at risk up to their length. There is a row for each length at which a gap closed.
    """
    last = transactions.agg(F.max(F.to_date("date")).alias("last_day"))
    days = _customer_days(transactions).distinct()
    following = F.lead("date").over(Window.partitionBy("customer_id").orderBy("date"))
    gaps = attach_single_row(days.withColumn("next_date", following), last).select(
        F.date_diff(F.coalesce("next_date", "last_day"), "date").alias("days"), F.col("next_date").isNotNull().alias("closed")
    )
    # At most one row for each length in days from here on.
    lengths = gaps.groupBy("days").agg(F.count(F.lit(1)).alias("gaps"), F.count_if("closed").alias("returned"))
    longer = Window.orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("gaps").over(longer)).filter("returned > 0")
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stay = 1 - F.col("returned") / F.col("at_risk")
    return at_risk.select("days", "at_risk", "returned", F.product(stay).over(so_far).alias("still_away"))


# DuckDB SQL of the results, for the tests.
ACTIVE_CUSTOMERS_SQL = loaded_sql(
    """,
seen AS (SELECT DISTINCT CAST(date AS DATE) AS date, customer_id FROM transactions
         WHERE date IS NOT NULL AND customer_id IS NOT NULL)
SELECT d.date,
       CAST(count(DISTINCT s.customer_id) FILTER (s.date > d.date - 7) AS DOUBLE) AS customers_7d,
       CAST(count(DISTINCT s.customer_id) FILTER (s.date > d.date - 28) AS DOUBLE) AS customers_28d,
       CAST(count(DISTINCT s.customer_id) AS DOUBLE) AS customers_365d
FROM (SELECT DISTINCT date FROM seen) d JOIN seen s ON s.date <= d.date AND s.date > d.date - 365
GROUP BY d.date
"""
)

TIME_TO_NEXT_PURCHASE_SQL = loaded_sql(
    """,
seen AS (SELECT DISTINCT CAST(date AS DATE) AS date, customer_id FROM transactions
         WHERE date IS NOT NULL AND customer_id IS NOT NULL),
gaps AS (SELECT lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS following, date FROM seen),
lengths AS (SELECT coalesce(following, (SELECT max(CAST(date AS DATE)) FROM transactions)) - date AS days,
                   following IS NOT NULL AS closed FROM gaps),
risks AS (SELECT l.days, (SELECT count(*) FROM lengths o WHERE o.days >= l.days) AS at_risk, count(*) AS returned
          FROM lengths l WHERE closed GROUP BY l.days)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       (SELECT product(1 - s.returned / s.at_risk) FROM risks s WHERE s.days <= r.days) AS still_away
FROM risks r
"""
)
