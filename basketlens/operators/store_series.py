"""Daily sales of each store over time: trend, weekly season and forecast.

Sales are added up to one row for each store and day before anything else, so the
windows over a store hold at most one row for each day of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.common import attach_single_row
from basketlens.operators.load import loaded_sql

DECIMALS = 6
# Days of a forecast and of its backtest.
HORIZON = 28
# Days that a forecast looks back on, and the weight of a week against the one after it.
LOOK_BACK, WEEK_DECAY = 56, 0.85


def store_days(sizes: DataFrame) -> DataFrame:
    """Units of every known store on each day from its first to its last dated basket.

    ``sizes`` has the units of each basket (see ``patterns.basket_sizes``).
    """
    dated = sizes.filter(F.col("store_id").isNotNull() & F.col("date").isNotNull())
    sold = dated.groupBy("store_id", F.to_date("date").alias("date")).agg(F.sum("size").cast("long").alias("units"))
    opened = sold.groupBy("store_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    calendar = opened.select("store_id", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    return calendar.join(sold, ["store_id", "date"], "left").select("store_id", "date", F.coalesce("units", F.lit(0)).alias("units"))


def store_sales_trend(days: DataFrame) -> DataFrame:
    """Split the daily units of each store into trend, weekly season and remainder.

    The trend is the mean of the seven days around a day. The season is what a weekday
    usually lies above it, less the mean of all weekdays; it is null for stores that
    have no trend on some weekday.
    """
    store = Window.partitionBy("store_id")
    week = store.orderBy("date").rowsBetween(-3, 3)
    trend = F.when(F.count(F.lit(1)).over(week) == 7, F.avg("units").over(week))
    weekday = F.weekday("date")
    usual = F.avg(F.col("units") - F.col("trend")).over(Window.partitionBy("store_id", "weekday"))
    parts = days.withColumn("trend", trend).withColumn("weekday", weekday).withColumn("usual", usual)
    # The mean over weekdays, each counted once however many days it has.
    means = F.array(*[F.max(F.when(F.col("weekday") == d, F.col("usual"))).over(store) for d in range(7)])
    level = F.aggregate(means, F.lit(0.0), lambda total, mean: total + mean) / 7
    seasonal = F.col("usual") - level

    def rounded(value: Column) -> Column:
        return F.round(value, DECIMALS)

    return parts.withColumn("season", seasonal).select(
        "store_id",
        "date",
        "units",
        rounded(F.col("trend")).alias("trend"),
        rounded(F.col("season")).alias("seasonal"),
        rounded(F.col("units") - F.col("trend") - F.col("season")).alias("remainder"),
    )


def _forecast(days: DataFrame, kind: str) -> DataFrame:
    """Forecast the ``HORIZON`` days after the day ``origin`` of each row, from the days up to it.

    Each weekday goes on at its mean over the last weeks, in which a week counts
    ``WEEK_DECAY`` times as much as the one after it. A weekday that the store hasn't
    had yet gets the mean of its other days.
    """
    age = F.date_diff("origin", "date")
    weight = F.pow(F.lit(WEEK_DECAY), F.floor(age / 7))
    known = days.filter((age >= 0) & (age < LOOK_BACK)).withColumn("weight", weight)

    def mean() -> Column:
        return F.sum(F.col("units") * F.col("weight")) / F.sum("weight")

    by_weekday = known.groupBy("store_id", F.weekday("date").alias("weekday")).agg(mean().alias("usual"))
    stores = known.groupBy("store_id").agg(mean().alias("level"), F.first("origin").alias("origin"))
    ahead = F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", HORIZON)))
    future = stores.select("store_id", "level", ahead.alias("date")).withColumn("weekday", F.weekday("date"))
    return future.join(by_weekday, ["store_id", "weekday"], "left").select(
        "store_id", "date", F.lit(kind).alias("kind"), F.coalesce("usual", "level").alias("forecast")
    )


def store_sales_forecast(days: DataFrame, last_day: DataFrame) -> DataFrame:
    """Forecast of each store's daily units for the four weeks after ``last_day``, and for
    the four weeks up to it from the days before those, to compare with what was sold.

    ``last_day`` has one row, the last day of the data. Stores first seen in its last
    four weeks are left out. Days after a store's last basket count as days without sales.
    """
    opened = attach_single_row(days.groupBy("store_id").agg(F.min("date").alias("first_day")), last_day)
    old_enough = opened.filter(F.col("first_day") <= F.date_sub("last_day", HORIZON))
    calendar = old_enough.select("store_id", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("date"))
    series = calendar.join(days, ["store_id", "date"], "left").select(
        "store_id", "date", "last_day", F.coalesce("units", F.lit(0)).alias("units")
    )
    tested = _forecast(series.withColumn("origin", F.date_sub("last_day", HORIZON)), "backtest")
    future = _forecast(series.withColumn("origin", F.col("last_day")), "future")
    actual = series.select("store_id", "date", "units")
    return tested.unionByName(future).join(actual, ["store_id", "date"], "left").select(
        "store_id", "date", "kind", "units", "forecast"
    )


# DuckDB SQL of the trend, for the tests.
STORE_SALES_TREND_SQL = loaded_sql(
    f""",
opened AS (SELECT store_id, min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day
           FROM transactions WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id),
calendar AS (SELECT store_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date FROM opened),
sold AS (SELECT store_id, CAST(date AS DATE) AS date, count(*) AS units FROM items GROUP BY 1, 2),
days AS (SELECT c.store_id, c.date, coalesce(s.units, 0) AS units
         FROM calendar c LEFT JOIN sold s ON s.store_id = c.store_id AND s.date = c.date),
trends AS (SELECT d.*, isodow(d.date) AS weekday,
                  (SELECT CASE WHEN count(*) = 7 THEN avg(n.units) END FROM days n
                   WHERE n.store_id = d.store_id AND n.date BETWEEN d.date - 3 AND d.date + 3) AS trend
           FROM days d),
usual AS (SELECT store_id, weekday, avg(units - trend) AS mean FROM trends WHERE trend IS NOT NULL GROUP BY 1, 2),
levels AS (SELECT store_id, avg(mean) AS level FROM usual GROUP BY 1 HAVING count(*) = 7)
SELECT t.store_id, t.date, t.units, round(t.trend, {DECIMALS}) AS trend, round(u.mean - l.level, {DECIMALS}) AS seasonal,
       round(t.units - t.trend - (u.mean - l.level), {DECIMALS}) AS remainder
FROM trends t LEFT JOIN levels l ON l.store_id = t.store_id
LEFT JOIN usual u ON u.store_id = t.store_id AND u.weekday = t.weekday
"""
)
