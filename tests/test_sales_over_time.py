"""Forecasts, active customers, times between purchases, missing files and exact codes,
on small data made for each test."""

import os
import random
import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.parsing import whole_number
from basketlens.operators import loyalty, store_series
from basketlens.plans import jobs
from basketlens.streaming import missing_files

from helpers import duckdb_on

START = date(2024, 1, 1)


def days_of(spark, stores):
    """Daily units of stores, each given as a list from the first day on."""
    rows = [(store, START + timedelta(i), n) for store, units in stores.items() for i, n in enumerate(units)]
    return spark.createDataFrame(rows, "store_id string, date date, units long")


def forecast_of(spark, stores):
    days = days_of(spark, stores)
    rows = store_series.store_sales_forecast(days, days.agg(F.max("date").alias("last_day"))).collect()
    return {(r.store_id, r.date, r.kind): (r.units, r.forecast) for r in rows}


def test_forecast_repeats_a_steady_week_and_never_looks_ahead(spark):
    week = [5, 0, 7, 9, 20, 31, 2]
    steady, last = week * 16, START + timedelta(7 * 16 - 1)
    found = forecast_of(spark, {"a": steady, "b": steady[:-28] + [1000] * 28, "ended": steady[:-40]})
    of_a = {day: value for (store, day, _), value in found.items() if store == "a"}
    assert sorted(of_a) == [last + timedelta(i) for i in range(-27, 29)]
    for day, (units, forecast) in of_a.items():
        usual = week[(day - START).days % 7]
        assert abs(forecast - usual) < 1e-9 and units == (usual if day <= last else None)
    backtest = [(day, value[1]) for (store, day, kind), value in found.items() if kind == "backtest" and store == "b"]
    assert dict(backtest) == {day: of_a[day][1] for day, _ in backtest} and len(backtest) == 28


def test_forecast_beats_the_week_before_on_steady_stores(spark):
    rng = random.Random(2)
    stores = {f"s{i}": [max(0, round(rng.gauss(100 + 10 * i, 15))) for _ in range(140)] for i in range(10)}
    tested = [(k, v) for k, v in forecast_of(spark, stores).items() if k[2] == "backtest"]
    own = sum(abs(units - forecast) for _, (units, forecast) in tested)
    before = sum(abs(units - stores[store][(day - START).days - 7]) for (store, day, _), (units, _) in tested)
    assert len(tested) == 280 and own < before


def test_active_customers_of_any_period(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    exact = {row[0]: row[1:] for row in duckdb_on(base).execute(loyalty.ACTIVE_CUSTOMERS_SQL).fetchall()}
    found = {row[0]: tuple(row)[1:] for row in jobs.active_customers(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for day in exact for a, b in zip(found[day], exact[day], strict=True))


def test_time_to_next_purchase_by_hand(spark):
    # a buys on days 0, 0, 2 and 5, b on days 1 and 3; the data ends on day 5 with an anonymous basket.
    rows = [("a", 0), ("a", 0), ("a", 2), ("a", 5), ("b", 1), ("b", 3), (None, 5)]
    table = spark.createDataFrame([(c, datetime(2024, 1, 1 + d, 9)) for c, d in rows], "customer_id string, date timestamp_ntz")
    # Gaps: closed after 2, 3 and 2 days; open for 0 (a) and 2 (b) days.
    found = sorted(map(tuple, loyalty.time_to_next_purchase(table).collect()))
    assert found == [(2, 4, 2, 0.5), (3, 1, 1, 0.0)]


def test_missing_files_are_withdrawn_when_records_arrive(spark):
    folder, out = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="missing-")
    moment = datetime(2024, 1, 2, 3)

    def add(table, rows):
        frame = spark.createDataFrame(rows, schemas.RAW[table]).coalesce(1)
        frame.write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))

    def report():
        streams = [missing_files.table_stream(spark, folder, name) for name in ("landing_log", "receipts")]
        return sorted(map(tuple, missing_files.watch_register_files(*streams, out).collect()))

    later = moment + timedelta(days=1)
    add("landing_log", [("A_Tran.csv", moment, 1, 1), ("A_Tran.csv", moment, 1, 1), ("B_Tran.csv.tmp", moment, 1, 2), ("notes.txt", moment, 1, 3)])
    add("receipts", [("C_Tran.csv", 0, None, None, None, None), ("B_Tran.csv.tmp", 0, None, None, None, None)])
    assert report() == [("A_Tran.csv", moment, moment, True), ("B_Tran.csv", moment, moment, False)]
    add("landing_log", [("B_Tran.csv", later, 1, 4), ("C_Tran.csv", later, 1, 5)])
    add("receipts", [("A_Tran.csv", 7, None, None, None, None)])
    assert report() == [("B_Tran.csv", moment, later, True)]
    assert report() == [("B_Tran.csv", moment, later, True)]


def test_numerals_with_exponents_are_exact(spark):
    wanted = {
        "12.5e1": 125, "9007199254740993e0": 9007199254740993, "9223372036854775807e0": 9223372036854775807,
        "100e-2": 1, "0e99999999999": 0, "00.10E+1": 1, "1e18": 10**18,
        "4503599627370497.25e0": None, "12.55e1": None, "1e-2": None, "1e-20": None, "1e19": None, "9223372036854775808e0": None,
    }
    table = spark.createDataFrame([(text,) for text in wanted], "text string")
    assert dict(map(tuple, table.select("text", whole_number(F.col("text"))).collect())) == wanted


def test_jobs_leave_nothing_cached(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    spark.catalog.clearCache()
    jobs.load_basket_dataset(spark, base)
    jobs.product_recommendations(spark, base)
    jobs.distinct_products(spark, base)
    assert spark._jsc.getPersistentRDDs().isEmpty()
