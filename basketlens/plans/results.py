"""All result tables of the dashboard from one load: stored, published and as cells."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import customers, itemsets, kpis, patterns, recommend, segments
from basketlens.plans import jobs
from basketlens.session import new_run_dir, shared_dir

METRICS_SCHEMA = "analitica"
MODELS_SCHEMA = "ml_resultados"

METRIC_TABLES = [
    "kpi_summary",
    "top_products",
    "top_customers",
    "top_categories",
    "transactions_per_day",
    "units_per_day",
    "customer_units",
    "boxplot_stats",
    "correlation_cells",
    "weekday_profile",
    "store_activity",
    "frequency_histogram",
]
MODEL_TABLES = [
    "customer_segmentation",
    "segment_profile",
    "product_recommendations",
    "customer_recommendations",
    "association_rules",
]
# Small tables that the dashboard derives from the metric tables.
DERIVED_TABLES = [
    "boxplot_outliers",
    "category_share",
    "uncategorized_share",
    "series_downsample",
    "series_mean",
    "weekday_intensity",
    "frequency_mode",
]

# Key columns of each result table; tables that aren't named here have one row and no key.
KEYS = {
    "top_products": ["rank"],
    "top_customers": ["rank"],
    "top_categories": ["rank"],
    "transactions_per_day": ["date"],
    "units_per_day": ["date"],
    "customer_units": ["customer_id"],
    "correlation_cells": ["x", "y"],
    "weekday_profile": ["weekday"],
    "store_activity": ["rank"],
    "frequency_histogram": ["bucket_order"],
    "customer_segmentation": ["customer_id"],
    "segment_profile": ["cluster"],
    "product_recommendations": ["base_product_id", "rank"],
    "customer_recommendations": ["customer_id", "rank"],
    "association_rules": ["antecedent", "consequent"],
    "category_share": ["category_name"],
    "series_downsample": ["series", "date"],
    "series_mean": ["series"],
    "weekday_intensity": ["weekday"],
    "frequency_mode": ["bucket_order"],
}

# Columns whose values depend on the fitted segments.
FITTED = {
    "customer_segmentation": {"cluster", "pca1", "pca2"},
    "segment_profile": {"customers", *segments.FEATURE_NAMES},
}


def store_results(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Compute every result table, store each as ``out_dir/<name>``, and return them read back.

    The receipts are loaded once. Segments and their profile come from one fit, both
    recommendation tables from one table of edges, and derived tables from the stored
    tables that they summarise.
    """
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = jobs.write_table(df, os.path.join(out_dir, name))
        return stored[name]

    with jobs.shared_load(spark, base_dir) as data:
        keep("kpi_summary", kpis.kpi_summary(data.transactions, data.items))
        keep("top_products", kpis.top_products(data.items))
        keep("top_customers", kpis.top_customers(data.transactions))
        categories = keep("top_categories", kpis.top_categories(data.items))
        tx_days = keep("transactions_per_day", patterns.transactions_per_day(data.transactions))
        unit_days = keep("units_per_day", patterns.units_per_day(data.items))
        units = keep("customer_units", customers.customer_units(data.items))
        profile = keep("weekday_profile", patterns.weekday_profile(data.transactions, data.items))
        keep("store_activity", patterns.store_activity(data.transactions, data.items))
        histogram = keep("frequency_histogram", patterns.frequency_histogram(spark, data.transactions))
        segmented = keep("customer_segmentation", jobs.segmented_customers(spark, base_dir))
        edges = jobs.item_edges(data.items)
        keep("product_recommendations", recommend.product_recommendations(edges))
        keep("customer_recommendations", recommend.customer_recommendations(data.items, edges))
        model = itemsets.fit_fpgrowth(itemsets.product_baskets(data.items))
        keep("association_rules", itemsets.association_rules(model))

    stats = keep("boxplot_stats", customers.boxplot_stats(units))
    keep("boxplot_outliers", customers.boxplot_outliers(units, stats))
    keep("correlation_cells", customers.correlation_cells(customers.feature_correlation(segmented)))
    keep("segment_profile", segments.segment_profile(segmented))
    keep("category_share", kpis.category_share(categories))
    keep("uncategorized_share", kpis.uncategorized_share(categories))
    kept_days = keep("series_downsample", patterns.series_downsample(tx_days, unit_days))
    keep("series_mean", patterns.series_mean(spark, kept_days))
    keep("weekday_intensity", patterns.weekday_intensity(profile))
    keep("frequency_mode", patterns.frequency_mode(histogram))
    return stored


def _publish(spark: SparkSession, run_dir: str, schema: str, names: list[str]) -> None:
    """Point the tables ``names`` of ``schema`` at the files stored in ``run_dir``.

    A table that exists is moved to its new files in one step, so readers never miss it.
    """
    location = os.path.join(shared_dir(spark), "published", f"{schema}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")
    for name in names:
        table, path = f"{schema}.{name}", os.path.join(run_dir, name)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def publish_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish metric tables in schema ``analitica`` and model results in schema
    ``ml_resultados``; report the stored row counts, read back.

    Each run stores its tables in a new folder, so a rerun replaces every table's
    contents and never appends to them.
    """
    run_dir = new_run_dir(spark, "published")
    store_results(spark, base_dir, run_dir)
    counts = []
    for schema, names in ((METRICS_SCHEMA, METRIC_TABLES), (MODELS_SCHEMA, MODEL_TABLES)):
        _publish(spark, run_dir, schema, names)
        counts += [(schema, name, spark.table(f"{schema}.{name}").count()) for name in names]
    return spark.createDataFrame(counts, "schema_name string, table_name string, row_count bigint")


def _text(field: T.StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        return F.array_join(column.cast("array<string>"), ",")
    return column.cast("string")


def result_cells(name: str, table: DataFrame) -> DataFrame:
    """One row per cell of result table ``name`` outside its key.

    Floating-point values are in ``number_value``, values that depend on the fitted
    segments in ``model_value``, and all others as text in ``text_value``.
    """
    keys, fitted = KEYS.get(name, []), FITTED.get(name, set())

    def cell(field: T.StructField) -> Column:
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        number = F.col(field.name).cast("double") if is_float or field.name in fitted else None
        nothing = F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (_text(field) if number is None else nothing.cast("string")).alias("text_value"),
            (number if is_float and field.name not in fitted else nothing.cast("double")).alias("number_value"),
            (number if field.name in fitted else nothing.cast("double")).alias("model_value"),
        )

    cells = [cell(field) for field in table.schema if field.name not in keys]
    row_key = F.concat_ws("|", *[_text(table.schema[key]) for key in keys]) if keys else F.lit("")
    return table.select(F.lit(name).alias("table_name"), row_key.alias("row_key"), F.inline(F.array(*cells)))


def refresh_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute and publish every result table, and return all of their cells.

    Published tables are replaced; the returned cells come from this run's files.
    """
    run_dir = new_run_dir(spark, "published")
    stored = store_results(spark, base_dir, run_dir)
    _publish(spark, run_dir, METRICS_SCHEMA, METRIC_TABLES + DERIVED_TABLES)
    _publish(spark, run_dir, MODELS_SCHEMA, MODEL_TABLES)
    return reduce(DataFrame.unionByName, [result_cells(name, table) for name, table in stored.items()])
