"""Runnable jobs: each takes a session and the folder of raw tables and returns
the result DataFrame. Jobs that store tables write under the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    approx,
    cleaning,
    collaborative,
    customers,
    families,
    itemsets,
    kpis,
    load,
    loyalty,
    patterns,
    profile,
    quality,
    recommend,
    segments,
    sequences,
    store_series,
    totals,
)
from basketlens import schemas
from basketlens.plans.dataset import BasketData
from basketlens.session import new_run_dir, stored
from basketlens.sources import tables
from basketlens.streaming import missing_files


_SHARED_LOADS: dict[tuple[int, str], BasketData] = {}


def _data(spark: SparkSession, base_dir: str) -> BasketData:
    shared = _SHARED_LOADS.get((id(spark), base_dir))
    return shared if shared is not None else BasketData.from_dir(spark, base_dir)


@contextmanager
def shared_load(spark: SparkSession, base_dir: str):
    """Within the block, every job on ``base_dir`` uses one persisted load, so
    the receipts are read and deduplicated once for many result tables."""
    key = (id(spark), base_dir)
    data = BasketData.from_dir(spark, base_dir).persisted()
    _SHARED_LOADS[key] = data
    try:
        yield data
    finally:
        _SHARED_LOADS.pop(key, None)
        data.transactions.unpersist()
        data.items.unpersist()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return it read back (cuts the lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- loading -----------------------------------------------------------------


def read_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the categories table."""
    return write_table(_data(spark, base_dir).categories, os.path.join(new_run_dir(spark, "loaded"), "categories"))


def read_product_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the product_category table."""
    return write_table(_data(spark, base_dir).product_category, os.path.join(new_run_dir(spark, "loaded"), "product_category"))


def read_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the transactions table."""
    return write_table(_data(spark, base_dir).transactions, os.path.join(new_run_dir(spark, "loaded"), "transactions"))


def write_basket_dataset(data: BasketData, out_dir: str) -> dict[str, DataFrame]:
    """Store the four loaded tables under ``out_dir``; return them read back.

    Items are derived from the three tables already stored, so the receipts are
    read and deduplicated once.
    """
    categories = write_table(data.categories, os.path.join(out_dir, "categories"))
    product_category = write_table(data.product_category, os.path.join(out_dir, "product_category"))
    transactions = write_table(data.transactions, os.path.join(out_dir, "transactions"))
    items = load.attach_categories(load.explode_units(transactions), product_category, categories)
    return {
        "categories": categories,
        "product_category": product_category,
        "transactions": transactions,
        "items": write_table(load.public_items(items), os.path.join(out_dir, "items")),
    }


def load_basket_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole load job: writes categories, product_category, transactions, items."""
    return write_basket_dataset(_data(spark, base_dir), new_run_dir(spark, "basket-dataset"))["items"]


def clean_basket_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes transactions and items in which every unit sold counts once; returns the items."""
    data, out = _data(spark, base_dir), new_run_dir(spark, "clean-dataset")
    transactions = cleaning.clean_transactions(tables.read_receipts(spark, base_dir))
    transactions = write_table(transactions, os.path.join(out, "transactions"))
    items = cleaning.clean_items(transactions, data.product_category, data.categories)
    return write_table(items, os.path.join(out, "items"))


# --- data quality ------------------------------------------------------------


def source_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.source_profile({name: tables.read_raw(spark, base_dir, name) for name in schemas.RAW})


def missing_register_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streams the landing log and the receipts in, and returns the stored report."""
    log, receipts = (missing_files.table_stream(spark, base_dir, name) for name in ("landing_log", "receipts"))
    return missing_files.watch_register_files(log, receipts, new_run_dir(spark, "missing-files"))


def quarantine_bad_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantine table and, apart, the rows of skipped files."""
    receipts = tables.read_receipts(spark, base_dir)
    out = new_run_dir(spark, "quarantine")
    write_table(quality.skipped_files(receipts), os.path.join(out, "skipped_files"))
    return write_table(quality.quarantine_bad_receipts(receipts), os.path.join(out, "quarantine"))


def recover_bad_dates(spark: SparkSession, base_dir: str, date_format: str = "dd/MM/yyyy HH:mm") -> DataFrame:
    """Read quarantined purchase dates again with an explicit format.

    Writes the transactions with the recovered dates, the quarantine without them,
    and the returned table of every date that was read again.
    """
    receipts = tables.read_receipts(spark, base_dir)
    out = new_run_dir(spark, "recovered-dates")
    write_table(load.read_transactions(receipts, date_format), os.path.join(out, "transactions"))
    write_table(quality.quarantine_bad_receipts(receipts, date_format), os.path.join(out, "quarantine"))
    return write_table(quality.recovered_dates(receipts, date_format), os.path.join(out, "recovered"))


def skipped_receipt_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.skipped_files(tables.read_receipts(spark, base_dir))


def file_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return quality.file_ingest_summary(d.transactions, patterns.basket_sizes(d.transactions, d.items))


def dedupe_file_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_file_arrivals(tables.read_landing_log(spark, base_dir))


def repeated_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_receipts(tables.read_receipts(spark, base_dir))


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.catalog_conflicts(_data(spark, base_dir).product_category)


def uncategorized_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.uncategorized_products(_data(spark, base_dir).items)


def file_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.file_arrival_lag(
        _data(spark, base_dir).transactions, tables.read_landing_log(spark, base_dir)
    )


# --- summary and rankings ----------------------------------------------------


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return kpis.kpi_summary(d.transactions, d.items)


def product_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.product_labels(_data(spark, base_dir).items)


def distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.distinct_products(_data(spark, base_dir).items)


def distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.distinct_customers(_data(spark, base_dir).transactions)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_products(_data(spark, base_dir).items)


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_customers(_data(spark, base_dir).transactions)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_categories(_data(spark, base_dir).items)


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.category_share(kpis.top_categories(_data(spark, base_dir).items))


def uncategorized_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.uncategorized_share(kpis.top_categories(_data(spark, base_dir).items))


def category_share_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.category_share_all(_data(spark, base_dir).items)


def top_products_by_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_products_by_baskets(_data(spark, base_dir).items)


def category_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return kpis.category_frequency(d.transactions, d.items)


def product_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.product_reach(_data(spark, base_dir).items)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.top_products_per_category(_data(spark, base_dir).items)


def sales_totals_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return totals.sales_totals_by_level(_data(spark, base_dir).items)


# --- time and store patterns -------------------------------------------------


def transactions_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.transactions_per_day(_data(spark, base_dir).transactions)


def units_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.units_per_day(_data(spark, base_dir).items)


def series_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.series_downsample(
        patterns.transactions_per_day(d.transactions), patterns.units_per_day(d.items)
    )


def series_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.series_mean(spark, series_downsample(spark, base_dir))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.weekday_profile(d.transactions, d.items)


def weekday_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.weekday_intensity(weekday_profile(spark, base_dir))


def units_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.units_per_week(_data(spark, base_dir).items)


def units_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.units_per_month(d.transactions, d.items)


def peak_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.peak_days(transactions_per_day(spark, base_dir))


def daily_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.daily_heatmap(transactions_per_day(spark, base_dir))


def store_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.store_activity(d.transactions, d.items)


def frequency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.frequency_histogram(spark, _data(spark, base_dir).transactions)


def frequency_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.frequency_mode(frequency_histogram(spark, base_dir))


def store_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.store_daily_activity(d.transactions, d.items)


def store_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.store_weekday_profile(d.transactions, d.items)


def top_products_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.top_products_per_store(_data(spark, base_dir).items)


def top_customers_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.top_customers_per_store(_data(spark, base_dir).transactions)


def store_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.store_category_mix(_data(spark, base_dir).items)


def basket_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.basket_size_histogram(d.transactions, d.items)


def store_basket_size_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return patterns.store_basket_size_profile(d.transactions, d.items)


def new_customers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns.new_customers_per_day(_data(spark, base_dir).transactions)


def store_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return store_series.store_sales_trend(store_series.store_days(patterns.basket_sizes(d.transactions, d.items)))


def store_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the forecast table."""
    d = _data(spark, base_dir)
    out = new_run_dir(spark, "sales-forecast")
    days = write_table(store_series.store_days(patterns.basket_sizes(d.transactions, d.items)), os.path.join(out, "store_days"))
    last_day = d.transactions.agg(F.max(F.to_date("date")).alias("last_day"))
    return write_table(store_series.store_sales_forecast(days, last_day), os.path.join(out, "forecast"))


# --- customers ---------------------------------------------------------------


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one summary of the customers of each day, and answers all periods from them."""
    sketches = loyalty.daily_customer_sketches(_data(spark, base_dir).transactions)
    return loyalty.customers_in_periods(write_table(sketches, os.path.join(new_run_dir(spark, "customer-sketches"), "days")))


def time_to_next_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return loyalty.time_to_next_purchase(_data(spark, base_dir).transactions)


def customer_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_units(_data(spark, base_dir).items)


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _data(spark, base_dir)
    return customers.customer_features(d.transactions, d.items)


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_recency(_data(spark, base_dir).transactions)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_retention(_data(spark, base_dir).transactions)


def boxplot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.boxplot_stats(customer_units(spark, base_dir))


def boxplot_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    units = stored(customer_units(spark, base_dir), "customer-units")
    return customers.boxplot_outliers(units, stored(customers.boxplot_stats(units), "customer-boxplot"))


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.feature_correlation(customer_features(spark, base_dir))


def correlation_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.correlation_cells(feature_correlation(spark, base_dir))


def category_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.category_boxplot(_data(spark, base_dir).items)


# --- segmentation ------------------------------------------------------------


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.standardize_features(stored(customer_features(spark, base_dir), "customer-features"))


class _Segmentation:
    """Features, z-scores and the best fit, computed once per job."""

    def __init__(self, features: DataFrame, k: int = segments.DEFAULT_K):
        self.features = stored(features, "segment-features")
        self.stats = stored(segments.scaling_stats(self.features), "segment-scaling")
        self.z = segments.apply_scaling(self.features, self.stats)
        self.empty = self.features.limit(1).count() == 0
        self.fit = None if self.empty else segments.fit_kmeans(self.z, k)

    def segments(self) -> DataFrame:
        if self.fit is None:
            return self.features.withColumn("cluster", F.lit(None).cast("int"))
        return segments.kmeans_segments(self.features, self.z, self.fit)


def kmeans_segments(spark: SparkSession, base_dir: str, k: int = segments.DEFAULT_K) -> DataFrame:
    return _Segmentation(customer_features(spark, base_dir), k).segments()


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    z = stored(standardize_features(spark, base_dir), "z-scores")
    if z.limit(1).count() == 0:
        return z.select("customer_id", F.lit(0.0).alias("pca1"), F.lit(0.0).alias("pca2"))
    return segments.pca_projection(z, segments.pca_components(z))


def segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.segment_profile(kmeans_segments(spark, base_dir))


def segmented_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features, segment (k = 4) and projection of every customer; an empty feature
    table skips the fit."""
    seg = _Segmentation(customer_features(spark, base_dir))
    if seg.empty:
        proj = seg.z.select("customer_id", F.lit(0.0).alias("pca1"), F.lit(0.0).alias("pca2"))
    else:
        proj = segments.pca_projection(seg.z, segments.pca_components(seg.z))
    return seg.segments().join(proj, "customer_id")


def customer_segmentation(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Writes the segments and segment_profile tables to ``run_dir`` and returns the segments."""
    out = run_dir or new_run_dir(spark, "segmentation")
    segmented = write_table(segmented_customers(spark, base_dir), os.path.join(out, "segments"))
    write_table(segments.segment_profile(segmented), os.path.join(out, "segment_profile"))
    return segmented


def kmeans_cost_by_k(spark: SparkSession, base_dir: str) -> DataFrame:
    z = stored(standardize_features(spark, base_dir), "z-scores")
    if z.limit(1).count() == 0:
        return spark.createDataFrame([], "k int, cost double, clusters int")
    return segments.kmeans_cost_by_k(spark, z)


def _stored_model(spark: SparkSession, seg: _Segmentation) -> Callable[[DataFrame], DataFrame]:
    """Store scaling statistics and numbered centroids, reload them, and return a
    function that scores customer features with the stored copies."""
    out = new_run_dir(spark, "segment-model")
    stats = write_table(seg.stats, os.path.join(out, "scaling"))
    table = write_table(segments.centroid_table(spark, seg.fit), os.path.join(out, "centroids"))
    nearest = segments.nearest_centroid(segments.centroids_from_table(table)).alias("cluster")
    return lambda features: segments.apply_scaling(features, stats).select("customer_id", nearest)


def persist_segment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store the segment model, and score every customer with the stored copy."""
    seg = _Segmentation(customer_features(spark, base_dir))
    if seg.empty:
        return seg.features.select("customer_id", F.lit(None).cast("int").alias("cluster"))
    return _stored_model(spark, seg)(seg.features)


def segment_migration(
    spark: SparkSession, base_dir: str, cut: str = "2024-01-01", k: int = segments.DEFAULT_K
) -> DataFrame:
    """Segment of every customer before the day ``cut`` and from then on.

    The model is fitted to the earlier baskets, stored, and scores the later ones with
    the earlier scaling. A customer without baskets in a period has no segment there;
    undated baskets take no part. Without earlier customers there are no rows.
    """
    recommend.check_range("k", k, (segments.K_RANGE[0], segments.K_RANGE[-1]))
    data = _data(spark, base_dir)
    start = F.lit(cut).cast("timestamp_ntz")

    def features(in_period: Column) -> DataFrame:
        return customers.customer_features(data.transactions.filter(in_period), data.items.filter(in_period))

    seg = _Segmentation(features(F.col("date") < start), k)
    if seg.empty:
        moves = spark.createDataFrame([], "customer_id string, cluster_before int, cluster_after int")
    else:
        score = _stored_model(spark, seg)
        before = score(seg.features).withColumnRenamed("cluster", "cluster_before")
        after = score(features(F.col("date") >= start)).withColumnRenamed("cluster", "cluster_after")
        moves = before.join(after, "customer_id", "full")
    return write_table(moves, os.path.join(new_run_dir(spark, "segment-moves"), "moves"))


# --- recommendations ---------------------------------------------------------


def item_support(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.item_support(_data(spark, base_dir).items)


def frequent_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _data(spark, base_dir).items
    baskets = recommend.frequent_baskets(items, recommend.item_support(items))
    return baskets.select("transaction_uid", "products")


def pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _data(spark, base_dir).items
    return recommend.pair_counts(recommend.frequent_baskets(items, recommend.item_support(items)))


def item_edges(items: DataFrame, min_item_support: int = recommend.DEFAULT_MIN_ITEM_SUPPORT) -> DataFrame:
    """Recommendation edges, stored: both recommenders read them more than once."""
    support = stored(recommend.item_support(items, min_item_support), "item-support")
    pairs = recommend.pair_counts(recommend.frequent_baskets(items, support))
    return stored(recommend.recommendation_edges(pairs, support), "item-edges")


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the product recommendations table."""
    recs = recommend.product_recommendations(item_edges(_data(spark, base_dir).items))
    return write_table(recs, os.path.join(new_run_dir(spark, "recommendations"), "product_recommendations"))


def customer_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the customer recommendations table."""
    items = _data(spark, base_dir).items
    recs = recommend.customer_recommendations(items, item_edges(items))
    return write_table(recs, os.path.join(new_run_dir(spark, "recommendations"), "customer_recommendations"))


def collaborative_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the fitted model and the recommendations made with it; returns the latter.
    Without known customers there is nothing to fit, and the table is empty."""
    items, out = _data(spark, base_dir).items, new_run_dir(spark, "recommendations")
    model = collaborative.fit_collaborative(items)
    if model is None:
        recs = spark.createDataFrame([], "customer_id string, rank int, product_id long, score double")
    else:
        model.save(os.path.join(out, "collaborative_model"))
        recs = collaborative.collaborative_recommendations(items, model)
    return write_table(recs, os.path.join(out, "collaborative_recommendations"))


def product_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes and returns the product groups table."""
    items = _data(spark, base_dir).items
    support = stored(recommend.item_support(items), "item-support")
    groups = families.product_groups(support, recommend.pair_counts(recommend.frequent_baskets(items, support)))
    return write_table(groups, os.path.join(new_run_dir(spark, "product-groups"), "groups"))


def purchase_sequences(spark: SparkSession, base_dir: str, min_support: float = sequences.DEFAULT_MIN_SUPPORT) -> DataFrame:
    return sequences.purchase_sequences(sequences.purchase_histories(_data(spark, base_dir).items), min_support)


def recommendation_lookup(
    spark: SparkSession,
    base_dir: str,
    product_id: int | None = None,
    customer_id: str | None = None,
    min_item_support: int = recommend.DEFAULT_MIN_ITEM_SUPPORT,
    top_n: int = recommend.DEFAULT_TOP_N,
) -> DataFrame:
    """Recommendations for one product and one customer, by default those with the smallest ids."""
    data = _data(spark, base_dir)
    if customer_id is None:
        customer_id = data.transactions.agg(F.min("customer_id")).first()[0]
    out = os.path.join(new_run_dir(spark, "recommendations"), "items")
    items = write_table(data.items.select("source_file", "transaction_id", "transaction_uid", "customer_id", "product_id", "category_name"), out)
    if product_id is None:
        product_id = items.agg(F.min("product_id")).first()[0]
    return recommend.recommendation_lookup(items, kpis.product_labels(items), product_id, customer_id, min_item_support, top_n)


def recommendation_backtest(
    spark: SparkSession,
    base_dir: str,
    min_item_support: int = recommend.DEFAULT_MIN_ITEM_SUPPORT,
    top_n: int = recommend.DEFAULT_TOP_N,
) -> DataFrame:
    """How often customers' last baskets hold what the baskets before them recommend, by rank."""
    recommend.check_range("min_item_support", min_item_support, recommend.MIN_ITEM_SUPPORT_RANGE)
    recommend.check_range("top_n", top_n, recommend.TOP_N_RANGE)
    data = _data(spark, base_dir)
    split = recommend.split_last_baskets(data.transactions, data.items)
    split = write_table(split, os.path.join(new_run_dir(spark, "backtest"), "items"))
    training = split.filter("NOT held_out")
    recs = recommend.customer_recommendations(training, item_edges(training, min_item_support), top_n)
    return recommend.hits_by_rank(recs, split.filter("held_out"))


def category_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.category_cooccurrence(_data(spark, base_dir).items)


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    model = itemsets.fit_fpgrowth(itemsets.product_baskets(_data(spark, base_dir).items))
    return itemsets.frequent_itemsets(model)


def association_rules(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Writes the rules table beside the customer segments and returns it.

    ``run_dir`` names the folder of an earlier segmentation; without it, the
    customers are segmented first.
    """
    if run_dir is None:
        run_dir = new_run_dir(spark, "segmentation")
        customer_segmentation(spark, base_dir, run_dir)
    model = itemsets.fit_fpgrowth(itemsets.product_baskets(_data(spark, base_dir).items))
    return write_table(itemsets.association_rules(model), os.path.join(run_dir, "association_rules"))


# --- sketches ----------------------------------------------------------------


def approx_distinct_customers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_per_day(_data(spark, base_dir).transactions)


def approx_customer_units_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_customer_units_quartiles(customer_units(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_products(_data(spark, base_dir).items)


def approx_distinct_products_per_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_products_per_store(_data(spark, base_dir).items)
