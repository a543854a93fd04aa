"""Hand-derived results on a seven-basket example and on edge cases."""

import math

import pytest
from datetime import date

from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even
from basketlens.functions.parsing import purchase_timestamp, split_tokens, whole_number
from basketlens.operators import customers, kpis, patterns, recommend
from basketlens.plans.dataset import BasketData

from helpers import category_names_df, product_map_df, receipts_df

# Seven baskets in two register files, plus an unfinished upload that must be
# ignored. Product 30 has two categories, 40 an unnamed one, 50 none; there is
# an empty basket, a bad token, a bad date and a missing customer.
RECEIPTS = [
    ("A_Tran.csv", 0, "2024-01-01", "s1", "c1", "10 20 20"),
    ("A_Tran.csv", 1, "2024-01-01", "s1", "c2", "10 30"),
    ("A_Tran.csv", 2, "2024-01-08", "s1", "c1", "10 20 40 40"),
    ("A_Tran.csv", 3, "2024-01-02", "s1", "c3", ""),
    ("B_Tran.csv", 0, "2024-01-02", "s2", "c2", "20 30 abc"),
    ("B_Tran.csv", 1, "bad-date", "s2", "c4", "10 50"),
    ("B_Tran.csv", 2, "2024-01-03", "s2", "", "10 20"),
    ("B_Tran.csv", 2, "2024-01-03", "s2", "", "10 20"),
    ("C_Tran.csv.tmp", 0, "2024-01-03", "s9", "c9", "10"),
]
PRODUCT_MAP = [("10", "1"), ("20", "2"), ("30", "3"), ("30", "2"), ("40", "9"), ("x", "1")]
CATEGORY_NAMES = [(1, "Bakery"), (2, "Dairy"), (3, "Fruit"), (None, "Orphan")]


@pytest.fixture(scope="module")
def data(spark):
    return BasketData.from_raw(
        receipts_df(spark, RECEIPTS), product_map_df(spark, PRODUCT_MAP), category_names_df(spark, CATEGORY_NAMES)
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_loaded_counts(data):
    assert data.categories.count() == 3
    assert data.product_category.count() == 5
    uids = sorted(r[0] for r in data.transactions.select("transaction_uid").collect())
    assert uids == ["A-0", "A-1", "A-2", "A-3", "B-0", "B-1", "B-2"]
    assert data.items.count() == 17


def test_kpis(data):
    k = kpis.kpi_summary(data.transactions, data.items).first()
    assert (k.total_units, k.total_transactions, k.avg_basket_size) == (17, 7, 2.4)
    assert (k.total_customers, k.active_days, k.num_stores) == (3, 4, 2)


def test_top_products_and_labels(data):
    top = rows(kpis.top_products(data.items), "rank", "product_id", "units", "label")
    assert top == [
        (1, 10, 5, "Product 10 (Bakery)"),
        (2, 20, 5, "Product 20 (Dairy)"),
        (3, 30, 4, "Product 30 (Dairy)"),
        (4, 40, 2, "Product 40 (Sin categoría)"),
        (5, 50, 1, "Product 50 (Sin categoría)"),
    ]


def test_categories_and_shares(data):
    top = kpis.top_categories(data.items)
    assert rows(top, "category_name", "units") == [("Bakery", 5), ("Dairy", 7), ("Fruit", 2), ("Sin categoría", 3)]
    assert rows(kpis.category_share(top), "category_name", "pct") == [("Bakery", 35.7), ("Dairy", 50.0), ("Fruit", 14.3)]
    assert rows(kpis.uncategorized_share(top), "units", "pct") == [(3, 17.6)]


def test_daily_and_weekday(data):
    tx_day = patterns.transactions_per_day(data.transactions)
    assert [(str(d), n) for d, n in rows(tx_day, "date", "transactions")] == [
        ("2024-01-01", 2), ("2024-01-02", 2), ("2024-01-03", 1), ("2024-01-08", 1)
    ]
    units_day = patterns.units_per_day(data.items)
    assert [n for _, n in rows(units_day, "date", "units")] == [6, 3, 2, 4]
    profile = patterns.weekday_profile(data.transactions, data.items)
    assert rows(profile, "day_name", "avg_transactions", "avg_units", "total_transactions") == [
        ("Lunes", 1.5, 5.0, 3), ("Martes", 2.0, 3.0, 2), ("Miércoles", 1.0, 2.0, 1)
    ]


def test_stores_and_frequency(spark, data):
    assert rows(patterns.store_activity(data.transactions, data.items), "store_id", "transactions", "units") == [
        ("s1", 4, 10), ("s2", 3, 7)
    ]
    hist = rows(patterns.frequency_histogram(spark, data.transactions), "bucket_order", "bucket", "customers")
    assert hist == [(1, "1", 2), (2, "2", 2), (3, "3", 0), (4, "4", 0), (5, "5", 0), (6, "6-10", 0), (7, "11-20", 0), (8, "21+", 0)]


def test_customer_features_and_boxplot(data):
    feats = customers.customer_features(data.transactions, data.items)
    assert rows(feats, "customer_id", "frequency", "total_units", "unique_products", "unique_categories", "avg_basket_size") == [
        ("c1", 2, 7, 3, 3, 3.5), ("c2", 2, 6, 3, 3, 3.0), ("c3", 1, 0, 0, 0, 0.0), ("c4", 1, 2, 2, 1, 2.0)
    ]
    box = customers.boxplot_stats(customers.customer_units(data.items)).first()
    assert (box.whisker_low, box.q1, box.median, box.q3, box.whisker_high) == (2.0, 4.0, 6.0, 6.5, 7.0)
    assert box.mean == 5.0 and math.isclose(box.std, math.sqrt(7)) and box.total_customers == 3


def test_pairs_and_recommendations(data):
    support = recommend.item_support(data.items, 2)
    assert rows(support, "product_id", "units") == [(10, 5), (20, 5), (30, 4), (40, 2)]
    pairs = recommend.pair_counts(recommend.frequent_baskets(data.items, support))
    assert rows(pairs, "a", "b", "support") == [(10, 20, 3), (10, 30, 1), (10, 40, 1), (20, 30, 1), (20, 40, 1)]
    edges = recommend.recommendation_edges(pairs, support)
    recs = rows(recommend.product_recommendations(edges), "base_product_id", "product_id", "support", "confidence")
    assert [r for r in recs if r[0] == 10] == [(10, 20, 3, 0.6), (10, 30, 1, 0.2), (10, 40, 1, 0.2)]
    assert [r for r in recs if r[0] == 30] == [(30, 10, 1, 0.25), (30, 20, 1, 0.25)]
    assert not [r for r in recs if r[0] == 50]
    cust = rows(recommend.customer_recommendations(data.items, edges), "customer_id", "product_id", "support", "score")
    assert cust == [("c1", 30, 2, 0.4), ("c2", 40, 2, 0.4), ("c4", 20, 3, 0.6), ("c4", 30, 1, 0.2), ("c4", 40, 1, 0.2)]


def test_whiskers_need_not_be_data_points(spark):
    units = spark.createDataFrame([(f"k{v}", v) for v in [1, 2, 3, 4, 100]], "customer_id string, total_units long")
    stats = customers.boxplot_stats(units)
    box = stats.first()
    assert (box.whisker_low, box.whisker_high) == (1.0, 7.0)
    out = customers.boxplot_outliers(units, stats).first()
    assert out.outlier_count == 1 and out.outlier_values == [100]


def test_outlier_list_is_capped_but_count_is_not(spark):
    values = [(f"c{i:04d}", 1) for i in range(1000)] + [(f"x{i:04d}", 1000 + i) for i in range(250)]
    units = spark.createDataFrame(values, "customer_id string, total_units long")
    out = customers.boxplot_outliers(units, customers.boxplot_stats(units)).first()
    assert out.outlier_count == 250
    assert out.outlier_values == [1000 + i for i in range(200)]


def test_constant_feature_correlates_to_zero(spark):
    feats = spark.createDataFrame(
        [("a", 1, 2, 1, 1, 2.0), ("b", 1, 5, 3, 2, 5.0), ("c", 1, 9, 4, 2, 9.0)],
        "customer_id string, frequency long, total_units long, unique_products long, unique_categories long, avg_basket_size double",
    )
    matrix = customers.feature_correlation(feats)
    freq = matrix.filter("feature = 'frequency'").first()
    assert all(freq[c] is None for c in ["frequency", "total_units"])
    cells = customers.correlation_cells(matrix)
    assert {r.value for r in cells.filter("x = 'frequency' OR y = 'frequency'").collect()} == {0.0}


def test_frequency_bucket_edges(spark):
    counts = [5, 6, 10, 11, 20, 21]
    tx = spark.createDataFrame(
        [(f"c{n}", f"u{n}-{i}") for n in counts for i in range(n)], "customer_id string, transaction_uid string"
    )
    hist = {r.bucket: r.customers for r in patterns.frequency_histogram(spark, tx).collect()}
    assert hist == {"1": 0, "2": 0, "3": 0, "4": 0, "5": 1, "6-10": 2, "11-20": 2, "21+": 1}


@pytest.mark.parametrize("n,kept", [(260, 260), (261, 131), (1, 1)])
def test_downsampling(spark, n, kept):
    days = spark.range(n).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("date"), F.lit(1).cast("long").alias("transactions"))
    empty_units = spark.createDataFrame([], "date date, units long")
    assert patterns.series_downsample(days, empty_units).count() == kept


def test_rounding_half_even_on_binary_values(spark):
    row = spark.range(1).select(round_half_even(F.lit(0.25), 1).alias("a"), round_half_even(F.lit(1.015), 2).alias("b")).first()
    assert (row.a, row.b) == (0.2, 1.01)


def test_tokens_and_dates(spark):
    df = spark.createDataFrame([("007 12.0 1e2\t1.5  abc ７ 123.",)], "l string")
    tokens = df.select(F.explode(split_tokens(F.col("l"))).alias("t")).select(whole_number(F.col("t")).alias("v"))
    assert [r.v for r in tokens.collect() if r.v is not None] == [7, 12, 100, 123]
    dates = spark.createDataFrame(
        [(" 2024-03-15 10:20:30 ",), ("2024-03-15T10:20",), ("2024-03-15",), ("15/03/2024 10:20",), ("2024-02-30 10:15:00",), ("0000-00-00 00:00:00",), ("2024-03-15 10:20:30.250",)],
        "d string",
    )
    got = [r.t for r in dates.select(purchase_timestamp(F.col("d")).alias("t")).collect()]
    assert [str(t) if t else None for t in got] == [
        "2024-03-15 10:20:30", "2024-03-15 10:20:00", "2024-03-15 00:00:00", None, None, None, "2024-03-15 10:20:30.250000"
    ]


def test_empty_input_keeps_schema(spark):
    data = BasketData.from_raw(receipts_df(spark, []), product_map_df(spark, []), category_names_df(spark, []))
    feats = customers.customer_features(data.transactions, data.items)
    assert feats.count() == 0 and feats.columns == [
        "customer_id", "frequency", "total_units", "unique_products", "unique_categories", "avg_basket_size"
    ]
    assert kpis.top_products(data.items).count() == 0
    assert customers.boxplot_stats(customers.customer_units(data.items)).count() == 0


def test_single_category_option_removes_fan_out(spark):
    data = BasketData.from_raw(
        receipts_df(spark, RECEIPTS),
        product_map_df(spark, PRODUCT_MAP),
        category_names_df(spark, CATEGORY_NAMES),
        single_category=True,
    )
    assert data.items.count() == 15
    assert rows(kpis.product_units(data.items).filter("product_id = 30"), "units") == [(2,)]


def test_refreshed_cells_equal_the_single_queries(spark, data_dir):
    import os

    from basketlens.plans import jobs, results

    base = os.path.join(data_dir, "sf0.001")
    cells = {(r.table_name, r.row_key, r.column_name): r for r in results.refresh_results(spark, base).collect()}
    # No category of the ranking is the one for products without a category, so its share has no row.
    assert jobs.uncategorized_share(spark, base).count() == 0
    every = {*results.METRIC_TABLES, *results.MODEL_TABLES, *results.DERIVED_TABLES}
    assert {name for name, _, _ in cells} == every - {"uncategorized_share"}
    for r in jobs.top_products(spark, base).collect():
        assert cells["top_products", str(r.rank), "label"].text_value == r.label
        assert cells["top_products", str(r.rank), "units"].text_value == str(r.units)
    mean = jobs.boxplot_stats(spark, base).first()["mean"]
    assert math.isclose(cells["boxplot_stats", "", "mean"].number_value, mean)
    for r in jobs.correlation_cells(spark, base).collect():
        assert cells["correlation_cells", f"{r.x}|{r.y}", "value"].number_value == r.value
    # Segments and their profile are from the same fit.
    members = {}
    for (name, _, column), cell in cells.items():
        if (name, column) == ("customer_segmentation", "cluster"):
            members[cell.model_value] = members.get(cell.model_value, 0) + 1
    profile = {float(k): c.model_value for (n, k, col), c in cells.items() if (n, col) == ("segment_profile", "customers")}
    assert members == profile and len(members) == 4
    assert spark.table("analitica.weekday_intensity").count() == jobs.weekday_intensity(spark, base).count()


def test_last_baskets_are_held_out_and_judged_by_rank(spark):
    data = BasketData.from_raw(
        receipts_df(spark, RECEIPTS), product_map_df(spark, PRODUCT_MAP), category_names_df(spark, CATEGORY_NAMES)
    )
    split = recommend.split_last_baskets(data.transactions, data.items)
    assert split.count() == data.items.count()
    held_out = split.filter("held_out")
    assert {r.transaction_uid for r in held_out.collect()} == {"A-2", "B-0"}
    # Made-up recommendations: c1 buys 40 and c2 doesn't buy 10; c3's last basket is empty.
    recs = spark.createDataFrame(
        [("c1", 1, 40), ("c1", 2, 99), ("c2", 1, 10), ("c3", 1, 20)], "customer_id string, rank int, product_id bigint"
    )
    assert sorted(map(tuple, recommend.hits_by_rank(recs, held_out).collect())) == [(1, 2, 1, 0.5), (2, 1, 0, 0.0)]


def test_global_rank_over_many_partitions(spark):
    from basketlens.operators.common import global_rank

    keys = spark.range(5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k")).repartition(13)
    ranked = global_rank(keys, "k").collect()
    assert sorted((r.rank, r.k) for r in ranked) == list(enumerate(sorted(r.k for r in ranked), start=1))


def test_customer_scores_do_not_depend_on_blocks(spark, data_dir):
    import os

    from basketlens.plans import jobs

    items = BasketData.from_dir(spark, os.path.join(data_dir, "sf0.001")).items
    edges = jobs.item_edges(items)
    whole = recommend.customer_recommendations(items, edges).collect()
    blocked = recommend.customer_recommendations(items, edges, block_rows=2000).collect()
    assert whole and sorted(map(tuple, whole)) == sorted(map(tuple, blocked))


def test_pairs_of_a_very_long_basket_count_in_full(spark):
    sets = spark.createDataFrame([(list(range(1500)),), ([3, 7],), ([5],), ([],)], "products array<bigint>")
    pairs = recommend.count_pairs(sets)
    assert pairs.count() == 1500 * 1499 // 2
    assert pairs.filter("support = 2").collect() == [(3, 7, 2)]


def test_recency_retention_and_store_profile_by_hand(spark):
    # Made-up records; the last one of anna has no products, and bert's only one no valid date.
    data = BasketData.from_raw(
        receipts_df(
            spark,
            [
                ("A_Tran.csv", 0, "2024-01-30 10:00:00", "T1", "anna", "10 10"),
                ("A_Tran.csv", 1, "2024-01-31 10:00:00", "T1", "carl", "10"),
                ("A_Tran.csv", 2, "2024-03-01 09:00:00", "T2", "anna", ""),
                ("A_Tran.csv", 3, "fecha", "T1", "bert", "10"),
                ("A_Tran.csv", 4, "2024-03-05 23:59:00", None, None, "10"),
            ],
        ),
        product_map_df(spark, [("10", "1")]),
        category_names_df(spark, [(1, "Bakery")]),
    )
    day = date.fromisoformat
    recency = customers.customer_recency(data.transactions).collect()
    assert sorted(map(tuple, recency)) == [("anna", day("2024-03-01"), 4), ("bert", None, None), ("carl", day("2024-01-31"), 34)]
    retention = customers.customer_retention(data.transactions).collect()
    assert sorted(map(tuple, retention)) == [(day("2024-01-01"), 0, 2, 2, 1.0), (day("2024-01-01"), 2, 1, 2, 0.5)]
    profile = patterns.store_basket_size_profile(data.transactions, data.items).collect()
    assert sorted(map(tuple, profile)) == [("T1", 1, 2, 2 / 3), ("T1", 2, 1, 1 / 3), ("T2", 0, 1, 1.0)]


def test_publish_replaces_on_rerun(spark, data_dir):
    import os

    from basketlens.plans import jobs, results

    base = os.path.join(data_dir, "sf0.001")
    first = {(r.schema_name, r.table_name): r.row_count for r in results.publish_results(spark, base).collect()}
    second = {(r.schema_name, r.table_name): r.row_count for r in results.publish_results(spark, base).collect()}
    assert first == second and len(first) == 17
    assert spark.table("analitica.kpi_summary").count() == 1
    assert second[("ml_resultados", "customer_recommendations")] == jobs.customer_recommendations(spark, base).count()


def test_edge_cases_without_rows(spark):
    # Made-up records: one customerless, storeless basket with two bad tokens and a bad date.
    data = BasketData.from_raw(
        receipts_df(spark, [("Z_Tran.csv", 0, "31-12-2023", " ", "NULL", "x12 10 ?")]),
        product_map_df(spark, [("10", "1")]),
        category_names_df(spark, [(1, "Bakery")]),
    )
    assert patterns.frequency_histogram(spark, data.transactions).count() == 0
    assert kpis.uncategorized_share(kpis.top_categories(data.items)).count() == 0
    from basketlens.operators import quality

    defects = rows(
        quality.quarantine_bad_receipts(receipts_df(spark, [("Z_Tran.csv", 0, "31-12-2023", " ", "NULL", "x12 10 ?")])),
        "reason",
        "detail",
    )
    assert defects == [("bad_date", "31-12-2023"), ("bad_token", "x12"), ("no_customer", None), ("no_store", None)]


def test_product_lists_are_parsed_once_and_in_full(spark):
    from basketlens.functions.parsing import purchase_timestamp
    from basketlens.operators.load import explode_units, typed_transactions

    # Made-up lists: plain ones, and ones with every kind of token that needs more care.
    lists = ["1 2 2", " 007  8 ", "", " ", None, "5.0 1e2 x +5 -5", "3\u00a04\t5", "6\u2028", "7\n", "99999999999999999999 9"]
    rows = [("A_Tran.csv", i, "2024-01-30 10:00:00", "T1", "anna", text) for i, text in enumerate(lists)]
    units = explode_units(typed_transactions(receipts_df(spark, rows)))
    found = sorted((r.transaction_id, r.product_id) for r in units.collect())
    wanted = [(0, 1), (0, 2), (0, 2), (1, 7), (1, 8), (5, 5), (5, 100), (6, 3), (6, 4), (6, 5), (7, 6), (8, 7), (9, 9)]
    assert found == wanted
    # The lists are split once for each of the two ways to parse them, not again by a filter.
    plan = units._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2
    dates = spark.createDataFrame([("2024-02-29 10:15:00",), ("2024-02-30 10:15:00",), (" 2024-02-29T10:15 ",)], "d string")
    parsed = [r[0] for r in dates.select(purchase_timestamp(F.col("d")).cast("string")).collect()]
    assert parsed == ["2024-02-29 10:15:00", None, "2024-02-29 10:15:00"]


def test_customer_features_work_the_items_out_once(spark):
    tx = spark.createDataFrame([("anna",), ("anna",), ("bert",), (None,)], "customer_id string")
    items = spark.createDataFrame([("anna", 1, 5), ("anna", 2, 5), (None, 3, 6)], "customer_id string, product_id long, category_id long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    features = customers.customer_features(tx, items.mapInPandas(counted, items.schema)).collect()
    assert sorted(map(tuple, features)) == [("anna", 2, 2, 2, 1, 1.0), ("bert", 1, 0, 0, 0, 0.0)]
    assert read.value == 3


def test_category_boxplot_works_the_items_out_once(spark):
    items = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "category_name string, product_id long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert customers.category_boxplot(items.mapInPandas(counted, items.schema)).first().total_categories == 2
    assert read.value == 3


def test_boxplot_outliers_reads_the_receipts_before_its_summary(spark, data_dir):
    import os

    from basketlens.plans import jobs

    # Several steps need the customers; none of them goes back to the receipts.
    files = jobs.boxplot_outliers(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("receipts" in f for f in files)


def test_standardize_features_reads_the_receipts_before_its_summary(spark, data_dir):
    import os

    from basketlens.plans import jobs

    # Several steps need the customers; none of them goes back to the receipts.
    files = jobs.standardize_features(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("receipts" in f for f in files)


def test_quarantine_casts_plain_lists_at_once(spark):
    from basketlens.operators import quality

    # Made-up records: a number too long for a code, blanks around a code, and a word after one.
    lists = ["12 " + "9" * 25, " 7  8 ", "5 x1 y2", "9" * 25, "  ", None]
    rows = [("Z_Tran.csv", i, "2024-01-02 10:00:00", "T1", "C1", text) for i, text in enumerate(lists)]
    found = quality.quarantine_bad_receipts(receipts_df(spark, rows))
    assert {tuple(r) for r in found.collect()} == {
        ("Z-0", "bad_token", "9" * 25),
        ("Z-2", "bad_token", "x1"),
        ("Z-3", "bad_token", "9" * 25),
        ("Z-3", "empty_basket", None),
        ("Z-4", "empty_basket", None),
        ("Z-5", "empty_basket", None),
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "as array<bigint>" in plan
