"""Learned and approximate results, checked by their laws and against exact
or brute-force computations."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import approx
from basketlens.plans import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_persisted_model_scores_like_the_fit(spark, small):
    fitted = {r.customer_id: r.cluster for r in jobs.customer_segmentation(spark, small).collect()}
    scored = {r.customer_id: r.cluster for r in jobs.persist_segment_model(spark, small).collect()}
    assert fitted == scored


def test_sketches_within_their_bounds(spark, small):
    exact_days = {
        r.date: r.n
        for r in jobs.read_transactions(spark, small)
        .filter("date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(F.to_date("date").alias("date"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {r.date: r.customers for r in jobs.approx_distinct_customers_per_day(spark, small).collect()}
    assert est.keys() == exact_days.keys()
    for d, n in exact_days.items():
        assert abs(est[d] - n) <= (5 if n <= 100 else 0.05 * n)
    units = sorted(r.total_units for r in jobs.customer_units(spark, small).collect())
    q = jobs.approx_customer_units_quartiles(spark, small).first()
    n = len(units)
    for p, v in [(0.25, q.q1), (0.5, q.median), (0.75, q.q3)]:
        target = int(np.ceil(p * n))
        ranks = [i + 1 for i, u in enumerate(units) if u == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    reach = {r.product_id: r.units for r in jobs.product_reach(spark, small).collect()}
    total = sum(reach.values())
    heavy = {r.product_id: r.units_estimate for r in jobs.approx_top_products(spark, small).collect()}
    assert {p for p, u in reach.items() if u >= 0.01 * total} <= heavy.keys()
    assert all(reach[p] >= 0.009 * total and abs(e - reach[p]) <= 0.001 * total for p, e in heavy.items())


def test_lookup_equals_the_tables_for_all_ids(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    products = jobs.product_recommendations(spark, base)
    customers = jobs.customer_recommendations(spark, base)
    product_id = products.agg(F.max("base_product_id")).first()[0]
    customer_id = customers.agg(F.max("customer_id")).first()[0]
    found = jobs.recommendation_lookup(spark, base, product_id, customer_id).collect()
    for kind, table, key, chosen, score in (
        ("product", products, "base_product_id", product_id, "confidence"),
        ("customer", customers, "customer_id", customer_id, "score"),
    ):
        wanted = table.filter(F.col(key) == chosen).select("rank", "product_id", "support", F.round(score, 9)).collect()
        rows = [(r.rank, r.product_id, r.support, round(r.score, 9)) for r in found if r.kind == kind]
        assert wanted and sorted(rows) == sorted(map(tuple, wanted))
    assert all(r.label.startswith(f"Product {r.product_id} (") for r in found)


def test_lookup_of_unknown_ids_and_bad_parameters(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert jobs.recommendation_lookup(spark, base, -1, "nobody").count() == 0
    with pytest.raises(ValueError):
        jobs.recommendation_lookup(spark, base, -1, "nobody", min_item_support=4)
    with pytest.raises(ValueError):
        jobs.recommendation_lookup(spark, base, -1, "nobody", top_n=21)


def test_later_baskets_are_scored_with_the_earlier_segments(spark, small):
    from basketlens.operators import customers

    moves = {r.customer_id: r for r in jobs.segment_migration(spark, small, "2024-01-01", 3).collect()}
    tx = jobs.read_transactions(spark, small)
    items = jobs.load_basket_dataset(spark, small)
    points = {}
    for name, period in (("before", "date < '2024-01-01'"), ("after", "date >= '2024-01-01'")):
        rows = customers.customer_features(tx.filter(period), items.filter(period)).collect()
        points[name] = {r.customer_id: np.array([r[f] for f in customers.FEATURE_NAMES], float) for r in rows}
    assert moves.keys() == points["before"].keys() | points["after"].keys()
    early = np.array(list(points["before"].values()))
    own = np.array([moves[c].cluster_before for c in points["before"]])
    z = (early - early.mean(axis=0)) / early.std(axis=0)
    centroids = np.array([z[own == i].mean(axis=0) for i in range(3)])
    for customer, row in moves.items():
        assert (row.cluster_before is None) == (customer not in points["before"])
        assert (row.cluster_after is None) == (customer not in points["after"])
        if row.cluster_after is not None:
            at = (points["after"][customer] - early.mean(axis=0)) / early.std(axis=0)
            distances = ((centroids - at) ** 2).sum(axis=1)
            assert distances[row.cluster_after] <= distances.min() + 1e-9


def test_backtest_laws(spark, small):
    ranks = sorted(jobs.recommendation_backtest(spark, small, 5, 4).collect())
    assert [r["rank"] for r in ranks] == [1, 2, 3, 4]
    assert all(a.customers >= b.customers for a, b in zip(ranks, ranks[1:]))
    assert all(0 <= r.hits <= r.customers and r.precision == r.hits / r.customers for r in ranks)
