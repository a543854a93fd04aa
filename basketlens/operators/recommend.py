"""Co-occurrence recommendations for every product and every customer.

Plan shape:

1. ``item_support``: units per product (partial aggregation), thresholded.
2. ``frequent_baskets``: items semi-joined to the frequent products and grouped
   per basket. The grouping key is the loader's basket key, so when the
   frequent set is broadcast the grouping reuses the partitioning of the
   record deduplication and adds no exchange.
3. ``pair_counts``: the 2-combinations of a basket's sorted set are generated
   one by one and counted with a map-side partial aggregate, so a hot pair is
   combined within each task before the exchange. Long baskets count in full.
4. Recommendations: edges in both directions, joined to supports, ranked per
   key with a window group limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import scoring
from basketlens.operators.common import DEFAULT_BROADCAST_ROWS, basket_key, broadcast_if_small, per_basket, top_n
from basketlens.operators.load import loaded_sql
from basketlens.session import new_run_dir, stored

# Units a product needs to take part in recommendations.
DEFAULT_MIN_ITEM_SUPPORT = 30
# Recommendations kept per product or customer.
DEFAULT_TOP_N = 10
# Values that make sense for both, ends included.
MIN_ITEM_SUPPORT_RANGE, TOP_N_RANGE = (5, 200), (3, 20)
# Decimals kept of customer scores before ranking, so float summation order
# cannot change the ranking.
SCORE_DECIMALS = 9
_EDGE_COLUMNS = "base_product_id long, product_id long, support long, confidence double"


def item_support(items: DataFrame, min_item_support: int = DEFAULT_MIN_ITEM_SUPPORT) -> DataFrame:
    """Products with at least ``min_item_support`` units (fan-out included)."""
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("units"))
        .filter(F.col("units") >= min_item_support)
    )


def basket_sets(items: DataFrame, value_col: str) -> DataFrame:
    """Sorted distinct non-null ``value_col`` values of each basket."""
    return (
        items.filter(F.col(value_col).isNotNull())
        .groupBy("source_file", "transaction_id", "transaction_uid")
        .agg(F.sort_array(F.collect_set(value_col)).alias("products"))
    )


def frequent_baskets(
    items: DataFrame, support: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each basket's sorted set of frequent products; baskets with none are absent."""
    frequent = broadcast_if_small(support.select("product_id"), broadcast_rows)
    kept = items.join(frequent, "product_id", "left_semi")
    return basket_sets(kept, "product_id")


def count_pairs(sets: DataFrame, left: str = "a", right: str = "b", count_name: str = "support") -> DataFrame:
    """Baskets holding each pair of values of the per-basket sorted sets.

    Each value meets the rest of its set in turn, so the pairs of a long basket
    leave the row one by one and never lie in memory together.
    """
    firsts = sets.select("products", F.posexplode("products").alias("_place", left))
    rest = F.slice("products", F.col("_place") + 2, F.size("products"))
    return firsts.select(left, F.explode(rest).alias(right)).groupBy(left, right).agg(F.count(F.lit(1)).alias(count_name))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Co-occurrence counts of frequent product pairs ``a < b``."""
    return count_pairs(baskets)


def recommendation_edges(pairs: DataFrame, support: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every pair in both directions with its confidence from the base product.

    Confidence divides baskets with both by units of the base product.
    """
    both_ways = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("base_product_id"), F.col("b").alias("product_id"), "support"),
                F.struct(F.col("b").alias("base_product_id"), F.col("a").alias("product_id"), "support"),
            )
        )
    )
    units = broadcast_if_small(
        support.select(F.col("product_id").alias("base_product_id"), F.col("units").alias("base_units")),
        broadcast_rows,
    )
    return both_ways.join(units, "base_product_id").select(
        "base_product_id",
        "product_id",
        "support",
        (F.col("support") / F.col("base_units")).alias("confidence"),
    )


def product_recommendations(edges: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top`` neighbours of every frequent product."""
    ranked = top_n(
        edges,
        top,
        [F.desc("confidence"), F.desc("support"), F.asc("product_id")],
        ["base_product_id"],
    )
    return ranked.select("base_product_id", "rank", "product_id", "support", "confidence")


def owned_products(items: DataFrame) -> DataFrame:
    """Distinct products bought by each known customer."""
    return items.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def owned_sets(items: DataFrame) -> DataFrame:
    """The set of products of each known customer, stored for repeated reading."""
    owned = items.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
    return stored(owned.agg(F.collect_set("product_id").alias("products")), "owned-products")


def customer_recommendations(
    items: DataFrame, edges: DataFrame, top: int = DEFAULT_TOP_N, block_rows: int = scoring.SLAB_CELLS
) -> DataFrame:
    """For every customer, the ``top`` products not yet bought, scored by the sum
    of confidences (and supports) from the products they own.

    ``edges`` is read several times, so it should be a stored table. Products are scored
    in slabs of about ``block_rows`` edges (see ``scoring``). The first holds the products
    with the most confidence, whose scores tell what others must reach. Scores are rounded
    and ranked by Spark, so the number of slabs changes nothing.
    """
    # One row for each product that has edges, which all go both ways.
    products = edges.groupBy("product_id").agg(F.sum("confidence").alias("weight"), F.count(F.lit(1)).alias("edges"))
    units = edges.groupBy(F.col("base_product_id").alias("product_id")).agg(F.max(F.col("support") / F.col("confidence")).alias("units"))
    found = products.join(units, "product_id").orderBy(F.desc("weight"), "product_id").toPandas()
    bases = scoring.base_products(found["product_id"].to_numpy(np.int64), found["units"].to_numpy(float))
    first = found["product_id"][: min(scoring.FIRST_PRODUCTS, block_rows // max(len(found), 1) + 1)]
    slabs = -(-int(found["edges"][len(first) :].sum()) // block_rows) or 1
    slab = F.when(F.col("product_id").isin(first.tolist()), 0).otherwise(scoring.slab_of("product_id", slabs) + 1)
    by_slab = new_run_dir(edges.sparkSession, "edge-slabs")
    edges.withColumn("slab", slab).repartition("slab").write.partitionBy("slab").parquet(by_slab)
    by_slab = edges.sparkSession.read.schema(f"{_EDGE_COLUMNS}, slab int").parquet(by_slab)

    def scores(customers: DataFrame, slabs: int, start: int) -> DataFrame:
        return scoring.score_by_slab(
            customers,
            slabs,
            lambda i: scoring.edge_slab(by_slab, bases, start + i),
            scoring.edge_scores(top),
            "customer_id string, product_id long, support long, raw_score double",
            "customer-scores",
        )

    owned = owned_sets(items)
    of_first = scores(owned.withColumn("least", F.lit(0.0)), 1, 0)
    reached = of_first.groupBy("customer_id").agg(F.min("raw_score").alias("least"), F.count(F.lit(1)).alias("found"))
    customers = owned.join(reached.filter(F.col("found") >= top).drop("found"), "customer_id", "left").fillna(0.0, ["least"])
    scored = of_first.unionByName(scores(stored(customers, "customer-least-scores"), slabs, 1)).select(
        "customer_id", "product_id", "support", F.round("raw_score", SCORE_DECIMALS).alias("score")
    )
    ranked = top_n(scored, top, [F.desc("score"), F.desc("support"), F.asc("product_id")], ["customer_id"])
    return ranked.select("customer_id", "rank", "product_id", "support", "score")


def check_range(name: str, value: int, allowed: tuple[int, int]) -> None:
    """Raise ``ValueError`` unless ``value`` lies within ``allowed``, ends included."""
    if not allowed[0] <= value <= allowed[1]:
        raise ValueError(f"{name} must be from {allowed[0]} to {allowed[1]}, not {value}")


def recommendation_lookup(
    items: DataFrame,
    labels: DataFrame,
    product_id: int | None,
    customer_id: str | None,
    min_item_support: int = DEFAULT_MIN_ITEM_SUPPORT,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Labelled recommendations for one product and for one customer.

    The rows equal those of ``product_recommendations`` and
    ``customer_recommendations`` for these ids. Only baskets that hold the product,
    or one that the customer owns, are paired up. An id that is unknown or null, or
    has no recommendations, gives no rows of its ``kind``.
    """
    check_range("min_item_support", min_item_support, MIN_ITEM_SUPPORT_RANGE)
    check_range("top", top, TOP_N_RANGE)
    support = item_support(items, min_item_support)
    owned = items.filter(F.col("customer_id") == F.lit(customer_id)).select("product_id").distinct()
    bases = owned.unionByName(support.select("product_id").filter(F.col("product_id") == F.lit(product_id))).distinct()
    baskets = frequent_baskets(items, support)
    holding = per_basket(items.join(bases, "product_id", "left_semi")).select(*basket_key())
    edges = recommendation_edges(pair_counts(baskets.join(holding, basket_key(), "left_semi")), support)

    of_product = product_recommendations(edges.filter(F.col("base_product_id") == F.lit(product_id)), top).select(
        F.lit("product").alias("kind"),
        F.col("base_product_id").cast("string").alias("base_id"),
        "rank",
        "product_id",
        "support",
        F.col("confidence").alias("score"),
    )
    candidates = (
        edges.join(owned.withColumnRenamed("product_id", "base_product_id"), "base_product_id", "left_semi")
        .join(owned, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(F.sum("support").alias("support"), F.round(F.sum("confidence"), SCORE_DECIMALS).alias("score"))
    )
    of_customer = top_n(candidates, top, [F.desc("score"), F.desc("support"), F.asc("product_id")]).select(
        F.lit("customer").alias("kind"), F.lit(customer_id).alias("base_id"), "rank", "product_id", "support", "score"
    )
    # At most twice ``top`` rows.
    found = F.broadcast(of_product.unionByName(of_customer))
    return labels.join(found, "product_id").select("kind", "base_id", "rank", "product_id", "label", "support", "score")


def split_last_baskets(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Items with ``held_out``: whether they belong to the last dated basket of a known
    customer (of equally late ones, that with the greatest uid)."""
    dated = transactions.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    last = top_n(dated, 1, [F.desc("date"), F.desc("transaction_uid")], ["customer_id"])
    marked = items.join(last.select(*basket_key(), F.lit(True).alias("held_out")), basket_key(), "left")
    return marked.select(
        *basket_key(), "transaction_uid", "customer_id", "product_id", F.coalesce("held_out", F.lit(False)).alias("held_out")
    )


def hits_by_rank(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """For each rank, the customers with a held-out basket and a recommendation there,
    and the share of them whose basket holds the recommended product."""
    bought = owned_products(held_out)
    judged = recommendations.join(bought.select("customer_id").distinct(), "customer_id", "left_semi")
    found = judged.join(bought.withColumn("hit", F.lit(1)), ["customer_id", "product_id"], "left")
    return (
        found.groupBy("rank")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hits"))
        .withColumn("precision", F.col("hits") / F.col("customers"))
    )


def category_cooccurrence(items: DataFrame) -> DataFrame:
    """Baskets holding each pair of distinct category ids."""
    sets = basket_sets(items, "category_id")
    return count_pairs(sets, "category_a", "category_b", "baskets")


# ---------------------------------------------------------------------------
# DuckDB SQL of the results at the default parameters, for the tests.
# ---------------------------------------------------------------------------

_PAIRS_SQL = f""",
support AS (
    SELECT product_id, count(*) AS units FROM items GROUP BY product_id
    HAVING count(*) >= {DEFAULT_MIN_ITEM_SUPPORT}
),
fb AS (
    SELECT DISTINCT i.transaction_uid, i.product_id FROM items i
    WHERE i.product_id IN (SELECT product_id FROM support)
),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS support
    FROM fb x JOIN fb y ON x.transaction_uid = y.transaction_uid AND x.product_id < y.product_id
    GROUP BY 1, 2
),
edges AS (
    SELECT e.base, e.product_id, e.support, e.support / s.units AS confidence FROM (
        SELECT a AS base, b AS product_id, support FROM pairs
        UNION ALL SELECT b, a, support FROM pairs) e
    JOIN support s ON s.product_id = e.base
)
"""

ITEM_SUPPORT_SQL = loaded_sql(
    _PAIRS_SQL + "SELECT product_id, CAST(units AS BIGINT) AS units FROM support"
)

FREQUENT_BASKETS_SQL = loaded_sql(
    _PAIRS_SQL
    + "SELECT transaction_uid, list(product_id ORDER BY product_id) AS products FROM fb "
    "GROUP BY transaction_uid"
)

PAIR_COUNTS_SQL = loaded_sql(_PAIRS_SQL + "SELECT a, b, CAST(support AS BIGINT) AS support FROM pairs")

PRODUCT_RECOMMENDATIONS_SQL = loaded_sql(
    _PAIRS_SQL
    + f"""
SELECT base AS base_product_id, CAST(rank AS INTEGER) AS rank, product_id,
       CAST(support AS BIGINT) AS support, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY confidence DESC, support DESC, product_id)
              AS rank FROM edges)
WHERE rank <= {DEFAULT_TOP_N}
"""
)

_CUSTOMER_RANKS_SQL = f""",
owned AS (SELECT DISTINCT customer_id, product_id FROM items WHERE customer_id IS NOT NULL),
cand AS (
    SELECT o.customer_id, e.product_id, sum(e.confidence) AS score, sum(e.support) AS support
    FROM owned o JOIN edges e ON e.base = o.product_id
    GROUP BY 1, 2
),
fresh AS (
    SELECT c.customer_id, c.product_id, CAST(c.support AS BIGINT) AS support,
           round(c.score, {SCORE_DECIMALS}) AS score
    FROM cand c ANTI JOIN owned o ON o.customer_id = c.customer_id AND o.product_id = c.product_id
),
customer_ranks AS (
    SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, support, score FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, support DESC, product_id)
                  AS rank FROM fresh)
    WHERE rank <= {DEFAULT_TOP_N}
)
"""

CUSTOMER_RECOMMENDATIONS_SQL = loaded_sql(_PAIRS_SQL + _CUSTOMER_RANKS_SQL + "SELECT * FROM customer_ranks")

RECOMMENDATION_LOOKUP_SQL = loaded_sql(
    _PAIRS_SQL
    + _CUSTOMER_RANKS_SQL
    + f""",
chosen AS (
    SELECT 'product' AS kind, CAST(base AS VARCHAR) AS base_id,
           CAST(row_number() OVER (ORDER BY confidence DESC, support DESC, product_id) AS INTEGER) AS rank,
           product_id, CAST(support AS BIGINT) AS support, confidence AS score
    FROM edges WHERE base = (SELECT min(product_id) FROM items)
    UNION ALL
    SELECT 'customer', customer_id, rank, product_id, support, score
    FROM customer_ranks WHERE customer_id = (SELECT min(customer_id) FROM transactions)
),
labels AS (
    SELECT product_id, 'Product ' || product_id || ' (' || min(category_name) || ')' AS label
    FROM items GROUP BY product_id
)
SELECT kind, base_id, rank, c.product_id, label, support, score
FROM chosen c JOIN labels USING (product_id) WHERE rank <= {DEFAULT_TOP_N}
"""
)

CATEGORY_COOCCURRENCE_SQL = loaded_sql(
    """,
cats AS (SELECT DISTINCT transaction_uid, category_id FROM items WHERE category_id IS NOT NULL)
SELECT x.category_id AS category_a, y.category_id AS category_b, CAST(count(*) AS BIGINT) AS baskets
FROM cats x JOIN cats y ON x.transaction_uid = y.transaction_uid AND x.category_id < y.category_id
GROUP BY 1, 2
"""
)
