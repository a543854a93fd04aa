"""The loaded basket dataset: four DataFrames derived lazily from the raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import load
from basketlens.operators.common import DEFAULT_BROADCAST_ROWS
from basketlens.sources import tables


@dataclass(frozen=True)
class BasketData:
    """Loaded tables. ``items`` also carries ``transaction_id`` (the basket key
    column used for shuffle-free grouping); ``load.public_items`` drops it."""

    categories: DataFrame
    product_category: DataFrame
    transactions: DataFrame
    items: DataFrame

    @classmethod
    def from_raw(
        cls,
        receipts: DataFrame,
        product_map: DataFrame,
        category_names: DataFrame,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        single_category: bool = False,
    ) -> "BasketData":
        """Load the raw tables. By default every catalog row of a product counts
        (a product mapped twice counts twice in unit metrics, as the catalog
        says); ``single_category`` keeps only each product's smallest category id."""
        categories = load.read_categories(category_names)
        product_category = load.read_product_category(product_map)
        if single_category:
            product_category = load.single_category_map(product_category)
        transactions = load.read_transactions(receipts)
        items = load.attach_categories(
            load.explode_units(transactions), product_category, categories, broadcast_rows
        )
        return cls(categories, product_category, transactions, items)

    @classmethod
    def from_dir(
        cls,
        spark: SparkSession,
        base_dir: str,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        single_category: bool = False,
    ) -> "BasketData":
        """Build the dataset from the raw Parquet tables under ``base_dir``."""
        return cls.from_raw(
            tables.read_receipts(spark, base_dir),
            tables.read_product_map(spark, base_dir),
            tables.read_category_names(spark, base_dir),
            broadcast_rows,
            single_category,
        )

    def persisted(self) -> "BasketData":
        """Cache transactions and items for jobs that read them many times."""
        return BasketData(
            self.categories,
            self.product_category,
            self.transactions.persist(),
            self.items.persist(),
        )
