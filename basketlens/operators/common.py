"""Relational building blocks reused by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import stored

# Broadcast a join side only when it holds at most this many rows. Above it the
# join falls back to a shuffle join, and adaptive execution may still convert it
# at run time from measured sizes.
DEFAULT_BROADCAST_ROWS = 2_000_000

UNCATEGORIZED = "Sin categoría"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only after counting that it is small.

    The count reads at most ``max_rows + 1`` rows, so the check itself stays cheap
    even when the table turns out to be large.
    """
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def top_n(df: DataFrame, n: int, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """First ``n`` rows by ``order`` (per partition key if given), numbered ``rank``.

    ``row_number`` with a ``rank <= n`` filter is planned as a window group limit:
    each task keeps only its local top ``n`` before the exchange.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def attach_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df``.

    ``single_row`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded whatever the input size.
    """
    return df.join(F.broadcast(single_row), how="inner")


def keep_if_any(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` when ``other`` has at least one row, otherwise no rows."""
    return df.join(F.broadcast(other.select().limit(1)), how="left_semi")


def basket_key() -> list[str]:
    """Columns identifying a transaction as produced by the loader.

    Grouping by these instead of the derived uid lets Spark reuse the hash
    partitioning of the deduplication step, so basket-level aggregates of the
    exploded items need no second shuffle.
    """
    return ["source_file", "transaction_id"]


def per_basket(items: DataFrame, *columns: str) -> DataFrame:
    """``units`` of each combination of ``columns`` within one basket.

    The grouping reuses the partitioning of the loader, so counting baskets
    afterwards is a plain count that is combined before its exchange, where a
    distinct count would shuffle every basket id.
    """
    return items.groupBy(*basket_key(), *columns).agg(F.count(F.lit(1)).alias("units"))


def global_rank(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in ascending order of a unique ``key`` without
    gathering them in one task.

    Rows are range-partitioned and sorted on the key, so partition ``i`` holds
    keys below those of partition ``i + 1``. Each row's position within its
    partition comes from ``monotonically_increasing_id`` (partition index in
    the upper bits, row index in the lower 33 bits); a partition's offset is
    the number of rows in the partitions before it, from a per-partition count
    that has one row per partition.
    """
    placed = df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = stored(placed, "ranked").withColumn("_part", F.shiftright(F.col("_row_id"), 33))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), 33)
    return ordered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + local + 1).cast("int").alias(rank_col)
    )
