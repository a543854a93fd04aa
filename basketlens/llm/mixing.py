"""Mixing document sources to target weights with a Pfair schedule.

A source with weight ``w`` may deliver its ``k``-th block from slot ``floor(k / w)`` on
and must deliver it before slot ``ceil((k + 1) / w)``. Each slot takes the released
block with the earliest deadline. All deadlines are then met, so after any number of
slots every source is less than one block away from its exact share.

The schedule runs over the whole output with exact weights. It is worked out on the
driver, one step for each block, and leaves it in parts of bounded size; documents find
their slot by a join. No step looks at all documents of a source in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.llm.common import ranked, spark_of
from basketlens.session import new_run_dir

SLOTS_AT_ONCE = 1 << 20  # slots held on the driver
_LAST = 1 << 62  # slot of documents whose source has no weight


def _same(left: str, right: str) -> Column:
    """Equal sources, where no source equals no source."""
    return F.expr(f"{left}.source <=> {right}.source")


def damped_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """``(source, weight)``: the size of each source to the power ``power``, which gives
    small sources more than their share. Rows without a source form a source of their own."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def block_order(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """``(source, block)`` of each slot, for sources with positive ``weights`` that have ``blocks`` blocks.

    Time passes without a slot while no block is released, which happens only after a
    source has ended.
    """
    exact = [Fraction(weight) for weight in weights]
    total = sum(exact)
    # Slots for each block, as whole numbers: long schedules don't drift.
    gaps = [(total / weight).as_integer_ratio() for weight in exact]
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    released, time = [], 0
    while waiting or released:
        if not released:
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            _, i, k = heappop(waiting)
            up, down = gaps[i]
            heappush(released, (-(-(k + 1) * up // down), i, k))
        _, i, k = heappop(released)
        yield i, k
        if k + 1 < blocks[i]:
            up, down = gaps[i]
            heappush(waiting, ((k + 1) * up // down, i, k + 1))
        time += 1


def _schedule(spark: SparkSession, order: Iterable[tuple[int, int]]) -> DataFrame:
    """``(i, k, slot)``: the slot of each source's blocks."""
    path = new_run_dir(spark, "mixing-schedule")
    schema = "i bigint, k bigint, slot bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for part in batched(((i, k, slot) for slot, (i, k) in enumerate(order)), SLOTS_AT_ONCE):
        columns = [pa.array(values, pa.int64()) for values in zip(*part, strict=True)]
        spark.createDataFrame(pa.table(columns, names=["i", "k", "slot"])).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = 16,
) -> DataFrame:
    """``(doc_id, source, slot, position)`` for each row of ``docs``, in the order of the mixture.

    Within a source, documents come in an order drawn from a hash of their id, and
    ``block_docs`` of them make a block. ``position`` numbers all documents 0, 1, ... by
    slot. No document is left out: when a source ends, the others keep their shares of
    what follows. Without ``weights``, sources get ``damped_weights``; a source that
    ``weights`` doesn't name comes after all others. Rows without a source are one
    source. Repeated rows and rows without an id are placed like any others.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"))
    weights = damped_weights(rows) if weights is None else weights
    drawn = ranked(rows.withColumn("draw", F.xxhash64("doc_id")), ["source", "draw", "doc_id"], "mixing-order")
    # One short row for each source, with its first place and its number of blocks.
    sizes = drawn.groupBy("source").agg(
        F.min("position").alias("first"), F.ceil(F.count(F.lit(1)) / block_docs).alias("blocks")
    )
    sources = (
        sizes.alias("s")
        .join(weights.filter("weight > 0").alias("w"), _same("s", "w"))
        .select("s.source", "first", "blocks", F.col("weight").cast("double").alias("weight"))
        .orderBy("source")
        .collect()
    )
    schedule = _schedule(spark_of(docs), block_order([r["weight"] for r in sources], [r["blocks"] for r in sources]))
    numbered = spark_of(docs).createDataFrame(
        [(r["source"], r["first"], i) for i, r in enumerate(sources)],
        StructType([drawn.schema["source"], StructField("first", LongType()), StructField("i", LongType())]),
    )
    block = F.floor((F.col("position") - F.col("first")) / block_docs)
    slotted = (
        drawn.alias("d")
        .join(F.broadcast(numbered).alias("n"), _same("d", "n"), "left")
        .select("doc_id", "d.source", "draw", "i", block.alias("k"))
        .join(schedule, ["i", "k"], "left")
        .select("doc_id", "source", "draw", F.coalesce("slot", F.lit(_LAST)).alias("slot"))
    )
    return ranked(slotted, ["slot", "source", "draw", "doc_id"], "mixing").select("doc_id", "source", "slot", "position")
