"""Hard negatives for contrastive training: rows of another label that are nearly as close
to an anchor as its positives.

Every positive of an anchor allows negatives whose scores lie in a window below its own.
The windows of one anchor overlap, so they aren't searched one by one. Their upper limits
cut the scores into slots that don't overlap; tasks keep the best few rows of each slot,
and a window's answer is merged from its own slot and all lower ones.

All anchors meet all rows, in packed blocks, so that a task multiplies two matrices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import stored
from basketlens.llm.vector_codes import matrix_of, whole_vector

POSITIVES, NEGATIVES = 5, 3
# Lowest and highest score of a negative, in percent of the positive's.
WINDOW = (50, 95)
# Vectors of a block; a task holds some matrices of 512 x 8192 numbers.
ROWS, ANCHORS = 8192, 512

_NOTHING = np.iinfo(np.int64).min


def _packed(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Blocks of up to ``size`` rows (id, label, vector, limits) as binary values. Within
    a block, rows are in ascending order of their ids."""
    names = [f"{prefix}_{name}" for name in ("ids", "labels", "vectors", "limits")]

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                rows.append(part)
                held += part.num_rows
                if held >= size:
                    yield pack(rows)
                    rows, held = [], 0
        if held:
            yield pack(rows)

    def pack(batches):
        table = pa.Table.from_batches(batches).combine_chunks().sort_by("id")
        columns = [table.column(i).combine_chunks() for i in range(4)]
        arrays = [columns[0].to_numpy(), columns[1].to_numpy(), matrix_of(columns[2]), matrix_of(columns[3])]
        return pa.RecordBatch.from_arrays([pa.array([a.astype("<i8").tobytes()], pa.binary()) for a in arrays], names=names)

    return vectors.select("id", "label", "vector", "limits").mapInArrow(run, ", ".join(f"{name} binary" for name in names))


def _percent(score: str, percent: int) -> Column:
    """``percent`` of a whole number, rounded down in whole numbers."""
    return F.expr(f"({score} * {percent} - pmod({score} * {percent}, 100)) div 100")


def _best(keys: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``top`` greatest keys of each row, without empty ones."""
    if keys.shape[1] > top:
        columns = np.argpartition(keys, -top, axis=1)[:, -top:]
    else:
        columns = np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    rows = np.broadcast_to(np.arange(len(keys))[:, None], columns.shape)
    kept = np.take_along_axis(keys, columns, axis=1) != _NOTHING
    return rows[kept], columns[kept]


def _meet(anchors: DataFrame, rows: DataFrame, same_label: bool, top: int) -> DataFrame:
    """The ``top`` best rows of each anchor and slot within every pair of blocks.

    With ``same_label`` there is one slot, for rows of the anchor's label. Otherwise a
    slot reaches from one of the anchor's limits (descending) down to the next, and has
    rows of other labels.
    """

    def run(batches):
        for batch in batches:
            for pair in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                a_ids, a_labels, a_vectors, limits, ids, labels, vectors, _ = (np.frombuffer(data, "<i8") for data in pair)
                a_vectors, vectors = a_vectors.reshape(len(a_ids), -1), vectors.reshape(len(ids), -1)
                # Whole numbers up to 2**53 are exact as floats, which are multiplied faster.
                largest = float(np.abs(a_vectors).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
                exact = np.float64 if largest < 2**53 else np.int64
                scores = (a_vectors.astype(exact) @ vectors.astype(exact).T).astype(np.int64)
                # Greater for higher scores, and for smaller ids of equal scores.
                keys = scores * len(ids) + np.arange(len(ids))[::-1]
                same = a_labels[:, None] == labels
                if same_label:
                    usable = [same & (a_ids[:, None] != ids)]
                else:
                    limits = limits.reshape(len(a_ids), -1)
                    below = [~same & (scores <= limit[:, None]) for limit in limits.T]
                    usable = [own & ~lower for own, lower in zip(below, [*below[1:], np.zeros_like(same)])]
                for slot, allowed in enumerate(usable):
                    row, column = _best(np.where(allowed, keys, _NOTHING), top)
                    columns = a_ids[row], np.full(len(row), slot), ids[column], scores[row, column]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "slot", "id", "score"])

    # A query block against every block of rows; the smaller side is sent to all tasks
    # only if Spark measures it to be small.
    pairs = rows.crossJoin(anchors).select(*anchors.columns, *rows.columns)
    found = pairs.mapInArrow(run, "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives for each of the best ``positives`` of every anchor.

    Scores are inner products of ``floor(scale * x)``, so they are whole numbers; of
    equal scores, the smaller id comes first. For every positive the result has the
    first ``negatives`` rows of another label whose scores lie within ``window`` percent
    of the positive's, numbered ``rank``. All rows are searched for each anchor.

    Rows without an id, a label or a vector, and those whose vector has a component that
    is null or not finite, take no part. Rows that repeat an id count once. Anchors
    without positives, positives without negatives, and empty tables give no rows.
    """
    low, high = window
    usable = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        whole_vector(vector_col, scale).alias("vector"),
        is_anchor.alias("is_anchor"),
    ).dropna(subset=["id", "label", "vector"])
    vectors = stored(usable.dropDuplicates(["id"]), "labelled-vectors")
    no_limits = F.array(F.lit(0).cast("long")).alias("limits")
    rows = stored(_packed(vectors.select("*", no_limits), ROWS, "row"), "row-blocks")
    anchors = vectors.filter("is_anchor").select("id", "label", "vector")

    best = _meet(_packed(anchors.select("*", no_limits), ANCHORS, "anchor"), rows, True, positives)
    positive = stored(
        best.select(
            "anchor_id",
            (F.col("place") - 1).alias("slot"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            _percent("score", high).alias("limit"),
        ),
        "positives",
    )
    by_slot = positive.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("limit"), asc=False).alias("limits"))
    # Anchors with fewer positives repeat their last limit, which adds only empty slots.
    filled = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.get("limits", F.least(i, F.size("limits")) - 1))
    limited = anchors.join(by_slot.select("id", filled.alias("limits")), "id")
    found = _meet(_packed(limited, ANCHORS, "anchor"), rows, False, negatives)

    # At most ``positives * negatives`` rows for each anchor.
    slots = found.groupBy("anchor_id").agg(F.collect_list(F.struct((-F.col("score")).alias("loss"), "id", "slot")).alias("found"))
    within = F.filter(
        "found",
        lambda row: (row["slot"] >= F.col("slot")) & (-row["loss"] * 100 >= F.col("positive_score") * low),
    )
    chosen = positive.join(slots, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(F.array_sort(within), 1, negatives)).alias("place", "negative")
    )
    return chosen.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("negative.id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.loss")).alias("negative_score"),
    )
