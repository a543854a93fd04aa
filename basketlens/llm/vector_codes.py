"""Compressed vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found with a geometric near-neighbour access tree over the entries
of a part. All arithmetic on vectors is on whole numbers, so results are the same
however the rows are partitioned.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Split points of a node of the tree, and entries that are compared one by one.
SPLITS, LEAF = 4, 4
# Relative error allowed for in distances, which are square roots of whole numbers.
_ROUNDING = 1e-12


class EntryTree:
    """Finds the nearest of a few entries for many points at once.

    Every node has split points, and each other entry belongs to the nearest of them.
    For each pair of split points the node knows the range of distances from the one to
    the entries of the other. A point's distance to a split point then tells how near
    the entries of a subtree can be at least; a subtree is skipped for a point only if
    that is strictly farther than the nearest entry so far. Distances are rounded to the
    safe side, and whole numbers decide in the end, ties for the lower index.
    """

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        if len(members) <= LEAF:
            self.splits, self.subtrees = members, []
            return
        between = _squares(entries[members], entries[members])
        chosen = [0]
        while len(chosen) < SPLITS:  # the entry farthest from all split points so far
            chosen.append(int(between[:, chosen].min(axis=1).argmax()))
            if chosen[-1] in chosen[:-1]:  # only copies are left
                chosen.pop()
                break
        self.splits = members[chosen]
        owner = between[:, chosen].argmin(axis=1)
        self.subtrees = []
        for split in range(len(chosen)):
            of_split = np.setdiff1d(np.nonzero(owner == split)[0], chosen)
            if len(of_split):
                away = np.sqrt(between[np.ix_(chosen, of_split)].astype(float))
                low, high = away.min(axis=1) * (1 - _ROUNDING), away.max(axis=1) * (1 + _ROUNDING)
                self.subtrees.append((low, high, EntryTree(entries, members[of_split])))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of each row of ``points``."""
        index = np.full(len(points), len(self.entries))
        square = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), index, square)
        return index, square

    def _search(self, points: np.ndarray, rows: np.ndarray, index: np.ndarray, square: np.ndarray) -> None:
        found = _squares(points[rows], self.entries[self.splits])
        for column, entry in enumerate(self.splits):
            new = found[:, column]
            nearer = (new < square[rows]) | ((new == square[rows]) & (entry < index[rows]))
            index[rows[nearer]], square[rows[nearer]] = entry, new[nearer]
        away = np.sqrt(found.astype(float))
        for low, high, tree in self.subtrees:
            reach = np.sqrt(square[rows].astype(float)) * (1 + _ROUNDING)
            least = np.maximum(away * (1 - _ROUNDING) - high, low - away * (1 + _ROUNDING)).max(axis=1)
            kept = rows[least <= reach]
            if len(kept):
                tree._search(points, kept, index, square)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, in whole numbers."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def whole_vector(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` for every component; null for vectors that are null or have a
    component that is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def matrix_of(column) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components have no {parts} equal parts")
    return np.split(vectors, parts, axis=1)


def fit_codebooks(
    vectors: DataFrame, id_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[np.ndarray]:
    """Codebooks for each part of the whole vectors in the column ``vector``.

    They start as the parts of the vectors with the smallest ids. In every round each
    entry moves to the mean (rounded down) of all vectors nearest to it. Only the sums
    of each entry leave the tasks.
    """
    first = vectors.orderBy(id_col).limit(entries).select("vector").collect()
    if not first:
        return []
    books = _parts(np.array([row["vector"] for row in first], np.int64), parts)

    for _ in range(rounds):
        trees = [EntryTree(book) for book in books]

        def sums(batches, trees=trees):
            width = trees[0].entries.shape[1]
            total = np.zeros((parts, len(trees[0].entries), width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, points in enumerate(_parts(matrix_of(batch.column(0)), parts)):
                        index, _ = trees[part].nearest(points)
                        np.add.at(total[part], index, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            part, entry, place = (axis.ravel() for axis in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (part, entry, place, total.ravel())], ["part", "entry", "place", "total"])

        added = vectors.select("vector").mapInArrow(sums, "part long, entry long, place long, total long")
        # As many rows as the codebooks have numbers, whatever the number of vectors.
        rows = added.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((parts, len(books[0]), books[0].shape[1] + 1), np.int64)
        for row in rows:
            total[row["part"], row["entry"], row["place"]] = row["total"]
        counts = total[..., -1:]
        means = total[..., :-1] // np.maximum(counts, 1)
        books = [np.where(counts[part] > 0, means[part], book) for part, book in enumerate(books)]
    return books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    numbers = np.concatenate([book.ravel() for book in books]) if books else []
    return hashlib.sha256(",".join(str(int(n)) for n in numbers).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each vector with its ``code`` (two hexadecimal digits for each
    part) and ``error`` (squared distance to the entries that the code stands for)."""
    trees = [EntryTree(book) for book in books]
    schema = ", ".join(f"{name} {vectors.schema[name].dataType.simpleString()}" for name in keep)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [tree.nearest(part) for tree, part in zip(trees, _parts(matrix_of(batch.column(len(keep))), len(trees)), strict=True)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(square for _, square in found), pa.int64()),
                ],
                names=[*keep, "code", "error"],
            )

    return vectors.select(*keep, "vector").mapInArrow(run, f"{schema}, code string, error long")


def compress_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 4096,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Fit codebooks to all vectors of ``table`` and encode every one.

    Returns id, ``code``, ``error``, ``label_error`` (the errors of all vectors with the
    same label added up; vectors without a label count together) and
    ``codebooks_sha256``. Vectors that are null, or have a component that is null or not
    finite, are left out. With fewer vectors than entries, codebooks are shorter. All
    vectors must have one length, which the number of parts divides. Repeated rows are
    encoded as often as they occur; an empty table gives no rows. ``entries`` is 256 at most.
    """
    whole = table.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole_vector(vector_col, scale).alias("vector")
    )
    vectors = stored(whole.filter("vector IS NOT NULL"), "whole-vectors")
    books = fit_codebooks(vectors, "id", parts, entries, rounds)
    if not books:
        kind = table.schema[id_col].dataType.simpleString()
        return table.sparkSession.createDataFrame(
            [], f"{id_col} {kind}, code string, error long, label_error long, codebooks_sha256 string"
        )
    coded = stored(encode_vectors(vectors, books, ["id", "label"]), "vector-codes")
    # One row for each label; the join is left to Spark, which measures that side.
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )
