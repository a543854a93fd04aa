"""Removal of long byte strings that occur more than once in a corpus.

A string counts as repeated if it is ``length`` bytes long and also starts anywhere
else, in the same document or another. The search refines
buckets the way suffix sorting with bucket pointers does, without ever sorting all
suffixes:

1. Every offset falls into a bucket by its first ``length / 4`` bytes. A string of
   ``length`` bytes is represented by the smallest bucket that starts within it.
   Equal strings have equal representatives, and neighbouring strings mostly share
   one, so a document turns into few runs of offsets. Only buckets that occur again
   go on.
2. Runs whose whole text occurs again are settled at once; one copy stands for all.
3. The rest is refined in two rounds, each for what the one before leaves: first by the
   text that strings at nearly the same distance from the bucket have in common, then
   by the bucket identifiers of later offsets. There two neighbouring buckets give the
   bucket of twice the length, and these are used again for the full length. Offsets
   that still share a bucket start equal strings.

Bucket identifiers are 64-bit hashes of the bucket's bytes, so all documents agree on
them without a common table.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, stored

# Offsets of a long text that are handled at a time.
SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15


@cache
def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes; powers of an odd number and of its inverse, modulo 2^64."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
    up, down = np.full(length, _BASE, np.uint64), np.full(length, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _joined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of double length from those at an offset and at a later one."""
    return _mix(first * np.uint64(0xD6E8FEB86659FD93) + later)


class _Offsets:
    """Bucket identifiers of the offsets of one stretch of bytes."""

    def __init__(self, data: bytes, length: int):
        self.length, self.gram = length, length // 4
        values, self.up, self.down = _tables(SEGMENT + length + 1)
        octets = np.frombuffer(data, np.uint8)
        self.sums = np.zeros(len(octets) + 1, np.uint64)
        np.cumsum(values[octets] * self.up[: len(octets)], out=self.sums[1:])
        n = len(octets) - self.gram + 1
        self.buckets = _mix((self.sums[self.gram :] - self.sums[:n]) * self.down[:n])

    def representatives(self) -> np.ndarray:
        """For each string of ``length`` bytes, the smallest bucket that starts within it."""
        width = self.length - self.gram + 1
        n = len(self.buckets) - width + 1
        padded = np.full(-(-len(self.buckets) // width) * width, 2**64 - 1, np.uint64)
        padded[: len(self.buckets)] = self.buckets
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Identifiers of whole stretches of text."""
        return _joined(_mix((self.sums[ends] - self.sums[starts]) * self.down[starts]), (ends - starts).astype(np.uint64))

    def refined(self) -> np.ndarray:
        """Bucket identifiers for the full length, from two rounds of refinement."""
        half = _joined(self.buckets[: -self.gram], self.buckets[self.gram :])
        return _joined(half[: -2 * self.gram], half[2 * self.gram :])


def _segments(data: bytes, length: int):
    """Stretches of at most ``SEGMENT`` offsets, and where they start."""
    for start in range(0, len(data) - length + 1, SEGMENT):
        yield start, _Offsets(data[start : start + SEGMENT + length - 1], length)


def _runs(data: bytes, length: int):
    """``(bucket, whole, start, count, copies)`` for runs of offsets with one representative.

    A run ends where its representative does, so equal strings lie at the same distance
    from it. Text that repeats itself gives equal runs in a row, which count as copies.
    """
    for begin, offsets in _segments(data, length):
        found = offsets.representatives()
        passed = offsets.buckets[: len(found) - 1] == found[:-1]
        starts = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | passed])
        counts = np.diff(np.r_[starts, len(found)])
        whole = offsets.texts(starts, starts + counts + length - 1)
        first = np.flatnonzero(np.r_[True, (found[starts[1:]] != found[starts[:-1]]) | (whole[1:] != whole[:-1])])
        copies = np.diff(np.r_[first, len(starts)])
        starts = starts[first]
        yield found[starts].view(np.int64), whole[first].view(np.int64), starts + begin, counts[first], copies


def _shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """``(key, runs)``: the runs of each document whose bucket occurs again.

    A run is ``settled`` if its whole text occurs again. It is ``shown`` if it stands for
    its text where other runs of the bucket are unsettled. Buckets are counted with
    partial aggregates and joined back, so that a passage that many documents share
    doesn't meet in one task.
    """

    def rows(tuples):
        for key, text in tuples:
            for found in _runs(text.encode("utf-8", "replace"), length):
                yield key, *found

    runs = stored(
        map_rows(
            docs.filter(F.octet_length("text") >= length).select("key", "text"),
            rows,
            "key bigint, bucket array<bigint>, whole array<bigint>, start array<int>, count array<int>, copies array<int>",
        ),
        "text-runs",
    )
    runs = runs.select("key", F.explode(F.arrays_zip(*runs.columns[1:])).alias("run")).select("key", "run.*")
    repeated = (
        runs.groupBy("bucket")
        .agg(F.sum("copies").alias("n"), (F.min("whole") != F.max("whole")).alias("varied"))
        .filter("n > 1")
        .select("bucket", "varied")
    )
    kept = stored(runs.join(repeated, "bucket"), "shared-runs")
    same = kept.groupBy("bucket", "whole").agg(
        F.sum("copies").alias("n_same"), F.min(F.struct("key", "start")).alias("first"), F.first("varied").alias("varied")
    )
    asked = same.filter("varied AND n_same = 1").select("bucket").distinct().withColumn("asked", F.lit(True))
    known = same.join(asked, "bucket", "left").select("bucket", "whole", "n_same", "first", "asked")
    return (
        kept.join(known, ["bucket", "whole"])
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct(
                    "bucket",
                    "start",
                    "count",
                    "copies",
                    (F.col("n_same") > 1).alias("settled"),
                    (F.col("asked").isNotNull() & (F.col("first") == F.struct("key", "start"))).alias("shown"),
                )
            ).alias("runs")
        )
    )


def _repeated_offsets(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Documents that may hold repeated strings, with their runs; and the offsets of
    strings in unsettled runs that start elsewhere, too."""
    # Short row numbers take less room in the exchange of offsets than the keys.
    held = stored(
        docs.select("key", "text")
        .join(_shared_runs(docs, length), "key")
        .withColumn("row", F.monotonically_increasing_id()),
        "repeated-text",
    )

    near = max(1, length // 16)

    def refine(tuples):
        for row, text, found in tuples:
            shown = [run for run in found if run["shown"]]
            if not shown:
                continue
            for begin, offsets in _segments(text.encode("utf-8", "replace"), length):
                refined = offsets.refined().view(np.int64)
                for run in shown:
                    if not begin <= run["start"] < begin + SEGMENT:
                        continue
                    first = run["start"] - begin
                    stop = first + run["count"]
                    ahead = offsets.buckets[first : first + length].view(np.int64)
                    place = first + int(np.argmax(ahead == run["bucket"]))
                    # Strings whose distance from the bucket is nearly the same have this text in common.
                    group = (place - np.arange(first, stop)) // near
                    starts = first + np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                    core = place - near * group[starts - first]
                    common = offsets.texts(core, core + length - near + 1).view(np.int64)
                    ends = np.r_[starts[1:], stop]
                    for start, end, value in zip(*(x.tolist() for x in (starts, ends, common)), strict=True):
                        # Offsets of settled runs are there to be met; their own place isn't needed.
                        own = (None, None) if run["settled"] else (row, start + begin)
                        yield *own, run["bucket"], value, refined[start:end]

    groups = stored(
        map_rows(
            held.select("row", "text", "runs"),
            refine,
            "row bigint, start int, bucket bigint, common bigint, refined array<bigint>",
        ),
        "string-groups",
    )
    likely = stored(_occurring_again(groups, ["bucket", "common"]), "likely-strings")
    offsets = likely.select("row", "start", "bucket", F.posexplode("refined").alias("place", "refined"))
    # Equal strings agree in both identifiers, 128 bits in all.
    again = _occurring_again(offsets, ["bucket", "refined"]).filter("row IS NOT NULL")
    return held, again.select("row", (F.col("start") + F.col("place")).alias("offset"))


def _occurring_again(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose ``key`` occurs more than once, counted without meeting in one task."""
    return rows.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key), key)


def covered_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal spans covered by the intervals ``[start, end)``."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] > ends[:-1])
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), ends[np.r_[cut, len(ends) - 1]].tolist(), strict=True))


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, spans, kept_sha256)`` for each row of ``docs``.

    ``spans`` lists the ``[start, end)`` byte ranges to remove: all bytes covered by a
    repeated string of ``length`` bytes (a multiple of 4), judged on the texts as they
    are. All copies go, the first one too. ``kept_sha256`` is the hash of what is left.
    Null texts count as empty; texts shorter than ``length`` stay whole. Repeated rows
    are copies of each other and come back repeated. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    held, again = _repeated_offsets(keyed, length)
    offsets = again.groupBy("row").agg(F.collect_list("offset").alias("offsets"))

    def rows(tuples):
        for key, text, runs, found in tuples:
            data = text.encode("utf-8", "replace")
            settled = [run for run in runs if run["settled"]]
            starts = np.array([run["start"] for run in settled] + (found or []), np.int64)
            extra = np.array([run["count"] * run["copies"] - 1 for run in settled] + [0] * len(found or []), np.int64)
            if spans := covered_spans(starts, starts + extra + length):
                kept, at = hashlib.sha256(), 0
                for start, end in spans:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                yield key, [{"start": a, "end": b} for a, b in spans], kept.hexdigest()

    cut = map_rows(
        held.join(offsets, "row", "left").select("key", "text", "runs", "offsets"),
        rows,
        "key bigint, spans array<struct<start: bigint, end: bigint>>, sha string",
    )
    # Rows equal in id and text share a key and a result.
    cut = cut.dropDuplicates(["key"])
    whole = keyed.select(
        "doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("all_sha")
    )
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return whole.join(cut, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
        F.coalesce("sha", "all_sha").alias("kept_sha256"),
    )
