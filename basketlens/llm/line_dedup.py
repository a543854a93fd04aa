"""Removal of repeated runs of lines, found by winnowing.

A run counts from a number of lines or from a number of words, whichever comes first.

Each document is a sequence of line hashes. Of every ``run_lines`` neighbouring lines
the smallest hash is selected as a fingerprint, so any run of that length that occurs
twice has the same fingerprint at the same place in both copies. Documents exchange
their fingerprints only. Where one occurs again, the match is extended to both sides,
to every run of lines that the fingerprint stands for. Runs of fewer lines with enough
words are fingerprints of their own. Of equal runs the first one in
the order of document id and line stays; the later ones are deleted.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, stored


def _run_hashes(lines: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring lines."""
    views = np.lib.stride_tricks.sliding_window_view(lines, size)
    whole = np.zeros(len(views), np.uint64)
    for k in range(size):
        whole = (whole ^ (whole >> np.uint64(29)) ^ views[:, k]) * np.uint64(0xD6E8FEB86659FD93)
    return whole.view(np.int64)


def winnowed(lines: np.ndarray, run_lines: int) -> list[tuple[int, int, np.ndarray]]:
    """``(fingerprint, line, runs)``: the smallest hash of neighbouring runs of
    ``run_lines`` lines, where the first of these runs starts, and a hash of each run."""
    smallest = np.lib.stride_tricks.sliding_window_view(lines, run_lines).min(axis=1)
    starts = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    marks = smallest[starts].view(np.int64).tolist()
    return list(zip(marks, starts.tolist(), np.split(_run_hashes(lines, run_lines), starts[1:]), strict=True))


def wordy_runs(lines: np.ndarray, words: np.ndarray, run_lines: int, run_words: int) -> list[tuple[int, int, int]]:
    """``(hash, line, size)`` of runs of fewer than ``run_lines`` lines with ``run_words`` words or more.

    A run is left out if it stays wordy without its first line and without its last
    one: these two shorter runs then cover it.
    """
    found = []
    before = np.r_[0, np.cumsum(words)]
    shorter = np.zeros(len(lines) + 1, bool)
    for size in range(1, min(run_lines - 1, len(lines)) + 1):
        wordy = before[size:] - before[:-size] >= run_words
        starts = np.flatnonzero(wordy & ~(shorter[:-1] & shorter[1:]))
        if len(starts):
            found += zip(_run_hashes(lines, size)[starts].tolist(), starts.tolist(), [size] * len(starts), strict=True)
        shorter = wordy
    return found


def _lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the number of words of each line."""
    lines = text.encode("utf-8", "replace").split(b"\n")
    return np.array([xxhash.xxh64_intdigest(x) for x in lines], np.uint64), np.array([len(x.split()) for x in lines])


def dedupe_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_lines: int = 3, run_words: int = 50
) -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)`` for each row of ``docs``.

    A line is removed if it lies in a run of at least ``run_lines`` lines or ``run_words``
    words that also occurs earlier: in a document with a smaller id or further up in the
    same one. Lines end at line feeds and are compared whole; white space separates words.
    Texts with fewer lines and words stay as they are; a null text stays null and has no
    lines. Rows equal in id and text count as one
    document and are treated alike. Rows without an id come first. Other columns are
    ignored.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = keyed.schema["doc_id"].dataType.simpleString()

    def rows(tuples):
        for doc_id, key, text in tuples:
            hashes, words = _lines(text)
            if len(hashes) >= run_lines:
                for mark, line, runs in winnowed(hashes, run_lines):
                    yield doc_id, key, mark, line, run_lines, runs
            for run, line, size in wordy_runs(hashes, words, run_lines, run_words):
                yield doc_id, key, run, line, size, [run]

    key = F.xxhash64("doc_id", "text")
    fingerprints = map_rows(
        keyed.filter("text IS NOT NULL").select("doc_id", key.alias("key"), "text"),
        rows,
        f"doc_id {kind}, key bigint, mark bigint, line int, size int, runs array<bigint>",
    )
    # A common run may be in a third of all documents. Counts and minima are combined before
    # they are exchanged, and skewed joins can be split, so no task has to hold such a run.
    again = F.size("runs") > F.size(F.array_distinct("runs"))
    marks = fingerprints.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.bool_or(again).alias("again"))
    places = stored(
        fingerprints.join(marks.filter("n > 1 OR again").select("mark"), "mark", "left_semi")
        .select("doc_id", "key", "line", "size", F.posexplode("runs").alias("next", "run"))
        .select("run", "size", F.struct("doc_id", "key", (F.col("line") + F.col("next")).alias("line")).alias("place")),
        "repeated-lines",
    )
    firsts = places.groupBy("run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    later = (
        places.join(firsts.filter("n > 1").select("run", "first"), "run")
        .filter(~F.col("place").eqNullSafe(F.col("first")))
        .groupBy("place.key")
        .agg(F.collect_set(F.struct("place.line", "size")).alias("runs"))
    )
    return _without(keyed.withColumn("key", key), later, kind)


def _without(keyed: DataFrame, later: DataFrame, kind: str) -> DataFrame:
    def rows(tuples):
        for doc_id, text, runs in tuples:
            lines = [] if text is None else text.split("\n")
            gone = {run["line"] + k for run in runs or [] for k in range(run["size"])}
            if gone:
                text = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            yield doc_id, len(lines), len(gone), text

    return map_rows(
        keyed.join(later, "key", "left").select("doc_id", "text", "runs"),
        rows,
        f"doc_id {kind}, n_lines bigint, n_removed bigint, text string",
    )
