"""Benchmark passages in a corpus, found by greedy string tiling.

Seeds are hashes of ``min_words`` words in a row. Documents and benchmark items that
share seeds are found by joins, and each pair is tiled: the longest common word sequence
is marked as a tile in both, then the next longest among the words still free, until none
of ``min_words`` is left. Tiles may come in any order, so a passage whose sentences were
moved is still covered. An item counts as leaked when tiles cover enough of its words.

Both sides are tables throughout. A bit array of fixed size tells tasks which seeds the
benchmark may hold, so that documents give few others to the joins. An item that is
covered enough shares a least number of its seeds, so as many as can be missed are left
out of the search for pairs, the most frequent first: phrases that many documents and
items have in common don't bring them together.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import ceil

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import ascii_words, map_rows, stored

SIEVE_BITS = 1 << 25  # 4 MB, whatever the size of the benchmark
# Pairs of equal seeds that a task holds at a time.
PAIRS_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every ``length`` word hashes in a row, each made from the one before."""
    if len(words) < length:
        return np.empty(0, np.int64)
    up = np.multiply.accumulate(np.full(len(words), _BASE, np.uint64))
    down = np.multiply.accumulate(np.full(len(words), pow(int(_BASE), -1, 1 << 64), np.uint64))
    sums = np.r_[np.uint64(0), np.cumsum(words * up)]
    hashes = (sums[length:] - sums[:-length]) * down[: len(words) - length + 1] + np.uint64(length)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


def _word_hashes(text: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in ascii_words(text)], np.uint64)


def common_runs(text: dict[int, int], item: list[int]) -> list[tuple[int, int, int]]:
    """``(start in text, start in item, seeds)`` for each longest run of equal seeds.

    ``text`` gives the seeds at offsets of the text, ``item`` those at all offsets of the item.
    """
    own = np.array(item, np.int64)
    order = np.argsort(own, kind="stable")
    at = np.array(sorted(text), np.int64)
    seeds = np.array([text[i] for i in at.tolist()], np.int64)
    low, high = (np.searchsorted(own[order], seeds, side) for side in ("left", "right"))
    # Seeds by offset, with room on both sides.
    dense, known = np.zeros(at[-1] + 3, np.int64), np.zeros(at[-1] + 3, bool)
    dense[at + 1], known[at + 1] = seeds, True
    own_known = np.r_[False, np.ones(len(own), bool), False]
    own = np.r_[0, own, 0]

    begins, ends = [], []
    step = max(1, PAIRS_AT_ONCE // len(item))
    for start in range(0, len(at), step):
        part = slice(start, start + step)
        counts = high[part] - low[part]
        i = np.repeat(at[part], counts)
        j = order[np.arange(counts.sum()) + np.repeat(low[part] - np.cumsum(counts) + counts, counts)]
        for found, a, b in ((begins, i, j), (ends, i + 2, j + 2)):
            goes_on = known[a] & own_known[b] & (dense[a] == own[b])
            found.append(np.stack([i - j, i], axis=1)[~goes_on])
    # Along each diagonal, the n-th run begins at the n-th begin and stops at the n-th end.
    (shift, first), (_, last) = (x[np.lexsort((x[:, 1], x[:, 0]))].T for x in map(np.concatenate, (begins, ends)))
    return list(zip(first.tolist(), (first - shift).tolist(), (last - first + 1).tolist(), strict=True))


def tiles(text: dict[int, int], item: list[int], seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of an item with word sequences of a text, both given by their seeds.

    Returns ``(start in text, start in item, words)``, longest tiles first, none
    overlapping. Among equally long ones, the first in the text and then in the item counts.
    """
    waiting = [(-(n + seed_words - 1), i, j) for i, j, n in common_runs(text, item)]
    heapify(waiting)
    free_item = np.ones(len(item) + seed_words - 1, bool)
    free_text = np.ones(max(text) + seed_words, bool)
    found, room = [], True
    while waiting and room:
        n, i, j = heappop(waiting)
        free = free_text[i : i - n] & free_item[j : j - n]
        if free.all():
            found.append((i, j, -n))
            free_text[i : i - n] = free_item[j : j - n] = False
            room = any(b - a >= seed_words for a, b in _stretches(free_item))
        else:
            for a, b in _stretches(free):
                if b - a >= seed_words:
                    heappush(waiting, (a - b, i + a, j + a))
    return found


def _stretches(free: np.ndarray) -> list[tuple[int, int]]:
    """``[start, end)`` of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _item_seeds(benchmark: DataFrame, item_col: str, text_col: str, min_words: int, min_coverage: float) -> DataFrame:
    """``(item, item_id, n_words, spare, seeds)``; an item with enough coverage shares all
    its seeds but at most ``spare``."""

    def rows(tuples):
        for item_id, text in tuples:
            if len(words := _word_hashes(text)):
                # An item shorter than a seed is its own seed.
                length = min(min_words, len(words))
                seeds = running_hashes(words, length)
                # A tile has at least one seed for every ``length`` of its words.
                shared = max(1, ceil(ceil(min_coverage * len(words) - 1e-9) / length))
                yield item_id, len(words), shared - 1, seeds

    kind = benchmark.schema[item_col].dataType.simpleString()
    made = map_rows(
        benchmark.filter(F.col(text_col).isNotNull()).select(item_col, text_col),
        rows,
        f"item_id {kind}, n_words int, spare int, seeds array<bigint>",
    )
    return stored(made.withColumn("item", F.monotonically_increasing_id()), "benchmark-seeds")


def _sieve(items: DataFrame) -> np.ndarray:
    """Bit array of the benchmark's seeds, by their last bits."""
    slot = F.col("seed").bitwiseAND(SIEVE_BITS - 1)
    words = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(seed & 63 as int))")).alias("bits"))
        .toArrow()
    )
    sieve = np.zeros(SIEVE_BITS >> 6, np.int64)
    sieve[words["at"].to_numpy()] = words["bits"].to_numpy()
    return sieve


def _text_seeds(docs: DataFrame, id_col: str, text_col: str, lengths: list[int], sieve: np.ndarray) -> DataFrame:
    """``(doc, doc_id, hits)``: the seeds of each text that the benchmark may hold, too."""

    def rows(tuples):
        for doc_id, text in tuples:
            words, hits = _word_hashes(text), []
            for length in lengths:
                seeds = running_hashes(words, length)
                slots = seeds & (SIEVE_BITS - 1)
                known = np.flatnonzero((sieve[slots >> 6] >> (slots & 63)) & 1)
                hits += [{"at": i, "seed": s} for i, s in zip(known.tolist(), seeds[known].tolist(), strict=True)]
            if hits:
                yield doc_id, hits

    kind = docs.schema[id_col].dataType.simpleString()
    made = map_rows(
        docs.filter(F.col(text_col).isNotNull()).select(id_col, text_col),
        rows,
        f"doc_id {kind}, hits array<struct<at: int, seed: bigint>>",
    )
    return stored(made.withColumn("doc", F.monotonically_increasing_id()), "text-seeds")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 5,
    min_coverage: float = 0.6,
) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for each benchmark item found in a document.

    ``coverage`` is the share of the item's words that tiles cover, ``min_coverage`` or
    more; ``tiles`` gives their places in words. Words are letters, digits and non-ASCII
    characters, with A-Z in lower case. An item of fewer than ``min_words`` words must
    occur whole. Null and empty texts and items match nothing. Items or documents that
    occur twice are reported twice. Other columns are ignored.
    """
    items = _item_seeds(benchmark, item_col, item_text_col, min_words, min_coverage)
    lengths = [row[0] for row in items.select(F.least("n_words", F.lit(min_words))).distinct().collect()]
    texts = _text_seeds(docs, id_col, text_col, lengths, _sieve(items))

    in_texts = texts.select("doc", F.explode("hits").alias("hit")).select("doc", "hit.*")
    in_items = items.select("item", "spare", F.explode("seeds").alias("seed"))
    frequency = in_texts.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    frequent_first = Window.partitionBy("item").orderBy(F.desc("n"), "seed")
    searched = (
        in_items.join(frequency, "seed", "left")
        .withColumn("nth", F.row_number().over(frequent_first))
        .filter("nth > spare AND n IS NOT NULL")
        .select("item", "seed")
        .distinct()
    )
    pairs = searched.join(in_texts.select("doc", "seed"), "seed").select("doc", "item").distinct()
    shared = (
        pairs.join(in_items.select("item", "seed").distinct(), "item")
        .join(in_texts, ["doc", "seed"])
        .groupBy("doc", "item")
        .agg(F.collect_list(F.struct("at", "seed")).alias("hits"))
    )
    compared = (
        shared.join(items, "item")
        .join(texts.select("doc", "doc_id"), "doc")
        .select("doc_id", "item_id", "n_words", "seeds", "hits")
    )

    def rows(tuples):
        for doc_id, item_id, n_words, seeds, hits in tuples:
            found = tiles({hit["at"]: hit["seed"] for hit in hits}, seeds, n_words - len(seeds) + 1)
            coverage = sum(n for *_, n in found) / n_words
            if coverage >= min_coverage:
                yield doc_id, item_id, coverage, [{"start": i, "item_start": j, "words": n} for i, j, n in found]

    doc_kind, item_kind = (compared.schema[c].dataType.simpleString() for c in ("doc_id", "item_id"))
    return map_rows(
        compared,
        rows,
        f"doc_id {doc_kind}, item_id {item_kind}, coverage double,"
        " tiles array<struct<start: int, item_start: int, words: int>>",
    )
