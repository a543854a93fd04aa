"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are compared by hashing balls around them. When two 64-bit fingerprints
differ in at most ``d`` bits, one of their 32-bit halves differs in at most ``d // 2``.
Every fingerprint emits, for each half, all variants within half that distance
(rounded up); two close fingerprints then meet at a common variant. Fingerprints that
meet are compared bit by bit, so the links are exact.

Equal fingerprints are one node from the start, so copies cost nothing here. Where
many different fingerprints meet at one variant, the task links them as a tree
instead of listing all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_rows, stored
from basketlens.llm.components import connected_components

_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, _HASHES_AT_ONCE):
        stop = min(last, start + _HASHES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), seed) for i in range(start, stop)], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` for each row; ``fp`` is the fingerprint as a signed long."""

    def rows(tuples):
        for doc_id, text in tuples:
            yield doc_id, _signed(fingerprint(text, shingle_words))

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), rows, f"doc_id {kind}, fp bigint")


def _tree(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of ``values`` (unsigned) that can reach each other in steps of at
    most ``max_bits``. Each value is compared only with those that nothing has reached yet."""
    links, left = [], values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ (at := queue.pop())) <= max_bits
            reached, left = left[near], left[~near]
            links += [(int(at), int(x)) for x in reached]
            queue += list(reached)
    return links


def _links(batches, max_bits: int):
    """Links between fingerprints that share a variant; rows come sorted by variant."""

    def linked(keys, values):
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        two = starts[sizes == 2]
        near = np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits
        a, b = [values[two][near]], [values[two + 1][near]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            if links := _tree(values[start : start + size], max_bits):
                x, y = np.array(links, np.uint64).T
                a.append(x)
                b.append(y)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.r_[keys, batch.column(0).to_numpy()]
        values = np.r_[values, batch.column(1).to_numpy().view(np.uint64)]
        if len(keys) and (cut := int(np.searchsorted(keys, keys[-1]))):  # the last variant may go on
            yield linked(keys[:cut], values[:cut])
            keys, values = keys[cut:], values[cut:]
    if len(keys):
        yield linked(keys, values)


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fp`` within ``max_bits``."""
    radius = (max_bits // 2 + 1) // 2
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]
    low = (1 << 32) - 1
    halves = F.array(F.col("fp").bitwiseAND(low), F.shiftrightunsigned("fp", 32))
    tagged = F.flatten(
        F.transform(
            halves,
            lambda half, i: F.transform(
                F.array(*[F.lit(mask).cast("long") for mask in masks]),
                lambda mask: half.bitwiseXOR(mask) + F.shiftleft(i.cast("long"), 32),
            ),
        )
    )
    variants = distinct.select(F.explode(tagged).alias("variant"), "fp")
    return (
        variants.repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have fingerprint 0 and
    are linked like any others. A row without an id belongs to its group but never
    names it; a group of such rows only has a null ``component_id``. Repeated rows
    come back repeated. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    members = connected_components(close_fingerprints(nodes.select("fp"), max_bits)).select(
        F.col("node").alias("fp"), "root"
    )
    roots = nodes.join(members, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = roots.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
