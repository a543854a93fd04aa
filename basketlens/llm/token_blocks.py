"""Tokenised corpora as compressed, checksummed token-id files.

Documents are sorted, encoded and written as a Parquet table of chunks. A chunk holds
whole documents: their ids and lengths, and all their token ids as one binary value in
the format of ``range_coder``. ``part`` and ``first`` (token ids before the chunk in its
part) order the chunks, so the stream of ids can be read in order from many tasks.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from basketlens.llm.common import map_rows, spark_of
from basketlens.llm.range_coder import BLOCK, decode_ids, encode_ids, recover_ids
from basketlens.session import new_run_dir

# A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1 << 20

# A word with the white space before it, by the characters that Unicode calls White_Space.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_KNOWN_PIECES = 400_000


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering the ids of pieces that it has met lately.

    Byte-level tokenizers never join a character with white space that follows it, so
    texts can be cut there, and the library needs to see each piece only once. Texts
    that hold one of the tokenizer's special strings, and all texts of other
    tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        split = config.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self.special = [token["content"] for token in config.get("added_tokens") or []]
        # Byte-level tokens have one character for each of their bytes.
        vocabulary = self.tokenizer.get_vocab() if self.by_piece else {}
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(x.ids)}I", *x.ids) for x in found]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece. They are encoded as one text, which is much quicker, and its ids
        are dealt out by their bytes."""
        text = "".join(pieces)
        if any(token in text for token in self.special):
            return self._whole(pieces)  # joining has made a special string that no piece holds
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(list(map(len, pieces if text.isascii() else map(str.encode, pieces))))
        token_ends = np.cumsum(self.token_bytes[ids])
        cuts = np.searchsorted(token_ends, ends)
        if not len(ids) or token_ends[-1] != ends[-1] or (token_ends[cuts] != ends).any():
            return self._whole(pieces)  # a character that the tokenizer leaves out or can't tell
        data, cuts = ids.tobytes(), (4 * cuts + 4).tolist()
        return [data[start:end] for start, end in zip([0, *cuts], cuts)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.by_piece or any(token in text for token in self.special):
            return self._whole([text])[0]
        pieces = _PIECES.findall(text)
        if len(self.known) > _KNOWN_PIECES:
            self.older, self.known = self.known, {}
        new = set(pieces).difference(self.known)
        again = new & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        unmet = new - again
        # The first piece may lack white space before it, and the last may be nothing else.
        if alone := list(unmet & {*pieces[:1], *pieces[-1:]}):
            self.known.update(zip(alone, self._whole(alone), strict=True))
        if joined := list(unmet.difference(alone)):
            self.known.update(zip(joined, self._pieces(joined), strict=True))
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python process; later tasks go on with the pieces it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return PieceEncoder(tokenizer_json)


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: list[str] | None = None,
    end_id: int = 0,
) -> None:
    """Encode every text of ``docs``, append ``end_id``, and write the ids to ``path``.

    Documents are written in ascending order of ``order`` (the id column unless given).
    A null or empty text gives the end id alone. Repeated rows are written as often as
    they occur, and rows without an id come first. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()  # sent with the tasks, whose machines need no copy of the file
    order = order or [id_col]
    end = np.array([end_id], "<u4").tobytes()

    def rows(tuples):
        encoder, part, first = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        doc_ids, lengths, made, n_ids = [], [], [], 0
        for doc_id, text in tuples:
            made.append(encoder.encode(text or "") + end)
            doc_ids.append(doc_id)
            lengths.append(len(made[-1]) // 4)
            n_ids += lengths[-1]
            if n_ids >= CHUNK_IDS:
                yield part, first, doc_ids, lengths, encode_ids(np.frombuffer(b"".join(made), "<u4"))
                first += n_ids
                doc_ids, lengths, made, n_ids = [], [], [], 0
        if made:
            yield part, first, doc_ids, lengths, encode_ids(np.frombuffer(b"".join(made), "<u4"))

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(*dict.fromkeys([id_col, text_col, *order])).repartitionByRange(*order)
    chunks = map_rows(
        ordered.sortWithinPartitions(*order).select(id_col, text_col),
        rows,
        f"part int, first bigint, doc_ids array<{kind}>, lengths array<int>, ids binary",
        batch_rows=1,
    )
    chunks.write.option("parquet.block.size", 16 << 20).parquet(path)


def read_token_blocks(spark: SparkSession, path: str, recover: bool = False) -> DataFrame:
    """``(doc_id, start, tokens)`` for each document written to ``path``.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its own ids,
    the end id included, as little-endian unsigned 32-bit integers. Checksums are
    verified on the way: a damaged block ends the job or, with ``recover``, gives null
    ``tokens`` for the documents that have ids in it.
    """
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def rows(tuples):
        for part, first, doc_ids, lengths, data in tuples:
            (ids, damaged), at = recover_ids(data) if recover else (decode_ids(data), []), 0
            lost = set(damaged)
            for doc_id, length in zip(doc_ids, lengths, strict=True):
                whole = lost.isdisjoint(range(at // BLOCK, (at + length - 1) // BLOCK + 1))
                yield part, first + at, doc_id, ids[at : at + length].tobytes() if whole else None
                at += length

    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    read = map_rows(chunks, rows, f"part int, place bigint, doc_id {kind}, tokens binary")
    # One row for each part, that is for each task that wrote.
    return read.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("place") + F.col("offset")).alias("start"), "tokens"
    )


def token_digest(tokens: DataFrame) -> DataFrame:
    """Length and CRC-32 of each document's ids, for comparing corpora without their ids."""
    return tokens.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def token_corpus(docs: DataFrame, tokenizer_file: str, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` to a new folder of the shared work folder and return the digest read back from it."""
    path = new_run_dir(spark_of(docs), "token-blocks")
    write_token_blocks(docs, path, tokenizer_file, order=order)
    return token_digest(read_token_blocks(spark_of(docs), path))
