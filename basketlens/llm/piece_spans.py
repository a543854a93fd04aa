"""SentencePiece encoding that keeps the place of every piece in the original text.

A text is normalised as its model says: the longest prefix that the model's character
map knows is replaced, over and over, and every byte that comes out remembers where its
source began. Pieces found in the normalised text thereby give spans of the original
bytes, also where characters were replaced, joined or added.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

_MARK = "▁".encode()  # what SentencePiece writes for a space
_BYTE, _USER_DEFINED = 6, 4
# Texts turned into Python objects at a time.
TEXTS_AT_ONCE = 128


class CharacterMap:
    """The compiled character map of a model: a double-array trie from byte strings to
    their replacements, which end with a zero byte."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[start:]``."""
        if not self.units:
            return None
        node, found = self._below(0), None
        for length, byte in enumerate(text[start : start + 64], 1):
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:  # not the child of this byte
                break
            node = self._below(node)
            if unit >> 8 & 1:  # a known string ends here
                at = self.units[node] & 0x7FFFFFFF
                found = length, self.replacements[at : self.replacements.index(0, at)]
        return found

    def _below(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))


class Normalizer:
    """Normalises texts by the settings of a model and records the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.strip = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.keeps_characters = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised UTF-8 text, and for each of its bytes, and for its end, the byte
        of ``text`` at which its source begins."""
        source = text.encode("utf-8", "replace")
        if self.keeps_characters:
            return self._unmapped(source)
        out, begins, at = bytearray(), [], 0

        def add(new: bytes) -> None:
            new = new.replace(b" ", _MARK)
            out.extend(new)
            begins.extend([at] * len(new))

        started, after_space = not self.prefix, self.strip
        while at < len(source):
            length, new = self.map.longest_prefix(source, at) or self._character(source, at)
            if after_space:
                new = new.lstrip(b" ")
            if new and not started:
                add(b" ")
                started = True
            add(new)
            after_space = self.strip and (new.endswith(b" ") if new else after_space)
            at += length
        while self.strip and out.endswith(_MARK):
            at = begins[-len(_MARK)]
            del out[-len(_MARK) :], begins[-len(_MARK) :]
        return bytes(out), np.array([*begins, at], np.int32)

    def _unmapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The same for models that only mark spaces, for whole texts at once."""
        codes = np.frombuffer(source, np.uint8)
        places = np.arange(len(codes) + 1, dtype=np.int32)
        # Bytes within a character begin where the character does.
        of_character = np.maximum.accumulate(np.where((codes & 0xC0) != 0x80, places[:-1], 0)) if source else places[:0]
        begins = np.repeat(of_character, np.where(codes == 32, len(_MARK), 1))
        prefix = _MARK if self.prefix and source else b""
        return prefix + source.replace(b" ", _MARK), np.concatenate([np.zeros(len(prefix), np.int32), begins, places[-1:]])

    @staticmethod
    def _character(source: bytes, at: int) -> tuple[int, bytes]:
        first = source[at]
        length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        return length, source[at : at + length]


class SpanEncoder:
    """Encodes texts with a SentencePiece model into ids and the spans of their pieces.

    The library splits the text that ``Normalizer`` made. Models with user-defined
    symbols, which bypass the character map, aren't supported.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(piece.type == _USER_DEFINED for piece in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.decoder.unk_id()
        # The same model for texts that are normalised already.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``text``, and the bytes of it at which each piece begins and ends."""
        normal, begins = self.normalizer.normalize(text)
        ids = np.array(self.encoder.encode(normal.decode()), np.int32)
        sizes = self.sizes[ids] if len(ids) else ids
        if (ids == self.unknown).any():  # stands for as many characters as the library joined
            pieces = self.encoder.encode(normal.decode(), out_type=str)
            sizes = np.where(ids == self.unknown, [len(piece.encode()) for piece in pieces], sizes)
        ends = np.cumsum(sizes)
        return ids, begins[ends - sizes], begins[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> SpanEncoder:
    """The encoder of this Python process, for all of its tasks."""
    return SpanEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, begins, ends, decoded)`` for every row of ``docs``.

    ``ids`` are exactly those of the SentencePiece library for the whole text, without
    ids for its begin or end. Piece ``i`` comes from the bytes ``begins[i]`` to
    ``ends[i]`` of the text in UTF-8; a character split into single bytes belongs to the
    last of them. ``decoded`` is the text that the ids give back.

    Null and empty texts have no ids and decode to an empty text. Repeated rows and rows
    without an id give a row each. Other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()  # sent with the tasks, whose machines need no copy of the file
    kind = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(f"{id_col} {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string")

    def run(batches):
        encoder = _encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                spans = [pa.array(list(values), pa.list_(pa.int32())) for values in zip(*found, strict=True)]
                decoded = pa.array([encoder.decode(ids) for ids, _, _ in found], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *spans, decoded], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
