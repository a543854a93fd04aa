"""Hard negatives, vector codes and SentencePiece spans, compared with plain versions."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from basketlens.llm.hard_negatives import hard_negatives
from basketlens.llm.piece_spans import Normalizer, encode_pieces
from basketlens.llm.vector_codes import EntryTree, codebooks_digest, compress_vectors

VECTORS = "vec_id long, embedding array<float>, label int, id string, vector int"  # two names clash with the operators' own


@pytest.fixture(scope="module")
def vectors():
    """Few different vectors, so that scores and distances tie, with unusable ones between."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) / 8 for x in rng.integers(-3, 6, 8)], int(rng.integers(0, 3))) for i in range(120)]
    return [*rows, (200, None, 1), (201, [None] + [0.5] * 7, 1), (202, [float("nan")] + [0.5] * 7, 1), (203, [0.5] * 8, None)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], VECTORS)


def usable(rows, scale):
    return {i: np.floor(scale * np.array(v)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}


def test_hard_negatives_equal_a_direct_search(spark, vectors):
    labels = {i: label for i, _, label in vectors if label is not None}
    points = {i: v for i, v in usable(vectors, 256).items() if i in labels}
    wanted = set()
    for anchor in (i for i in points if i % 10 == 0):
        score = {i: int(points[i] @ points[anchor]) for i in points if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            best = score[positive]
            near = [i for i in ranked if labels[i] != labels[anchor] and 50 * best <= 100 * score[i] <= 95 * best]
            wanted |= {(anchor, positive, n + 1, i, best, score[i]) for n, i in enumerate(near[:3])}
    table = frame(spark, [*vectors, vectors[10], (None, [0.5] * 8, 1)])
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert wanted and len(found) == len(wanted) and set(found) == wanted
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_vector_codes_equal_a_direct_search(spark, vectors):
    points = usable(vectors, 64)
    ids = sorted(points)
    parts = np.split(np.array([points[i] for i in ids]), 2, axis=1)
    books = [part[:16].copy() for part in parts]

    def nearest(part, book):
        distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(3):
        for part, book in zip(parts, books):
            index, _ = nearest(part, book)
            for entry in set(index.tolist()):
                book[entry] = part[index == entry].sum(axis=0) // (index == entry).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors, of_label = sum(square for _, square in found), Counter()
    labels = {i: label for i, _, label in vectors}
    for i, error in zip(ids, errors):
        of_label[labels[i]] += int(error)
    wanted = {
        (i, "".join(f"{index[n]:02x}" for index, _ in found), int(errors[n]), of_label[labels[i]], codebooks_digest(books))
        for n, i in enumerate(ids)
    }
    table = frame(spark, vectors)
    assert {tuple(r) for r in compress_vectors(table, scale=64, parts=2, rounds=3).collect()} == wanted
    assert compress_vectors(table.limit(0)).collect() == []


def test_entry_tree_with_many_entries_and_copies():
    rng = np.random.default_rng(1)
    entries = rng.integers(-9, 9, (200, 3))
    entries[50:60] = entries[7]
    points = rng.integers(-12, 12, (3000, 3))
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    index, square = EntryTree(entries).nearest(points)
    assert (index == distances.argmin(axis=1)).all() and (square == distances.min(axis=1)).all()


TEXTS = [
    None, "", " ", "▁", " lead and trail ", "Hello  wörld ▁ x\n漢字", "a  b\t\tc", "\x00 <s> </s> <0x41> é", "ñ🎉x 🎉", "no" * 4000 + " end",
]


def test_pieces_equal_the_library_and_cover_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate([*TEXTS, TEXTS[5]])], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in encode_pieces(table, model).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate([*TEXTS, TEXTS[5]]):
        row, raw = rows[i], (text or "").encode()
        assert row["ids"] == library.encode(text or "") and row.decoded == library.decode(row["ids"])
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends)) == raw
        spans = [(piece.begin, piece.end) for piece in library.encode(text or "", return_type="proto").pieces]
        assert list(zip(row.begins, row.ends)) == spans
    assert encode_pieces(table.limit(0), model).collect() == []


@pytest.mark.parametrize("text", ["ＡＢＣ　①㌔ é  x ", "ﬁn​ é ½", "  a\tb  ", "ｶﾞ", "", "   "])
def test_normaliser_follows_the_compiled_map(text):
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normal, begins = Normalizer(spec).normalize(text)
    assert normal.decode() == library.normalize(text)
    assert len(begins) == len(normal) + 1 and (np.diff(begins) >= 0).all()
