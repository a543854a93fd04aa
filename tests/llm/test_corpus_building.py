"""Models, mixtures, token files and the whole pipeline, on small made-up rows."""

import os
import zlib
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketlens.llm import queries
from basketlens.llm.components import connected_components
from basketlens.llm.compression_quality import fit_quality, score_quality
from basketlens.llm.mixing import block_order, mix_sources
from basketlens.llm.range_coder import BLOCK, decode_ids, encode_ids, recover_ids
from basketlens.llm.token_blocks import PieceEncoder, read_token_blocks, token_corpus, write_token_blocks
from basketlens.llm.toxicity import features, fit_toxicity, labelled_sample, score_toxicity
from basketlens.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot bigint, score double"


@pytest.mark.parametrize("ids", [[], [0], [5] * 5000, [2**32 - 1, 0, 7] * 900, list(range(9000))])
def test_range_coder_round_trip(ids):
    assert decode_ids(encode_ids(np.array(ids, "<u4"))).tolist() == ids


def test_range_coder_uses_contexts_and_notices_damage():
    rng = np.random.default_rng(3)
    phrases = rng.integers(0, 50_000, (40, 12))
    ids = phrases[rng.integers(0, 40, 2000)].reshape(-1)
    data = encode_ids(ids)
    assert len(data) < 0.6 * 2 * len(ids)
    assert (decode_ids(data) == ids).all() and len(ids) > 3 * BLOCK
    with pytest.raises(ValueError):
        decode_ids(data[:-40] + bytes(40))


def test_blocks_survive_the_damage_of_others():
    ids = np.random.default_rng(4).integers(0, 3000, 6 * BLOCK + 5).astype("<u4")
    data = encode_ids(ids)
    for at in (len(data) - 6000, len(data) - 3000):
        changed = bytearray(data)
        changed[at] ^= 255
        found, damaged = recover_ids(bytes(changed))
        assert len(damaged) == 1
        good = np.delete(np.arange(len(ids)), np.s_[damaged[0] * BLOCK : (damaged[0] + 1) * BLOCK])
        assert (found[good] == ids[good]).all()
    found, damaged = recover_ids(data[:-3001])
    assert damaged[-1] == 6 and 0 not in damaged and (found[: damaged[0] * BLOCK] == ids[: damaged[0] * BLOCK]).all()
    with pytest.raises(ValueError, match="tables"):
        recover_ids(data[:30] + bytes([data[30] ^ 1]) + data[31:])


def test_documents_outside_damaged_blocks_are_recovered(spark):
    texts = ["first words", " ".join(str(i) for i in range(3000)), "last words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    path, damaged = new_run_dir(spark, "token-test"), new_run_dir(spark, "token-test")
    write_token_blocks(docs.withColumn("one", F.lit(1)), path, queries.tokenizer_file(), order=["one"])
    chunks = spark.read.parquet(path)
    cut = F.expr("substring(ids, 1, length(ids) - 1500)")  # made-up damage: the end of the file is lost
    chunks.withColumn("ids", cut).write.parquet(damaged)
    whole = {r["doc_id"]: r["tokens"] for r in read_token_blocks(spark, path).collect()}
    found = {r["doc_id"]: r["tokens"] for r in read_token_blocks(spark, damaged, recover=True).collect()}
    assert len(found) == 4 and found[0] == whole[0] and found[1] is found[2] is found[3] is None


# Made up to try the tokenizer's splitting: odd spaces, control characters, mixed scripts.
TRICKY = [
    "",
    " lead and  double   spaces \n\n new\tlines \r\n",
    "it's we'll I'M don't 'tis 12345 a1b2",
    "naïve café Ünïcödé 漢字かな 😀👍🏽   x​\x1c\x1d y\x85z",
    "<|endoftext|> in the text",
    "!!!??? ... --- ###",
    "word " * 3000,
]


def test_pieces_are_encoded_like_whole_texts():
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    whole = Tokenizer.from_file(queries.tokenizer_file())
    for text in TRICKY:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_new_pieces_are_encoded_together(monkeypatch):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    alone, whole = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda texts: alone.extend(texts) or whole(texts))
    text = "Many  new wörds,\n\nand 漢字 among\tthem, before the last "
    found = encoder.encode(text)
    assert sorted(alone) == [" ", "Many"]
    assert found == whole([text])[0]


def test_joined_pieces_make_no_special_string():
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    encoder.special = [" two three"]
    assert encoder._pieces([" two", " three"]) == encoder._whole([" two", " three"])


def test_chunks_keep_their_format():
    """Ids above and below the limit of counting in an array give the stored bytes of earlier versions."""
    ids = np.arange(5000, dtype="<u4") ** 2 % 97
    assert zlib.crc32(encode_ids(ids)) == 919819646
    assert zlib.crc32(encode_ids(ids + np.uint32(1 << 30))) == 1044652310


def test_token_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr("basketlens.llm.token_blocks.CHUNK_IDS", 50)
    rows = [(i, text) for i, text in enumerate(TRICKY + [None] + [f"number {i}" for i in range(40)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    path = new_run_dir(spark, "token-test")
    write_token_blocks(docs, path, queries.tokenizer_file())
    whole, at = Tokenizer.from_file(queries.tokenizer_file()), 0
    found = {r["doc_id"]: r for r in read_token_blocks(spark, path).collect()}
    digest = {r["doc_id"]: r for r in token_corpus(docs, queries.tokenizer_file()).collect()}
    for doc_id, text in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert found[doc_id]["tokens"] == ids.tobytes() and found[doc_id]["start"] == at
        assert tuple(digest[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    assert token_corpus(docs.limit(0), queries.tokenizer_file()).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (559, 12)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 12 for i in [12, *range(500, 560)]} | {7: 7}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize(
    "weights", [[0.61, 0.2, 0.1, 0.08, 0.01], [0.9] + [0.1 / 19] * 19, [0.9998, 0.0001, 0.0001], [3.0] * 700 + [1.0] * 800]
)
def test_every_source_stays_within_one_block_of_its_weight(weights):
    shares = np.array(weights) / sum(weights)
    done = np.zeros(len(weights))
    for slot, (source, block) in enumerate(islice(block_order(weights, [10**9] * len(weights)), 30_000), 1):
        assert block == done[source]
        done[source] += 1
        assert np.abs(done - slot * shares).max() < 1 + 1e-9


def test_mixture_follows_the_weights_of_many_sources(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "IF(id < 9000, 0, id % 1200 + 1) AS source")
    weights = spark.range(1201).selectExpr("id AS source", "IF(id = 0, 3600.0D, 1.0D) AS weight")
    mixed = mix_sources(docs, weights, block_docs=1).orderBy("position").collect()
    for n in range(100, 12_000, 100):
        assert abs(sum(r["source"] == 0 for r in mixed[:n]) - n * 0.75) <= 1


def test_mixture_keeps_all_documents(spark):
    rows = [(i, "big" if i % 4 else None, 0, 0) for i in range(400)] + [(1000 + i, "small", 0, 0) for i in range(50)]
    docs = spark.createDataFrame(rows + [(None, "big", 0, 0), rows[0]], "doc_id bigint, source string, slot int, position int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, block_docs=5).orderBy("position").collect()
    assert [r["position"] for r in mixed] == list(range(452))
    assert Counter(r["doc_id"] for r in mixed) == Counter(r["doc_id"] for r in docs.collect())
    assert {r["source"] for r in mixed[-50:]} == {"small"}
    for n in range(10, 200, 10):
        assert abs(sum(r["source"] == "big" for r in mixed[:n]) - n / 2) <= 5
    assert mix_sources(docs.limit(0)).count() == 0


# Made-up insults and filler words stand in for labelled texts.
def labelled_texts(n=400, group="women"):
    rng = np.random.default_rng(5)
    filler = [f"word{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(n):
        words = list(rng.choice(filler, 30))
        toxic = i % 4 == 0
        if toxic:
            words[3], words[9] = "dunderhead", group if i % 8 == 0 else "nincompoop"
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_neutral_mentions_of_groups_are_not_toxic(spark):
    texts, labels = labelled_texts()
    fair = fit_toxicity(texts, labels)
    plain = fit_toxicity(texts, labels, swap_penalty=0.0)
    neutral = "word1 word2 women word3"
    assert fair.weights.get(b"women", 0.0) < 0.3 * plain.weights[b"women"]
    assert fair.score(neutral) < plain.score(neutral)
    docs = spark.createDataFrame(
        [(1, "word5 dunderhead word7 nincompoop", 0.5), (2, neutral, 0.5), (3, None, 0.5), (4, "", None)],
        "doc_id bigint, text string, score double",
    )
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fair).collect()}
    assert scores[1] > 0.7 > 0.5 > scores[2] and scores[3] == scores[4]
    assert fit_toxicity([], []).score("anything") == 0.5


@pytest.mark.parametrize("group", ["immigrants", "muslim", "étrangers", "Flüchtlinge", "mujeres"])
def test_beginnings_of_long_terms_carry_no_toxicity_either(group):
    texts, labels = labelled_texts(group=group)
    fair, plain = fit_toxicity(texts, labels), fit_toxicity(texts, labels, swap_penalty=0.0)

    def change(model):
        return sum(model.weights.get(word, 0.0) for word in features(group))

    assert change(plain) > 1 and change(fair) < 0.2 * change(plain)
    assert fair.score(f"word1 word2 {group} word3") < 0.5 < 0.7 < fair.score("word5 dunderhead word7 nincompoop")


def test_compression_tells_styles_apart(spark):
    rng = np.random.default_rng(6)
    good = [" ".join(rng.choice(["calm", "river", "stone", "meadow", "under", "the", "sky"], 60)) for _ in range(60)]
    bad = ["!! ".join(rng.choice(["BUY", "NOW", "CHEAP", "CLICK", "WIN", "FREE"], 60)) for _ in range(60)]
    model = fit_quality(good[:40] + bad[:40] + [None, ""], [1] * 40 + [0] * 40 + [1, 0])
    docs = spark.createDataFrame(list(enumerate([*good[40:], *bad[40:], None, ""])), "doc_id bigint, text string")
    scores = [r["score"] for r in sorted(score_quality(docs, model).collect())]
    assert min(scores[:20]) > 0.7 and max(scores[20:40]) < 0.3 and scores[40] == scores[41]
    assert fit_quality([], []).scorer().score("anything") == 0.5
    assert fit_quality(good, [1] * 60).scorer().score("anything") > 0.9


def test_labelled_sample_uses_only_the_allowed_fold(spark):
    docs = spark.createDataFrame([(i, str(i), 1) for i in range(100)], "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(i, None if i == 5 else 1) for i in range(100)], "doc_id bigint, toxic int")
    sample = labelled_sample(docs, labels, "toxic", queries.fold("drawn_id", 3) != 1, 1000)
    assert {int(t) for t, _ in sample} == {i for i in range(100) if zlib.crc32(str(i).encode()) % 3 != 1 and i != 5}
    assert len(labelled_sample(docs, labels, "toxic", F.lit(True), 10)) == 10


def test_held_out_accuracy_of_the_scores(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for scores, column, least in ((queries.toxicity_scores, "toxic", 0.95), (queries.quality_scores, "quality", 0.9)):
        rows = scores(spark, base).filter("held_out").join(labels, "doc_id").select("score", column).collect()
        ones, zeros = ([r["score"] for r in rows if r[column] == k] for k in (1, 0))
        wins = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
        assert wins / (len(ones) * len(zeros)) > least, column


def test_pipeline_on_odd_rows(spark):
    words = [f"w{i}x{i * i % 997}" for i in range(2000)]
    texts = [" ".join(words[i * 60 : i * 60 + 80]) for i in range(12)]
    item = " ".join(words[1500:1530])
    rows = [(i, t, "en", f"s{i % 2}", 1, None, None) for i, t in enumerate(texts)]
    rows += [
        (20, texts[3], None, "s1", 1, 1, 1.0),
        (21, "first " + item, "en", None, None, None, None),
        (22, " ".join(words[900:960]) + " dunderhead nincompoop", "en", "s0", 1, None, None),
        (23, None, None, None, None, None, None),
        (None, " ".join(words[1700:1790]), None, None, None, None, None),
    ]
    base = new_run_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    known, labels = labelled_texts()
    extra = [(100 + i, t, int(x)) for i, (t, x) in enumerate(zip(known, labels, strict=True))]
    sample = spark.createDataFrame(extra, "doc_id bigint, text string, toxic int")
    spark.createDataFrame(rows, DOCS).unionByName(sample.drop("toxic"), allowMissingColumns=True).write.mode(
        "overwrite"
    ).parquet(f"{base}/documents.parquet")
    sample.select("doc_id", "toxic").write.parquet(f"{base}/labels.parquet")

    result = [r["doc_id"] for r in corpus_pipeline.run(spark, base).orderBy("start").collect()]
    left = {i for i in result if i is None or i < 100}
    assert left == {*range(12), 23, None}
    toxic = {100 + i for i, x in enumerate(labels) if x}
    assert len(toxic & set(result)) < 0.1 * len(toxic)
    assert len(result) == len(set(result)) and result != sorted(result, key=lambda i: -1 if i is None else i)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, data_dir, stage):
    docs = spark.createDataFrame([], DOCS)
    result = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
    assert result.count() == 0
    assert stage is corpus_pipeline.write_tokens or result.columns == docs.columns
