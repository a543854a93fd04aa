"""Corpus queries over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``
of a folder.

Each takes ``(spark, base_dir)``, runs one operator with its production parameters over
the whole table, and returns one row per document or vector (per leak for
``benchmark_leaks``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    compression_quality,
    decontaminate,
    licenses,
    line_dedup,
    mixing,
    piece_spans,
    quality_rules,
    repeated_text,
    simhash,
    token_blocks,
    toxicity,
    vector_codes,
)

# Labelled documents that a classifier is fitted to, at most.
SAMPLE = 12_000
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules for each document, with the verdict on its host."""
    return quality_rules.quality_rules(_read(spark, base_dir, "documents"))


def token_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids in the order of ids, and what the files hold."""
    return token_blocks.token_corpus(_read(spark, base_dir, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.simhash_groups(_read(spark, base_dir, "documents"))


def toxicity_model(spark: SparkSession, base_dir: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted to two of three folds of the labelled documents."""
    sample = toxicity.labelled_sample(
        _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"), "toxic", fold("drawn_id", 3) != 1, SAMPLE
    )
    return toxicity.fit_toxicity([text for text, _ in sample], [label for _, label in sample])


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document; one fold of the labels is held out for evaluation."""
    scores = toxicity.score_toxicity(_read(spark, base_dir, "documents"), toxicity_model(spark, base_dir))
    return scores.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; one fold of the labels is held out for evaluation."""
    documents = _read(spark, base_dir, "documents")
    sample = toxicity.labelled_sample(
        documents, _read(spark, base_dir, "labels"), "quality", fold("drawn_id", 5) != 0, SAMPLE
    )
    model = compression_quality.fit_quality([text for text, _ in sample], [label for _, label in sample])
    return compression_quality.score_quality(documents, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of each document in a mixture of all sources."""
    return mixing.mix_sources(_read(spark, base_dir, "documents"))


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere, too, and
    the spans to remove for that."""
    found = repeated_text.remove_repeated_text(_read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.scan_licenses(_read(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "notices.label")), ",").alias("labels"),
        "score",
        "notices",
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each document and item."""
    return decontaminate.benchmark_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without runs of lines that occurred before."""
    return line_dedup.dedupe_lines(_read(spark, base_dir, "documents"))


def vector_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of each embedding, with codebooks fitted to all of them."""
    return vector_codes.compress_vectors(_read(spark, base_dir, "embeddings"))


def piece_encoding(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to.
    The model lies in ``folder``, by default the one that TOKENIZER_DIR names."""
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_spans.encode_pieces(_read(spark, base_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
