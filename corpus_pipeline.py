"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, the rest is put in the order of a balanced mixture of sources,
and that order is written as compressed token ids.

Each stage takes ``(spark, docs, base_dir)``. ``docs`` has the columns of ``documents``
and is read from Parquet files; all stages but the last return these columns again.
A row without an id can't be named by a decision about ids, so it stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import queries
from basketlens.llm.common import stored
from basketlens.llm.decontaminate import benchmark_leaks
from basketlens.llm.mixing import mix_sources
from basketlens.llm.simhash import simhash_groups
from basketlens.llm.token_blocks import token_corpus
from basketlens.llm.toxicity import score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id`` is in ``rejected``."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    scores = score_toxicity(docs, queries.toxicity_model(spark, base_dir))
    return _without(docs, scores.filter(F.col("score") >= queries.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group. Rows that repeat an
    id are one document and stay together."""
    groups = simhash_groups(docs)
    return _without(docs, groups.filter("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in the row order of the mixture. Rows without an id come last."""
    places = mix_sources(docs.filter("doc_id IS NOT NULL")).groupBy("doc_id").agg(F.min("position").alias("_position"))
    return docs.join(places, "doc_id", "left").orderBy(F.col("_position").asc_nulls_last()).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token ids in the row order of ``docs`` and return what the files hold.

    The order is that of the Parquet files and of the rows in them; documents that don't
    come from files are written in the order of their ids.
    """
    try:
        rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), "_metadata.row_index")
    except AnalysisException:
        return token_corpus(docs, queries.tokenizer_file())
    # Part numbers have five digits or more, so they are compared as numbers.
    part = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    return token_corpus(rows.withColumn("_part", part), queries.tokenizer_file(), order=["_part", "_file", "row_index"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
