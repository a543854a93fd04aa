"""Register files that were announced but from which no record came in.

Announcements and receipt records are read as one stream. Each batch stores what it
says about every file, in a partition of its own that a replay overwrites; the report
adds up all batches. A file therefore leaves the report with its first record, however
late that comes, and a restart neither loses nor repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.load import RECEIPT_FILE_SUFFIX
from basketlens.sources import tables

UNFINISHED = ".tmp"

_NEWS = "file_name string, first_arrival timestamp_ntz, last_arrival timestamp_ntz, finished boolean, received boolean"


def announcements(landing_log: DataFrame) -> DataFrame:
    """What each notification says about a register file; an unfinished upload announces
    the name without ``.tmp``. Other files are left out."""
    name = F.regexp_replace("file_name", r"\.tmp$", "")
    return landing_log.filter(name.endswith(RECEIPT_FILE_SUFFIX)).select(
        name.alias("file_name"),
        F.col("arrived_at").alias("first_arrival"),
        F.col("arrived_at").alias("last_arrival"),
        (~F.col("file_name").endswith(UNFINISHED)).alias("finished"),
        F.lit(False).alias("received"),
    )


def receptions(receipts: DataFrame) -> DataFrame:
    """That a record of a register file came in."""
    moment = F.lit(None).cast("timestamp_ntz")
    return receipts.filter(F.col("source_file").endswith(RECEIPT_FILE_SUFFIX)).select(
        F.col("source_file").alias("file_name"),
        moment.alias("first_arrival"),
        moment.alias("last_arrival"),
        F.lit(False).alias("finished"),
        F.lit(True).alias("received"),
    )


def _per_file(news: DataFrame) -> DataFrame:
    return news.groupBy("file_name").agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.max("finished").alias("finished"),
        F.max("received").alias("received"),
    )


def missing_files(news: DataFrame) -> DataFrame:
    """Announced files without any record."""
    files = _per_file(news).filter(F.col("first_arrival").isNotNull() & ~F.col("received"))
    return files.select("file_name", "first_arrival", "last_arrival", "finished")


def watch_register_files(landing_log: DataFrame, receipts: DataFrame, out_dir: str) -> DataFrame:
    """Take in what is new in both streams, and return the report over everything so far.

    Run it as often as needed with the same ``out_dir``, which holds the progress and
    the news; the report itself is stored there as ``report`` after each batch.
    """
    spark = landing_log.sparkSession
    news, report = os.path.join(out_dir, "news"), os.path.join(out_dir, "report")

    def write(batch: DataFrame, batch_id: int) -> None:
        _per_file(batch).write.mode("overwrite").parquet(os.path.join(news, f"batch_id={batch_id}"))
        so_far = spark.read.schema(_NEWS + ", batch_id long").parquet(news).filter(F.col("batch_id") <= batch_id)
        missing_files(so_far).write.mode("overwrite").parquet(report)

    both = announcements(landing_log).unionByName(receptions(receipts))
    writer = both.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    if tables.path_kind(spark, report) is None:
        return missing_files(spark.createDataFrame([], _NEWS))
    return spark.read.schema(missing_files(spark.createDataFrame([], _NEWS)).schema).parquet(report)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw table ``name`` as a stream of the Parquet files arriving there."""
    path, reader = tables.table_path(base_dir, name), spark.readStream.schema(schemas.RAW[name])
    if tables.path_kind(spark, path) == "file":
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
