"""Readers for the raw tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens import schemas


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"``, or None if nothing lies at ``path``.

    Asks the file system that Spark would read from, so any URI works.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(location):
        return None
    return "folder" if files.getFileStatus(location).isDirectory() else "file"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``base_dir`` with its declared schema.

    Declaring the schema skips inference and keeps column pruning and filter
    pushdown at the Parquet scan.
    """
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(base_dir, name))


def read_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "receipts")


def read_product_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "product_map")


def read_category_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "category_names")


def read_landing_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "landing_log")
