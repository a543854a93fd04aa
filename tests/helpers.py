"""Shared test helpers: raw-table builders and result comparison."""

from __future__ import annotations

import math

import duckdb

from basketlens import schemas


def receipts_df(spark, rows):
    """Receipt records from (source_file, line_no, date, store, customer, list) tuples."""
    return spark.createDataFrame(rows, schemas.RECEIPTS)


def product_map_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT_MAP)


def category_names_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CATEGORY_NAMES)


def normalize(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_on(base_dir: str):
    """A DuckDB connection with the raw tables of ``base_dir`` as views."""
    con = duckdb.connect()
    for name in schemas.RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con
