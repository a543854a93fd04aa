"""Helpers shared by the text operators: stored intermediate tables, row-wise
Python inside Arrow batches, distributed ranks and ASCII-aware word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketlens.session import new_run_dir

# Rows turned into Python objects at a time, so that long texts stay bounded in memory.
ROWS_AT_ONCE = 256

# Bytes other than letters, digits and non-ASCII text separate words; A-Z become a-z.
_SEPARATE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, and a table
    that several steps read is computed once.
    """
    path = new_run_dir(spark_of(df), purpose)
    df.write.parquet(path)
    return spark_of(df).read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str, batch_rows: int = ROWS_AT_ONCE
) -> DataFrame:
    """Run ``rows`` over the tuples of each partition; it yields tuples of ``ddl``.

    Results leave in batches of ``batch_rows``, fewer where single rows are large.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def tuples(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def packed(made):
        columns = zip(*made, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, arrow_schema, strict=True)],
            schema=arrow_schema,
        )

    def run(batches):
        made = []
        for row in rows(tuples(batches)):
            made.append(row)
            if len(made) == batch_rows:
                yield packed(made)
                made = []
        if made:
            yield packed(made)

    return df.mapInArrow(run, schema)


def ascii_words(text: str | None) -> list[bytes]:
    """UTF-8 words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_SEPARATE).split()


def ranked(df: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Number the rows of ``df`` 0, 1, ... as ``position`` in the order of ``order``.

    Rows are range-partitioned and sorted; each row keeps its partition and its
    place there, and the sizes of the partitions before it give the rest. No task
    sees more than its own range, and ``order`` should end in a nearly unique
    column so that ranges can be cut anywhere.
    """
    placed = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()),
        purpose,
    ).withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_part")
        .count()
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    # One row for each partition of the table.
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1)).alias("position")
    )
