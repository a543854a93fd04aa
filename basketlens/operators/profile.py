"""A description of received tables, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.parsing import WHITESPACE_CLASS

_MOMENT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _value(field: T.StructField) -> Column:
    """A value as text, with the whole number that orders it unless it is a text itself."""
    column, number = F.col(field.name), F.lit(None).cast("long")
    text = column.cast("string")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(column, _MOMENT)
        number = F.unix_micros(F.to_timestamp_ltz(text, F.lit(_MOMENT)))
    elif isinstance(field.dataType, T.IntegralType):
        number = column.cast("long")
    elif not isinstance(field.dataType, T.StringType):
        raise TypeError(f"{field.name} is neither a text, a whole number nor a time")
    return F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), text.alias("text"))


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, blank texts, different values, range and most frequent value of every
    column of ``table``; an empty table gives a row for each column, too.

    Rows are counted by value first, so a value that fills a column is combined in
    every task, and only different values are shuffled.
    """
    counts = (
        table.select(F.inline(F.array(*[_value(field) for field in table.schema])))
        .groupBy("column_name", "number", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    given = F.col("text").isNotNull()
    value = F.struct("number", "text")
    texts = [field.name for field in table.schema if isinstance(field.dataType, T.StringType)]
    blank = F.col("column_name").isin(texts) & F.col("text").rlike(f"^{WHITESPACE_CLASS}*$")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    per_column = counts.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        rows(~given).alias("nulls"),
        rows(blank).alias("blanks"),
        F.count("text").alias("distinct_values"),
        F.min(F.when(given, value))["text"].alias("min_value"),
        F.max(F.when(given, value))["text"].alias("max_value"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("n"), "number", "text"))).alias("top"),
    )
    # One row for each column of the table.
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    none = F.lit(0).cast("long")
    return columns.join(per_column, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[F.coalesce(c, none).alias(c) for c in ("row_count", "nulls", "blanks", "distinct_values")],
        "min_value",
        "max_value",
        F.col("top.text").alias("top_value"),
        F.coalesce(-F.col("top.n"), none).alias("top_count"),
    )


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_profile`` of several tables, by their names."""
    return reduce(DataFrame.unionByName, [table_profile(table, name) for name, table in tables.items()])


def _column_sql(table: str, column: str, is_text: bool) -> str:
    blank = f"regexp_matches({column}, '^{WHITESPACE_CLASS}*$')" if is_text else "false"
    text = f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')" if column == "arrived_at" else f"CAST({column} AS VARCHAR)"
    top = f"SELECT {column} AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls,
       count(*) FILTER ({blank}) AS blanks, count(DISTINCT {column}) AS distinct_values,
       (SELECT {text} FROM {table} WHERE {column} = (SELECT min({column}) FROM {table}) LIMIT 1) AS min_value,
       (SELECT {text} FROM {table} WHERE {column} = (SELECT max({column}) FROM {table}) LIMIT 1) AS max_value,
       (SELECT {text.replace(column, 'v')} FROM ({top})) AS top_value, coalesce((SELECT n FROM ({top})), 0) AS top_count
FROM {table}"""


def profile_sql(schemas: dict[str, T.StructType]) -> str:
    """DuckDB SQL of ``source_profile`` over views with these names and schemas, for the tests."""
    return " UNION ALL ".join(
        _column_sql(table, field.name, isinstance(field.dataType, T.StringType))
        for table, schema in schemas.items()
        for field in schema
    )
