"""Table profiling: shapes, missing values, value counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, all rows (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_counts(df: DataFrame, name: str) -> DataFrame:
    """One row per column: missing values in it and all rows of the table.

    All columns are counted in one pass (one aggregate per column), then
    turned into long form; NaN counts as missing in floating columns.
    """
    def missing(field):
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[missing(f).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"))
             for i, f in enumerate(df.schema.fields)]
    return wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*pairs)).alias("p"),
                       F.col("__rows").alias("row_count")).select(
        "table_name", "p.column_name", "p.null_count", "row_count")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Count of each non-null value, ranked most frequent first (ties by value).

    The ranking window sees one row per distinct value, after aggregation.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name)))
    order = Window.orderBy(F.col(count_name).desc(), F.col(column).asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))
