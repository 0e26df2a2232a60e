"""CSV hand-over of analysis tables that reads back exactly what was written.

Options are chosen so every value survives: nulls are written as the token
``\\N`` and empty strings as a quoted empty field (the reader cannot tell an
empty quoted field from an empty unquoted one), quotes are doubled (RFC
4180), leading and trailing spaces are kept, quoted fields may span lines,
and timestamps keep microseconds. A text cell that looks like the null token
(backslashes, then N) is written with one more backslash, which reading removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST", emptyValue="")


def _on_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.withColumns({f.name: F.regexp_replace(F.col(f.name), pattern, replacement)
                           for f in df.schema.fields if isinstance(f.dataType, StringType)})


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row; ``path`` must not exist yet."""
    _on_texts(df, r"^(\\+N)\z", r"\\$1").write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with its declared schema."""
    return _on_texts(spark.read.schema(schema).options(**READ_OPTIONS).csv(path),
                     r"^\\(\\+N)\z", "$1")


def differences(a: DataFrame, b: DataFrame) -> int:
    """Distinct rows that do not occur equally often in both tables; 0 means equal.

    Rows are compared by two 64-bit hashes of all their columns, so one small aggregate
    replaces a shuffle of whole rows.
    """
    def signed(df, sign):
        # Nulls are skipped by the hash, so each column's null flag is hashed with it.
        cells = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
        return df.select(F.xxhash64(*cells).alias("h1"), F.xxhash64(F.lit(7), *cells).alias("h2"),
                         F.lit(sign).alias("sign"))

    return (signed(a, 1).unionByName(signed(b, -1)).groupBy("h1", "h2")
            .agg(F.sum("sign").alias("balance")).where("balance <> 0").count())
