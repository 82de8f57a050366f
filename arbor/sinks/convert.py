"""Convert flat data sets between JSON lines and CSV without losing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV settings that keep text byte for byte: quotes doubled, no trimming,
# quoted fields may span lines.  NULL is written as an unquoted empty field
# and an empty string as "", and the reader's null token is set to a value no
# message takes, so the parser's own NULL (the unquoted empty field) is the
# only way to get NULL back.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000\u0001null\u0001\u0000"}


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "false").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def convert(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str,
            schema: StructType) -> DataFrame:
    """Read ``src`` in one format, write it to ``dst`` in the other; returns the written data."""
    readers = {"json": read_json_lines, "csv": read_csv}
    writers = {"json": write_json_lines, "csv": write_csv}
    df = readers[src_format](spark, src, schema)
    writers[dst_format](df, dst)
    return readers[dst_format](spark, dst, schema)
