"""Text files for other tools: CSV and JSON that read back to the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A quote inside a value is doubled, blanks at either end stay, a missing value is an empty field and an empty text is "".
_CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}


def write_csv(df: DataFrame, path: str) -> str:
    """Write UTF-8 CSV files with a header to a new folder. Columns must be plain values, not lists or structs."""
    df.write.options(**_CSV).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder that ``write_csv`` wrote; values may hold quotes and line breaks. Malformed lines fail."""
    empty = "\0empty\0"  # Spark would read an empty text like a missing value
    found = spark.read.schema(schema).options(**{**_CSV, "emptyValue": empty}, multiLine=True, mode="FAILFAST").csv(path)
    return found.replace(empty, "")


def write_json(df: DataFrame, path: str) -> str:
    """Write one JSON document per row, missing values as null, to a new folder."""
    df.write.option("ignoreNullFields", False).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder that ``write_json`` wrote."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
