"""Reading the stored tables and checking their shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BIKE_TABLES = ("bike_hourly", "stations", "cities", "country_regions",
               "model_runs", "score_requests", "upload_files")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``.

    Parquet keeps the schema, so nothing is inferred; filters and column
    selections made later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class SchemaError(ValueError):
    """Raised when a table lacks rows, required columns or expected types."""


def validate(df: DataFrame, required: list[str] | tuple[str, ...],
             types: dict[str, T.DataType] | None = None,
             allow_empty: bool = True) -> list[str]:
    """Check required columns (and optional types) before a job runs.

    Missing columns fail at once; the check reads only the schema. A type
    mismatch also fails, listing every mismatch. With ``allow_empty=False`` an
    empty table fails too, at the cost of reading one row.
    Returns the list of columns checked.
    """
    names = set(df.columns)
    missing = [c for c in required if c not in names]
    if missing:
        raise SchemaError(f"missing required columns: {missing}")
    if types:
        actual = {f.name: f.dataType for f in df.schema.fields}
        wrong = [f"{c}: expected {t.simpleString()}, got {actual[c].simpleString()}"
                 for c, t in types.items() if c in actual and actual[c] != t]
        if wrong:
            raise SchemaError("type mismatch: " + "; ".join(wrong))
    if not allow_empty and df.isEmpty():
        raise SchemaError("table is empty")
    return list(required)
