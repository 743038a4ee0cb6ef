"""Loading jobs: raw feed lines to the current-readings and quarantine tables.

Every analysis in ``cyclestat.plans`` starts from :func:`readings`, the
current readings derived from ``bike_hourly`` under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclestat.session import scratch_path
from cyclestat.sources import feed, uploads
from cyclestat.sources.tables import read_table


def raw_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_hourly")


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Current readings: one validated, cleaned line per station and hour."""
    return feed.current_readings(raw_feed(spark, root))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Operating current readings with a demand: the rows models learn from."""
    return feed.operating_rows(readings(spark, root))


def load_hourly_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Batch load: validate the feed, write current readings, return the table.

    The table is written partitioned by month of ts (idempotent overwrite) to
    ``output``, by default a fresh folder under the checkpoint root, and the
    returned DataFrame reads it back, so later steps start from stored data
    rather than re-running the deduplication.
    """
    path = output or scratch_path(spark, "current_readings")
    feed.write_readings(readings(spark, root), path)
    return spark.read.parquet(path).select(*feed.READING_COLUMNS)


def quarantine_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Feed lines that cannot become readings, one per reading_id, with the reason.

    Written to ``output`` (default: a fresh folder under the checkpoint root)
    and returned from there.
    """
    path = output or scratch_path(spark, "quarantine")
    feed.write_quarantine(feed.quarantined_lines(raw_feed(spark, root)), path)
    return spark.read.parquet(path)


def ingest_uploads(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Decode and parse uploaded CSV files into typed hourly rows.

    Parsed rows and quarantined lines are written under ``output`` (default:
    a fresh folder under the checkpoint root); the parsed rows are returned.
    """
    path = output or scratch_path(spark, "uploads")
    rows, bad = uploads.ingest(read_table(spark, root, "upload_files"))
    uploads.write_ingested(rows, bad, path)
    return spark.read.parquet(f"{path}/rows")
