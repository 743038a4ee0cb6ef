"""Streaming upkeep of the current-readings table.

Feed lines arrive as files. Each micro-batch is validated with the same rules
as the batch load; invalid lines go to the quarantine table and valid lines
are upserted into the target by (station_id, ts): per key the line with the
latest recorded_at (ties: larger reading_id) wins, whichever batch it came in.

The upsert rewrites only the month partitions the batch touches: it merges
the batch with those partitions, stages the result under the checkpoint root
and overwrites the months from the staged copy (dynamic partition overwrite).
A stop during the overwrite can leave months missing, so a complete staged
copy is recorded under its batch id first, and a replay of the batch finishes
from that copy instead of merging with what is left of the target.

"Keep the latest line per key" gives the same result however often a line is
applied, so replaying a batch changes nothing, and the stream checkpoint makes
sure no input is skipped. The final table therefore equals the batch load of
all input, independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cyclestat.session import checkpoint_root, scratch_path
from cyclestat.sources import feed
from cyclestat.sources.tables import read_table

KEY = ["station_id", "ts"]


def _latest_per_key(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEY).orderBy(F.col("recorded_at").desc(), F.col("reading_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _stored(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored table, or None where nothing is stored yet; any other failure to read it stops the batch."""
    try:
        return spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise


def _replace_months(rows: DataFrame, target: str) -> None:
    """Overwrite the months of ``rows`` in the target; other months stay."""
    (rows.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target))


def upsert_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str, staging: str) -> None:
    """Merge one micro-batch of raw feed lines into the target and quarantine tables.

    ``staging`` belongs to one stream: it records where the merged months of
    each of its batch ids are staged.
    """
    spark = batch.sparkSession
    record = f"{staging}/{batch_id}"
    staged = _stored(spark, record)
    if staged is not None:  # an earlier attempt stopped during or after the overwrite
        _replace_months(spark.read.parquet(staged.first()["path"]), target)
        return
    batch = batch.persist()
    tagged = feed.tag_lines(batch)
    bad = tagged.where(F.col("reason").isNotNull()).select("reading_id", "reason").dropDuplicates(["reading_id"])
    # One folder per batch id: replaying a batch overwrites its own output only.
    bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine)
    fresh = feed.current_readings(batch).withColumn("month", F.date_format("ts", "yyyy-MM"))
    months = [r["month"] for r in fresh.select("month").distinct().collect()]  # months in one batch
    if not months:
        batch.unpersist()
        return
    existing = _stored(spark, target)
    if existing is None:  # the first batch creates the target
        merged = fresh
    else:
        existing = existing.where(F.col("month").isin(*months))
        merged = _latest_per_key(existing.select(*fresh.columns).unionByName(fresh))
    path = scratch_path(spark, f"upsert-{batch_id}")
    merged.write.parquet(path)
    spark.range(1).select(F.lit(path).alias("path")).coalesce(1).write.mode("append").parquet(record)
    _replace_months(spark.read.parquet(path), target)
    batch.unpersist()


def start_readings_stream(spark: SparkSession, source: str, target: str, quarantine: str,
                          checkpoint: str | None = None, files_per_batch: int | None = None,
                          available_now: bool = True, file_filter: str | None = None) -> StreamingQuery:
    """Start the stream from a folder (or glob) of feed-line Parquet files,
    optionally only the files whose names match ``file_filter``."""
    batch_reader = spark.read.option("pathGlobFilter", file_filter) if file_filter else spark.read
    schema = batch_reader.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    checkpoint = checkpoint or f"{checkpoint_root(spark)}/cyclestat/stream-readings"
    # Inside the checkpoint: whoever deletes it to start over deletes the records of its batch ids too.
    writer = (stream.writeStream.foreachBatch(
        lambda df, bid: upsert_batch(df, bid, target, quarantine, f"{checkpoint}/staged"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*feed.READING_COLUMNS)


def feed_files(root: str) -> str:
    """A glob of the feed table, whether it is stored as one file or as a folder of files of any name."""
    return f"{root.rstrip('/')}/bike_hourly*.parquet"


def stream_hourly_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the stream over the feed table until all its input is processed; return the target table."""
    out = output or scratch_path(spark, "stream")
    read_table(spark, root, "bike_hourly")  # fail early when the table is missing
    query = start_readings_stream(spark, feed_files(root), f"{out}/readings", f"{out}/quarantine",
                                  checkpoint=f"{out}/_checkpoint")
    query.awaitTermination()
    return read_target(spark, f"{out}/readings")
