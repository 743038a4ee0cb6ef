"""Streaming upkeep of weather warnings: one per city and spell of extreme weather.

Each micro-batch first brings the current readings up to date (see
``streaming.readings``), then the warnings that its lines can have changed: a
late line may join two spells, a correction may shorten, split or remove one.
Only readings around the hours that the batch touches are read again.

Every batch writes the whole table of warnings, a row per spell, as a new
snapshot named after its batch id and made from the previous one. A batch that
is repeated after a stop therefore gives the same snapshot, and readers always
find a complete table. Old snapshots are kept; delete them by your own
retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclestat.functions import weather as wx
from cyclestat.functions.columns import flag
from cyclestat.session import scratch_path
from cyclestat.sources import feed
from cyclestat.sources.tables import read_table
from cyclestat.streaming.readings import _stored, feed_files, upsert_batch

# The longest step between two readings of one spell.
GAP_HOURS = 3
WARNING_COLUMNS = ["city_code", "starts_at", "ends_at", "n_stations", "causes"]


def weather_spells(readings: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Warnings of the given readings: per city, extreme readings joined by steps of at most ``gap_hours``.

    Spells are found on the hours of a city, at most one row each. Stations are
    then counted by station first, so a long spell in a large city is spread
    over many tasks.
    """
    causes = wx.extreme_causes()
    extreme = readings.where(wx.extreme()).select("city_code", "ts", "station_id", *[flag(c).alias(n) for n, c in causes.items()])
    order = Window.partitionBy("city_code").orderBy("ts")
    step = F.col("ts") > F.lag("ts").over(order) + F.make_dt_interval(hours=F.lit(gap_hours))
    hours = extreme.select("city_code", "ts").distinct().withColumn("_first", F.when(F.coalesce(step, F.lit(True)), F.col("ts")))
    hours = hours.select("city_code", "ts", F.max("_first").over(order).alias("starts_at"))
    stations = extreme.join(hours, ["city_code", "ts"]).groupBy("city_code", "starts_at", "station_id").agg(
        F.max("ts").alias("ends_at"), *[F.max(n).alias(n) for n in causes])
    return stations.groupBy("city_code", "starts_at").agg(
        F.max("ends_at").alias("ends_at"), F.count(F.lit(1)).alias("n_stations"),
        F.array_compact(F.array(*[F.when(F.max(n) == 1, F.lit(n)) for n in causes])).alias("causes")).select(*WARNING_COLUMNS)


def refresh_warnings(warnings: DataFrame | None, readings: DataFrame, first: object, last: object, gap_hours: int = GAP_HOURS) -> DataFrame:
    """The warnings after readings between ``first`` and ``last`` (timestamps) changed.

    Warnings within ``gap_hours`` of these hours are found anew from the
    readings of their whole spell; all others stay. ``readings`` carries
    ``month``, by which it is stored.
    """
    gap = F.make_dt_interval(hours=F.lit(gap_hours))
    low, high = (F.lit(t).cast("timestamp_ntz") for t in (first, last))
    if warnings is None:
        return weather_spells(readings, gap_hours)
    near = (F.col("ends_at") >= low - gap) & (F.col("starts_at") <= high + gap)
    reach = warnings.where(near).groupBy("city_code").agg(F.min("starts_at").alias("_from"), F.max("ends_at").alias("_to"))  # a row a city
    span = reach.agg(F.least(F.min("_from"), low).alias("a"), F.greatest(F.max("_to"), high).alias("b")).first()
    stored = readings.where(F.col("month").between(f"{span['a']:%Y-%m}", f"{span['b']:%Y-%m}"))
    around = stored.join(F.broadcast(reach), "city_code", "left").where(
        F.col("ts").between(F.least("_from", low), F.greatest("_to", high)))
    return warnings.where(~near).unionByName(weather_spells(around, gap_hours))


def _snapshot(spark: SparkSession, warnings: str, before: int | None = None) -> DataFrame | None:
    """The latest snapshot of the warnings, or the latest of an earlier batch; None if there is none."""
    done = _stored(spark, f"{warnings}/done")
    if done is None:
        return None
    batch = done.where(F.col("batch_id") < before if before is not None else F.lit(True)).agg(F.max("batch_id")).first()[0]
    return None if batch is None else spark.read.parquet(f"{warnings}/snapshots/{batch}")


def warn_batch(batch: DataFrame, batch_id: int, output: str, gap_hours: int = GAP_HOURS) -> None:
    """Apply one micro-batch of raw feed lines to the readings and the warnings under ``output``."""
    spark = batch.sparkSession
    upsert_batch(batch, batch_id, f"{output}/readings", f"{output}/quarantine", f"{output}/staged")
    touched = feed.normalise(feed.valid_lines(batch)).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    if touched["first"] is None:
        return
    fresh = refresh_warnings(_snapshot(spark, f"{output}/warnings", batch_id), spark.read.parquet(f"{output}/readings"),
                             touched["first"], touched["last"], gap_hours)
    fresh.write.mode("overwrite").parquet(f"{output}/warnings/snapshots/{batch_id}")
    spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(f"{output}/warnings/done")


def read_warnings(spark: SparkSession, output: str) -> DataFrame:
    """The table of warnings as of the last finished batch."""
    found = _snapshot(spark, f"{output}/warnings")
    if found is None:
        return spark.createDataFrame([], "city_code string, starts_at timestamp_ntz, ends_at timestamp_ntz, n_stations long, causes array<string>")
    return found


def start_warnings_stream(spark: SparkSession, source: str, output: str, files_per_batch: int | None = None,
                          available_now: bool = True, file_filter: str = "*.parquet", gap_hours: int = GAP_HOURS) -> StreamingQuery:
    """Start the stream from a folder of feed-line Parquet files; its progress is kept under ``output`` too."""
    schema = spark.read.option("pathGlobFilter", file_filter).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_filter)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.foreachBatch(lambda df, i: warn_batch(df, i, output, gap_hours)).option(
        "checkpointLocation", f"{output}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_weather_warnings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the stream over the feed table until all its input is processed; return the table of warnings."""
    out = output or scratch_path(spark, "warnings")
    read_table(spark, root, "bike_hourly")  # fail early when the table is missing
    start_warnings_stream(spark, feed_files(root), out).awaitTermination()
    return read_warnings(spark, out)


# The same warnings from all current readings.
WEATHER_WARNINGS_SQL = feed.readings_sql(f"""WITH
x AS (SELECT city_code, ts, station_id, [temperature < -10, temperature > 35, humidity > 90, humidity < 20, rain > 10, snow > 5] AS terms
      FROM current_readings),
e AS (SELECT * FROM x WHERE list_contains(terms, true)),
s AS (SELECT *, ts <= lag(ts) OVER (PARTITION BY city_code ORDER BY ts) + INTERVAL {GAP_HOURS} HOURS AS joined FROM e),
n AS (SELECT *, count(*) FILTER (WHERE joined IS NOT TRUE) OVER (PARTITION BY city_code ORDER BY ts) AS spell FROM s)
SELECT city_code, min(ts), max(ts), count(DISTINCT station_id),
       list_filter([""" + ", ".join(f"CASE WHEN bool_or(terms[{i}]) THEN '{c}' END" for i, c in enumerate(
           ["cold", "heat", "humid", "dry", "rain", "snow"], 1)) + """], lambda c: c IS NOT NULL)
FROM n GROUP BY city_code, spell""")
