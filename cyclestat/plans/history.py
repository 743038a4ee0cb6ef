"""Readings over time: their versions and arrival, missing hours, missing weather, and uploads merged in.

Feeds deliver lines late, correct them and skip hours. These jobs keep what
was known when, show how long to wait for complete data, and fill or list what
is missing. Windows run per station and hour, or per station or city over
hours of its history, so the rows of a window are bounded by the calendar, not
by the size of the feed. ``*_SQL`` constants restate the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import compose_timestamp
from cyclestat.plans.readings import raw_feed, readings
from cyclestat.session import scratch_path
from cyclestat.sources import feed, uploads
from cyclestat.sources.feed import MEASURES, readings_sql
from cyclestat.sources.tables import read_table

HISTORY_COLUMNS = ["reading_id", "station_id", "ts", "version", "demand", "valid_from", "valid_to", "is_current"]
MERGED_COLUMNS = ["station_id", "ts", "demand", *MEASURES, "season", "holiday", "functioning", "source", "arrived_at"]


def reading_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every version of each hourly reading with the time it was valid.

    ``valid_from <= moment < valid_to`` (or no ``valid_to``) selects the
    readings as they stood at a moment, so old training data can be rebuilt.
    Written by month to ``output``, by default a new folder under the
    checkpoint root, and read back from there.
    """
    path = output or scratch_path(spark, "reading_history")
    feed.write_readings(feed.reading_versions(raw_feed(spark, root)).select(*HISTORY_COLUMNS), path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def _days_waited(arrived: str) -> Column:
    """Whole days from the midnight that ends ``day`` until ``arrived``, rounded up, at least 0."""
    date = F.to_date(arrived)
    after_midnight = (F.col(arrived) > compose_timestamp(date, F.lit(0))).cast("int")
    return F.greatest(F.datediff(date, "day") - 1 + after_midnight, F.lit(0))


def arrival_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the share of readings first reported, and settled for good, within so many days.

    First and last arrival are one partial aggregate per station and hour;
    what remains is a count per city and number of days.
    """
    last = F.struct("recorded_at", "reading_id")
    waits = (feed.valid_lines(raw_feed(spark, root)).groupBy("station_id", "day", "hour")
             .agg(F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last"),
                  F.max_by("city_code", last).alias("city_code"))
             .select("city_code", F.explode(F.array(
                 F.struct(_days_waited("first").alias("days"), F.lit(1).alias("reported"), F.lit(0).alias("settled")),
                 F.struct(_days_waited("last").alias("days"), F.lit(0).alias("reported"), F.lit(1).alias("settled")),
             )).alias("w")))
    per_day = waits.groupBy("city_code", "w.days").agg(F.sum("w.reported").alias("reported"), F.sum("w.settled").alias("settled"))
    city = Window.partitionBy("city_code")
    so_far = city.orderBy("days")
    n = F.sum("reported").over(city)
    return per_day.select("city_code", "days", n.alias("n"),
                          (100.0 * F.sum("reported").over(so_far) / n).alias("pct_reported"),
                          (100.0 * F.sum("settled").over(so_far) / n).alias("pct_settled"))


def _hour_number(ts: str | Column) -> Column:
    """Hours since 1970 of a full hour, free of time zones."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The longest unbroken runs of hours a station did not report, between its first and last reading."""
    hours = Window.partitionBy("station_id").orderBy("ts")
    r = readings(spark, root).select("station_id", "ts").withColumn("next", F.lead("ts").over(hours))
    missing = _hour_number("next") - _hour_number("ts") - 1
    hour = F.expr("INTERVAL 1 HOUR")
    return r.select("station_id", (F.col("ts") + hour).alias("gap_start"), (F.col("next") - hour).alias("gap_end"),
                    missing.alias("hours")).where(F.col("hours") > 0)


def merge_readings(feed_readings: DataFrame, upload_rows: DataFrame, files: DataFrame) -> DataFrame:
    """The reading that arrived last per station and hour, from current feed readings or parsed upload rows.

    A reading is taken whole, so a newer missing value replaces an older one.
    Ties go to the feed, then to the later file and line. Rows without a
    station are left out.
    """
    arrivals = files.select("file_id", "uploaded_at").dropDuplicates(["file_id"])
    uploaded = feed.normalise(upload_rows.where(F.col("station_id").isNotNull())
                              .join(arrivals, "file_id").withColumnRenamed("date", "day"))
    both = (feed_readings.withColumns({"source": F.lit("feed"), "arrived_at": F.col("recorded_at"),
                                       "_item": F.col("reading_id"), "_line": F.lit(0)})
            .select(*MERGED_COLUMNS, "_item", "_line")
            .unionByName(uploaded.withColumns({"source": F.lit("upload"), "arrived_at": F.col("uploaded_at"),
                                               "_item": F.col("file_id"), "_line": F.col("line_no")})
                         .select(*MERGED_COLUMNS, "_item", "_line")))
    newest = Window.partitionBy("station_id", "ts").orderBy(
        F.col("arrived_at").desc(), F.col("source"), F.col("_item").desc(), F.col("_line").desc())
    return both.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).select(*MERGED_COLUMNS)


def merge_uploads(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One table of the newest reading per station and hour from the feed and from uploaded files.

    Written by month to ``output``, by default a new folder under the
    checkpoint root; the same input leaves the table unchanged.
    """
    path = output or scratch_path(spark, "merged_readings")
    files = read_table(spark, root, "upload_files")
    feed.write_readings(merge_readings(readings(spark, root), uploads.ingest(files)[0], files), path)
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def fill_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Readings with missing weather filled from their city's neighbouring hours.

    A missing value becomes the mean the city's other stations report for the
    hour, else a line between the nearest hours that have one, else the nearest
    hour's mean, else the mean of all readings. The city series has one row per
    city and hour, so only it is sorted; readings join it by that key.
    """
    r = readings(spark, root).select("station_id", "ts", "city_code", *MEASURES)
    series = r.groupBy("city_code", "ts").agg(*[F.avg(m).alias(m) for m in MEASURES]).withColumn("_t", _hour_number("ts"))
    known = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("_t").alias("t"), F.col(m).alias("v"))) for m in MEASURES}
    earlier, later = (Window.partitionBy("city_code").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
                      for order in (F.col("ts"), F.col("ts").desc()))
    series = series.withColumns({f"_a_{m}": F.last(known[m], ignorenulls=True).over(earlier) for m in MEASURES})
    series = series.withColumns({f"_b_{m}": F.last(known[m], ignorenulls=True).over(later) for m in MEASURES})

    def estimate(m: str) -> Column:
        a, b = F.col(f"_a_{m}"), F.col(f"_b_{m}")
        between = a.v + (b.v - a.v) * (F.col("_t") - a.t) / (b.t - a.t)
        return F.coalesce(F.when(b.t > a.t, between), a.v, b.v)

    series = series.select("city_code", "ts", *[estimate(m).alias(f"_s_{m}") for m in MEASURES])
    overall = r.agg(*[F.avg(m).alias(f"_o_{m}") for m in MEASURES])
    filled = {m: F.coalesce(m, f"_s_{m}", f"_o_{m}") for m in MEASURES}
    n_filled = sum(((F.col(m).isNull() & filled[m].isNotNull()).cast("int") for m in MEASURES), F.lit(0))
    return (r.join(series, ["city_code", "ts"], "left").crossJoin(F.broadcast(overall))  # one row
            .select("station_id", "ts", *[v.alias(m) for m, v in filled.items()], n_filled.alias("n_filled")))


# Distinct valid lines with their order of arrival per station and hour.
_VERSIONS = r"""
WITH lines AS (
  SELECT DISTINCT reading_id, station_id, city_code, hour, recorded_at, demand,
         CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM bike_hourly),
versions AS (
  SELECT *, CAST(d AS TIMESTAMP) + to_hours(hour) AS ts, row_number() OVER w AS version,
         lead(recorded_at) OVER w AS valid_to, lead(reading_id) OVER w IS NULL AS is_current
  FROM lines WHERE station_id IS NOT NULL AND d IS NOT NULL AND hour BETWEEN 0 AND 23
  WINDOW w AS (PARTITION BY station_id, d, hour ORDER BY recorded_at, reading_id))"""

READING_HISTORY_SQL = _VERSIONS + """
SELECT reading_id, station_id, ts, CAST(version AS INTEGER) AS version, CASE WHEN demand >= 0 THEN demand END AS demand,
       recorded_at AS valid_from, valid_to, is_current
FROM versions"""

ARRIVAL_COMPLETENESS_SQL = _VERSIONS + """,
arrivals AS (
  SELECT arg_max(city_code, version) AS city_code, CAST(d + 1 AS TIMESTAMP) AS midnight,
         min(recorded_at) AS first, max(recorded_at) AS last
  FROM versions GROUP BY station_id, d, hour),
waits AS (
  SELECT city_code, greatest(0, ceil(epoch_us(first - midnight) / 86400e6)) AS reported,
         greatest(0, ceil(epoch_us(last - midnight) / 86400e6)) AS settled
  FROM arrivals),
days AS (SELECT city_code, reported AS days FROM waits UNION SELECT city_code, settled FROM waits)
SELECT city_code, CAST(days AS INTEGER) AS days, count(*) AS n,
       100.0 * count(*) FILTER (WHERE reported <= days) / count(*) AS pct_reported,
       100.0 * count(*) FILTER (WHERE settled <= days) / count(*) AS pct_settled
FROM days JOIN waits USING (city_code) GROUP BY city_code, days"""

COVERAGE_GAPS_SQL = readings_sql("""
WITH span AS (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
              FROM current_readings GROUP BY station_id),
missing AS (SELECT station_id, ts, ts - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY ts)) AS run
            FROM span ANTI JOIN current_readings USING (station_id, ts))
SELECT station_id, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS hours
FROM missing GROUP BY station_id, run""")


def _filled_sql(m: str) -> str:
    return f"""CASE WHEN r.{m} IS NOT NULL THEN r.{m} ELSE coalesce(
      (SELECT avg({m}) FROM current_readings c WHERE c.city_code = r.city_code AND c.ts = r.ts),
      (SELECT CASE WHEN a.ts IS NULL THEN b.v WHEN b.ts IS NULL THEN a.v
                   ELSE a.v + (b.v - a.v) * epoch(r.ts - a.ts) / epoch(b.ts - a.ts) END
       FROM (SELECT max(ts) AS ts, arg_max({m}, ts) AS v FROM city WHERE city_code = r.city_code AND ts < r.ts AND {m} IS NOT NULL) a,
            (SELECT min(ts) AS ts, arg_min({m}, ts) AS v FROM city WHERE city_code = r.city_code AND ts > r.ts AND {m} IS NOT NULL) b),
      (SELECT avg({m}) FROM current_readings)) END AS {m}"""


FILL_WEATHER_GAPS_SQL = readings_sql(f"""
WITH city AS (SELECT city_code, ts, {', '.join(f'avg({m}) AS {m}' for m in MEASURES)} FROM current_readings GROUP BY city_code, ts)
SELECT station_id, ts, {', '.join(_filled_sql(m) for m in MEASURES)},
       CAST({' + '.join(f'(r.{m} IS NULL)::INTEGER' for m in MEASURES)} AS INTEGER) AS n_filled
FROM current_readings r""")
