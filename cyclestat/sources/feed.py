"""Raw hourly feed lines to current readings.

A feed line is valid when it names a station, its day-first date is a real
day and its hour is 0..23. Among valid lines for the same station, day and
hour, the one recorded last wins (ties to the larger reading id), so late
corrections replace older values and exact resends collapse. Categories are
normalised and impossible values (negative demand, NaN measures) become null.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclestat.functions.columns import compose_timestamp, nan_to_null, parse_day_first
from cyclestat.sources.tables import validate

# The eight weather measures carried by every reading.
MEASURES = ["temperature", "humidity", "wind", "visibility", "dew_point", "solar", "rain", "snow"]
# Season names after normalisation.
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]

FEED_TYPES = {
    "reading_id": T.LongType(), "station_id": T.LongType(), "city_code": T.StringType(),
    "date": T.StringType(), "hour": T.IntegerType(), "demand": T.LongType(),
    **{m: T.DoubleType() for m in MEASURES},
    "season": T.StringType(), "holiday": T.StringType(), "functioning": T.StringType(),
    "recorded_at": T.TimestampNTZType(),
}

READING_COLUMNS = ["station_id", "ts", "city_code", "reading_id", "recorded_at", "demand",
                   *MEASURES, "season", "holiday", "functioning"]

#: Feed lines that one task sorts, which takes about 120 MB.
LINES_PER_TASK = 500_000

# Quarantine reasons, in the order the rules are checked.
REASONS = ["no_station", "bad_date", "bad_hour"]


def validate_feed(raw: DataFrame) -> DataFrame:
    """Fail fast when the feed lacks a column or carries a wrong type."""
    validate(raw, list(FEED_TYPES), FEED_TYPES)
    return raw


def tag_lines(raw: DataFrame) -> DataFrame:
    """Adds ``day`` (parsed date) and ``reason`` (first failing rule, or null)."""
    day = parse_day_first("date")
    reason = (F.when(F.col("station_id").isNull(), F.lit("no_station"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(~F.col("hour").between(0, 23) | F.col("hour").isNull(), F.lit("bad_hour")))
    return raw.withColumns({"day": day, "reason": reason})


def valid_lines(raw: DataFrame) -> DataFrame:
    """The feed lines that can become readings, as delivered, with ``day``."""
    return tag_lines(validate_feed(raw)).where(F.col("reason").isNull()).drop("reason")


def normalise(lines: DataFrame) -> DataFrame:
    """Adds ``ts`` from day and hour; impossible values and unknown categories become null."""
    season = F.initcap(F.lower(F.trim(F.col("season"))))
    holiday = F.lower(F.trim(F.col("holiday")))
    functioning = F.lower(F.trim(F.col("functioning")))
    return lines.withColumns({
        "ts": compose_timestamp("day", "hour"),
        "demand": F.when(F.col("demand") >= 0, F.col("demand")),
        **{m: nan_to_null(m) for m in MEASURES},
        "season": F.when(season.isin(*SEASONS), season),
        "holiday": F.when(holiday == "holiday", F.lit(True)).when(holiday == "no holiday", F.lit(False)),
        "functioning": F.when(functioning == "yes", F.lit(True)).when(functioning == "no", F.lit(False)),
    })


def lines_by_hour(raw: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """The valid lines, cleaned, those of a station and hour in one partition.

    The number of partitions grows with the feed, so that a task never sorts
    many more than ``lines_per_task`` lines. A feed too small to keep all cores
    busy that way is dealt as the session's settings say.
    """
    parts = math.ceil(raw.count() / lines_per_task)
    many = [parts] if parts > raw.sparkSession.sparkContext.defaultParallelism else []
    return normalise(valid_lines(raw)).select(*READING_COLUMNS).repartition(*many, "station_id", "ts")


def current_readings(raw: DataFrame) -> DataFrame:
    """One current, cleaned reading per (station_id, ts).

    The latest line per key is picked with a ranked window over the key. The
    key is a station-hour, so groups hold a handful of lines and a busy station
    or city cannot skew a task. Lines are cleaned and dealt by key first: they
    are narrower then, and are sorted only in the shuffled partitions, whose
    size stays the same however large the feed is.
    """
    latest = Window.partitionBy("station_id", "ts").orderBy(F.col("recorded_at").desc(), F.col("reading_id").desc())
    return lines_by_hour(raw).withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")


def reading_versions(raw: DataFrame) -> DataFrame:
    """Every distinct valid line, cleaned, with its place among the versions of its station and hour.

    Adds ``version`` (from 1, in order of arrival, ties by reading id),
    ``valid_from``, ``valid_to`` (null for the last) and ``is_current``. Lines
    are shuffled and sorted once, by station and hour; resends, which are equal
    to the line before them in that order, are dropped after it.
    """
    arrival = Window.partitionBy("station_id", "ts").orderBy("recorded_at", "reading_id")
    lines = lines_by_hour(raw)
    resent = F.lag("reading_id").over(arrival).eqNullSafe(F.col("reading_id"))
    return lines.withColumn("_resent", resent).where(~F.col("_resent")).drop("_resent").withColumns({
        "version": F.row_number().over(arrival),
        "valid_from": F.col("recorded_at"),
        "valid_to": F.lead("recorded_at").over(arrival),
        "is_current": F.lead("reading_id").over(arrival).isNull(),
    })


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct reading_id that breaks a rule, with the reason."""
    tagged = tag_lines(validate_feed(raw)).where(F.col("reason").isNotNull())
    return tagged.select("reading_id", "reason").dropDuplicates(["reading_id"])


def operating_rows(readings: DataFrame) -> DataFrame:
    """Model rows: operating readings (functioning not false) with a demand."""
    return readings.where(~F.col("functioning").eqNullSafe(False) & F.col("demand").isNotNull())


def write_readings(readings: DataFrame, path: str) -> str:
    """Write current readings partitioned by month of ts.

    Dynamic partition overwrite replaces exactly the months present in the
    input, so re-running on the same input leaves the table unchanged. A large
    month is spread over several tasks and files.
    """
    (readings.withColumn("month", F.date_format("ts", "yyyy-MM"))
     .hint("rebalance", "month")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("month")
     .parquet(path))
    return path


def write_quarantine(lines: DataFrame, path: str) -> str:
    """Write quarantined lines with their reason as a separate table."""
    lines.write.mode("overwrite").parquet(path)
    return path


# DuckDB form of the current readings over a view named bike_hourly. It is the
# shared first step of the reference SQL for the analyses of readings.
CURRENT_READINGS_CTE = r"""
current_readings AS (
  SELECT station_id,
         CAST(d AS TIMESTAMP) + to_hours(hour) AS ts,
         city_code, reading_id, recorded_at,
         CASE WHEN demand >= 0 THEN demand END AS demand,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
         CASE WHEN NOT isnan(humidity) THEN humidity END AS humidity,
         CASE WHEN NOT isnan(wind) THEN wind END AS wind,
         CASE WHEN NOT isnan(visibility) THEN visibility END AS visibility,
         CASE WHEN NOT isnan(dew_point) THEN dew_point END AS dew_point,
         CASE WHEN NOT isnan(solar) THEN solar END AS solar,
         CASE WHEN NOT isnan(rain) THEN rain END AS rain,
         CASE WHEN NOT isnan(snow) THEN snow END AS snow,
         CASE WHEN upper(substr(trim(season), 1, 1)) || lower(substr(trim(season), 2))
                   IN ('Winter', 'Spring', 'Summer', 'Autumn')
              THEN upper(substr(trim(season), 1, 1)) || lower(substr(trim(season), 2)) END AS season,
         CASE lower(trim(holiday)) WHEN 'holiday' THEN true WHEN 'no holiday' THEN false END AS holiday,
         CASE lower(trim(functioning)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS functioning
  FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, d, hour
                                 ORDER BY recorded_at DESC, reading_id DESC) AS rk
    FROM (SELECT *, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
                         THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
          FROM bike_hourly)
    WHERE station_id IS NOT NULL AND d IS NOT NULL AND hour BETWEEN 0 AND 23
  ) WHERE rk = 1
),
model_rows AS (
  SELECT * FROM current_readings
  WHERE functioning IS DISTINCT FROM false AND demand IS NOT NULL
)"""

CURRENT_READINGS_SQL = "WITH" + CURRENT_READINGS_CTE + "\nSELECT * FROM current_readings"

QUARANTINED_LINES_SQL = r"""
SELECT reading_id, min(reason) AS reason FROM (
  SELECT reading_id,
         CASE WHEN station_id IS NULL THEN 'no_station'
              WHEN NOT coalesce(regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}'), false)
                   OR try_strptime(date, '%d/%m/%Y') IS NULL THEN 'bad_date'
              WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END AS reason
  FROM bike_hourly)
WHERE reason IS NOT NULL
GROUP BY reading_id"""


def readings_sql(select: str) -> str:
    """Reference SQL: the current-readings CTE followed by more CTEs/SELECT."""
    select = select.strip()
    if select.upper().startswith("WITH"):
        return "WITH" + CURRENT_READINGS_CTE + ",\n" + select[4:].lstrip()
    return "WITH" + CURRENT_READINGS_CTE + "\n" + select
