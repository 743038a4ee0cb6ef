"""Profiles of the raw feed and of the current readings.

Each function takes ``(spark, root)`` and returns a small result table. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
(as views named after them) and serve as reference tests.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.operators import profile as ops
from cyclestat.plans.readings import raw_feed, readings
from cyclestat.sources.feed import MEASURES, readings_sql

# Demand and the eight weather measures, in report order.
ALL_MEASURES = ["demand", *MEASURES]
# Quantile ladder: 1, 5, 10, 25, 50, 75, 90, 95 and 99 percent.
LADDER = [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]
CATEGORIES = ["season", "holiday", "functioning"]
FEED_COLUMNS = ["reading_id", "station_id", "city_code", "date", "hour", "demand", *MEASURES,
                "season", "holiday", "functioning", "recorded_at"]


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns by kind, null cells and completeness of the raw feed."""
    return ops.overview(raw_feed(spark, root))


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share per raw feed column (NaN counts in doubles)."""
    return ops.missing_report(raw_feed(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated feed lines, and station-hours sent under several ids."""
    raw = raw_feed(spark, root)
    exact = ops.duplicate_count(raw)
    keys = (raw.where(F.col("station_id").isNotNull())
            .groupBy("station_id", "date", "hour").agg((F.min("reading_id") < F.max("reading_id")).alias("repeated"))
            .agg(F.count_if("repeated").cast("long").alias("repeated_keys")))
    return exact.crossJoin(keys)


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null and distinct counts and modal value per reading column."""
    return ops.cardinality(readings(spark, root))


def describe_measures(spark: SparkSession, root: str, by: list[str] | None = None) -> DataFrame:
    """Summary statistics of demand and each weather measure."""
    return ops.describe(readings(spark, root), ALL_MEASURES, by)


def shape_stats(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per measure."""
    return ops.shape_stats(readings(spark, root), ALL_MEASURES)


def demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Demand quantiles on the ladder, per city and for all cities (null city)."""
    return ops.quantiles(readings(spark, root), "demand", LADDER, by=["city_code"])


def iqr_outliers(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """IQR fences and the readings strictly outside them, per measure."""
    return ops.iqr_outliers(readings(spark, root), ALL_MEASURES, factor)


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and share of each season, holiday and functioning value."""
    return ops.value_counts(readings(spark, root), CATEGORIES)


def demand_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width demand histogram, empty bins kept."""
    return ops.histogram(readings(spark, root), "demand", bins)


def box_stats_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of demand per season."""
    r = readings(spark, root).where(F.col("season").isNotNull() & F.col("demand").isNotNull())
    return ops.box_stats(r, "demand", ["season"])


def demand_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings with demand at or below each distinct demand."""
    return ops.ecdf(readings(spark, root), "demand")


def demand_qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Demand quantiles against standard normal quantiles, p = 0.01..0.99."""
    return ops.qq_table(readings(spark, root), "demand")


def ks_normal_test(spark: SparkSession, root: str, mean: float | None = None,
                   std: float | None = None) -> DataFrame:
    """Kolmogorov-Smirnov test of standardised demand against N(0, 1)."""
    return ops.ks_normal_test(readings(spark, root), "demand", mean, std)


# ---------------------------------------------------------------- reference SQL

def _measures_long(source: str = "current_readings") -> str:
    casts = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in ALL_MEASURES)
    return (f"(UNPIVOT (SELECT {casts} FROM {source}) ON {', '.join(ALL_MEASURES)} "
            "INTO NAME measure VALUE value)")


TABLE_OVERVIEW_SQL = """
SELECT count(*) AS n_rows, 18 AS n_columns, 12 AS n_numeric, 5 AS n_text, 1 AS n_other,
       CAST(""" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in FEED_COLUMNS) + """ AS BIGINT) AS null_cells,
       100.0 * (1 - (""" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in FEED_COLUMNS) + """) / (count(*) * 18.0)) AS completeness
FROM bike_hourly"""

MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in MEASURES else "")
    + f") AS n_null, 100.0 * n_null / count(*) AS pct FROM bike_hourly"
    for c in FEED_COLUMNS)

DUPLICATE_REPORT_SQL = """
WITH g AS (SELECT count(*) AS c FROM bike_hourly GROUP BY ALL_COLS),
k AS (SELECT station_id, date, hour FROM bike_hourly WHERE station_id IS NOT NULL
      GROUP BY station_id, date, hour HAVING count(DISTINCT reading_id) > 1)
SELECT sum(c) AS rows, sum(c - 1) AS exact_duplicates, 100.0 * sum(c - 1) / sum(c) AS pct_exact,
       (SELECT count(*) FROM k) AS repeated_keys
FROM g""".replace("ALL_COLS", ", ".join(FEED_COLUMNS))

_READING_TYPES = [("station_id", "bigint"), ("ts", "timestamp_ntz"), ("city_code", "string"),
                  ("reading_id", "bigint"), ("recorded_at", "timestamp_ntz"), ("demand", "bigint"),
                  *[(m, "double") for m in MEASURES],
                  ("season", "string"), ("holiday", "boolean"), ("functioning", "boolean")]

COLUMN_CARDINALITY_SQL = readings_sql("\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, '{t}' AS spark_type, count({c}) AS non_null,
       count(DISTINCT {c}) AS n_distinct, count(DISTINCT {c}) / nullif(count({c}), 0)::DOUBLE AS distinct_ratio,
       (SELECT CAST({c} AS VARCHAR) FROM current_readings WHERE {c} IS NOT NULL
        GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value
FROM current_readings""" for c, t in _READING_TYPES))

DESCRIBE_MEASURES_SQL = readings_sql(f"""
SELECT measure, count(value) AS count, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std, var_samp(value) AS var, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, max(value) AS max,
       count(*) FILTER (WHERE value = 0) AS n_zero, 100.0 * count(*) FILTER (WHERE value = 0) / count(value) AS pct_zero
FROM {_measures_long()} GROUP BY measure""")

SHAPE_STATS_SQL = readings_sql(f"""
SELECT measure, n, skewness, kurtosis,
       CASE WHEN skewness IS NULL THEN NULL
            WHEN abs(skewness) < 0.5 THEN 'symmetric'
            WHEN abs(skewness) < 1 THEN 'moderate' || CASE WHEN skewness > 0 THEN '_right' ELSE '_left' END
            ELSE 'high' || CASE WHEN skewness > 0 THEN '_right' ELSE '_left' END END AS skew_class
FROM (SELECT measure, count(value) AS n,
             CASE WHEN var_pop(value) > 0 AND count(value) > 2 THEN skewness(value) END AS skewness,
             CASE WHEN var_pop(value) > 0 AND count(value) > 3 THEN kurtosis(value) END AS kurtosis
      FROM {_measures_long()} GROUP BY measure)""")

DEMAND_QUANTILES_SQL = readings_sql("""
WITH q AS (
  SELECT city_code, quantile_cont(CAST(demand AS DOUBLE), [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS qs
  FROM current_readings WHERE demand IS NOT NULL GROUP BY ROLLUP (city_code))
SELECT city_code, p, qs[i] AS value
FROM q, (SELECT unnest([0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]::DOUBLE[]) AS p,
                unnest(range(1, 10)) AS i)""")

IQR_OUTLIERS_SQL = readings_sql(f"""
WITH long AS (SELECT * FROM {_measures_long()}),
f AS (SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY measure)
SELECT f.measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       100.0 * n_outliers / count(*) AS pct
FROM long JOIN f USING (measure) GROUP BY f.measure, q1, q3""")

CATEGORY_VALUE_COUNTS_SQL = readings_sql("""
WITH s AS (
  SELECT 'season' AS column, season AS value FROM current_readings
  UNION ALL SELECT 'holiday', CAST(holiday AS VARCHAR) FROM current_readings
  UNION ALL SELECT 'functioning', CAST(functioning AS VARCHAR) FROM current_readings)
SELECT "column", value, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY "column") AS share
FROM s WHERE value IS NOT NULL GROUP BY "column", value""")


def _histogram_sql(source: str, col: str, bins: int) -> str:
    return f"""
hv AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {col} IS NOT NULL),
hr AS (SELECT min(x) AS mn, max(x) AS mx,
              CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM hv),
hb AS (SELECT CASE WHEN mn = mx THEN 1 ELSE least(CAST(floor((x - mn) * {bins} / (mx - mn)) AS BIGINT) + 1, {bins}) END AS bin,
              count(*) AS count
       FROM hv, hr GROUP BY ALL),
hist AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / {bins}) AS lower, lo + b * ((hi - lo) / {bins}) AS upper,
                coalesce(hb.count, 0) AS count
         FROM hr, range(1, {bins} + 1) t(b) LEFT JOIN hb ON hb.bin = b
         WHERE hr.mn IS NOT NULL)"""


DEMAND_HISTOGRAM_SQL = readings_sql("WITH" + _histogram_sql("current_readings", "demand", 50)
                                    + "\nSELECT bin, lower, upper, count FROM hist")

BOX_STATS_BY_SEASON_SQL = readings_sql("""
WITH v AS (SELECT season, CAST(demand AS DOUBLE) AS x FROM current_readings
           WHERE season IS NOT NULL AND demand IS NOT NULL),
q AS (SELECT season, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
             avg(x) AS mean FROM v GROUP BY season)
SELECT q.season, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       mean
FROM v JOIN q USING (season) GROUP BY q.season, q1, median, q3, mean""")

DEMAND_ECDF_SQL = readings_sql("""
SELECT demand, count(*) AS n,
       sum(count(*)) OVER (ORDER BY demand) / sum(count(*)) OVER () AS cum_share
FROM current_readings WHERE demand IS NOT NULL GROUP BY demand""")

_QQ_POSITIONS = [round(i / 100, 2) for i in range(1, 100)]
DEMAND_QQ_TABLE_SQL = readings_sql(
    "WITH pos AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i + 1}, {p}, {NormalDist().inv_cdf(p)!r})" for i, p in enumerate(_QQ_POSITIONS))
    + """) t(i, p, theoretical)),
q AS (SELECT quantile_cont(CAST(demand AS DOUBLE), """ + str(_QQ_POSITIONS) + """) AS qs,
             avg(demand) AS m, stddev_samp(demand) AS sd
      FROM current_readings WHERE demand IS NOT NULL)
SELECT CAST(p AS DOUBLE) AS p, qs[i] AS sample, CAST(theoretical AS DOUBLE) AS theoretical, (qs[i] - m) / sd AS standardized FROM pos, q""")
