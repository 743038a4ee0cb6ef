"""Demand as hourly series: lags, trailing means, autocorrelation, curves.

Per-station series are ordered by ts; lags count rows, so gaps shift them.
Functions take ``(spark, root)``; ``*_SQL`` constants restate the results in
DuckDB SQL over the raw tables as reference tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.operators import profile as profile_ops
from cyclestat.operators import timeseries as ops
from cyclestat.plans.readings import readings
from cyclestat.sources.feed import readings_sql

LAGS = [1, 24, 168]
TRAILING = [3, 24]


def _operating(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).where(~F.col("functioning").eqNullSafe(False))


def _station_means(df: DataFrame) -> DataFrame:
    return df.groupBy("station_id").agg(F.avg("demand").alias("_mean"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Demand 1, 24 and 168 rows back per station; gaps filled with the station mean."""
    r = _operating(spark, root).select("station_id", "ts", "demand")
    lagged = ops.with_row_lags(r, ["station_id"], "ts", "demand", LAGS)
    out = lagged.join(_station_means(r), "station_id")
    return out.select("station_id", "ts", "demand",
                      *[F.coalesce(F.col(f"lag_{k}").cast("double"), F.col("_mean")).alias(f"lag_{k}") for k in LAGS])


def trailing_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand of the previous 3 and 24 rows per station, current row excluded."""
    r = _operating(spark, root).select("station_id", "ts", "demand")
    means = ops.with_trailing_means(r, ["station_id"], "ts", "demand", TRAILING)
    out = means.join(_station_means(r), "station_id")
    return out.select("station_id", "ts",
                      *[F.coalesce(F.col(f"mean_{w}"), F.col("_mean")).alias(f"mean_{w}") for w in TRAILING])


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """% change between consecutive calendar-month mean demand, years pooled."""
    r = readings(spark, root).where(F.col("demand").isNotNull())
    curve = r.groupBy(F.month("ts").cast("int").alias("month")).agg(F.avg("demand").alias("mean"))
    return ops.pct_change(curve, "month", "mean")


def hourly_extrema(spark: SparkSession, root: str) -> DataFrame:
    """Strict peaks and valleys of the 24-hour mean demand curve."""
    r = readings(spark, root).where(F.col("demand").isNotNull())
    curve = r.groupBy(F.hour("ts").cast("int").alias("hour")).agg(F.avg("demand").alias("m"))
    return ops.local_extrema(curve, "hour", "m")


def histogram_modes(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Modes of the demand histogram and whether demand is multimodal."""
    return ops.histogram_modes(profile_ops.histogram(readings(spark, root), "demand", bins))


def demand_acf(spark: SparkSession, root: str, nlags: int = 24) -> DataFrame:
    """Autocorrelation of each station's demand series, lags 1..nlags rows."""
    return ops.autocorrelation(readings(spark, root), ["station_id"], "ts", "demand", nlags)


def lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each station's demand with itself 1, 24 and 168 rows back."""
    return ops.lag_correlation(readings(spark, root), ["station_id"], "ts", "demand", LAGS)


# ---------------------------------------------------------------- reference SQL

LAG_FEATURES_SQL = readings_sql("""
WITH o AS (SELECT * FROM current_readings WHERE functioning IS DISTINCT FROM false),
m AS (SELECT station_id, avg(demand) AS mu FROM o GROUP BY 1)
SELECT station_id, ts, demand,
       coalesce(CAST(lag(demand, 1) OVER w AS DOUBLE), mu) AS lag_1,
       coalesce(CAST(lag(demand, 24) OVER w AS DOUBLE), mu) AS lag_24,
       coalesce(CAST(lag(demand, 168) OVER w AS DOUBLE), mu) AS lag_168
FROM o JOIN m USING (station_id)
WINDOW w AS (PARTITION BY station_id ORDER BY ts)""")

TRAILING_MEANS_SQL = readings_sql("""
WITH o AS (SELECT * FROM current_readings WHERE functioning IS DISTINCT FROM false),
m AS (SELECT station_id, avg(demand) AS mu FROM o GROUP BY 1)
SELECT station_id, ts,
       coalesce(avg(demand) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), mu) AS mean_3,
       coalesce(avg(demand) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), mu) AS mean_24
FROM o JOIN m USING (station_id)""")

MONTHLY_CHANGE_SQL = readings_sql("""
WITH c AS (SELECT CAST(month(ts) AS INTEGER) AS month, avg(demand) AS mean
           FROM current_readings WHERE demand IS NOT NULL GROUP BY 1)
SELECT month, mean, 100.0 * (mean - lag(mean) OVER (ORDER BY month)) / nullif(lag(mean) OVER (ORDER BY month), 0) AS pct_change
FROM c""")

HOURLY_EXTREMA_SQL = readings_sql("""
WITH c AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, avg(demand) AS m
           FROM current_readings WHERE demand IS NOT NULL GROUP BY 1),
k AS (SELECT hour, m, avg(m) OVER () AS mu,
             CASE WHEN m > lag(m) OVER (ORDER BY hour) AND m > lead(m) OVER (ORDER BY hour) THEN 'peak'
                  WHEN m < lag(m) OVER (ORDER BY hour) AND m < lead(m) OVER (ORDER BY hour) THEN 'valley' END AS kind
      FROM c)
SELECT hour, kind, m AS mean, m > mu AS above_mean FROM k WHERE kind IS NOT NULL""")

HISTOGRAM_MODES_SQL = readings_sql("""
WITH hv AS (SELECT CAST(demand AS DOUBLE) AS x FROM current_readings WHERE demand IS NOT NULL),
hr AS (SELECT min(x) AS mn, max(x) AS mx,
              CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM hv),
hb AS (SELECT CASE WHEN mn = mx THEN 1 ELSE least(CAST(floor((x - mn) * 50 / (mx - mn)) AS BIGINT) + 1, 50) END AS bin,
              count(*) AS count FROM hv, hr GROUP BY ALL),
hist AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 50) AS lower, lo + b * ((hi - lo) / 50) AS upper,
                coalesce(hb.count, 0) AS count
         FROM hr, range(1, 51) t(b) LEFT JOIN hb ON hb.bin = b),
m AS (SELECT *, count > coalesce(lag(count) OVER (ORDER BY bin), -1)
                AND count > coalesce(lead(count) OVER (ORDER BY bin), -1) AS is_mode FROM hist)
SELECT bin, (lower + upper) / 2 AS midpoint, count, count(*) OVER () > 1 AS multimodal FROM m WHERE is_mode""")

DEMAND_ACF_SQL = readings_sql("""
WITH x AS (SELECT station_id, ts, CAST(demand AS DOUBLE) AS x FROM current_readings WHERE demand IS NOT NULL),
s AS (SELECT station_id, avg(x) AS m, count(*) AS n, var_pop(x) AS v FROM x GROUP BY 1),
c AS (SELECT x.station_id, x.x - m AS d, row_number() OVER (PARTITION BY x.station_id ORDER BY ts) AS t, n, v
      FROM x JOIN s USING (station_id)),
ss AS (SELECT station_id, sum(d * d) AS ss FROM c GROUP BY 1),
k AS (SELECT unnest(range(1, 25)) AS lag)
SELECT a.station_id, CAST(k.lag AS INTEGER) AS lag,
       CASE WHEN any_value(a.v) > 0 THEN sum(a.d * b.d) / any_value(ss.ss) END AS acf
FROM c a JOIN k ON k.lag < a.n JOIN ss USING (station_id)
LEFT JOIN c b ON b.station_id = a.station_id AND b.t = a.t - k.lag
GROUP BY a.station_id, k.lag""")

LAG_CORRELATION_SQL = readings_sql("""
WITH x AS (SELECT station_id, CAST(demand AS DOUBLE) AS x,
                  lag(CAST(demand AS DOUBLE), 1) OVER w AS l1, lag(CAST(demand AS DOUBLE), 24) OVER w AS l24,
                  lag(CAST(demand AS DOUBLE), 168) OVER w AS l168
           FROM current_readings WHERE demand IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY ts)),
p AS (SELECT station_id, 1 AS lag, x, l1 AS l FROM x UNION ALL SELECT station_id, 24, x, l24 FROM x
      UNION ALL SELECT station_id, 168, x, l168 FROM x)
SELECT station_id, CAST(lag AS INTEGER) AS lag, regr_count(x, l) AS n_pairs,
       CASE WHEN regr_count(x, l) >= 2
            THEN coalesce(regr_sxy(x, l) / nullif(sqrt(regr_sxx(x, l) * regr_syy(x, l)), 0), 0.0) ELSE 0.0 END AS r
FROM p GROUP BY station_id, lag""")
