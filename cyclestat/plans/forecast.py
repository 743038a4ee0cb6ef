"""Scoring forecasts of demand: the same-hour-previous-day persistence baseline.

The baseline predicts each model row's demand as the demand of the same
station 24 hours earlier: an equi-join on (station_id, ts - 24h), which
shuffles by station-hour and so is insensitive to busy stations. Its scores
give the floor any fitted model should beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.operators import metrics as ops
from cyclestat.operators import profile as profile_ops
from cyclestat.operators import timeseries as ts_ops
from cyclestat.plans.prepare import _POSITIONS, split_rows
from cyclestat.sources.feed import readings_sql


def persistence_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with their split and ``pred`` = demand 24 hours earlier (rows without one dropped)."""
    rows = split_rows(spark, root)
    prev = rows.select("station_id", (F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("ts"),
                       F.col("demand").alias("pred"))
    return rows.join(prev, ["station_id", "ts"]).select("station_id", "ts", "split", "demand", "pred")


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the persistence forecast per split, with MASE."""
    p = persistence_predictions(spark, root)
    m = ops.regression_metrics(p, "demand", "pred", ["split"], median=True)
    lagged = ts_ops.with_row_lags(p, ["split", "station_id"], "ts", "demand", [1], prefix="_prev")
    steps = ops.mean_abs_step(lagged, "_prev1", "demand", ["split"])
    return m.join(steps, "split", "left").select(
        "split", "n", "mse", "rmse", "mae", "r2", "max_error", "mape", "smape", "msle", "explained_var",
        "median_ae", F.try_divide(F.col("mae"), F.when(F.col("_step") != 0, F.col("_step"))).alias("mase"))


def residual_profile(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Residual histogram, mean and population deviation of the persistence forecast on test rows."""
    p = persistence_predictions(spark, root).where(F.col("split") == "test")
    e = p.select((F.col("demand") - F.col("pred")).cast("double").alias("e"))
    hist = profile_ops.histogram(e, "e", bins)
    stats = e.agg(F.avg("e").alias("mean_e"), F.stddev_pop("e").alias("std_e"))
    return hist.crossJoin(F.broadcast(stats))


# ---------------------------------------------------------------- reference SQL

_PERSISTENCE = "WITH" + _POSITIONS + """,
pp AS (SELECT a.station_id, a.ts, a.split, CAST(a.demand AS DOUBLE) AS y, CAST(b.demand AS DOUBLE) AS p
       FROM splits a JOIN splits b ON b.station_id = a.station_id AND b.ts = a.ts - INTERVAL 24 HOURS)"""

PERSISTENCE_BASELINE_METRICS_SQL = readings_sql(_PERSISTENCE + """,
st AS (SELECT split, avg(abs(y - prev)) AS step
       FROM (SELECT split, y, lag(y) OVER (PARTITION BY split, station_id ORDER BY ts) AS prev FROM pp)
       GROUP BY split),
m AS (SELECT split, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
             CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
             max(abs(y - p)) AS max_error, 100 * avg(abs(y - p) / greatest(abs(y), 1e-8)) AS mape,
             100 * avg(2 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape,
             CASE WHEN min(least(y, p)) >= 0 THEN avg((ln(1 + y) - ln(1 + p)) ** 2) END AS msle,
             CASE WHEN var_pop(y) > 0 THEN 1 - var_pop(y - p) / var_pop(y) END AS explained_var,
             quantile_cont(abs(y - p), 0.5) AS median_ae
      FROM pp GROUP BY split)
SELECT m.split, n, mse, sqrt(mse) AS rmse, mae, r2, max_error, mape, smape, msle, explained_var, median_ae,
       mae / nullif(step, 0) AS mase
FROM m LEFT JOIN st USING (split)""")


def _residual_sql() -> str:
    from cyclestat.plans.profile import _histogram_sql
    return readings_sql(_PERSISTENCE + ",\nres AS (SELECT y - p AS e FROM pp WHERE split = 'test'),"
                        + _histogram_sql("res", "e", 30) + """
SELECT bin, lower, upper, count, mean_e, std_e
FROM hist, (SELECT avg(e) AS mean_e, stddev_pop(e) AS std_e FROM res)""")


RESIDUAL_PROFILE_SQL = _residual_sql()
