"""Demand by cohort, time, weather band and condition.

Each function takes ``(spark, root)``; the ``*_SQL`` constants restate the
result in DuckDB SQL over the raw tables and serve as reference tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.functions import weather as wx
from cyclestat.functions.columns import is_weekend, safe_div
from cyclestat.operators import cohorts as ops
from cyclestat.plans.readings import readings
from cyclestat.sources.feed import readings_sql


def _with_demand(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).where(F.col("demand").isNotNull())


def group_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Demand statistics by season, holiday, functioning and weekend."""
    r = readings(spark, root)
    dims = {"season": F.col("season"), "holiday": F.col("holiday"), "functioning": F.col("functioning"),
            "weekend": is_weekend("ts")}
    return ops.group_stats(r, dims, "demand")


def temporal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Demand statistics by year, month, hour, weekday, weekend and season."""
    r = _with_demand(spark, root)
    dims = {"year": F.year("ts"), "month": F.month("ts"), "hour": F.hour("ts"), "weekday": F.weekday("ts"),
            "weekend": is_weekend("ts").cast("int"), "season": F.col("season")}
    out = ops.group_stats(r, dims, "demand", dim_name="grain")
    return out.where(~((F.col("grain") == "season") & F.col("value").isNull()))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and total per station, marking each station's best and worst day."""
    r = _with_demand(spark, root).withColumn("day", F.to_date("ts"))
    days = r.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"), F.avg("demand").alias("daily_mean"),
        F.sum("demand").cast("long").alias("daily_total"))
    # One row per station-day: a station's window holds at most one row per day.
    w = Window.partitionBy("station_id")
    best = F.min_by("day", F.struct(-F.col("daily_total"), F.col("day"))).over(w)
    worst = F.min_by("day", F.struct(F.col("daily_total"), F.col("day"))).over(w)
    return days.select("station_id", "day", "n_hours", "daily_mean", "daily_total",
                       (F.col("day") == best).alias("is_max"), (F.col("day") == worst).alias("is_min"))


def time_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, inclusive day count and days with data, per city and overall."""
    r = readings(spark, root).withColumn("day", F.to_date("ts"))
    g = r.rollup("city_code").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                  F.count_distinct("day").cast("int").alias("days_present"))
    return g.select("city_code", "first_day", "last_day",
                    (F.datediff("last_day", "first_day") + 1).cast("int").alias("n_days"), "days_present")


def seasonal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season and hour: hourly mean; per season: mean daily total, peak hour and value."""
    r = _with_demand(spark, root).where(F.col("season").isNotNull())
    hourly = r.groupBy("season", F.hour("ts").alias("hour")).agg(F.avg("demand").alias("hourly_mean"))
    daily = (r.groupBy("season", "station_id", F.to_date("ts").alias("day")).agg(F.sum("demand").alias("t"))
             .groupBy("season").agg(F.avg("t").alias("mean_daily_total")))
    w = Window.partitionBy("season")
    peak = F.min_by(F.struct("hour", "hourly_mean"), F.struct(-F.col("hourly_mean"), F.col("hour"))).over(w)
    return (hourly.withColumn("_p", peak).join(F.broadcast(daily), "season")
            .select("season", F.col("hour").cast("int"), "hourly_mean", "mean_daily_total",
                    F.col("_p.hour").cast("int").alias("peak_hour"), F.col("_p.hourly_mean").alias("peak_mean")))


def daypart_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of hourly means for night, morning peak and evening peak."""
    hourly = _with_demand(spark, root).groupBy(F.hour("ts").alias("hour")).agg(F.avg("demand").alias("m"))
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(a).alias("a"), F.lit(b).alias("b"))
                      for p, (a, b) in wx.DAYPART_MEAN_HOURS.items()])
    return (hourly.select("hour", "m", F.explode(parts).alias("p"))
            .where(F.col("hour").between(F.col("p.a"), F.col("p.b")))
            .groupBy(F.col("p.part").alias("part")).agg(F.avg("m").alias("mean")))


def weather_band_stats(spark: SparkSession, root: str) -> DataFrame:
    """Demand count, mean and deviation per labelled band of T, H and W."""
    r = _with_demand(spark, root)
    dims = {}
    for measure, edges in (("temperature", wx.TEMPERATURE_EDGES), ("humidity", wx.HUMIDITY_EDGES),
                           ("wind", wx.WIND_EDGES)):
        dims[measure] = ops.right_closed_band(F.col(measure), edges)[1]
    long = ops.stack_dimensions(r, dims, ["demand"]).where(F.col("value").isNotNull())
    return long.groupBy(F.col("dimension").alias("measure"), F.col("value").alias("band")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("demand").alias("mean"), F.stddev_samp("demand").alias("std"))


def best_temperature_band(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Per city, the 5-degree band (a, a+5] with the highest mean demand (count >= min_count)."""
    r = _with_demand(spark, root).where(F.col("temperature").isNotNull())
    t = F.col("temperature")
    low = (F.ceil(t / 5.0) * 5 - 5).cast("double")
    bands = (r.where((t > -20) & (t <= 40)).groupBy("city_code", low.alias("band_low"))
             .agg(F.avg("demand").alias("mean"), F.count(F.lit(1)).alias("count"))
             .where(F.col("count") >= min_count))
    return ops.arg_best(bands, ["city_code"], [F.col("mean").desc(), F.col("band_low")],
                        {"band_low": "band_low", "mean": "mean", "count": "count"})


def condition_impact(spark: SparkSession, root: str) -> DataFrame:
    """Readings under each named weather condition against the overall mean."""
    return ops.condition_stats(_with_demand(spark, root), wx.impact_conditions(), "demand")


def condition_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak hour and its mean demand under ideal, severe and ordinary weather."""
    r = _with_demand(spark, root)
    # A reading counts for every condition it meets; ordinary is neither ideal nor severe.
    labels = F.filter(F.array(F.when(wx.ideal(), F.lit("ideal")), F.when(wx.severe(), F.lit("severe")),
                              F.when(~wx.ideal() & ~wx.severe(), F.lit("ordinary"))), lambda x: x.isNotNull())
    per_hour = (r.select(F.explode(labels).alias("condition"), F.hour("ts").alias("hour"), "demand")
                .groupBy("condition", "hour").agg(F.count(F.lit(1)).alias("n"), F.avg("demand").alias("m")))
    w = Window.partitionBy("condition")
    return (per_hour.withColumns({"_n": F.sum("n").over(w),
                                  "_r": F.row_number().over(w.orderBy(F.col("m").desc(), "hour"))})
            .where(F.col("_r") == 1)
            .select("condition", F.col("_n").cast("long").alias("n"), F.col("hour").cast("int").alias("peak_hour"),
                    F.col("m").alias("peak_mean")))


def zero_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Where zero-demand readings fall, and their mean temperature, by dimension."""
    r = _with_demand(spark, root)
    dims = {"hour": F.hour("ts"), "season": F.col("season"), "holiday": F.col("holiday"),
            "functioning": F.col("functioning")}
    long = ops.stack_dimensions(r, dims, ["demand", "temperature"])
    zero = F.col("demand") == 0
    g = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(zero).alias("n_zero"),
        F.avg(F.when(zero, F.col("temperature"))).alias("zero_temp_mean"))
    total_zeros = r.agg(F.count_if(F.col("demand") == 0).alias("_z"))
    return g.crossJoin(F.broadcast(total_zeros)).select(
        "dimension", "value", F.col("n").cast("long"), F.col("n_zero").cast("long"),
        (100.0 * F.col("n_zero") / F.col("n")).alias("zero_pct"),
        (100.0 * safe_div(F.col("n_zero").cast("double"), F.col("_z").cast("double"))).alias("share_of_zeros"),
        "zero_temp_mean")


LEVEL_CUTS = [0.1, 0.3, 0.7, 0.9]
LEVELS = ["very_low", "low", "medium", "high", "very_high"]


def demand_levels(df: DataFrame, cuts: list[float] = LEVEL_CUTS, labels: list[str] = LEVELS) -> DataFrame:
    """Adds ``level``: the first label whose demand quantile is >= the demand."""
    q = df.agg(F.percentile(F.col("demand").cast("double"), cuts).alias("_c"))
    j = df.crossJoin(F.broadcast(q))
    level = None
    for i, name in enumerate(labels[:-1]):
        cond = F.col("demand") <= F.col("_c")[i]
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return j.withColumn("level", level.otherwise(F.lit(labels[-1]))).drop("_c")


def demand_level_segments(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each demand level: size, share, modal hour and season, weekend ratio, weather."""
    r = demand_levels(_with_demand(spark, root))
    g = r.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"), F.mode(F.hour("ts"), True).cast("int").alias("modal_hour"),
        F.mode("season", True).alias("modal_season"),
        F.avg(is_weekend("ts").cast("double")).alias("weekend_ratio"),
        F.avg("temperature").alias("mean_temperature"), F.avg("humidity").alias("mean_humidity"))
    return g.select("level", F.col("n").cast("long"),
                    (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
                    "modal_hour", "modal_season", "weekend_ratio", "mean_temperature", "mean_humidity")


def tail_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hour and season make-up of the busiest and of the quietest positive readings."""
    r = _with_demand(spark, root)
    d = F.col("demand").cast("double")
    th = r.agg(F.percentile(d, [0.90, 0.95, 0.99]).alias("_q"),
               F.percentile(F.when(d > 0, d), 0.10).alias("_b"))
    j = r.crossJoin(F.broadcast(th))
    tails = F.filter(F.array(
        F.when(d >= F.col("_q")[0], F.struct(F.lit("top90").alias("tail"), F.col("_q")[0].alias("threshold"))),
        F.when(d >= F.col("_q")[1], F.struct(F.lit("top95").alias("tail"), F.col("_q")[1].alias("threshold"))),
        F.when(d >= F.col("_q")[2], F.struct(F.lit("top99").alias("tail"), F.col("_q")[2].alias("threshold"))),
        F.when((d > 0) & (d <= F.col("_b")), F.struct(F.lit("bottom10").alias("tail"), F.col("_b").alias("threshold"))),
    ), lambda x: x.isNotNull())
    t = j.select(F.explode(tails).alias("t"), F.hour("ts").alias("hour"), "season").select("t.*", "hour", "season")
    long = ops.stack_dimensions(t, {"hour": F.col("hour"), "season": F.col("season")}, ["tail", "threshold"])
    g = long.groupBy("tail", "dimension", "value", "threshold").agg(F.count(F.lit(1)).alias("n"))
    size = Window.partitionBy("tail", "dimension")
    return g.select("tail", "dimension", "value", F.col("n").cast("long"),
                    (100.0 * F.col("n") / F.sum("n").over(size)).alias("pct"), "threshold")


def _top_reading(r: DataFrame) -> DataFrame:
    """The highest-demand reading (earliest ts, then smaller station) and its count."""
    return r.agg(F.max("demand").alias("max_demand"),
                 F.max_by(F.struct("station_id", "ts", "temperature"),
                          F.struct(F.col("demand"), -F.unix_micros(F.col("ts").cast("timestamp")),
                                   -F.col("station_id"))).alias("_top"))


def extreme_record(spark: SparkSession, root: str) -> DataFrame:
    """The maximum demand, how often it occurs, and the first reading with it."""
    r = _with_demand(spark, root)
    top = _top_reading(r)
    occ = r.join(F.broadcast(top.select("max_demand")), r["demand"] == F.col("max_demand")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return top.crossJoin(occ).select(F.col("max_demand").cast("long"), F.col("occurrences").cast("long"),
                                     "_top.station_id", "_top.ts", "_top.temperature")


def around_best(spark: SparkSession, root: str, radius: float = 5.0) -> DataFrame:
    """Mean demand of readings within ``radius`` degrees of the top reading's temperature."""
    r = _with_demand(spark, root).where(F.col("temperature").isNotNull())
    center = _top_reading(r).select(F.col("_top.temperature").alias("center"))
    j = r.crossJoin(F.broadcast(center)).where(
        F.col("temperature").between(F.col("center") - radius, F.col("center") + radius))
    return center.join(j.groupBy("center").agg(F.count(F.lit(1)).alias("n"), F.avg("demand").alias("mean")),
                       "center", "left").select("center", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean")


def temperature_humidity_grid(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Mean demand on an equal-width temperature by humidity grid."""
    r = _with_demand(spark, root).where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    rng = r.agg(F.min("temperature").alias("t0"), F.max("temperature").alias("t1"),
                F.min("humidity").alias("h0"), F.max("humidity").alias("h1"))
    j = r.crossJoin(F.broadcast(rng))
    cells = j.select(ops.equal_width_bin(F.col("temperature"), F.col("t0"), F.col("t1"), bins).alias("t_bin"),
                     ops.equal_width_bin(F.col("humidity"), F.col("h0"), F.col("h1"), bins).alias("h_bin"), "demand")
    return cells.groupBy("t_bin", "h_bin").agg(F.count(F.lit(1)).alias("n"), F.avg("demand").alias("mean"))


def busiest_hours(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k busiest and k quietest hours of the day per city, by mean demand."""
    hourly = _with_demand(spark, root).groupBy("city_code", F.hour("ts").alias("hour")).agg(
        F.avg("demand").alias("mean"))
    busy = ops.top_k(hourly, k, [F.col("mean").desc(), F.col("hour")], ["city_code"]).withColumn("side", F.lit("busiest"))
    quiet = ops.top_k(hourly, k, [F.col("mean"), F.col("hour")], ["city_code"]).withColumn("side", F.lit("quietest"))
    return busy.unionByName(quiet).select("city_code", "side", F.col("rank").cast("int"),
                                          F.col("hour").cast("int"), "mean")


def peak_stations(spark: SparkSession, root: str, q: float = 0.8) -> DataFrame:
    """Stations whose mean demand is at or above the q-quantile of station means."""
    means = _with_demand(spark, root).groupBy("station_id").agg(F.avg("demand").alias("mean"))
    th = means.agg(F.percentile("mean", q).alias("threshold"))
    return means.crossJoin(F.broadcast(th)).where(F.col("mean") >= F.col("threshold"))


def weekday_weekend_gap(spark: SparkSession, root: str) -> DataFrame:
    """Weekday against weekend hourly mean demand, with the hour of largest gap."""
    r = _with_demand(spark, root)
    wk = is_weekend("ts")
    g = r.groupBy(F.hour("ts").alias("hour")).agg(
        F.avg(F.when(~wk, F.col("demand"))).alias("weekday_mean"),
        F.avg(F.when(wk, F.col("demand"))).alias("weekend_mean"))
    g = g.withColumn("gap", F.col("weekday_mean") - F.col("weekend_mean"))
    # 24 aggregated rows at most, so one window over them is cheap.
    best = F.min_by("hour", F.when(F.col("gap").isNotNull(),
                                   F.struct(-F.abs(F.col("gap")), F.col("hour")))).over(Window.partitionBy())
    return g.select(F.col("hour").cast("int"), "weekday_mean", "weekend_mean", "gap",
                    F.coalesce(F.col("gap").isNotNull() & (F.col("hour") == best), F.lit(False)).alias("is_max_gap"))


# ---------------------------------------------------------------- reference SQL

_WEEKEND = "(isodow(ts) >= 6)"

GROUP_STATS_BY_CATEGORY_SQL = readings_sql(f"""
WITH s AS (
  SELECT 'season' AS dimension, season AS value, demand FROM current_readings
  UNION ALL SELECT 'holiday', CAST(holiday AS VARCHAR), demand FROM current_readings
  UNION ALL SELECT 'functioning', CAST(functioning AS VARCHAR), demand FROM current_readings
  UNION ALL SELECT 'weekend', CAST({_WEEKEND} AS VARCHAR), demand FROM current_readings)
SELECT dimension, value, count(demand) AS count, avg(demand) AS mean, stddev_samp(demand) AS std,
       min(demand) AS min, max(demand) AS max
FROM s GROUP BY dimension, value""")

TEMPORAL_PROFILE_SQL = readings_sql(f"""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
s AS (
  SELECT 'year' AS grain, CAST(year(ts) AS VARCHAR) AS value, demand FROM r
  UNION ALL SELECT 'month', CAST(month(ts) AS VARCHAR), demand FROM r
  UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), demand FROM r
  UNION ALL SELECT 'weekday', CAST(isodow(ts) - 1 AS VARCHAR), demand FROM r
  UNION ALL SELECT 'weekend', CAST(CAST({_WEEKEND} AS INTEGER) AS VARCHAR), demand FROM r
  UNION ALL SELECT 'season', season, demand FROM r WHERE season IS NOT NULL)
SELECT grain, value, count(demand) AS count, avg(demand) AS mean, stddev_samp(demand) AS std,
       min(demand) AS min, max(demand) AS max
FROM s GROUP BY grain, value""")

DAILY_ROLLUP_SQL = readings_sql("""
WITH d AS (SELECT station_id, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS n_hours,
                  avg(demand) AS daily_mean, CAST(sum(demand) AS BIGINT) AS daily_total
           FROM current_readings WHERE demand IS NOT NULL GROUP BY station_id, CAST(ts AS DATE))
SELECT station_id, day, n_hours, daily_mean, daily_total,
       row_number() OVER (PARTITION BY station_id ORDER BY daily_total DESC, day) = 1 AS is_max,
       row_number() OVER (PARTITION BY station_id ORDER BY daily_total, day) = 1 AS is_min
FROM d""")

TIME_SPAN_SQL = readings_sql("""
SELECT city_code, min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       CAST(max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) + 1 AS INTEGER) AS n_days,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS INTEGER) AS days_present
FROM current_readings GROUP BY ROLLUP (city_code)""")

SEASONAL_SUMMARY_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL AND season IS NOT NULL),
h AS (SELECT season, CAST(hour(ts) AS INTEGER) AS hour, avg(demand) AS hourly_mean FROM r GROUP BY ALL),
d AS (SELECT season, avg(t) AS mean_daily_total FROM
        (SELECT season, station_id, CAST(ts AS DATE), sum(demand) AS t FROM r GROUP BY ALL) GROUP BY season),
p AS (SELECT season, hour AS peak_hour, hourly_mean AS peak_mean FROM
        (SELECT *, row_number() OVER (PARTITION BY season ORDER BY hourly_mean DESC, hour) AS rk FROM h) WHERE rk = 1)
SELECT h.season, hour, hourly_mean, mean_daily_total, peak_hour, peak_mean
FROM h JOIN d USING (season) JOIN p USING (season)""")

DAYPART_MEANS_SQL = readings_sql("""
WITH h AS (SELECT hour(ts) AS hour, avg(demand) AS m FROM current_readings WHERE demand IS NOT NULL GROUP BY 1)
SELECT part, avg(m) AS mean FROM h
JOIN (VALUES ('night', 3, 5), ('morning', 8, 9), ('evening', 17, 19)) p(part, a, b) ON hour BETWEEN a AND b
GROUP BY part""")


def _band_case(col: str, edges: list[float]) -> str:
    parts = []
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        lower = f"{col} >= {a}" if i == 1 else f"{col} > {a}"
        label = f"[{int(a)}, {int(b)}]" if i == 1 else f"({int(a)}, {int(b)}]"
        parts.append(f"WHEN {lower} AND {col} <= {b} THEN '{label}'")
    return "CASE " + " ".join(parts) + " END"


WEATHER_BAND_STATS_SQL = readings_sql(f"""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
s AS (
  SELECT 'temperature' AS measure, {_band_case('temperature', [-20, 0, 10, 20, 30, 40])} AS band, demand FROM r
  UNION ALL SELECT 'humidity', {_band_case('humidity', [0, 30, 50, 70, 100])}, demand FROM r
  UNION ALL SELECT 'wind', {_band_case('wind', [0, 2, 4, 6, 20])}, demand FROM r)
SELECT measure, band, count(*) AS count, avg(demand) AS mean, stddev_samp(demand) AS std
FROM s WHERE band IS NOT NULL GROUP BY measure, band""")

BEST_TEMPERATURE_BAND_SQL = readings_sql("""
WITH b AS (SELECT city_code, CAST(ceil(temperature / 5.0) * 5 - 5 AS DOUBLE) AS band_low,
                  avg(demand) AS mean, count(*) AS count
           FROM current_readings
           WHERE demand IS NOT NULL AND temperature > -20 AND temperature <= 40
           GROUP BY ALL HAVING count(*) >= 10)
SELECT city_code, band_low, mean, count FROM
  (SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY mean DESC, band_low) AS rk FROM b)
WHERE rk = 1""")

_IDEAL = ("(coalesce(temperature BETWEEN 15 AND 25, false) AND coalesce(humidity BETWEEN 40 AND 70, false) "
          "AND coalesce(wind < 4, false) AND coalesce(rain = 0, false) AND coalesce(snow = 0, false))")
_SEVERE = ("(coalesce(temperature < 0, false) OR coalesce(temperature > 35, false) OR coalesce(humidity > 90, false) "
           "OR coalesce(wind > 8, false) OR coalesce(rain > 10, false) OR coalesce(snow > 2, false))")

CONDITION_IMPACT_SQL = readings_sql(f"""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
c AS (
  SELECT 'ideal' AS condition, {_IDEAL} AS hit, demand FROM r
  UNION ALL SELECT 'severe', {_SEVERE}, demand FROM r
  UNION ALL SELECT 'hot', coalesce(temperature > 30, false), demand FROM r
  UNION ALL SELECT 'cold', coalesce(temperature < 0, false), demand FROM r
  UNION ALL SELECT 'humid', coalesce(humidity > 80, false), demand FROM r
  UNION ALL SELECT 'windy', coalesce(wind > 6, false), demand FROM r)
SELECT condition, count(*) FILTER (WHERE hit) AS n, 100.0 * count(*) FILTER (WHERE hit) / count(*) AS share,
       avg(demand) FILTER (WHERE hit) AS mean, avg(demand) AS overall,
       100.0 * (avg(demand) FILTER (WHERE hit) - avg(demand)) / nullif(avg(demand), 0) AS diff_pct
FROM c GROUP BY condition""")

CONDITION_PEAKS_SQL = readings_sql(f"""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
c AS (SELECT 'ideal' AS condition, hour(ts) AS hour, demand FROM r WHERE {_IDEAL}
      UNION ALL SELECT 'severe', hour(ts), demand FROM r WHERE {_SEVERE}
      UNION ALL SELECT 'ordinary', hour(ts), demand FROM r WHERE NOT {_IDEAL} AND NOT {_SEVERE}),
h AS (SELECT condition, hour, count(*) AS n, avg(demand) AS m FROM c GROUP BY ALL)
SELECT condition, n, peak_hour, peak_mean FROM (
  SELECT condition, sum(n) OVER (PARTITION BY condition) AS n, CAST(hour AS INTEGER) AS peak_hour, m AS peak_mean,
         row_number() OVER (PARTITION BY condition ORDER BY m DESC, hour) AS rk FROM h) WHERE rk = 1""")

ZERO_DEMAND_PROFILE_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
s AS (SELECT 'hour' AS dimension, CAST(hour(ts) AS VARCHAR) AS value, demand, temperature FROM r
      UNION ALL SELECT 'season', season, demand, temperature FROM r
      UNION ALL SELECT 'holiday', CAST(holiday AS VARCHAR), demand, temperature FROM r
      UNION ALL SELECT 'functioning', CAST(functioning AS VARCHAR), demand, temperature FROM r),
z AS (SELECT count(*) FILTER (WHERE demand = 0) AS zeros FROM r)
SELECT dimension, value, count(*) AS n, count(*) FILTER (WHERE demand = 0) AS n_zero,
       100.0 * count(*) FILTER (WHERE demand = 0) / count(*) AS zero_pct,
       100.0 * count(*) FILTER (WHERE demand = 0) / nullif(any_value(zeros), 0) AS share_of_zeros,
       avg(temperature) FILTER (WHERE demand = 0) AS zero_temp_mean
FROM s, z GROUP BY dimension, value""")

DEMAND_LEVEL_SEGMENTS_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
c AS (SELECT quantile_cont(CAST(demand AS DOUBLE), [0.1, 0.3, 0.7, 0.9]) AS q FROM r),
l AS (SELECT r.*, CASE WHEN demand <= q[1] THEN 'very_low' WHEN demand <= q[2] THEN 'low'
                       WHEN demand <= q[3] THEN 'medium' WHEN demand <= q[4] THEN 'high' ELSE 'very_high' END AS level
      FROM r, c),
mh AS (SELECT level, hour AS modal_hour FROM (
         SELECT level, CAST(hour(ts) AS INTEGER) AS hour,
                row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, hour(ts)) AS rk
         FROM l GROUP BY level, hour(ts)) WHERE rk = 1),
ms AS (SELECT level, season AS modal_season FROM (
         SELECT level, season, row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, season) AS rk
         FROM l WHERE season IS NOT NULL GROUP BY level, season) WHERE rk = 1)
SELECT l.level, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share,
       any_value(modal_hour) AS modal_hour, any_value(modal_season) AS modal_season,
       avg(CAST(isodow(ts) >= 6 AS DOUBLE)) AS weekend_ratio,
       avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity
FROM l LEFT JOIN mh USING (level) LEFT JOIN ms USING (level) GROUP BY l.level""")

TAIL_PROFILE_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL),
q AS (SELECT quantile_cont(CAST(demand AS DOUBLE), [0.90, 0.95, 0.99]) AS q,
             quantile_cont(CAST(demand AS DOUBLE), 0.10) FILTER (WHERE demand > 0) AS b FROM r),
t AS (SELECT 'top90' AS tail, q[1] AS threshold, r.* FROM r, q WHERE demand >= q[1]
      UNION ALL SELECT 'top95', q[2], r.* FROM r, q WHERE demand >= q[2]
      UNION ALL SELECT 'top99', q[3], r.* FROM r, q WHERE demand >= q[3]
      UNION ALL SELECT 'bottom10', b, r.* FROM r, q WHERE demand > 0 AND demand <= b),
s AS (SELECT tail, threshold, 'hour' AS dimension, CAST(hour(ts) AS VARCHAR) AS value FROM t
      UNION ALL SELECT tail, threshold, 'season', season FROM t)
SELECT tail, dimension, value, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY tail, dimension) AS pct, threshold
FROM s GROUP BY tail, dimension, value, threshold""")

EXTREME_RECORD_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL)
SELECT max_demand, (SELECT count(*) FROM r WHERE demand = max_demand) AS occurrences, station_id, ts, temperature
FROM (SELECT demand AS max_demand, station_id, ts, temperature FROM r
      ORDER BY demand DESC, ts, station_id LIMIT 1)""")

AROUND_BEST_SQL = readings_sql("""
WITH r AS (SELECT * FROM current_readings WHERE demand IS NOT NULL AND temperature IS NOT NULL),
c AS (SELECT temperature AS center FROM r ORDER BY demand DESC, ts, station_id LIMIT 1)
SELECT center, count(*) AS n, avg(demand) AS mean
FROM c, r WHERE temperature BETWEEN center - 5 AND center + 5 GROUP BY center""")


def _grid_bin(col: str, lo: str, hi: str, bins: int = 10) -> str:
    return f"CAST(1 + len(list_filter(range(1, {bins}), lambda k: {lo} + k * ({hi} - {lo}) / {bins} < {col})) AS INTEGER)"


TEMPERATURE_HUMIDITY_GRID_SQL = readings_sql(f"""
WITH r AS (SELECT * FROM current_readings
           WHERE demand IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL),
g AS (SELECT min(temperature) AS t0, max(temperature) AS t1, min(humidity) AS h0, max(humidity) AS h1 FROM r)
SELECT {_grid_bin('temperature', 't0', 't1')} AS t_bin, {_grid_bin('humidity', 'h0', 'h1')} AS h_bin,
       count(*) AS n, avg(demand) AS mean
FROM r, g GROUP BY ALL""")

BUSIEST_HOURS_SQL = readings_sql("""
WITH h AS (SELECT city_code, CAST(hour(ts) AS INTEGER) AS hour, avg(demand) AS mean
           FROM current_readings WHERE demand IS NOT NULL GROUP BY ALL)
SELECT city_code, side, CAST(rank AS INTEGER) AS rank, hour, mean FROM (
  SELECT city_code, 'busiest' AS side, row_number() OVER (PARTITION BY city_code ORDER BY mean DESC, hour) AS rank,
         hour, mean FROM h
  UNION ALL
  SELECT city_code, 'quietest', row_number() OVER (PARTITION BY city_code ORDER BY mean, hour), hour, mean FROM h)
WHERE rank <= 5""")

PEAK_STATIONS_SQL = readings_sql("""
WITH m AS (SELECT station_id, avg(demand) AS mean FROM current_readings WHERE demand IS NOT NULL GROUP BY 1),
t AS (SELECT quantile_cont(mean, 0.8) AS threshold FROM m)
SELECT station_id, mean, threshold FROM m, t WHERE mean >= threshold""")

WEEKDAY_WEEKEND_GAP_SQL = readings_sql(f"""
WITH g AS (SELECT CAST(hour(ts) AS INTEGER) AS hour,
                  avg(demand) FILTER (WHERE NOT {_WEEKEND}) AS weekday_mean,
                  avg(demand) FILTER (WHERE {_WEEKEND}) AS weekend_mean
           FROM current_readings WHERE demand IS NOT NULL GROUP BY 1)
SELECT hour, weekday_mean, weekend_mean, weekday_mean - weekend_mean AS gap,
       coalesce(hour = (SELECT hour FROM g WHERE weekday_mean - weekend_mean IS NOT NULL
                        ORDER BY abs(weekday_mean - weekend_mean) DESC, hour LIMIT 1), false) AS is_max_gap
FROM g""")
