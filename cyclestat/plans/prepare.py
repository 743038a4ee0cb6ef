"""Preparing readings for models: splits, folds, scaling, encoding, features.

"Model rows" are current readings that are operating (functioning not false)
with a demand. Every fitted step (scaling, clamping, selection) learns from
the train rows of the time split only, then applies to all rows.
Functions take ``(spark, root)``; ``*_SQL`` constants restate fixed results
in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.functions import weather as wx
from cyclestat.functions.columns import cyclic, flag, is_weekend, safe_corr
from cyclestat.operators import cohorts as cohort_ops
from cyclestat.operators import dependence as dep_ops
from cyclestat.operators import split as ops
from cyclestat.operators import transform as tf
from cyclestat.plans.readings import model_rows, readings
from cyclestat.session import ensure_checkpoint_dir, scratch_path
from cyclestat.sources.feed import MEASURES, readings_sql

KEYS = ["station_id", "ts"]
FEATURES = ["hour", *MEASURES]
SEED = 42


def split_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Model rows (or only the given columns) with their time split (``split`` column).

    The split reads its input three times (counts per hour, rows at the cuts,
    labels), so the model rows are written once to the session's checkpoint
    folder first rather than re-derived from the raw feed each time.
    """
    ensure_checkpoint_dir(spark)
    return ops.temporal_split(model_rows(spark, root).select(*(columns or ["*"])).checkpoint())


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).where(F.col("split") == "train")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered 70/15/15 split of the model rows."""
    return split_rows(spark, root, KEYS).select(*KEYS, "split")


def random_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Seeded 70/15/15 split: 30% held out (rounded up), then halved (test rounded up)."""
    return ops.random_split(model_rows(spark, root).select(*KEYS), KEYS, seed).select(*KEYS, "split")


def stratified_split(spark: SparkSession, root: str, bins: int = 5, test: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """80/20 split in proportion across equal-width demand bins."""
    m = model_rows(spark, root)
    rng = m.agg(F.min("demand").cast("double").alias("_lo"), F.max("demand").cast("double").alias("_hi"))
    binned = m.crossJoin(F.broadcast(rng)).withColumn(
        "bin", cohort_ops.equal_width_bin(F.col("demand").cast("double"), F.col("_lo"), F.col("_hi"), bins))
    return ops.stratified_split(binned.select(*KEYS, "bin"), KEYS, "bin", seed, test).select(*KEYS, "bin", "split")


def time_series_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the model rows in time order."""
    return ops.expanding_folds(model_rows(spark, root).select(*KEYS), k)


def k_folds(spark: SparkSession, root: str, k: int = 5, shuffle: bool = True, seed: int = SEED) -> DataFrame:
    """k folds of the model rows, seeded shuffle or contiguous."""
    return ops.k_folds(model_rows(spark, root).select(*KEYS), KEYS, k, shuffle, seed).select(*KEYS, "fold")


def subsample(spark: SparkSession, root: str, ratio: float = 0.5, seed: int = SEED) -> DataFrame:
    """Exactly floor(n*ratio) train rows drawn by seed."""
    return ops.subsample(split_rows(spark, root, KEYS).where("split = 'train'").select(*KEYS), KEYS, ratio, seed).select(*KEYS)


def export_splits(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write train, validation, test and full tables plus the feature list.

    The full table is written once, partitioned by split; the per-split
    folders are then copies read from it by partition (pruned scans), so
    the split is computed once. Returns (station_id, ts, split) of the
    full table.
    """
    out = output or scratch_path(spark, "splits")
    rows = split_rows(spark, root).withColumn("hour", F.hour("ts"))
    columns = [*KEYS, "city_code", "demand", *FEATURES, "season", "holiday", "functioning"]
    rows.select(*columns, "split").write.mode("overwrite").partitionBy("split").parquet(f"{out}/full")
    full = spark.read.parquet(f"{out}/full")
    for name in ("train", "validation", "test"):
        full.where(F.col("split") == name).drop("split").write.mode("overwrite").parquet(f"{out}/{name}")
    features = [c for c in columns if c not in (*KEYS, "city_code", "demand")]
    spark.createDataFrame([(json.dumps(features),)], "features string").coalesce(1).write.mode(
        "overwrite").text(f"{out}/feature_list")
    return spark.read.parquet(f"{out}/full").select(*KEYS, "split")


def _train_features(spark: SparkSession, root: str) -> DataFrame:
    return train_rows(spark, root).withColumn("hour", F.hour("ts"))


def select_by_correlation(spark: SparkSession, root: str, threshold: float = 0.1,
                          k: int | None = None, train: DataFrame | None = None,
                          features: list[str] = FEATURES) -> DataFrame:
    """Features whose |r| with demand on the train rows (or the given ones) exceeds the threshold (or top k)."""
    t = dep_ops.target_correlations(train or _train_features(spark, root), "demand", features)
    t = t.withColumn("abs_r", F.coalesce("abs_r", F.lit(0.0)))
    ranked = t.withColumn("rank", F.row_number().over(Window.orderBy(F.col("abs_r").desc(), "feature")).cast("int"))
    sel = (F.col("rank") <= k) if k is not None else (F.col("abs_r") > threshold)
    return ranked.select("feature", "abs_r", "rank", sel.alias("selected"))


def select_by_f_test(spark: SparkSession, root: str, k: int = 20, train: DataFrame | None = None,
                     features: list[str] = FEATURES) -> DataFrame:
    """Univariate regression F statistic per feature against demand on the train rows (or the given ones)."""
    tr = train or _train_features(spark, root)
    y = F.col("demand").cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n_{f}"), safe_corr(x, y).alias(f"r_{f}")]
    wide = tr.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n_{f}").alias("n"), F.col(f"r_{f}").alias("r"))
                      for f in features])
    long = wide.select(F.explode(cells).alias("c")).select("c.*")
    r2 = F.col("r") * F.col("r")
    f_stat = (F.when(F.abs(F.col("r")) == 1, F.lit(None).cast("double"))
              .otherwise(F.coalesce(F.try_divide((F.col("n") - 2) * r2, 1 - r2), F.lit(0.0))))
    scored = long.withColumn("f_stat", f_stat).withColumn("_perfect", F.abs(F.col("r")) == 1)
    w = Window.orderBy(F.coalesce(F.col("_perfect"), F.lit(False)).desc(), F.col("f_stat").desc_nulls_last(), "feature")
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("feature", F.col("n").cast("long"), "f_stat", "rank", (F.col("rank") <= k).alias("selected"))


def select_by_variance(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Sample variance per feature on the train rows, kept above the threshold."""
    tr = _train_features(spark, root)
    wide = tr.agg(*[F.var_samp(F.col(f).cast("double")).alias(f) for f in FEATURES])
    long = wide.unpivot([], FEATURES, "feature", "var")
    return long.select("feature", "var", F.coalesce(F.col("var") > threshold, F.lit(False)).alias("selected"))


def select_by_mutual_info(spark: SparkSession, root: str, k: int = 20, bins: int = 10, train: DataFrame | None = None,
                          features: list[str] = FEATURES) -> DataFrame:
    """Features ranked by binned mutual information with demand on the train rows (or the given ones)."""
    mi = dep_ops.mutual_information(train or _train_features(spark, root), "demand", features, bins)
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    mi = names.join(mi, "feature", "left").select("feature", F.coalesce("mi", F.lit(0.0)).alias("mi"))
    ranked = mi.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mi").desc(), "feature")).cast("int"))
    return ranked.select("feature", "mi", "rank", (F.col("rank") <= k).alias("selected"))


def winsorize_demand(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Demand clamped to the IQR fences of the train rows; every row kept."""
    rows = split_rows(spark, root, [*KEYS, "demand"])
    fences = tf.fit_fences(rows.where(F.col("split") == "train"), "demand", factor)
    return tf.clamp(rows, fences, "demand", "demand_clamped").select(*KEYS, "demand", "demand_clamped")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Weather measures standardised with train mean and population deviation."""
    rows = split_rows(spark, root, [*KEYS, *MEASURES])
    stats = tf.fit_standard(rows.where(F.col("split") == "train"), MEASURES)
    return tf.apply_scaling(rows, stats, MEASURES).select(*KEYS, *MEASURES)


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Weather measures scaled as (x - train median) / train IQR."""
    rows = split_rows(spark, root, [*KEYS, *MEASURES])
    stats = tf.fit_robust(rows.where(F.col("split") == "train"), MEASURES)
    return tf.apply_scaling(rows, stats, MEASURES).select(*KEYS, *MEASURES)


# The known values of each category, sorted; the first has no dummy of its own.
CATEGORY_LEVELS = {"season": ["Autumn", "Spring", "Summer", "Winter"], "holiday": ["false", "true"],
                   "functioning": ["false", "true"]}


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """Dummies for season, holiday and functioning without their first levels; a null has none."""
    dummies = [f"{c}_{v}" for c, levels in CATEGORY_LEVELS.items() for v in levels[1:]]
    return tf.one_hot(readings(spark, root), CATEGORY_LEVELS).select(*KEYS, *dummies)


POWER_MEASURES = ["wind", "visibility", "dew_point", "solar"]


def power_features(spark: SparkSession, root: str) -> DataFrame:
    """Squares and logarithms of wind, visibility, dew point and sunshine of every reading."""
    rows = readings(spark, root).select(*KEYS, *POWER_MEASURES).checkpoint()
    terms = [f"{c}_{kind}" for kind in ("squared", "log") for c in POWER_MEASURES]
    return tf.power_terms(rows, POWER_MEASURES).select(*KEYS, *terms)


def calendar_columns(ts: str = "ts") -> dict[str, F.Column]:
    """Calendar parts of a timestamp and their cyclical encodings."""
    t = F.col(ts)
    hour_s, hour_c = cyclic(F.hour(t), 24)
    doy_s, doy_c = cyclic(F.dayofyear(t), 365)
    mon_s, mon_c = cyclic(F.month(t), 12)
    wd_s, wd_c = cyclic(F.weekday(t), 7)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "weekday": F.weekday(t),
            "day_of_year": F.dayofyear(t), "quarter": F.quarter(t), "is_weekend": is_weekend(t).cast("int"),
            "hour_sin": hour_s, "hour_cos": hour_c, "doy_sin": doy_s, "doy_cos": doy_c,
            "month_sin": mon_s, "month_cos": mon_c, "wd_sin": wd_s, "wd_cos": wd_c}


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and cyclical encodings of each reading's time."""
    r = readings(spark, root)
    return r.select(*KEYS, *[c.alias(n) for n, c in calendar_columns().items()])


def comfort_and_weather_flags(spark: SparkSession, root: str) -> DataFrame:
    """Comfort tier, precipitation bands, heat and weather indices, and weather flags."""
    r = readings(spark, root)
    return r.select(*KEYS, wx.comfort().alias("comfort"), wx.rain_band().alias("rain_band"),
                    wx.snow_band().alias("snow_band"), wx.heat_index().alias("heat_index"),
                    wx.weather_index().alias("weather_index"), flag(wx.perfect()).alias("perfect"),
                    flag(wx.extreme()).alias("extreme"))


def weather_strata(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping strata: operating, season, good or bad weather, peak or off-peak hour."""
    r = readings(spark, root)
    peak = F.hour("ts").isin(*wx.PEAK_HOURS)
    strata = F.filter(F.array(
        F.when(F.col("functioning").eqNullSafe(True), F.lit("operating")),
        F.when(F.col("season").isNotNull(), F.concat(F.lit("season_"), F.col("season"))),
        F.when(wx.good_weather(), F.lit("good_weather")),
        F.when(wx.bad_weather(), F.lit("bad_weather")),
        F.when(peak, F.lit("peak_hour")).otherwise(F.lit("off_peak"))), lambda s: s.isNotNull())
    return r.select(*KEYS, F.explode(strata).alias("stratum"))


# ---------------------------------------------------------------- reference SQL

_POSITIONS = """
pos AS (SELECT *, row_number() OVER (ORDER BY ts, station_id) - 1 AS pos, count(*) OVER () AS n FROM model_rows),
splits AS (SELECT *, CASE WHEN pos < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                          WHEN pos < floor(n * CAST(0.85 AS DOUBLE)) THEN 'validation' ELSE 'test' END AS split
           FROM pos)"""


def _hash(seed: int = SEED) -> str:
    return f"CAST('0x' || substr(md5('{seed}:' || station_id || ':' || CAST(ts AS VARCHAR)), 1, 8) AS BIGINT)"


TEMPORAL_SPLIT_SQL = readings_sql("WITH" + _POSITIONS + "\nSELECT station_id, ts, split FROM splits")

RANDOM_SPLIT_SQL = readings_sql(f"""
WITH h AS (SELECT station_id, ts, {_hash()} AS h FROM model_rows),
p AS (SELECT *, row_number() OVER (ORDER BY h, station_id, ts) - 1 AS pos, count(*) OVER () AS n,
             ceil(count(*) OVER () * CAST(0.3 AS DOUBLE)) AS t1 FROM h)
SELECT station_id, ts, CASE WHEN pos < n - t1 THEN 'train'
                            WHEN pos < n - t1 + (t1 - ceil(t1 / 2.0)) THEN 'validation' ELSE 'test' END AS split
FROM p""")

STRATIFIED_SPLIT_SQL = readings_sql(f"""
WITH g AS (SELECT CAST(min(demand) AS DOUBLE) AS lo, CAST(max(demand) AS DOUBLE) AS hi FROM model_rows),
b AS (SELECT station_id, ts, {_hash()} AS h,
             CAST(1 + len(list_filter(range(1, 5), lambda k: lo + k * (hi - lo) / 5 < demand)) AS INTEGER) AS bin
      FROM model_rows, g),
p AS (SELECT *, row_number() OVER (PARTITION BY bin ORDER BY h, station_id, ts) - 1 AS pos,
             count(*) OVER (PARTITION BY bin) AS m FROM b)
SELECT station_id, ts, bin, CASE WHEN pos < ceil(m * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split FROM p""")

TIME_SERIES_FOLDS_SQL = readings_sql("""
WITH pos AS (SELECT station_id, ts, row_number() OVER (ORDER BY ts, station_id) - 1 AS pos,
                    count(*) OVER () AS n, count(*) OVER () // 6 AS b FROM model_rows),
f AS (SELECT unnest(range(1, 6)) AS fold)
SELECT station_id, ts, CAST(fold AS INTEGER) AS fold,
       CASE WHEN pos >= n - (5 - fold + 1) * b AND pos <= n - (5 - fold) * b - 1 THEN 'test' ELSE 'train' END AS role
FROM pos, f WHERE pos <= n - (5 - fold) * b - 1""")

K_FOLDS_SQL = readings_sql(f"""
WITH p AS (SELECT station_id, ts, row_number() OVER (ORDER BY {_hash()}, station_id, ts) - 1 AS pos,
                  count(*) OVER () AS n FROM model_rows),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM p)
SELECT station_id, ts, CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) + 1
                                 ELSE r + (pos - r * (q + 1)) // q + 1 END AS INTEGER) AS fold FROM q""")

SUBSAMPLE_SQL = readings_sql("WITH" + _POSITIONS + f""",
t AS (SELECT station_id, ts FROM splits WHERE split = 'train'),
p AS (SELECT *, row_number() OVER (ORDER BY {_hash()}, station_id, ts) - 1 AS pos, count(*) OVER () AS n FROM t)
SELECT station_id, ts FROM p WHERE pos < floor(n * CAST(0.5 AS DOUBLE))""")

EXPORT_SPLITS_SQL = TEMPORAL_SPLIT_SQL


def _corr(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


_TRAIN = "WITH" + _POSITIONS + """,
train AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM splits WHERE split = 'train')"""

SELECT_BY_CORRELATION_SQL = readings_sql(_TRAIN + ",\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, coalesce(abs({_corr(f, 'demand')}), 0) AS abs_r FROM train" for f in FEATURES) + """)
SELECT feature, abs_r, CAST(row_number() OVER (ORDER BY abs_r DESC, feature) AS INTEGER) AS rank,
       abs_r > 0.1 AS selected FROM c""")

SELECT_BY_F_TEST_SQL = readings_sql(_TRAIN + ",\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, regr_count(demand, {f}) AS n, {_corr(f, 'demand')} AS r FROM train"
    for f in FEATURES) + """),
s AS (SELECT feature, n, abs(r) = 1 AS perfect,
             CASE WHEN abs(r) = 1 THEN NULL ELSE coalesce((n - 2) * r * r / nullif(1 - r * r, 0), 0.0) END AS f_stat
      FROM c)
SELECT feature, n, f_stat,
       CAST(row_number() OVER (ORDER BY coalesce(perfect, false) DESC, f_stat DESC NULLS LAST, feature) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY coalesce(perfect, false) DESC, f_stat DESC NULLS LAST, feature) <= 20 AS selected
FROM s""")

SELECT_BY_VARIANCE_SQL = readings_sql(_TRAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, var_samp({f}) AS var, coalesce(var_samp({f}) > 0.01, false) AS selected FROM train"
    for f in FEATURES))

POWER_FEATURES_SQL = readings_sql(
    "SELECT station_id, ts, " + ", ".join(f"{c} * {c} AS {c}_squared" for c in POWER_MEASURES) + ", "
    + ", ".join(f"CASE WHEN min({c}) OVER () > 0 THEN ln(1 + {c}) END AS {c}_log" for c in POWER_MEASURES) + " FROM current_readings")

WINSORIZE_DEMAND_SQL = readings_sql("WITH" + _POSITIONS + """,
f AS (SELECT quantile_cont(CAST(demand AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(demand AS DOUBLE), 0.75) AS q3
      FROM splits WHERE split = 'train')
SELECT station_id, ts, demand, least(greatest(CAST(demand AS DOUBLE), q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS demand_clamped
FROM splits, f""")

STANDARD_SCALE_SQL = readings_sql("WITH" + _POSITIONS + ",\ns AS (SELECT " + ", ".join(
    f"avg({m}) AS mu_{m}, CASE WHEN stddev_pop({m}) > 0 THEN stddev_pop({m}) ELSE 1.0 END AS sd_{m}" for m in MEASURES)
    + " FROM splits WHERE split = 'train')\nSELECT station_id, ts, " + ", ".join(
    f"({m} - mu_{m}) / sd_{m} AS {m}" for m in MEASURES) + " FROM splits, s")

ROBUST_SCALE_SQL = readings_sql("WITH" + _POSITIONS + ",\ns AS (SELECT " + ", ".join(
    f"quantile_cont({m}, 0.5) AS mu_{m}, CASE WHEN quantile_cont({m}, 0.75) - quantile_cont({m}, 0.25) > 0 "
    f"THEN quantile_cont({m}, 0.75) - quantile_cont({m}, 0.25) ELSE 1.0 END AS sd_{m}" for m in MEASURES)
    + " FROM splits WHERE split = 'train')\nSELECT station_id, ts, " + ", ".join(
    f"({m} - mu_{m}) / sd_{m} AS {m}" for m in MEASURES) + " FROM splits, s")

ONE_HOT_CATEGORIES_SQL = readings_sql("""
SELECT station_id, ts,
       CAST(coalesce(season = 'Spring', false) AS INTEGER) AS season_Spring,
       CAST(coalesce(season = 'Summer', false) AS INTEGER) AS season_Summer,
       CAST(coalesce(season = 'Winter', false) AS INTEGER) AS season_Winter,
       CAST(coalesce(holiday, false) AS INTEGER) AS holiday_true,
       CAST(coalesce(functioning, false) AS INTEGER) AS functioning_true
FROM current_readings""")

CALENDAR_FEATURES_SQL = readings_sql("""
SELECT station_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
       sin(hour(ts) * (2 * pi() / 24)) AS hour_sin, cos(hour(ts) * (2 * pi() / 24)) AS hour_cos,
       sin(dayofyear(ts) * (2 * pi() / 365)) AS doy_sin, cos(dayofyear(ts) * (2 * pi() / 365)) AS doy_cos,
       sin(month(ts) * (2 * pi() / 12)) AS month_sin, cos(month(ts) * (2 * pi() / 12)) AS month_cos,
       sin((isodow(ts) - 1) * (2 * pi() / 7)) AS wd_sin, cos((isodow(ts) - 1) * (2 * pi() / 7)) AS wd_cos
FROM current_readings""")


def _b(expr: str) -> str:
    return f"coalesce({expr}, false)"


COMFORT_AND_WEATHER_FLAGS_SQL = readings_sql(f"""
SELECT station_id, ts,
       CASE WHEN {_b('temperature BETWEEN 20 AND 30')} AND {_b('humidity BETWEEN 30 AND 70')} THEN CAST(1.0 AS DOUBLE)
            WHEN {_b('temperature BETWEEN 10 AND 35')} AND {_b('humidity BETWEEN 20 AND 80')} THEN CAST(0.7 AS DOUBLE)
            WHEN {_b('temperature BETWEEN 0 AND 40')} AND {_b('humidity BETWEEN 10 AND 90')} THEN CAST(0.4 AS DOUBLE) ELSE CAST(0.1 AS DOUBLE) END AS comfort,
       CASE WHEN rain IS NULL OR rain <= 0 THEN 0 WHEN rain <= 2.5 THEN 1 WHEN rain <= 10 THEN 2 ELSE 3 END AS rain_band,
       CASE WHEN snow IS NULL OR snow <= 0 THEN 0 WHEN snow <= 2 THEN 1 ELSE 2 END AS snow_band,
       temperature + 0.5 * (humidity - 50) / 100 * temperature AS heat_index,
       (temperature + 20) / 60 * (100 - humidity) / 100 * visibility / 2000 AS weather_index,
       CAST({_b('temperature BETWEEN 20 AND 28')} AND {_b('humidity BETWEEN 40 AND 60')} AND {_b('rain = 0')}
            AND {_b('snow = 0')} AND {_b('wind < 3')} AS INTEGER) AS perfect,
       CAST({_b('temperature < -10')} OR {_b('temperature > 35')} OR {_b('humidity > 90')} OR {_b('humidity < 20')}
            OR {_b('rain > 10')} OR {_b('snow > 5')} AS INTEGER) AS extreme
FROM current_readings""")

WEATHER_STRATA_SQL = readings_sql(f"""
SELECT station_id, ts, 'operating' AS stratum FROM current_readings WHERE functioning
UNION ALL SELECT station_id, ts, 'season_' || season FROM current_readings WHERE season IS NOT NULL
UNION ALL SELECT station_id, ts, 'good_weather' FROM current_readings
  WHERE {_b('temperature BETWEEN 10 AND 30')} AND {_b('humidity BETWEEN 30 AND 70')} AND {_b('rain = 0')} AND {_b('snow = 0')}
UNION ALL SELECT station_id, ts, 'bad_weather' FROM current_readings
  WHERE {_b('temperature < 0')} OR {_b('temperature > 35')} OR {_b('rain > 5')} OR {_b('snow > 2')}
UNION ALL SELECT station_id, ts, CASE WHEN hour(ts) IN (8, 17, 18, 19) THEN 'peak_hour' ELSE 'off_peak' END
  FROM current_readings""")
