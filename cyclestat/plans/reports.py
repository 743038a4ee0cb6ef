"""Exploration and insight reports over the readings.

Each report is a long table of findings (section, item, value, detail),
assembled from the small results of the profile, cohort, dependence and
series jobs. Every piece is an aggregate over the readings, so the report
costs a handful of scans however large the feed is; the readings are
persisted once and shared by all sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.functions import weather as wx
from cyclestat.functions.columns import is_weekend
from cyclestat.operators import cohorts as cohort_ops
from cyclestat.operators import dependence as dep_ops
from cyclestat.operators import profile as profile_ops
from cyclestat.operators import timeseries as ts_ops
from cyclestat.plans.readings import raw_feed, readings
from cyclestat.sources.feed import MEASURES

FEATURES = ["hour", *MEASURES]


def _rows(df: DataFrame, section: str, item: str, value: str, detail: str | None = None) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                     F.col(value).cast("double").alias("value"),
                     (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality, target, time, weather, category and correlation findings."""
    r = readings(spark, root).withColumn("hour", F.hour("ts")).persist()
    d = r.where(F.col("demand").isNotNull())
    quality = profile_ops.overview(raw_feed(spark, root)).select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("item"), F.col("n_rows").cast("double").alias("value")),
            F.struct(F.lit("null_cells").alias("item"), F.col("null_cells").cast("double").alias("value")),
            F.struct(F.lit("completeness_pct").alias("item"), F.col("completeness").alias("value")))).alias("q")
    ).select(F.lit("quality").alias("section"), "q.item", "q.value", F.lit(None).cast("string").alias("detail"))
    target = profile_ops.describe(d, ["demand"]).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("item"), F.col(k).cast("double").alias("value"))
        for k in ("count", "mean", "median", "std", "min", "max", "pct_zero")])).alias("t")).select(
        F.lit("target").alias("section"), "t.item", "t.value", F.lit(None).cast("string").alias("detail"))
    hourly = d.groupBy("hour").agg(F.avg("demand").alias("m"))
    peaks = ts_ops.local_extrema(hourly, "hour", "m").select(
        F.lit("time").alias("section"), F.concat(F.col("kind"), F.lit("_hour")).alias("item"),
        F.col("hour").cast("double").alias("value"), F.format_number("mean", 1).alias("detail"))
    seasons = d.where(F.col("season").isNotNull()).groupBy("season").agg(F.avg("demand").alias("m"))
    season_rows = _rows(seasons.withColumn("item", F.concat(F.lit("mean_"), F.col("season"))), "category", "item", "m")
    weekend = d.groupBy(is_weekend("ts").alias("w")).agg(F.avg("demand").alias("m")).withColumn(
        "item", F.when(F.col("w"), "weekend_mean").otherwise("weekday_mean"))
    weekend_rows = _rows(weekend, "time", "item", "m")
    weather = cohort_ops.condition_stats(d, {"ideal": wx.ideal(), "severe": wx.severe()}, "demand")
    weather_rows = _rows(weather.withColumn("item", F.concat(F.col("condition"), F.lit("_diff_pct"))),
                         "weather", "item", "diff_pct")
    corr = dep_ops.target_correlations(r, "demand", FEATURES)
    corr_rows = _rows(corr.withColumn("item", F.concat(F.lit("r_"), F.col("feature"))), "correlation", "item", "r",
                      "strength")
    return _union([quality, target, peaks, weekend_rows, season_rows, weather_rows, corr_rows])


def insight_report(spark: SparkSession, root: str) -> DataFrame:
    """Deep-analysis findings with advice flags: log target, strong features, use lags, many zeros.

    ``value`` holds the measured quantity, ``detail`` the advice when its flag is raised:
    skewness above 1 (model log demand), a relevance score above 0.5 (strong
    feature), a mean lag-24 autocorrelation above 0.3 (add lag features), and
    more than 10% zero-demand readings.
    """
    r = readings(spark, root).withColumn("hour", F.hour("ts")).persist()
    d = r.where(F.col("demand").isNotNull())
    shape = profile_ops.shape_stats(d, ["demand"]).select("skewness")
    zeros = d.agg((100.0 * F.avg((F.col("demand") == 0).cast("double"))).alias("pct_zero"))
    corr = dep_ops.target_correlations(r, "demand", FEATURES).select("feature", "abs_r")
    mi = dep_ops.mutual_information(r, "demand", FEATURES).select("feature", "mi")
    score = corr.join(mi, "feature", "full").select(
        "feature", (0.7 * F.coalesce("abs_r", F.lit(0.0)) + 0.3 * F.coalesce("mi", F.lit(0.0))).alias("score"))
    top = score.agg(F.max_by("feature", F.struct("score", "feature")).alias("feature"), F.max("score").alias("score"))
    acf24 = ts_ops.autocorrelation(d, ["station_id"], "ts", "demand", 24).where(F.col("lag") == 24).agg(
        F.avg("acf").alias("acf24"))
    findings = shape.crossJoin(zeros).crossJoin(top).crossJoin(acf24)
    return findings.select(F.explode(F.array(
        F.struct(F.lit("log_target").alias("item"), F.col("skewness").alias("value"),
                 F.when(F.col("skewness") > 1, F.lit("right-skewed demand: model log(1 + demand)")).alias("detail")),
        F.struct(F.lit("strong_feature").alias("item"), F.col("score").alias("value"),
                 F.when(F.col("score") > 0.5, F.concat(F.lit("strongest feature: "), F.col("feature"))).alias("detail")),
        F.struct(F.lit("use_lags").alias("item"), F.col("acf24").alias("value"),
                 F.when(F.col("acf24") > 0.3, F.lit("same-hour-yesterday demand carries signal: add lag features"))
                 .alias("detail")),
        F.struct(F.lit("many_zeros").alias("item"), F.col("pct_zero").alias("value"),
                 F.when(F.col("pct_zero") > 10, F.lit("over 10% zero demand: model zeros separately")).alias("detail")),
    )).alias("f")).select(F.lit("insight").alias("section"), "f.item", "f.value", "f.detail")
