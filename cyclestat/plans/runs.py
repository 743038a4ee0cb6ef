"""Reports over the model-run log: leaderboards, families, gains and curves.

The log can hold reruns of the same fit; every report first keeps the latest
successful run per fit key (a ranked window over the key, so the
deduplication is a per-key shuffle). All reports are grouped aggregates per
study. Functions take ``(spark, root)``; ``*_SQL`` constants restate the
results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.functions.ordering import quantile_buckets, running_sum
from cyclestat.session import ensure_checkpoint_dir
from cyclestat.sources.tables import read_table

# Targets a model must meet: RMSE below 200 and R² above 0.75.
RMSE_TARGET = 200.0
R2_TARGET = 0.75
# Families that combine other models rather than being base learners.
COMBINER_FAMILIES = ["voting", "stacking"]


def latest_ok_runs(spark: SparkSession, root: str, key: tuple[str, ...] = ("study_id", "model", "feature_set",
                                                                            "sample_ratio"),
                   experiment: str | None = None) -> DataFrame:
    """Successful runs, of one experiment if given, with ``model`` = trimmed name; latest per fit key (ties: larger run_id)."""
    runs = read_table(spark, root, "model_runs").where(F.col("status") == "ok")
    if experiment:
        runs = runs.where(F.col("experiment") == experiment)
    runs = runs.withColumn("model", F.trim("model_name"))
    w = Window.partitionBy(*key).orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    return runs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def final_fits(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful full fits: all features, whole train split."""
    return latest_ok_runs(spark, root).where((F.col("feature_set") == "all") & (F.col("sample_ratio") == 1.0))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models of each study ranked on validation RMSE, with target flags and pass rate."""
    f = final_fits(spark, root)
    rank = F.row_number().over(Window.partitionBy("study_id").orderBy(F.col("val_rmse").asc_nulls_last(), "model"))
    rmse_pass = F.coalesce(F.col("test_rmse") < RMSE_TARGET, F.lit(False))
    r2_pass = F.coalesce(F.col("test_r2") > R2_TARGET, F.lit(False))
    out = f.select("study_id", "model", rank.cast("int").alias("rank"), "val_rmse", "test_rmse", "test_r2",
                   rmse_pass.alias("rmse_pass"), r2_pass.alias("r2_pass"))
    both = (F.col("rmse_pass") & F.col("r2_pass")).cast("double")
    return out.withColumn("pass_rate", 100.0 * F.avg(both).over(Window.partitionBy("study_id")))


def family_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per study and family: model count, test RMSE mean, deviation, range and best member."""
    f = final_fits(spark, root).where(F.col("family").isNotNull())
    return f.groupBy("study_id", "family").agg(
        F.count_distinct("model").alias("n_models"), F.avg("test_rmse").alias("mean_rmse"),
        F.stddev_samp("test_rmse").alias("std_rmse"), F.min("test_rmse").alias("min_rmse"),
        F.max("test_rmse").alias("max_rmse"),
        F.min_by("model", F.when(F.col("test_rmse").isNotNull(), F.struct("test_rmse", "model"))).alias("best_model"))


def improvement_over_baseline(spark: SparkSession, root: str, baseline: str = "Linear Regression") -> DataFrame:
    """Each model's % RMSE gain over a named baseline and over the best, worst and mean base model."""
    f = final_fits(spark, root)
    is_base = ~F.coalesce(F.lower(F.col("family")).isin(*COMBINER_FAMILIES), F.lit(False))
    refs = f.groupBy("study_id").agg(
        F.min_by("test_rmse", F.when(F.lower(F.trim("model")) == baseline.strip().lower(), F.col("model")))
        .alias("_b"),
        F.min(F.when(is_base, F.col("test_rmse"))).alias("_best"),
        F.max(F.when(is_base, F.col("test_rmse"))).alias("_worst"),
        F.avg(F.when(is_base, F.col("test_rmse"))).alias("_mean"))

    def gain(ref: str):
        return 100.0 * F.try_divide(F.col(ref) - F.col("test_rmse"), F.when(F.col(ref) != 0, F.col(ref)))

    return f.join(refs, "study_id").select(
        "study_id", "model", gain("_b").alias("gain_vs_baseline"), gain("_best").alias("gain_vs_best"),
        gain("_worst").alias("gain_vs_worst"), gain("_mean").alias("gain_vs_mean"))


def normalized_scores(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scores of each model's metrics within its study, error metrics inverted."""
    f = final_fits(spark, root)
    w = Window.partitionBy("study_id")
    cols = {"r2_score": ("test_r2", False), "rmse_score": ("test_rmse", True),
            "mae_score": ("test_mae", True), "mape_score": ("test_mape", True)}
    scores = {}
    for out, (c, inverted) in cols.items():
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        num = (hi - F.col(c)) if inverted else (F.col(c) - lo)
        scores[out] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(1.0)).otherwise(
            num / (hi - lo))
    s = f.select("study_id", "model", "test_rmse", "fit_seconds", *[v.alias(k) for k, v in scores.items()])
    names = list(cols)
    present = sum((F.col(n).isNotNull().cast("int") for n in names[1:]), F.col(names[0]).isNotNull().cast("int"))
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0.0)))
    prod = F.col("test_rmse") * F.col("fit_seconds")
    return s.select("study_id", "model", *names, F.when(present > 0, total / present).alias("overall"),
                    F.when(prod != 0, 1.0 / prod).alias("efficiency"))


def curve_runs(spark: SparkSession, root: str) -> DataFrame:
    """Learning-curve fits: latest successful run per (study, model, ratio)."""
    return latest_ok_runs(spark, root, ("study_id", "model", "sample_ratio"), "sample_size")


def curve_gains(spark: SparkSession, root: str) -> DataFrame:
    """RMSE gain per learning-curve step, plateau ratio, gap to the final RMSE, data efficiency."""
    c = curve_runs(spark, root)
    w = Window.partitionBy("study_id", "model").orderBy("sample_ratio")
    prev = F.lag("test_rmse").over(w)
    steps = c.withColumn("gain", 100.0 * F.try_divide(prev - F.col("test_rmse"), prev))
    per = steps.groupBy("study_id", "model").agg(
        F.count(F.lit(1)).cast("int").alias("n_ratios"), F.avg("gain").alias("mean_gain"),
        F.min(F.when(F.col("gain") < 1, F.col("sample_ratio"))).alias("plateau_ratio"),
        F.min_by("test_rmse", "sample_ratio").alias("_first"), F.max_by("test_rmse", "sample_ratio").alias("_last"),
        F.max(F.when(F.col("sample_ratio") == 0.5, F.col("test_rmse"))).alias("_r50"),
        F.max(F.when(F.col("sample_ratio") == 1.0, F.col("test_rmse"))).alias("_r100"))
    return per.where(F.col("n_ratios") >= 2).select(
        "study_id", "model", "n_ratios", "mean_gain", "plateau_ratio",
        (100.0 * F.try_divide(F.col("_first") - F.col("_last"), F.col("_last"))).alias("final_gap"),
        F.when(F.col("_r50").isNotNull() & F.col("_r100").isNotNull(), F.greatest(
            F.lit(0.0), 100.0 * F.try_divide(F.col("_r50") - F.col("_r100"), F.col("_r100")))).alias("efficiency"))


def minimum_sample(spark: SparkSession, root: str, target: float = RMSE_TARGET) -> DataFrame:
    """Smallest training sample whose test RMSE meets the target, per study and model."""
    c = curve_runs(spark, root)
    ok = F.col("test_rmse") <= target
    best = F.min_by(F.struct("sample_size", "sample_ratio", "test_rmse"),
                    F.when(ok, F.struct("sample_size", "test_rmse"))).alias("_b")
    return c.groupBy("study_id", "model").agg(best).select(
        "study_id", "model", F.col("_b.sample_size").alias("min_size"), F.col("_b.sample_ratio").alias("sample_ratio"),
        F.col("_b.test_rmse").alias("test_rmse"))


def paired_model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Wilcoxon's signed-rank test per pair of models: is one's test RMSE reliably lower across studies?

    A study holds one run per model, so pairing within it is bounded by the
    number of models. Equal differences are counted before they are ranked;
    ties share their mean rank, and ``significant`` means 95% confidence.
    """
    ensure_checkpoint_dir(spark)
    runs = read_table(spark, root, "model_runs").where(
        (F.col("status") == "ok") & (F.col("feature_set") == "all") & (F.col("sample_ratio") == 1.0)
        & F.col("test_rmse").isNotNull()).withColumn("model", F.lower(F.trim("model_name")))
    latest = runs.groupBy("study_id", "model").agg(F.max_by("test_rmse", F.struct("finished_at", "run_id")).alias("rmse"))
    a, b = (latest.select("study_id", F.col("model").alias(f"model_{x}"), F.col("rmse").alias(x)) for x in "ab")
    pair = ["model_a", "model_b"]
    d = F.round(F.col("a") - F.col("b"), 6)
    sizes = (a.join(b, "study_id").where(F.col("model_a") < F.col("model_b"))
             .withColumns({"size": F.abs(d), "sign": F.signum(d)})
             .groupBy(*pair, "size").agg(F.count(F.lit(1)).alias("n"), F.sum("sign").alias("signs")).checkpoint())
    summary = sizes.groupBy(*pair).agg(F.sum("n").alias("n_studies"),
                                       (F.sum(F.col("size") * F.col("signs")) / F.sum("n")).alias("mean_diff"))
    differing = sizes.where(F.col("size") > 0)
    below = running_sum(differing, "n", ["size"], quantile_buckets(differing, "size"), pair, out="below", exclusive=True)
    rank = F.col("below") + (F.col("n") + 1) / 2
    ranked = below.groupBy(*pair).agg(F.sum(F.col("signs") * rank).alias("w"), F.sum(F.col("n") * rank * rank).alias("_squares"))
    z = F.col("w") / F.sqrt("_squares")
    return summary.join(ranked, pair, "left").select(
        *pair, "n_studies", "mean_diff", F.coalesce("w", F.lit(0.0)).alias("w"), z.alias("z"),
        F.coalesce(F.abs(z) > 1.96, F.lit(False)).alias("significant"))


# ---------------------------------------------------------------- reference SQL

_FINAL = """
WITH runs AS (SELECT *, trim(model_name) AS model FROM model_runs WHERE status = 'ok'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_id, model, feature_set, sample_ratio
                                                      ORDER BY finished_at DESC, run_id DESC) AS rk FROM runs)
           WHERE rk = 1),
final AS (SELECT * FROM latest WHERE feature_set = 'all' AND sample_ratio = 1.0)"""

LEADERBOARD_SQL = _FINAL + """
SELECT study_id, model,
       CAST(row_number() OVER (PARTITION BY study_id ORDER BY val_rmse ASC NULLS LAST, model) AS INTEGER) AS rank,
       val_rmse, test_rmse, test_r2, coalesce(test_rmse < 200, false) AS rmse_pass,
       coalesce(test_r2 > 0.75, false) AS r2_pass,
       100.0 * avg(CAST(coalesce(test_rmse < 200, false) AND coalesce(test_r2 > 0.75, false) AS DOUBLE))
             OVER (PARTITION BY study_id) AS pass_rate
FROM final"""

FAMILY_SUMMARY_SQL = _FINAL + """
SELECT study_id, family, count(DISTINCT model) AS n_models, avg(test_rmse) AS mean_rmse,
       stddev_samp(test_rmse) AS std_rmse, min(test_rmse) AS min_rmse, max(test_rmse) AS max_rmse,
       arg_min(model, (test_rmse, model)) FILTER (WHERE test_rmse IS NOT NULL) AS best_model
FROM final WHERE family IS NOT NULL GROUP BY study_id, family"""

IMPROVEMENT_OVER_BASELINE_SQL = _FINAL + """,
refs AS (SELECT study_id,
                arg_min(test_rmse, model) FILTER (WHERE lower(trim(model)) = 'linear regression') AS b,
                min(test_rmse) FILTER (WHERE coalesce(lower(family) NOT IN ('voting', 'stacking'), true)) AS best,
                max(test_rmse) FILTER (WHERE coalesce(lower(family) NOT IN ('voting', 'stacking'), true)) AS worst,
                avg(test_rmse) FILTER (WHERE coalesce(lower(family) NOT IN ('voting', 'stacking'), true)) AS mean
         FROM final GROUP BY study_id)
SELECT study_id, model, 100.0 * (b - test_rmse) / nullif(b, 0) AS gain_vs_baseline,
       100.0 * (best - test_rmse) / nullif(best, 0) AS gain_vs_best,
       100.0 * (worst - test_rmse) / nullif(worst, 0) AS gain_vs_worst,
       100.0 * (mean - test_rmse) / nullif(mean, 0) AS gain_vs_mean
FROM final JOIN refs USING (study_id)"""


def _score(c: str, inverted: bool) -> str:
    lo, hi = f"min({c}) OVER (PARTITION BY study_id)", f"max({c}) OVER (PARTITION BY study_id)"
    num = f"({hi} - {c})" if inverted else f"({c} - {lo})"
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1.0 ELSE {num} / ({hi} - {lo}) END"


NORMALIZED_SCORES_SQL = _FINAL + f""",
s AS (SELECT study_id, model, test_rmse, fit_seconds, {_score('test_r2', False)} AS r2_score,
             {_score('test_rmse', True)} AS rmse_score, {_score('test_mae', True)} AS mae_score,
             {_score('test_mape', True)} AS mape_score FROM final)
SELECT study_id, model, r2_score, rmse_score, mae_score, mape_score,
       (SELECT avg(v) FROM unnest([r2_score, rmse_score, mae_score, mape_score]) t(v)) AS overall,
       CASE WHEN test_rmse * fit_seconds <> 0 THEN 1.0 / (test_rmse * fit_seconds) END AS efficiency
FROM s"""

_CURVE = """
WITH runs AS (SELECT *, trim(model_name) AS model FROM model_runs WHERE status = 'ok' AND experiment = 'sample_size'),
curve AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY study_id, model, sample_ratio
                                                     ORDER BY finished_at DESC, run_id DESC) AS rk FROM runs)
          WHERE rk = 1)"""

CURVE_GAINS_SQL = _CURVE + """,
g AS (SELECT *, 100.0 * (lag(test_rmse) OVER w - test_rmse) / nullif(lag(test_rmse) OVER w, 0) AS gain
      FROM curve WINDOW w AS (PARTITION BY study_id, model ORDER BY sample_ratio))
SELECT study_id, model, CAST(count(*) AS INTEGER) AS n_ratios, avg(gain) AS mean_gain,
       min(sample_ratio) FILTER (WHERE gain < 1) AS plateau_ratio,
       100.0 * (arg_min(test_rmse, sample_ratio) - arg_max(test_rmse, sample_ratio))
             / nullif(arg_max(test_rmse, sample_ratio), 0) AS final_gap,
       CASE WHEN max(test_rmse) FILTER (WHERE sample_ratio = 0.5) IS NOT NULL
             AND max(test_rmse) FILTER (WHERE sample_ratio = 1.0) IS NOT NULL
            THEN greatest(0.0, 100.0 * (max(test_rmse) FILTER (WHERE sample_ratio = 0.5) - max(test_rmse) FILTER (WHERE sample_ratio = 1.0))
             / nullif(max(test_rmse) FILTER (WHERE sample_ratio = 1.0), 0)) END AS efficiency
FROM g GROUP BY study_id, model HAVING count(*) >= 2"""

MINIMUM_SAMPLE_SQL = _CURVE + """
SELECT study_id, model,
       arg_min(sample_size, (sample_size, test_rmse)) FILTER (WHERE test_rmse <= 200) AS min_size,
       arg_min(sample_ratio, (sample_size, test_rmse)) FILTER (WHERE test_rmse <= 200) AS sample_ratio,
       arg_min(test_rmse, (sample_size, test_rmse)) FILTER (WHERE test_rmse <= 200) AS test_rmse
FROM curve GROUP BY study_id, model"""

PAIRED_MODEL_TESTS_SQL = """
WITH l AS (SELECT study_id, lower(trim(model_name)) AS model, arg_max(test_rmse, (finished_at, run_id)) AS rmse
           FROM model_runs WHERE status = 'ok' AND feature_set = 'all' AND sample_ratio = 1.0 AND test_rmse IS NOT NULL
           GROUP BY ALL),
p AS (SELECT a.model AS model_a, b.model AS model_b, round(a.rmse - b.rmse, 6) AS d
      FROM l a JOIN l b ON a.study_id = b.study_id AND a.model < b.model),
r AS (SELECT *, rank() OVER (PARTITION BY model_a, model_b ORDER BY abs(d))
                + (count(*) OVER (PARTITION BY model_a, model_b, abs(d)) - 1) / 2 AS rk
      FROM p WHERE d <> 0),
w AS (SELECT model_a, model_b, sum(sign(d) * rk) AS w, sum(sign(d) * rk) / sqrt(sum(rk * rk)) AS z FROM r GROUP BY ALL)
SELECT model_a, model_b, count(*) AS n_studies, avg(d) AS mean_diff, coalesce(any_value(w), 0.0) AS w,
       any_value(z) AS z, coalesce(abs(any_value(z)) > 1.96, false) AS significant
FROM p LEFT JOIN w USING (model_a, model_b) GROUP BY model_a, model_b"""
