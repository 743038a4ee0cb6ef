"""Model jobs over the demand readings: fits, comparisons, selection, scoring.

Models learn from the model rows of the time split (train), are compared on
validation and reported on test. The 15 scoring inputs are hour, the eight
weather measures, year, month, weekday and three category codes; they are
the same inputs a scoring request carries, so a stored model can score
requests directly.
"""

from __future__ import annotations

import json
import math
import random
import time
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.operators import forests, gram
from cyclestat.operators import models as mdl
from cyclestat.operators import run_log
from cyclestat.operators import split as split_ops
from cyclestat.operators import transform as tf
from cyclestat.operators.boosting import Boosting
from cyclestat.operators.metrics import regression_metrics
from cyclestat.plans.prepare import split_rows
from cyclestat.session import ensure_checkpoint_dir, scratch_path
from cyclestat.sources import requests as req
from cyclestat.sources.feed import MEASURES
from cyclestat.sources.tables import read_table

SCORING = req.SCORING_FEATURES
LINEAR_FEATURES = ["hour", *MEASURES]
ALPHAS = [0.1, 1.0, 10.0, 100.0]


def scoring_columns() -> dict[str, F.Column]:
    """The 15 scoring inputs derived from a reading (codes: Autumn 0, Spring 1,
    Summer 2, Winter 3; Holiday 0, No Holiday 1; not operating 0, operating 1)."""
    season = F.col("season")
    return {
        "hour": F.hour("ts"), "year": F.year("ts"), "month": F.month("ts"), "weekday": F.weekday("ts"),
        "season_code": (F.when(season == "Autumn", 0).when(season == "Spring", 1)
                        .when(season == "Summer", 2).when(season == "Winter", 3)),
        "holiday_code": F.when(F.col("holiday"), 0).when(~F.col("holiday"), 1),
        "functioning_code": F.when(F.col("functioning"), 1).when(~F.col("functioning"), 0),
    }


def model_table(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Model rows with their split, the 15 inputs (nulls as 0) and ``label``.

    The table is written once to the session's checkpoint folder. Model jobs
    run many fits and scorings over it; against the raw feed's long lineage
    (validation, de-duplication, split offsets) every one of those actions
    would re-plan that lineage, and a lost executor would recompute it.
    ``rows`` are the ``split_rows``, where the caller has them already.
    """
    ensure_checkpoint_dir(spark)
    rows = (rows if rows is not None else split_rows(spark, root)).withColumns(scoring_columns())
    rows = rows.withColumn("label", F.col("demand").cast("double"))
    return mdl.fill_features(rows, SCORING).select("station_id", "ts", "split", "label", *SCORING).checkpoint()


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def align_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests parsed into the 15 inputs in training order."""
    return req.align_requests(read_table(spark, root, "score_requests"))


def quarantined_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose payload is not a JSON object."""
    return req.quarantined_requests(read_table(spark, root, "score_requests"))


def linear_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows of all splits that have a demand and all nine linear features, with ``label``."""
    rows = split_rows(spark, root, ["station_id", "ts", "demand", *MEASURES]).withColumn("hour", F.hour("ts").cast("double"))
    return rows.dropna(subset=["demand", *LINEAR_FEATURES]).withColumn("label", F.col("demand").cast("double"))


def linear_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """OLS of demand on hour and the eight weather measures over complete train rows."""
    model = mdl.pipeline(mdl.linear(), LINEAR_FEATURES).fit(_train(linear_rows(spark, root)))
    return spark.createDataFrame(mdl.linear_coefficients(model, LINEAR_FEATURES), "term string, coefficient double")


def scaled_target_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A linear model of demand scaled to 0..1 over the train range, its predictions mapped back to bikes."""
    rows = linear_rows(spark, root).checkpoint()
    train = _train(rows)
    model = mdl.fit_scaled_target(mdl.linear(), train, LINEAR_FEATURES)
    scaled = tf.apply_scaling(rows.withColumn("scaled", F.col("label")), tf.fit_range(
        train.withColumn("scaled", F.col("label")), ["scaled"]), ["scaled"])
    return model.transform(scaled).select("station_id", "ts", "split", "scaled", "prediction")


def log_model_run(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Fit the linear demand model and log the run; returns its row as read back.

    ``log`` is the folder of the run log (see ``run_log``), by default a new
    one. Its predictions and coefficients are stored beside the row.
    """
    ensure_checkpoint_dir(spark)
    log = log or scratch_path(spark, "run-log")
    rows = linear_rows(spark, root).checkpoint()
    spec = mdl.linear()
    model, metrics, seconds = mdl.fit_and_score(spec, _train(rows), rows, LINEAR_FEATURES)
    m = {r["split"]: r.asDict() for r in metrics.collect()}
    run_id = run_log.append_run(
        spark, log, run_log.run_row(m, study_id=run_log.fresh_id(), experiment="algorithm_comparison", model_name=spec.name,
                                    family=spec.family, feature_set="all", n_features=len(LINEAR_FEATURES), sample_ratio=1.0,
                                    sample_size=m["train"]["n"], fit_seconds=seconds,
                                    params=json.dumps({"features": LINEAR_FEATURES, "intercept": True, "penalty": 0.0})),
        model.transform(rows).select("station_id", "ts", "split", "label", "prediction"),
        mdl.linear_coefficients(model, LINEAR_FEATURES))
    return run_log.read_runs(spark, log).where(F.col("run_id") == run_id)


def _rmse(scored: DataFrame) -> tuple[float, int]:
    m = regression_metrics(scored, "label", "prediction").first()
    return float(m["rmse"]), int(m["n"])


def train_and_store(spark: SparkSession, root: str, path: str | None = None,
                    spec: mdl.ModelSpec | None = None) -> tuple[str, float, int]:
    """Fit a scaled linear model on the train rows, store it, return (path, test RMSE, test rows)."""
    spec = spec or mdl.ModelSpec("Linear Regression", "linear", mdl.linear().estimator, scale=True)
    path = path or scratch_path(spark, "demand_model")
    table = model_table(spark, root)
    model = mdl.pipeline(spec, SCORING).fit(_train(table))
    test = table.where(F.col("split") == "test")
    rmse, n = _rmse(model.transform(test))
    mdl.save_model(spark, model, path, SCORING, {"test_rmse": rmse, "n_test": n, "model": spec.name})
    return path, rmse, n


def model_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save a fitted model, reload it in a new session, check the test RMSE agrees within 0.01."""
    path, rmse_saved, n_test = train_and_store(spark, root, path)
    other = spark.newSession()
    model, order, metrics = mdl.load_model(other, path)
    test = model_table(other, root).where(F.col("split") == "test")
    rmse_loaded, _ = _rmse(model.transform(test.select("label", *order)))
    return spark.createDataFrame(
        [(float(metrics["test_rmse"]), rmse_loaded, n_test, abs(metrics["test_rmse"] - rmse_loaded) <= 0.01, order)],
        "rmse_saved double, rmse_loaded double, n_test bigint, passed boolean, feature_order array<string>")


def batch_scoring(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score the aligned requests with a stored model; one row per request with
    its prediction and the mean, min and max of all predictions."""
    if path is None:
        path, _, _ = train_and_store(spark, root)
    model, order, _ = mdl.load_model(spark, path)
    aligned = align_score_requests(spark, root)
    scored = model.transform(aligned).select("request_id", "station_id", "requested_at", "n_missing", "n_extra",
                                             F.col("prediction"))
    summary = scored.agg(F.avg("prediction").alias("mean_prediction"), F.min("prediction").alias("min_prediction"),
                         F.max("prediction").alias("max_prediction"))
    return scored.crossJoin(F.broadcast(summary))


# ------------------------------------------------------------- comparisons

def _label_stats(table: DataFrame) -> tuple[int, float]:
    r = _train(table).agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("s")).first()
    return int(r["n"]), float(r["s"] or 1.0)


def candidate_models(table: DataFrame) -> list[mdl.ModelSpec]:
    """The algorithm-comparison candidates: linear models, a tree, a forest of 100 trees and 100 boosting rounds."""
    n, s = _label_stats(table)
    return [mdl.linear(), mdl.ridge(1.0, n, s, "Ridge Regression"), mdl.lasso(1.0, "Lasso Regression"),
            mdl.decision_tree(10), mdl.random_forest(100, 20, 1), mdl.gradient_boosting(100, 0.1, 6, 0.8)]


def evaluate_models(table: DataFrame, specs: list[mdl.ModelSpec], features: list[str] = SCORING,
                    study: str = "study") -> tuple[DataFrame, dict]:
    """Fit each model on train, score every split; one run row per model.

    A failing fit is recorded with status 'failed' and the others carry on.
    Returns the runs and the fitted models by name.
    """
    spark = table.sparkSession
    table = table.persist()
    rows, fitted = [], {}
    for spec in specs:
        try:
            model, metrics, seconds = mdl.fit_and_score(spec, _train(table), table, features)
            m = {r["split"]: r for r in metrics.collect()}
            fitted[spec.name] = model
            rows.append((study, spec.name, spec.family, len(features), "ok", seconds,
                         *[m[s]["rmse"] if s in m else None for s in ("train", "validation", "test")],
                         *[m["test"][k] if "test" in m else None for k in ("mae", "r2", "mape", "smape")]))
        except Exception as exc:  # keep going past a failed fit, as the run log records it
            rows.append((study, spec.name, spec.family, len(features), f"failed: {type(exc).__name__}", None,
                         None, None, None, None, None, None, None))
    schema = ("experiment string, model string, family string, n_features int, status string, fit_seconds double, "
              "train_rmse double, val_rmse double, test_rmse double, test_mae double, test_r2 double, "
              "test_mape double, test_smape double")
    return spark.createDataFrame(rows, schema), fitted


def algorithm_comparison(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Fit each candidate regressor, score every split and time the fits.

    Every fit is a run in ``log`` (by default a new run log), failed ones too,
    with its predictions and feature weights. Returns the runs of this study.
    """
    table = model_table(spark, root)
    log = log or scratch_path(spark, "run-log")
    specs = {spec.name: spec for spec in candidate_models(table)}
    runs, fitted = evaluate_models(table, list(specs.values()), study="algorithm_comparison")
    study, size = run_log.fresh_id(), _train(table).count()
    for r in runs.collect():
        model = fitted.get(r["model"])
        values = {c: r[c] for c in runs.columns if c.endswith(("_rmse", "_mae", "_r2", "_mape", "_smape", "_seconds"))}
        run_log.append_run(
            spark, log, values | {
                "study_id": study, "experiment": r["experiment"], "model_name": r["model"], "family": r["family"],
                "feature_set": "all", "n_features": r["n_features"], "sample_ratio": 1.0, "sample_size": size,
                "status": "ok" if model else "failed", "params": json.dumps({"features": SCORING} | specs[r["model"]].params)},
            model and model.transform(table).select("station_id", "ts", "split", "label", "prediction"),
            model and mdl.feature_weights(model, SCORING))
    return run_log.read_runs(spark, log).where(F.col("study_id") == study)


def ridge_lasso_fits(spark: SparkSession, root: str) -> DataFrame:
    """Ridge and lasso for alpha 0.1, 1, 10, 100: validation and test RMSE and non-zero terms.

    All fits and their errors come from the sums of products per split, which one pass adds up.
    Each fit's seconds include that pass.
    """
    table = model_table(spark, root)
    start = time.perf_counter()
    parts = gram.product_sums(table, SCORING, "label", ["split"])
    shared = time.perf_counter() - start
    out = []
    for alpha in ALPHAS:
        for name, fit in (("ridge", gram.fit), ("lasso", gram.fit_lasso)):
            start = time.perf_counter()
            coefs = fit(parts["train",], alpha)
            seconds = shared + time.perf_counter() - start
            val, test = (float(gram.scores(parts[s,], coefs)[0]) ** 0.5 if (s,) in parts else None for s in ("validation", "test"))
            out.append((name, alpha, val, test, sum(1 for c in coefs[1:] if abs(c) > 1e-12), seconds))
    return spark.createDataFrame(out, "model string, alpha double, val_rmse double, test_rmse double, "
                                      "n_nonzero int, fit_seconds double")


def _scores_of(predicted: DataFrame, models: dict[str, F.Column]) -> DataFrame:
    """Metrics per model and split, where every row has the predictions of all ``models``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("model"), p.alias("prediction")) for name, p in models.items()])
    long = predicted.select("split", "label", F.explode(pairs).alias("p")).select("split", "label", "p.*")
    return regression_metrics(long, "label", "prediction", ["model", "split"])


def blend(predictions: dict[str, F.Column], weights: dict[str, float]) -> F.Column:
    """Weighted mean of the models' predictions for a row."""
    return sum(predictions[name] * float(w) for name, w in weights.items()) / float(sum(weights.values()))


def voting_blend(spark: SparkSession, root: str) -> DataFrame:
    """Plain, fixed-weight and validation-R²-weighted averages of fitted models; metrics per split."""
    table = model_table(spark, root).persist()
    n, s = _label_stats(table)
    specs = [mdl.linear(), mdl.ridge(0.01, n, s, "Ridge (alpha=0.01)"), mdl.decision_tree(8),
             mdl.gradient_boosting(50, 0.1, 5, 0.9)]
    fitted = [mdl.pipeline(spec, SCORING).fit(_train(table)) for spec in specs]
    predicted = with_member_predictions(table, fitted, "p").select("split", "label", *[f"p{i}" for i in range(len(specs))]).persist()
    single = {spec.name: F.col(f"p{i}") for i, spec in enumerate(specs)}
    val = _scores_of(predicted.where(F.col("split") == "validation"), single).collect()
    r2 = {r["model"]: max(r["r2"] or 0.0, 0.0) for r in val}
    if sum(r2.values()) == 0:
        r2 = {k: 1.0 for k in single}  # no model beats the mean: fall back to equal weights
    equal = {k: 1.0 for k in single}
    return _scores_of(predicted, single | {
        "Voting (equal)": blend(single, equal),
        "Voting (weighted)": blend(single, equal | {specs[0].name: 1.2, specs[1].name: 0.8}),
        "Validation R2 blend": blend(single, r2)})


def stacking_ensembles(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Linear meta-model on in-sample or out-of-fold base predictions; bases refitted on all train rows."""
    table = model_table(spark, root).persist()
    fold_rows = split_ops.k_folds(_train(table), ["station_id", "ts"], folds, shuffle=False).persist()
    # One set of bases for every fold left out; no row is in fold 0, so the first set learns from all.
    numbers = range(folds + 1)
    single, boosted = (settings.fit_without(fold_rows, "fold", list(numbers)) for settings in (
        Boosting(SCORING, "label", 1, 1.0, 8), mdl.pipeline(mdl.gradient_boosting(50, 0.1, 5, 0.9), SCORING)))
    linear = [mdl.pipeline(mdl.linear(), SCORING).fit(fold_rows.where(F.col("fold") != f)) for f in numbers]
    bases = list(zip(linear, single, boosted))
    inputs = [f"p_{i}" for i in range(len(bases[0]))]
    # in-sample: meta fitted on the bases' own train predictions
    level1 = with_member_predictions(table, bases[0], "p_").select("split", "label", *inputs).persist()
    meta = mdl.pipeline(mdl.linear("Stacking (in-sample)"), inputs).fit(_train(level1))
    # out-of-fold: each train row predicted by bases fitted without its fold
    oof = None
    for f in numbers[1:]:
        part = with_member_predictions(fold_rows.where(F.col("fold") == f), bases[f], "p_").select("label", *inputs)
        oof = part if oof is None else oof.unionByName(part)
    meta_oof = mdl.pipeline(mdl.linear("Stacking (out-of-fold)"), inputs).fit(oof)
    return _scores_of(with_member_predictions(level1, [meta, meta_oof], "stack"), {
        "Stacking (in-sample)": F.col("stack0"), "Stacking (out-of-fold)": F.col("stack1")})


def cross_validate(spark: SparkSession, root: str, k: int = 5, shuffle: bool = False) -> DataFrame:
    """Mean and population deviation of fold RMSE and R² of a linear model over k folds of the train rows.

    One pass adds up products per fold; a fold's model is fitted on the sum of the others.
    """
    folds = split_ops.k_folds(_train(model_table(spark, root)), ["station_id", "ts"], k, shuffle=shuffle)
    sums = gram.product_sums(folds, SCORING, "label", ["fold"])
    whole = sum(sums.values())
    per = [gram.scores(held, gram.fit(whole - held)) for held in sums.values()]
    df = spark.createDataFrame([(float(mse) ** 0.5, r2) for mse, r2 in per], "rmse double, r2 double")
    return df.agg(F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"),
                  F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("std_r2"),
                  F.count(F.lit(1)).cast("int").alias("folds")).withColumn(
        "stability", F.col("std_rmse") / F.col("mean_rmse"))


def grid_search(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Ridge alpha with the lowest mean MSE over expanding time folds, refitted on all train rows.

    Each fold's train rows are those of the fold before and its test rows, so their sums of products are added up.
    """
    table = model_table(spark, root)
    roles = split_ops.expanding_folds(_train(table), folds).where("role = 'test' or fold = 1")
    sums = gram.product_sums(roles, SCORING, "label", ["fold", "role"])
    seen, errors = sums[1, "train"], {alpha: [] for alpha in ALPHAS}
    for fold in range(1, folds + 1):
        held = sums[fold, "test"]
        for alpha in ALPHAS:
            errors[alpha].append(gram.scores(held, gram.fit(seen, alpha))[0])
        seen = seen + held
    means = {alpha: float(sum(mses) / len(mses)) for alpha, mses in errors.items()}
    best = min(ALPHAS, key=lambda alpha: (means[alpha], alpha))
    parts = gram.product_sums(table, SCORING, "label", ["split"])
    test = float(gram.scores(parts["test",], gram.fit(parts["train",], best))[0]) ** 0.5
    return spark.createDataFrame([(a, m, a == best, test if a == best else None) for a, m in means.items()],
                                 "alpha double, mean_cv_mse double, best boolean, refit_test_rmse double")


def sample_size_study(spark: SparkSession, root: str) -> DataFrame:
    """Learning curves: fit on 10%..100% of the train rows (seeded, nested) and score validation and test.

    The rows are drawn once: each is stored with the first of the nested samples that holds it.
    """
    table = model_table(spark, root)
    held = table.where(F.col("split") != "train").persist()
    drawn = split_ops.nested_samples(_train(table), ["station_id", "ts"], [i / 10 for i in range(1, 11)]).persist()
    n_train = drawn.count()
    rows = []
    for i in range(1, 11):
        ratio = i / 10
        sub = drawn.where(F.col("sample") <= i)
        for spec in (mdl.linear(), mdl.decision_tree(10)):
            model, metrics, seconds = mdl.fit_and_score(spec, sub, held, SCORING)
            m = {r["split"]: r for r in metrics.collect()}
            rows.append((spec.name, ratio, math.floor(n_train * ratio), seconds, m["validation"]["rmse"],
                         m["test"]["rmse"], m["test"]["r2"]))
    return spark.createDataFrame(rows, "model string, sample_ratio double, sample_size bigint, fit_seconds double, "
                                       "val_rmse double, test_rmse double, test_r2 double")


# --------------------------------------------------------- feature selection

def select_by_model(spark: SparkSession, root: str, k: int = 10, table: DataFrame | None = None) -> DataFrame:
    """Feature scores from recursive elimination (linear), lasso magnitudes and forest importances.

    ``table`` is the model table, where the caller has it already.
    """
    train = _train(table if table is not None else model_table(spark, root))
    sums = gram.product_sums(train, SCORING, "label")[()]
    order = gram.eliminate(sums)
    rank = {SCORING[place]: len(SCORING) - i for i, place in enumerate(order)}
    lasso = dict(zip(SCORING, map(float, np.abs(gram.fit_lasso(gram.standardised(sums), 0.1)[1:]))))
    forest = forests.forest_importances(train, SCORING, "label", ["station_id", "ts"], 100, 10)
    imp = dict(zip(SCORING, map(float, forest)))
    mean_imp = sum(imp.values()) / len(imp)
    rows = []
    for f in SCORING:
        rows += [("rfe", f, float(len(SCORING) - rank[f] + 1), rank[f] <= k),
                 ("lasso", f, lasso[f], lasso[f] > 1e-12),
                 ("tree_importance", f, imp[f], imp[f] >= mean_imp)]
    return spark.createDataFrame(rows, "method string, feature string, score double, selected boolean")


def importance_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Method-by-feature scores divided by each method's maximum (absent as 0). All methods learn from one split."""
    from cyclestat.plans import prepare
    rows = split_rows(spark, root)
    train = _train(rows).withColumn("hour", F.hour("ts"))
    scores = select_by_model(spark, root, table=model_table(spark, root, rows)).select("method", "feature", "score")
    corr = prepare.select_by_correlation(spark, root, train=train).select(F.lit("correlation").alias("method"), "feature",
                                                              F.col("abs_r").alias("score"))
    mi = prepare.select_by_mutual_info(spark, root, train=train).select(F.lit("mutual_info").alias("method"), "feature",
                                                            F.col("mi").alias("score"))
    allm = scores.unionByName(corr).unionByName(mi)
    methods = allm.select("method").distinct()
    features = spark.createDataFrame([(f,) for f in SCORING], "feature string")
    grid = methods.crossJoin(features)  # methods x features: bounded by the feature list
    full = grid.join(allm, ["method", "feature"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    top = F.max("score").over(Window.partitionBy("method"))
    return full.select("method", "feature", F.coalesce(F.try_divide(F.col("score"), top), F.lit(0.0)).alias("score"))


def selected_subsets(spark: SparkSession, root: str, table: DataFrame, k: int = 10) -> dict[str, list[str]]:
    """The scoring inputs that each of six methods selects, and all of them."""
    from cyclestat.plans import prepare
    train = _train(table).withColumn("demand", F.col("label"))
    chosen = {"correlation": prepare.select_by_correlation(spark, root, train=train, features=SCORING),
              "f_test": prepare.select_by_f_test(spark, root, k, train=train, features=SCORING),
              "mutual_info": prepare.select_by_mutual_info(spark, root, k, train=train, features=SCORING)}
    subsets = {"all": list(SCORING)}
    for method, scores in chosen.items():
        subsets[method] = [r["feature"] for r in scores.where("selected").collect()]
    for r in select_by_model(spark, root, k, table).where("selected").collect():
        subsets.setdefault(r["method"], []).append(r["feature"])
    return {method: features for method, features in subsets.items() if features}


def feature_selection_study(spark: SparkSession, root: str) -> DataFrame:
    """Refit a linear model on each selected subset; RMSE gain and feature reduction against all features."""
    table = model_table(spark, root).persist()
    subsets = selected_subsets(spark, root, table)
    out = []
    base_rmse = None
    for name, feats in subsets.items():
        model, metrics, seconds = mdl.fit_and_score(mdl.linear(), _train(table), table, feats)
        m = {r["split"]: r["rmse"] for r in metrics.collect()}
        base_rmse = base_rmse if base_rmse is not None else m["test"]
        out.append((name, len(feats), m["validation"], m["test"], 100.0 * (base_rmse - m["test"]) / base_rmse,
                    100.0 * (len(SCORING) - len(feats)) / len(SCORING), seconds))
    return spark.createDataFrame(out, "feature_set string, n_features int, val_rmse double, test_rmse double, "
                                      "rmse_gain_pct double, feature_reduction_pct double, fit_seconds double")


# ------------------------------------------------------------ ensembles

def member_features(b: int, share: float = 0.7) -> list[str]:
    """The seeded sample of the inputs that member ``b`` of a bagged model learns from."""
    return random.Random(1000 + b).sample(SCORING, math.ceil(share * len(SCORING)))


def bagged_members(train: DataFrame, spec: mdl.ModelSpec, n_models: int, feature_share: float = 0.7) -> list:
    """Fitted members of a bagged model, each on its own seeded row weights and sample of the inputs."""
    members = []
    for b in range(n_models):
        w = train.withColumn("w", poisson_weight(1000 + b))
        est = spec.estimator.copy().setWeightCol("w")
        members.append(mdl.pipeline(mdl.ModelSpec(spec.name, spec.family, est), member_features(b, feature_share))
                       .fit(w.where(F.col("w") > 0)))
    return members


def bagged_linear(train: DataFrame, n_models: int) -> list:
    """Coefficients of the linear members of a bagged model, drawn like ``bagged_members`` and fitted in one pass."""
    places = [[SCORING.index(f) for f in member_features(b)] for b in range(n_models)]
    return gram.weighted_fits(train, SCORING, "label", [poisson_weight(1000 + b) for b in range(n_models)], places)


def bagging_and_boosting(spark: SparkSession, root: str, n_models: int = 10, rounds: int = 10,
                         rate: float = 0.8) -> DataFrame:
    """Bagged linear models and trees (seeded row weights and feature samples), and AdaBoost.R2
    with linear learners and a weighted-median prediction; metrics per split."""
    table = model_table(spark, root).persist()
    train = _train(table)
    # The mean prediction of linear models is that of their mean coefficients.
    linear = gram.predict(sum(bagged_linear(train, n_models)) / n_models, SCORING)
    trees = with_member_predictions(table, bagged_members(train, mdl.decision_tree(8), n_models), "m")
    out = table.select("split", "label", linear.alias("prediction"), F.lit("Bagging (Linear)").alias("model"))
    out = out.unionByName(trees.select("split", "label", (sum(F.col(f"m{b}") for b in range(n_models)) / n_models)
                                       .alias("prediction"), F.lit("Bagging (Tree)").alias("model")))
    return regression_metrics(out.unionByName(adaboost_r2(table, rounds, rate)), "label", "prediction", ["model", "split"])


def with_member_predictions(df: DataFrame, models: list, prefix: str) -> DataFrame:
    """Adds ``<prefix><i>`` with each fitted model's prediction: the models are
    applied one after another to the same rows, a narrow plan without joins."""
    out = df
    for i, m in enumerate(models):
        out = m.transform(out).withColumnRenamed("prediction", f"{prefix}{i}").drop("features", "_raw")
    return out


def poisson_weight(seed: int, keys: tuple[str, ...] = ("station_id", "ts"), cap: int = 12) -> F.Column:
    """A Poisson(1) bootstrap weight per row, drawn from the seeded row hash by
    inverting the cumulative distribution, so it does not depend on partitioning."""
    from cyclestat.functions.columns import seeded_hash

    u = seeded_hash(seed, *keys) / float(2 ** 32)
    cdf, p, out = 0.0, math.exp(-1.0), None
    for k in range(cap):
        cdf += p
        out = F.when(u < cdf, F.lit(float(k))) if out is None else out.when(u < cdf, F.lit(float(k)))
        p = p / (k + 1)
    return out.otherwise(F.lit(float(cap)))


def adaboost_r2(table: DataFrame, rounds: int = 10, rate: float = 0.8) -> DataFrame:
    """AdaBoost.R2 (linear loss) with weighted linear learners. Predicts the weighted median.

    A row's weight follows from its errors in the rounds before, so it is
    computed when it is needed, and each round reads the table twice: for the
    weighted fit and for its errors.
    """
    train, inputs = _train(table), [*SCORING, "label"]
    learners, past = [], []

    def weight(*columns: pd.Series) -> pd.Series:
        values = np.column_stack(columns)
        out = np.ones(len(values))
        for coefs, mx, beta in past:
            error = np.abs(values[:, -1] - coefs[0] - values[:, :-1] @ coefs[1:])
            out *= beta ** (rate * (1 - error / mx))
        return pd.Series(out)

    def predict(*columns: pd.Series) -> pd.Series:
        x, coefs = np.column_stack(columns), np.array([c for c, _ in learners])
        return pd.Series(gram.weighted_median(coefs[:, 0] + x @ coefs[:, 1:].T, np.array([v for _, v in learners])))

    for _ in range(rounds):
        w = F.pandas_udf(weight, "double")(*inputs)
        coefs = gram.weighted_fits(train, SCORING, "label", [w])[0]
        error = F.abs(F.col("label") - gram.predict(coefs, SCORING))
        mx, avg = train.select(error.alias("e"), w.alias("w")).agg(F.max("e"), F.sum(F.col("e") * F.col("w")) / F.sum("w")).first()
        if not mx:
            learners.append((coefs, 1.0))
            break
        avg /= mx
        if avg >= 0.5:
            if not learners:
                learners.append((coefs, 1.0))
            break
        beta = avg / (1 - avg)
        learners.append((coefs, rate * math.log(1 / beta)))
        past.append((coefs, mx, beta))
    return table.select("split", "label", F.pandas_udf(predict, "double")(*SCORING).alias("prediction"),
                        F.lit("AdaBoost.R2 (Linear)").alias("model"))


def stratified_models(spark: SparkSession, root: str, min_rows: int = 500, min_weather_rows: int = 300) -> DataFrame:
    """Per season and weather stratum with enough rows: split in time, scale, fit candidates, pick the best on validation."""
    from cyclestat.plans.prepare import weather_strata
    strata = weather_strata(spark, root).where(F.col("stratum").startswith("season_") | F.col("stratum").endswith("_weather"))
    rows = split_rows(spark, root).drop("split").join(strata, ["station_id", "ts"]).checkpoint()
    sizes = {r["stratum"]: r["count"] for r in rows.groupBy("stratum").count().collect()}
    out = []
    for name, n in sorted(sizes.items()):
        if n < (min_rows if name.startswith("season_") else min_weather_rows):
            continue
        stratum = split_ops.temporal_split(rows.where(F.col("stratum") == name).drop("stratum")).withColumns(scoring_columns())
        stratum = mdl.fill_features(stratum.withColumn("label", F.col("demand").cast("double")), SCORING)
        specs = [replace(spec, scale=True) for spec in (mdl.linear(), mdl.decision_tree(8))]
        runs, _ = evaluate_models(stratum, specs, study=name)
        for r in runs.collect():
            out.append((name, n, r["model"], r["val_rmse"], r["test_rmse"], r["test_r2"]))
    df = spark.createDataFrame(out, "stratum string, n_rows bigint, model string, val_rmse double, "
                                    "test_rmse double, test_r2 double")
    best = F.row_number().over(Window.partitionBy("stratum").orderBy(F.col("val_rmse").asc_nulls_last(), "model"))
    return df.withColumn("best", best == 1)


def ensemble_study(spark: SparkSession, root: str) -> DataFrame:
    """Bases, blends, bagging, boosting and stacking ranked on validation RMSE with test scores."""
    parts = [voting_blend(spark, root), bagging_and_boosting(spark, root), stacking_ensembles(spark, root)]
    allm = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint()  # a few rows, read twice
    val = allm.where(F.col("split") == "validation").select("model", F.col("rmse").alias("val_rmse"))
    test = allm.where(F.col("split") == "test").select("model", F.col("rmse").alias("test_rmse"),
                                                       F.col("r2").alias("test_r2"), F.col("mae").alias("test_mae"))
    j = val.join(test, "model")
    return j.withColumn("rank", F.row_number().over(Window.orderBy("val_rmse", "model")).cast("int"))
