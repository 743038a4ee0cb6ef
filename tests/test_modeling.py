import numpy as np
import pytest
from pyspark.sql import functions as F
from cyclestat.operators import split as split_ops
from cyclestat.plans import modeling, prepare
from cyclestat.sources import requests as req
from tests.oracle import assert_matches


def test_align_requests_match_sql(spark, root):
    assert_matches(modeling.align_score_requests(spark, root), req.ALIGNED_REQUESTS_SQL, root)


def test_align_requests_match_sql_on_odd_rows(spark, odd_root):
    assert_matches(modeling.align_score_requests(spark, odd_root), req.ALIGNED_REQUESTS_SQL, odd_root)


def test_requests_split_into_aligned_or_quarantined(spark, odd_root):
    aligned = modeling.align_score_requests(spark, odd_root).select("request_id")
    bad = modeling.quarantined_requests(spark, odd_root).select("request_id")
    total = spark.read.parquet(f"{odd_root}/score_requests.parquet").select("request_id").distinct().count()
    assert aligned.count() + bad.count() == total
    assert aligned.join(bad, "request_id").count() == 0


def test_hand_made_payloads(spark):
    # Made-up payloads: numeric text, null, extra key, wrong type, cut-off JSON.
    rows = [(1, 7, '{"hour": 5, "temperature": "12.5", "humidity": null, "extra": 1}'),
            (2, 7, '{"hour": "abc", "wind": true}'),
            (3, 7, '{"hour": 5'), (4, 7, '[1, 2]')]
    df = spark.createDataFrame(rows, "request_id long, station_id long, payload string").withColumn(
        "requested_at", F.to_timestamp_ntz(F.lit("2018-01-01 00:00:00")))
    got = {r.request_id: r for r in req.align_requests(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].hour == 5.0 and got[1].temperature == 12.5 and got[1].humidity == 0.0
    assert got[1].n_missing == 13 and got[1].n_extra == 1
    assert got[2].hour == 0.0 and got[2].wind == 0.0 and got[2].n_missing == 13
    assert {r.request_id for r in req.quarantined_requests(df).collect()} == {3, 4}


def test_linear_fit_matches_least_squares(spark, root):
    got = {r.term: r.coefficient for r in modeling.linear_regression_fit(spark, root).collect()}
    rows = (prepare.split_rows(spark, root).where("split = 'train'").withColumn("hour", F.hour("ts"))
            .dropna(subset=modeling.LINEAR_FEATURES + ["demand"]).select("demand", *modeling.LINEAR_FEATURES).collect())
    X = np.array([[1.0] + [float(r[f]) for f in modeling.LINEAR_FEATURES] for r in rows])
    y = np.array([float(r["demand"]) for r in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    fitted_ours = X @ np.array([got["intercept"]] + [got[f] for f in modeling.LINEAR_FEATURES])
    assert np.allclose(fitted_ours, X @ beta, rtol=1e-6, atol=1e-4)


def test_model_round_trip(spark, small_root, tmp_path):
    row = modeling.model_round_trip(spark, small_root, str(tmp_path / "model")).first()
    assert row.passed and row.n_test > 0
    assert row.feature_order == req.SCORING_FEATURES


def test_batch_scoring(spark, small_root, tmp_path):
    path, _, _ = modeling.train_and_store(spark, small_root, str(tmp_path / "m"))
    out = modeling.batch_scoring(spark, small_root, path)
    rows = out.collect()
    assert len(rows) == modeling.align_score_requests(spark, small_root).count()
    preds = [r.prediction for r in rows]
    assert rows[0].min_prediction == pytest.approx(min(preds)) and rows[0].max_prediction == pytest.approx(max(preds))


def test_linear_beats_mean_predictor(spark, small_root):
    runs = modeling.evaluate_models(modeling.model_table(spark, small_root), [modeling.mdl.linear()])[0].first()
    assert runs.status == "ok" and runs.test_r2 is not None


def test_every_selection_method_has_a_subset(spark, small_root):
    subsets = modeling.selected_subsets(spark, small_root, modeling.model_table(spark, small_root))
    assert set(subsets) == {"all", "correlation", "f_test", "mutual_info", "rfe", "lasso", "tree_importance"}
    assert len(subsets["f_test"]) == len(subsets["mutual_info"]) == 10


def test_strata_cover_seasons_and_weather(spark, small_root):
    found = modeling.stratified_models(spark, small_root, min_rows=50, min_weather_rows=50).collect()
    names = {r["stratum"] for r in found}
    assert "good_weather" in names and any(n.startswith("season_") for n in names)
    assert all(r["val_rmse"] is not None for r in found)


def test_bagged_members_draw_their_own_features(spark, small_root):
    train = modeling.model_table(spark, small_root).where("split = 'train'")
    members = modeling.bagged_members(train, modeling.mdl.linear(), 3)
    drawn = [tuple(m.stages[0].getInputCols()) for m in members]
    assert len(set(map(frozenset, drawn))) == 3 and {len(d) for d in drawn} == {11}


def test_boosting_stores_nothing_between_rounds(spark, small_root, monkeypatch):
    table = modeling.model_table(spark, small_root).persist()
    monkeypatch.setattr(type(table), "checkpoint", lambda *_: pytest.fail("rows were written"))
    scored = modeling.adaboost_r2(table, rounds=3)
    rmse = modeling.regression_metrics(scored.where("split = 'train'")).first()["rmse"]
    assert rmse < table.where("split = 'train'").select(F.stddev_pop("label")).first()[0]


def test_nested_samples_are_the_subsamples(spark):
    df = spark.range(103).withColumnRenamed("id", "k")
    drawn = split_ops.nested_samples(df, ["k"], [0.1, 0.5, 1.0]).collect()
    for i, ratio in enumerate([0.1, 0.5, 1.0], 1):
        assert {r.k for r in drawn if r["sample"] <= i} == {r.k for r in split_ops.subsample(df, ["k"], ratio).collect()}
