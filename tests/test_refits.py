"""Demand models by age and by station, and forecasts served to requests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from cyclestat.plans import modeling, refits, serving


def plain_ridge(x, y, penalty=1.0):
    """Prediction function of a ridge fit on standardised rows, solved from the rows themselves."""
    mean, deviation = x.mean(0), x.std(0)
    deviation[x.min(0) == x.max(0)] = 1
    z = (x - mean) / deviation
    slopes = np.linalg.solve(z.T @ z + penalty * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return lambda new: y.mean() + (new - mean) / deviation @ slopes


def rmse(model, x, y):
    return float(np.sqrt(np.mean((model(x) - y) ** 2)))


@pytest.fixture(scope="module")
def rows(spark, small_root):
    return modeling.linear_rows(spark, small_root).toPandas()


def test_aging_equals_fits_from_the_rows(spark, small_root, rows):
    month = np.array([t.replace(day=1).date() for t in rows["ts"]])
    x, y = rows[modeling.LINEAR_FEATURES].to_numpy(float), rows["label"].to_numpy()
    found = {(r.trained_through, r.tested): r for r in refits.model_aging(spark, small_root).collect()}
    months = sorted(set(month))
    assert len(found) == len(months) * (len(months) - 1) / 2
    for i, trained in enumerate(months):
        model = plain_ridge(x[month <= trained], y[month <= trained])
        for age, tested in enumerate(months[i + 1:], 1):
            r, there = found[trained, tested], month == tested
            assert (r.age, r.n_train, r.n_test) == (age, (month <= trained).sum(), there.sum())
            assert r.rmse == pytest.approx(rmse(model, x[there], y[there]), rel=1e-6)
            assert r.mae_pct == pytest.approx(100 * np.abs(model(x[there]) - y[there]).mean() / y[there].mean(), rel=1e-6)


def test_station_models_equal_fits_from_the_rows(spark, small_root, rows, tmp_path):
    path = str(tmp_path / "models")
    found = {r.station_id: r for r in refits.station_models(spark, small_root, path).collect()}
    assert set(found) == set(rows["station_id"])

    def part(frame, split):
        frame = frame[frame["split"] == split]
        return frame[modeling.LINEAR_FEATURES].to_numpy(float), frame["label"].to_numpy()

    shared, chosen = plain_ridge(*part(rows, "train")), {}
    for station, frame in rows.groupby("station_id"):
        own, r = plain_ridge(*part(frame, "train")), found[station]
        errors = rmse(own, *part(frame, "validation")), rmse(shared, *part(frame, "validation"))
        assert (r.own_rmse, r.shared_rmse) == pytest.approx(errors, rel=1e-6)
        assert r.chosen == ("own" if errors[0] < errors[1] else "shared")
        chosen[station] = own if errors[0] < errors[1] else shared
        assert r.test_rmse == pytest.approx(rmse(chosen[station], *part(frame, "test")), rel=1e-6)
    new = modeling.linear_rows(spark, small_root).where(F.col("split") == "test")
    unknown = new.limit(5).withColumn("station_id", F.lit(-1).cast("long"))
    scored = refits.predict_by_station(spark.read.parquet(path), new.unionByName(unknown)).toPandas()
    for station, frame in scored.groupby("station_id"):
        want = chosen.get(station, shared)(frame[modeling.LINEAR_FEATURES].to_numpy(float))
        assert np.allclose(frame["prediction"], want)


def test_stations_without_some_splits(spark):
    data = [(1, "train", 1.0, 2.0), (1, "train", 2.0, 4.0), (1, "test", 3.0, 6.0), (2, "validation", 1.0, 3.0), (3, "test", 1.0, 3.0)]
    got = {r.station_id: r for r in refits.fit_per_station(
        spark.createDataFrame(data, "station_id long, split string, x double, label double"), ["x"], "label").collect()}
    assert (got[1].n_train, got[1].own_rmse, got[1].shared_rmse, got[1].chosen) == (2, None, None, "shared")
    assert got[1].test_rmse is not None and got[2].test_rmse is None
    assert got[2].own_rmse is None and got[2].shared_rmse is not None and got[2].chosen == "shared"
    assert (got[3].n_train, got[3].chosen, got[None].n_train) == (0, "shared", 2)
    none = refits.fit_per_station(spark.createDataFrame(data[2:], "station_id long, split string, x double, label double"), ["x"], "label")
    assert {(r.station_id, r.chosen, r.test_rmse) for r in none.collect()} == {(s, "shared", None) for s in (1, 2, 3)}


def test_served_errors_by_week(spark, root, tmp_path):
    path = str(tmp_path / "scored")
    weeks = {r.week: r for r in serving.served_forecast_accuracy(spark, root, path).collect()}
    term = {r.term: r.coefficient for r in modeling.linear_regression_fit(spark, root).collect()}
    slopes = [c for t, c in term.items() if t in modeling.LINEAR_FEATURES]
    start = next(c for t, c in term.items() if t not in modeling.LINEAR_FEATURES)
    inputs = {r.request_id: r for r in modeling.align_score_requests(spark, root).collect()}
    split = {(r.station_id, r.ts): r.split for r in modeling.split_rows(spark, root).select("station_id", "ts", "split").collect()}
    errors, demand = {}, {}
    for r in serving.request_outcomes(spark, root).collect():
        if split.get((r.station_id, r.target_ts)) in ("validation", "test"):
            week = r.target_ts.date() - dt.timedelta(r.target_ts.weekday())
            served = start + sum(c * inputs[r.request_id][f] for c, f in zip(slopes, modeling.LINEAR_FEATURES))
            errors.setdefault(week, []).append(served - r.demand)
            demand.setdefault(week, []).append(r.demand)
    assert set(weeks) == set(errors) and errors
    for week, e in errors.items():
        r, e = weeks[week], np.array(e)
        assert r.n == len(e)
        assert [r.rmse_served, r.mae_served, r.bias_served, r.mae_pct] == pytest.approx(
            [np.sqrt((e ** 2).mean()), np.abs(e).mean(), e.mean(), 100 * np.abs(e).mean() / np.mean(demand[week])], rel=1e-6)
    assert spark.read.parquet(path).count() == sum(map(len, errors.values()))
