"""Logged runs, scaled targets, text exports and fitted column transforms."""

import datetime as dt
import json
import math

import pytest

from cyclestat.operators import models as mdl
from cyclestat.plans import modeling, runs
from cyclestat.sources import exports


def test_scaled_target_predicts_like_the_plain_fit(spark, small_root, tmp_path):
    rows = modeling.linear_rows(spark, small_root)
    plain = mdl.pipeline(mdl.linear(), modeling.LINEAR_FEATURES).fit(rows.where("split = 'train'"))
    expected = {(r["station_id"], r["ts"]): r["prediction"] for r in plain.transform(rows).collect()}
    train = [r["demand"] for r in rows.where("split = 'train'").collect()]
    labels = {(r["station_id"], r["ts"]): r["demand"] for r in rows.collect()}
    found = modeling.scaled_target_forecast(spark, small_root).collect()
    assert len(found) == len(expected)
    for r in found:
        key = r["station_id"], r["ts"]
        assert r["prediction"] == pytest.approx(expected[key], abs=1e-4)
        assert r["scaled"] == pytest.approx((labels[key] - min(train)) / (max(train) - min(train)))
    model = mdl.fit_scaled_target(mdl.linear(), rows.where("split = 'train'"), modeling.LINEAR_FEATURES)
    mdl.save_model(spark, model, str(tmp_path / "m"), modeling.LINEAR_FEATURES, {})
    again, order, _ = mdl.load_model(spark, str(tmp_path / "m"))
    for r in again.transform(rows.select("station_id", "ts", *order)).collect():  # no label needed
        assert r["prediction"] == pytest.approx(expected[r["station_id"], r["ts"]], abs=1e-4)


def test_text_files_read_back_to_the_same_values(spark, tmp_path):
    # Made-up values that are awkward in text files.
    texts = [None, "", " ", " a ", '"', 'a "b", c', "line\nbreak", "\r\n", "\r", "back\\slash", "\\", "null", "é漢", "a,b", "#", "'"]
    rows = [(i, t, None if i % 3 else i / 7, dt.datetime(2018, 1, 2, 3)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, x double, ts timestamp_ntz")
    for write, read in ((exports.write_csv, exports.read_csv), (exports.write_json, exports.read_json)):
        path = write(df, str(tmp_path / write.__name__))
        assert sorted(read(spark, path, df.schema).collect()) == sorted(df.collect())
