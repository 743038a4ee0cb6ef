"""Expected values written by hand for absent and malformed input."""

from datetime import datetime

from pyspark.sql import functions as F
from cyclestat.plans import runs
from cyclestat.sources import requests


def test_only_whole_json_objects_are_scored(spark):
    # Payloads made up for the test.
    payloads = ['{"hour": 5}', '{"hour": 5} trailing', "{'hour': 5}", "[1]", '{"hour": "5d"}', '{"hour": "NaN"}',
                '{"hour": " 7.5 "}', '{"hour": "Infinity"}', None, '{"hour": 1}, {"hour": 2}']
    df = spark.createDataFrame([(i, 1, datetime(2018, 1, 1), p) for i, p in enumerate(payloads)],
                               "request_id long, station_id long, requested_at timestamp, payload string")
    scored = {r["request_id"]: r["hour"] for r in requests.align_requests(df).collect()}
    assert scored == {0: 5.0, 4: 0.0, 5: 0.0, 6: 7.5, 7: 0.0}
    assert {r["request_id"] for r in requests.quarantined_requests(df).collect()} == {1, 2, 3, 8, 9}


def test_curve_efficiency_needs_both_ratios(spark, tmp_path):
    def run(i, study, ratio, rmse, experiment="sample_size", day=1):
        return (i, study, experiment, " m ", ratio, rmse, "ok", datetime(2020, 1, day))

    rows = [run(1, 1, 0.5, 220.0), run(2, 1, 1.0, 200.0), run(3, 2, 0.1, 300.0), run(4, 2, 1.0, 200.0),
            run(5, 1, 0.5, 999.0, "ensemble", 9)]  # a later fit of another experiment
    spark.createDataFrame(rows, "run_id long, study_id long, experiment string, model_name string, sample_ratio double, "
                                "test_rmse double, status string, finished_at timestamp") \
        .withColumn("feature_set", F.lit("all")).write.parquet(str(tmp_path / "model_runs.parquet"))
    out = {r["study_id"]: r["efficiency"] for r in runs.curve_gains(spark, str(tmp_path)).collect()}
    assert out[1] == 10.0 and out[2] is None
