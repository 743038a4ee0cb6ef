"""Versions, arrival, gaps, merged uploads, request outcomes, drift, paired tests and dock plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclestat.plans import history, readings, serving
from cyclestat.sources import feed


def test_history_gives_the_readings_of_any_moment(spark, small_root):
    versions = history.reading_history(spark, small_root)
    moment = F.lit("2018-06-01 00:30:00").cast("timestamp_ntz")
    then = versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    known = feed.current_readings(readings.raw_feed(spark, small_root).where(F.col("recorded_at") <= moment))
    want = {(r.reading_id, r.demand) for r in known.collect()}
    assert {(r.reading_id, r.demand) for r in then.collect()} == want and want


def _feed_row(station, hour, demand, arrived, reading_id):
    ts = dt.datetime(2018, 1, 2, hour)
    return (station, ts, "C", reading_id, dt.datetime(2018, 1, 3, arrived), demand, *[1.0] * 8, "Winter", False, True)


def _upload_row(file_id, line_no, station, hour, demand, temperature=2.0):
    return (file_id, line_no, station, dt.date(2018, 1, 2), hour, demand, temperature, *[2.0] * 7, " WINTER", "no holiday", "yes ")


def test_newest_arrival_wins_whole(spark):
    """Rows made up for the test: files 1, 2 and 3 arrive at 05:00, 09:00 and 09:00."""
    measures = ", ".join(f"{m} double" for m in feed.MEASURES)
    fed = spark.createDataFrame(
        [_feed_row(1, 0, 10, 4, 100), _feed_row(1, 1, 11, 6, 101), _feed_row(1, 2, 12, 9, 102), _feed_row(1, 3, 13, 1, 103)],
        f"station_id long, ts timestamp_ntz, city_code string, reading_id long, recorded_at timestamp_ntz, demand long, {measures}, "
        "season string, holiday boolean, functioning boolean")
    rows = [_upload_row(1, 2, 1, 0, 20), _upload_row(1, 3, 1, 1, 21), _upload_row(2, 2, 1, 2, 22),
            _upload_row(2, 3, 1, 3, 5), _upload_row(3, 2, 1, 3, 6), _upload_row(3, 3, 1, 3, -1, float("nan")),
            _upload_row(3, 4, None, 4, 7), _upload_row(3, 5, 2, 4, 8)]
    sent = spark.createDataFrame(rows, f"file_id long, line_no int, station_id long, date date, hour int, demand long, {measures}, "
                                       "season string, holiday string, functioning string")
    files = spark.createDataFrame([(i, dt.datetime(2018, 1, 3, h)) for i, h in [(1, 5), (2, 9), (3, 9), (3, 9)]],
                                  "file_id long, uploaded_at timestamp_ntz")
    got = {(r.station_id, r.ts.hour): r for r in history.merge_readings(fed, sent, files).collect()}
    assert {k: (r.demand, r.source) for k, r in got.items()} == {
        (1, 0): (20, "upload"), (1, 1): (11, "feed"), (1, 2): (12, "feed"), (1, 3): (None, "upload"), (2, 4): (8, "upload")}
    last = got[1, 3]
    assert (last.temperature, last.humidity, last.season, last.holiday, last.functioning) == (None, 2.0, "Winter", False, True)


def test_merged_table_is_unchanged_by_a_rerun(spark, small_root, tmp_path):
    path = str(tmp_path / "merged")
    before = sorted(map(str, history.merge_uploads(spark, small_root, path).collect()))
    merged = history.merge_uploads(spark, small_root, path)
    assert sorted(map(str, merged.collect())) == before
    assert merged.select("station_id", "ts").distinct().count() == len(before)
    assert {r.source for r in merged.select("source").distinct().collect()} == {"feed", "upload"}
    assert readings.readings(spark, small_root).join(merged, ["station_id", "ts"], "left_anti").count() == 0


def test_distance_of_equal_and_of_separate_samples(spark):
    rows = [("same", float(v), s) for v in (1, 2, 2, 5) for s in (True, False)]
    rows += [("apart", float(v), v > 3) for v in range(7)] + [("unsent", 1.0, False)]
    found = {r.input: r for r in serving.distribution_distance(
        spark.createDataFrame(rows, "input string, value double, sent boolean")).collect()}
    assert found["same"].ks == 0 and found["apart"].ks == pytest.approx(1)
    assert found["unsent"].ks is None and found["unsent"].mean_requests is None
