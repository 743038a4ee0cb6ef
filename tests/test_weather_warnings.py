"""Weather warnings from a stream: equal to those of all readings, whatever the batches."""

import datetime as dt

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from cyclestat.plans import readings
from cyclestat.sources import feed
from cyclestat.streaming import weather_warnings as ww


@pytest.mark.parametrize("scale", ["small_root", "odd_root"])
def test_stream_equals_its_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert assert_matches(ww.stream_weather_warnings(spark, root), ww.WEATHER_WARNINGS_SQL, root) > 0


def _result(df):
    return sorted((r.city_code, r.starts_at, r.ends_at, r.n_stations, tuple(r.causes)) for r in df.collect())


def test_feed_stored_as_a_folder_of_files(spark, small_root, tmp_path):
    readings.raw_feed(spark, small_root).repartition(3).write.parquet(str(tmp_path / "bike_hourly.parquet"))
    got = ww.stream_weather_warnings(spark, str(tmp_path), str(tmp_path / "out"))
    assert _result(got) == _result(ww.weather_spells(readings.readings(spark, small_root)))


def test_batches_in_order_of_arrival_and_a_repeat(spark, small_root, tmp_path):
    raw = readings.raw_feed(spark, small_root)
    want = _result(ww.weather_spells(feed.current_readings(raw)))
    months = raw.withColumn("_part", F.floor(F.month("recorded_at") / 3)).withColumn("_year", F.year("recorded_at")).persist()
    out = str(tmp_path / "out")
    parts = sorted(tuple(r) for r in months.select("_year", "_part").distinct().collect())
    for i, (year, part) in enumerate(parts):
        batch = months.where((F.col("_year") == year) & (F.col("_part") == part)).drop("_year", "_part")
        ww.warn_batch(batch, i, out)
        if i == 2:  # stopped before its end was recorded: the stream repeats it
            before = _result(ww.read_warnings(spark, out))
            ww.warn_batch(batch, i, out)
            assert _result(ww.read_warnings(spark, out)) == before
    assert _result(ww.read_warnings(spark, out)) == want and len(want) > 10


def test_late_lines_join_and_corrections_split(spark, small_root, tmp_path):
    """Feed lines made up for the test: rain at hours 1, 5 and 9, then at 3, then none at 5."""
    schema, out = readings.raw_feed(spark, small_root).schema, str(tmp_path / "out")
    ids = iter(range(100))

    def lines(*hours_and_rain, station=1):
        rows = []
        for hour, rain in hours_and_rain:
            i = next(ids)
            values = {"reading_id": i, "station_id": station, "city_code": "C", "date": "02/01/2018", "hour": hour, "demand": 1,
                      "rain": rain, "recorded_at": dt.datetime(2018, 1, 3) + dt.timedelta(hours=i)}
            rows.append(tuple(values.get(f.name) for f in schema.fields))
        return spark.createDataFrame(rows, schema)

    def spells():
        return [(r[1].hour, r[2].hour, *r[3:]) for r in _result(ww.read_warnings(spark, out))]

    ww.warn_batch(lines((1, 20.0), (5, 20.0), (9, 20.0), (12, 0.0)), 0, out)
    assert spells() == [(h, h, 1, ("rain",)) for h in (1, 5, 9)]
    ww.warn_batch(lines((3, 11.0), station=2), 1, out)
    assert spells() == [(1, 5, 2, ("rain",)), (9, 9, 1, ("rain",))]
    ww.warn_batch(lines((7, 11.0), station=2), 2, out)
    assert spells() == [(1, 9, 2, ("rain",))]
    ww.warn_batch(lines((5, 0.0)), 3, out)
    assert spells() == [(1, 3, 2, ("rain",)), (7, 9, 2, ("rain",))]
    ww.warn_batch(lines((1, None), (9, 1.0)), 4, out)
    ww.warn_batch(lines((3, 0.0), (7, 0.0), station=2), 5, out)
    assert spells() == []
