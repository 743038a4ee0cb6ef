from pyspark.sql import functions as F

from cyclestat.plans import readings as plans
from cyclestat.sources import feed
from tests.oracle import assert_matches


def test_current_readings_match_sql(spark, root):
    n = assert_matches(plans.readings(spark, root), feed.CURRENT_READINGS_SQL, root)
    assert n > 0


def test_quarantine_matches_sql(spark, root):
    assert_matches(plans.quarantine_readings(spark, root), feed.QUARANTINED_LINES_SQL, root)


def test_every_reading_id_is_valid_or_quarantined(spark, odd_root):
    raw = plans.raw_feed(spark, odd_root)
    tagged = feed.tag_lines(raw)
    valid_ids = tagged.where(F.col("reason").isNull()).select("reading_id").distinct()
    bad_ids = plans.quarantine_readings(spark, odd_root).select("reading_id")
    assert valid_ids.join(bad_ids, "reading_id").count() == 0
    assert valid_ids.union(bad_ids).distinct().count() == raw.select("reading_id").distinct().count()


def test_load_is_idempotent(spark, small_root, tmp_path):
    out = str(tmp_path / "readings")
    first = sorted(plans.load_hourly_readings(spark, small_root, out).collect())
    second = plans.load_hourly_readings(spark, small_root, out)
    assert sorted(second.collect()) == first
    keys = second.groupBy("station_id", "ts").count().where("count > 1").count()
    assert keys == 0


def test_small_hand_made_lines(spark):
    # Made-up feed lines covering the cleaning rules.
    rows = [
        (1, 10, "A", "1/2/2018", 5, 7, 1.0, 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, " winter", "No Holiday", "YES", "2018-02-01 06:00:00"),
        (2, 10, "A", "01/02/2018", 5, 9, float("nan"), 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, "Winter", "holiday ", "no", "2018-02-01 09:00:00"),
        (3, 10, "A", "31/02/2018", 5, 9, 1.0, 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, "Winter", "x", "no", "2018-02-01 09:00:00"),
        (4, None, "A", "1/2/2018", 5, 9, 1.0, 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, "Winter", "x", "no", "2018-02-01 09:00:00"),
        (5, 11, "A", "1/2/2018", 24, 9, 1.0, 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, "Winter", "x", "no", "2018-02-01 09:00:00"),
        (6, 11, "A", "1/2/2018", 3, -1, 1.0, 50.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0, "Fall", "x", "no", "2018-02-01 09:00:00"),
    ]
    schema = ("reading_id long, station_id long, city_code string, date string, hour int, demand long, "
              "temperature double, humidity double, wind double, visibility double, dew_point double, "
              "solar double, rain double, snow double, season string, holiday string, functioning string, recorded_at string")
    raw = spark.createDataFrame(rows, schema).withColumn("recorded_at", F.to_timestamp_ntz("recorded_at"))
    cur = {r.reading_id: r for r in feed.current_readings(raw).collect()}
    assert set(cur) == {2, 6}
    assert cur[2].temperature is None and cur[2].holiday is True and cur[2].functioning is False
    assert cur[2].season == "Winter" and cur[2].demand == 9
    assert cur[6].demand is None and cur[6].season is None and cur[6].holiday is None
    bad = {r.reading_id: r.reason for r in feed.quarantined_lines(raw).collect()}
    assert bad == {3: "bad_date", 4: "no_station", 5: "bad_hour"}


def _sorts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_lines_are_sorted_only_once_and_after_the_shuffle(spark, small_root):
    """A sort before it would hold as much as a stored file has, in one task."""
    raw = plans.raw_feed(spark, small_root)
    assert _sorts(feed.current_readings(raw)) == 1
    assert _sorts(feed.reading_versions(raw)) == 1


def test_tasks_sort_no_more_lines_of_a_larger_feed(spark, small_root):
    raw = plans.raw_feed(spark, small_root)
    dealt = feed.lines_by_hour(raw, lines_per_task=100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 8 and max(sizes) < 200
    together = dealt.select("station_id", "ts", F.spark_partition_id().alias("part")).distinct()
    assert together.count() == together.select("station_id", "ts").distinct().count()


def test_resent_lines_are_one_version(spark, small_root):
    raw = plans.raw_feed(spark, small_root)
    once = sorted(map(str, feed.reading_versions(raw.dropDuplicates(["reading_id"])).collect()))
    assert sorted(map(str, feed.reading_versions(raw.unionByName(raw)).collect())) == once
