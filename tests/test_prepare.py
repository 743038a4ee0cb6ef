import pytest
from pyspark.sql import functions as F

from cyclestat.operators import split as split_ops
from cyclestat.plans import forecast, prepare
from tests.oracle import assert_matches

CASES = [
    (prepare.temporal_split, prepare.TEMPORAL_SPLIT_SQL),
    (prepare.random_split, prepare.RANDOM_SPLIT_SQL),
    (prepare.stratified_split, prepare.STRATIFIED_SPLIT_SQL),
    (prepare.time_series_folds, prepare.TIME_SERIES_FOLDS_SQL),
    (prepare.k_folds, prepare.K_FOLDS_SQL),
    (prepare.subsample, prepare.SUBSAMPLE_SQL),
    (prepare.select_by_correlation, prepare.SELECT_BY_CORRELATION_SQL),
    (prepare.select_by_f_test, prepare.SELECT_BY_F_TEST_SQL),
    (prepare.select_by_variance, prepare.SELECT_BY_VARIANCE_SQL),
    (prepare.winsorize_demand, prepare.WINSORIZE_DEMAND_SQL),
    (prepare.standard_scale, prepare.STANDARD_SCALE_SQL),
    (prepare.robust_scale, prepare.ROBUST_SCALE_SQL),
    (prepare.one_hot_categories, prepare.ONE_HOT_CATEGORIES_SQL),
    (prepare.calendar_features, prepare.CALENDAR_FEATURES_SQL),
    (prepare.comfort_and_weather_flags, prepare.COMFORT_AND_WEATHER_FLAGS_SQL),
    (prepare.weather_strata, prepare.WEATHER_STRATA_SQL),
    (forecast.persistence_baseline_metrics, forecast.PERSISTENCE_BASELINE_METRICS_SQL),
    (forecast.residual_profile, forecast.RESIDUAL_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql(spark, root, plan, sql):
    assert_matches(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_matches(plan(spark, odd_root), sql, odd_root)


def test_split_sizes_for_hand_counts():
    assert split_ops.exact_split_sizes(8465) == (5925, 1270, 1270)
    assert split_ops.exact_split_sizes(90) == (62, 14, 14)


def test_subsample_is_nested_and_exact(spark, root):
    small = prepare.subsample(spark, root, 0.2)
    big = prepare.subsample(spark, root, 0.6)
    n = prepare.train_rows(spark, root).count()
    assert small.count() == int(n * 0.2) and big.count() == int(n * 0.6)
    assert small.join(big, ["station_id", "ts"], "left_anti").count() == 0


def test_split_ignores_partitioning(spark, root):
    a = prepare.random_split(spark, root)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = prepare.random_split(spark, root)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_folds_do_not_leak(spark, root):
    folds = prepare.time_series_folds(spark, root, 3)
    bounds = folds.groupBy("fold", "role").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    b = {(r.fold, r.role): r for r in bounds}
    for f in (1, 2, 3):
        assert b[(f, "train")].hi <= b[(f, "test")].lo


@pytest.mark.parametrize("n_stations,n_hours", [(1, 3), (23, 1), (23, 4), (7, 30), (0, 0)])
def test_cuts_inside_an_hour_follow_the_station(spark, n_stations, n_hours):
    """Many stations share an hour, so that the cuts fall between stations of one hour."""
    keys = [(hour, station) for hour in range(n_hours) for station in range(n_stations)]
    df = spark.createDataFrame(keys[::-1], "hour int, station_id int").select(
        "station_id", F.expr("timestamp_ntz'2018-03-01 20:00:00' + make_interval(0, 0, 0, 0, hour)").alias("ts"))
    n = len(keys)

    def in_order(rows, column):
        return [r[column] for r in sorted(rows.collect(), key=lambda r: (r.ts, r.station_id))]

    train, validation, test = split_ops.exact_split_sizes(n)
    assert in_order(split_ops.temporal_split(df), "split") == (
        ["train"] * train + ["validation"] * validation + ["test"] * test)
    folds = [f + 1 for f in range(5) for _ in range(n // 5 + (f < n % 5))]
    assert in_order(split_ops.k_folds(df, ["station_id", "ts"], shuffle=False), "fold") == folds
    size = n // 4
    for fold in (1, 2, 3):
        rows = split_ops.expanding_folds(df, 3).where(F.col("fold") == fold)
        first = n - (4 - fold) * size
        assert in_order(rows, "role") == ["train"] * first + ["test"] * size
