import pytest

from cyclestat.plans import cohorts as plans
from tests.oracle import assert_matches

CASES = [
    (plans.group_stats_by_category, plans.GROUP_STATS_BY_CATEGORY_SQL),
    (plans.temporal_profile, plans.TEMPORAL_PROFILE_SQL),
    (plans.daily_rollup, plans.DAILY_ROLLUP_SQL),
    (plans.time_span, plans.TIME_SPAN_SQL),
    (plans.seasonal_summary, plans.SEASONAL_SUMMARY_SQL),
    (plans.daypart_means, plans.DAYPART_MEANS_SQL),
    (plans.weather_band_stats, plans.WEATHER_BAND_STATS_SQL),
    (plans.best_temperature_band, plans.BEST_TEMPERATURE_BAND_SQL),
    (plans.condition_impact, plans.CONDITION_IMPACT_SQL),
    (plans.condition_peaks, plans.CONDITION_PEAKS_SQL),
    (plans.zero_demand_profile, plans.ZERO_DEMAND_PROFILE_SQL),
    (plans.demand_level_segments, plans.DEMAND_LEVEL_SEGMENTS_SQL),
    (plans.tail_profile, plans.TAIL_PROFILE_SQL),
    (plans.extreme_record, plans.EXTREME_RECORD_SQL),
    (plans.around_best, plans.AROUND_BEST_SQL),
    (plans.temperature_humidity_grid, plans.TEMPERATURE_HUMIDITY_GRID_SQL),
    (plans.busiest_hours, plans.BUSIEST_HOURS_SQL),
    (plans.peak_stations, plans.PEAK_STATIONS_SQL),
    (plans.weekday_weekend_gap, plans.WEEKDAY_WEEKEND_GAP_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql(spark, root, plan, sql):
    assert_matches(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_matches(plan(spark, odd_root), sql, odd_root)
