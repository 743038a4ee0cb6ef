import pytest

from cyclestat.plans import dependence, series
from tests.oracle import assert_matches

CASES = [
    (dependence.correlation_matrix, dependence.CORRELATION_MATRIX_SQL),
    (dependence.target_correlations, dependence.TARGET_CORRELATIONS_SQL),
    (dependence.collinear_pairs, dependence.COLLINEAR_PAIRS_SQL),
    (dependence.trend_lines, dependence.TREND_LINES_SQL),
    (dependence.mutual_information, dependence.MUTUAL_INFORMATION_SQL),
    (dependence.relevance_ranking, dependence.RELEVANCE_RANKING_SQL),
    (series.lag_features, series.LAG_FEATURES_SQL),
    (series.trailing_means, series.TRAILING_MEANS_SQL),
    (series.monthly_change, series.MONTHLY_CHANGE_SQL),
    (series.hourly_extrema, series.HOURLY_EXTREMA_SQL),
    (series.histogram_modes, series.HISTOGRAM_MODES_SQL),
    (series.demand_acf, series.DEMAND_ACF_SQL),
    (series.lag_correlation, series.LAG_CORRELATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql(spark, root, plan, sql):
    assert_matches(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_matches(plan(spark, odd_root), sql, odd_root)
