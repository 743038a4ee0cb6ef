import pytest

from cyclestat.plans import runs
from tests.oracle import assert_matches

CASES = [
    (runs.leaderboard, runs.LEADERBOARD_SQL),
    (runs.family_summary, runs.FAMILY_SUMMARY_SQL),
    (runs.improvement_over_baseline, runs.IMPROVEMENT_OVER_BASELINE_SQL),
    (runs.normalized_scores, runs.NORMALIZED_SCORES_SQL),
    (runs.curve_gains, runs.CURVE_GAINS_SQL),
    (runs.minimum_sample, runs.MINIMUM_SAMPLE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql(spark, root, plan, sql):
    assert_matches(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", CASES, ids=IDS)
def test_plan_matches_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_matches(plan(spark, odd_root), sql, odd_root)
