import pytest

from cyclestat.operators import profile as ops
from cyclestat.plans import profile as plans
from tests.oracle import assert_matches

CASES = [
    (plans.table_overview, plans.TABLE_OVERVIEW_SQL),
    (plans.missing_report, plans.MISSING_REPORT_SQL),
    (plans.duplicate_report, plans.DUPLICATE_REPORT_SQL),
    (plans.column_cardinality, plans.COLUMN_CARDINALITY_SQL),
    (plans.describe_measures, plans.DESCRIBE_MEASURES_SQL),
    (plans.shape_stats, plans.SHAPE_STATS_SQL),
    (plans.demand_quantiles, plans.DEMAND_QUANTILES_SQL),
    (plans.iqr_outliers, plans.IQR_OUTLIERS_SQL),
    (plans.category_value_counts, plans.CATEGORY_VALUE_COUNTS_SQL),
    (plans.demand_histogram, plans.DEMAND_HISTOGRAM_SQL),
    (plans.box_stats_by_season, plans.BOX_STATS_BY_SEASON_SQL),
    (plans.demand_ecdf, plans.DEMAND_ECDF_SQL),
    (plans.demand_qq_table, plans.DEMAND_QQ_TABLE_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, root, plan, sql):
    assert_matches(plan(spark, root), sql, root)


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql_on_odd_rows(spark, odd_root, plan, sql):
    assert_matches(plan(spark, odd_root), sql, odd_root)


X = [0.0, 1.0, 2.0, 2.0, 3.0, 3.0, 10.0, 40.0]


@pytest.fixture()
def xs(spark):
    return spark.createDataFrame([(v,) for v in X], "x double")


def test_hand_made_moments(xs):
    d = ops.describe(xs, ["x"]).first()
    assert d["mean"] == pytest.approx(7.625)
    assert d["std"] == pytest.approx(13.426387, rel=1e-6)
    assert (d["q1"], d["median"], d["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    s = ops.shape_stats(xs, ["x"]).first()
    assert s["skewness"] == pytest.approx(2.570198, rel=1e-6)
    assert s["kurtosis"] == pytest.approx(6.777966, rel=1e-6)
    assert s["skew_class"] == "high_right"
    o = ops.iqr_outliers(xs, ["x"]).first()
    assert (o["lower"], o["upper"], o["n_outliers"]) == (-2.75, 9.25, 2)


def test_hand_made_histogram(xs):
    rows = ops.histogram(xs, "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [6, 1, 0, 1]


def test_constant_column_histogram(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = ops.histogram(df, "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0]
    assert rows[0]["lower"] == 4.5 and rows[-1]["upper"] == 5.5


def test_ks_against_brute_force(spark):
    import math
    import random

    rnd = random.Random(7)
    vals = [rnd.gauss(3, 2) for _ in range(400)] + [3.0] * 20
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = ops.ks_normal_test(df, "x").first()
    n = len(vals)
    m = sum(vals) / n
    sd = math.sqrt(sum((v - m) ** 2 for v in vals) / (n - 1))
    z = sorted((v - m) / sd for v in vals)
    cdf = [0.5 * (1 + math.erf(v / math.sqrt(2))) for v in z]
    d = 0.0
    for i, c in enumerate(cdf):
        # the empirical CDF after the last copy of a tied value
        j = i
        while j + 1 < n and z[j + 1] == z[i]:
            j += 1
        first = i
        while first > 0 and z[first - 1] == z[i]:
            first -= 1
        d = max(d, (j + 1) / n - c, c - first / n)
    assert got["n"] == n
    assert got["statistic"] == pytest.approx(d, rel=1e-9)
    lam = math.sqrt(n) * d
    p = sum(2 * (-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    assert got["p_value"] == pytest.approx(min(max(p, 0), 1), rel=1e-9)


def test_exact_copies_of_wide_rows_and_nulls(spark):
    rows = [(None, 5, 0.0), (5, None, 0.0), (5, None, -0.0), (None, 5, None), (5, 5, 1.0), (5, 5, 1.0), (5, 5, 1.0)]
    found = ops.duplicate_count(spark.createDataFrame(rows, "a long, b long, c double"))
    assert tuple(found.first())[:2] == (7, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "keys=[a#" not in plan  # whole rows as keys take as much memory as they are wide
