from cyclestat.plans import reports


def test_reports_run(spark, small_root):
    eda = reports.eda_report(spark, small_root).collect()
    assert {r.section for r in eda} >= {"quality", "target", "time", "correlation"}
    insight = {r.item: r for r in reports.insight_report(spark, small_root).collect()}
    assert set(insight) == {"log_target", "strong_feature", "use_lags", "many_zeros"}
