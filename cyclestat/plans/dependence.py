"""How demand and the weather measures move together.

Functions take ``(spark, root)``; ``*_SQL`` constants restate the results in
DuckDB SQL over the raw tables as reference tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.operators import dependence as ops
from cyclestat.plans.readings import readings
from cyclestat.sources.feed import MEASURES, readings_sql

# Hour and the eight weather measures: the candidate model inputs.
FEATURES = ["hour", *MEASURES]
MATRIX_COLUMNS = ["demand", *FEATURES]


def _readings_with_hour(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).withColumn("hour", F.hour("ts"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every ordered pair of demand, hour and the measures."""
    return ops.correlation_matrix(_readings_with_hour(spark, root), MATRIX_COLUMNS)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by absolute correlation with demand."""
    return ops.target_correlations(_readings_with_hour(spark, root), "demand", FEATURES)


def collinear_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of features whose absolute correlation exceeds the threshold."""
    m = ops.correlation_matrix(_readings_with_hour(spark, root), FEATURES)
    return ops.collinear_pairs(m, FEATURES, threshold)


def trend_lines(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of demand on each weather measure."""
    return ops.trend_lines(readings(spark, root), "demand", MEASURES)


def mutual_information(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Binned mutual information between demand and each feature."""
    return ops.mutual_information(_readings_with_hour(spark, root), "demand", FEATURES, bins)


def relevance_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top features by 0.7 * |r| + 0.3 * mutual information."""
    r = _readings_with_hour(spark, root)
    corr = ops.target_correlations(r, "demand", FEATURES).select("feature", "abs_r")
    mi = ops.mutual_information(r, "demand", FEATURES).select("feature", "mi")
    j = corr.join(mi, "feature", "full").select(
        "feature", F.coalesce("abs_r", F.lit(0.0)).alias("abs_r"), F.coalesce("mi", F.lit(0.0)).alias("mi"))
    j = j.withColumn("score", 0.7 * F.col("abs_r") + 0.3 * F.col("mi"))
    ranked = j.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), "feature")).cast("int"))
    return ranked.where(F.col("rank") <= k)


# ---------------------------------------------------------------- reference SQL

def _corr(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


_WITH_HOUR = "hr AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hour FROM current_readings)"

CORRELATION_MATRIX_SQL = readings_sql(f"WITH {_WITH_HOUR}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x}) AS n,
       CASE WHEN regr_count({y}, {x}) >= 2 THEN {('CASE WHEN ' + _corr(x, y) + ' IS NOT NULL THEN 1.0 END') if x == y else _corr(x, y)} END AS r
FROM hr""" for x in MATRIX_COLUMNS for y in MATRIX_COLUMNS))

TARGET_CORRELATIONS_SQL = readings_sql(f"WITH {_WITH_HOUR},\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_corr(f, 'demand')} AS r FROM hr" for f in FEATURES) + """)
SELECT feature, r, abs(r) AS abs_r,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature) AS INTEGER) AS rank,
       CASE WHEN abs(r) > 0.5 THEN 'strong' WHEN abs(r) > 0.3 THEN 'medium' ELSE 'weak' END AS strength,
       coalesce(abs(r) > 0.3, false) AS shortlisted
FROM c""")

COLLINEAR_PAIRS_SQL = readings_sql(f"WITH {_WITH_HOUR},\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 THEN {_corr(x, y)} END AS r FROM hr"
    for i, x in enumerate(FEATURES) for y in FEATURES[i + 1:]) + """)
SELECT x, y, r FROM c WHERE abs(r) > 0.8""")

TREND_LINES_SQL = readings_sql("\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, regr_count(demand, {f}) AS n,
       CASE WHEN regr_count(demand, {f}) >= 2 AND regr_sxx(demand, {f}) > 0 THEN regr_slope(demand, {f}) END AS slope,
       CASE WHEN regr_count(demand, {f}) >= 2 AND regr_sxx(demand, {f}) > 0 THEN regr_intercept(demand, {f}) END AS intercept,
       CASE WHEN regr_count(demand, {f}) >= 2 AND regr_sxx(demand, {f}) > 0 THEN {_corr(f, 'demand')} END AS r
FROM current_readings""" for f in MEASURES))


def _mi_sql(source: str, bins: int = 10) -> str:
    probs = [k / bins for k in range(1, bins)]
    long = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x, CAST(demand AS DOUBLE) AS y FROM {source} "
        f"WHERE {f} IS NOT NULL AND demand IS NOT NULL" for f in FEATURES)
    return f"""
ml AS ({long}),
mc AS (SELECT feature, list_distinct(quantile_cont(x, {probs})) AS cx, list_distinct(quantile_cont(y, {probs})) AS cy
       FROM ml GROUP BY feature),
mb AS (SELECT feature, len(list_filter(cx, lambda c: c < x)) AS a, len(list_filter(cy, lambda c: c < y)) AS b
       FROM ml JOIN mc USING (feature)),
mj AS (SELECT feature, a, b, count(*) AS nab FROM mb GROUP BY ALL),
mm AS (SELECT *, sum(nab) OVER (PARTITION BY feature) AS n, sum(nab) OVER (PARTITION BY feature, a) AS na,
              sum(nab) OVER (PARTITION BY feature, b) AS nb FROM mj),
mi AS (SELECT feature, CAST(any_value(n) AS BIGINT) AS n,
              greatest(sum(nab / n * ln(nab * n / (na * nb))), 0.0) AS mi FROM mm GROUP BY feature)"""


MUTUAL_INFORMATION_SQL = readings_sql(f"WITH {_WITH_HOUR}," + _mi_sql("hr") + "\nSELECT feature, n, mi FROM mi")

RELEVANCE_RANKING_SQL = readings_sql(f"WITH {_WITH_HOUR}," + _mi_sql("hr") + ",\nc AS (" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, abs({_corr(f, 'demand')}) AS abs_r FROM hr" for f in FEATURES) + """),
s AS (SELECT feature, coalesce(abs_r, 0) AS abs_r, coalesce(mi.mi, 0) AS mi,
             0.7 * coalesce(abs_r, 0) + 0.3 * coalesce(mi.mi, 0) AS score
      FROM c FULL JOIN mi USING (feature))
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY score DESC, feature) AS INTEGER) AS rank FROM s)
WHERE rank <= 10""")
