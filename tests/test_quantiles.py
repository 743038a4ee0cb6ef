"""Quantiles from value ranges equal those of Spark's one-buffer aggregate."""

import pytest
from pyspark.sql import functions as F

from cyclestat.operators.quantiles import column_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("ranges", [1, 7, 4096])
@pytest.mark.parametrize("rows", [1, 2, 5003])
def test_equal_to_percentile(spark, rows, ranges):
    df = spark.range(rows).select(
        F.exp(F.rand(3) * 20).alias("skewed"), F.floor(F.rand(4) * 3).cast("int").alias("tied"),
        F.when(F.col("id") % 3 == 0, F.randn(5)).alias("gaps"), F.lit(7.5).alias("constant"),
        F.when(F.col("id") == 0, float("inf")).otherwise(F.rand(6)).alias("endless"), F.lit(None).cast("double").alias("empty"))
    found = column_quantiles(df, df.columns, PROBS, ranges).collect()
    want = df.agg(*[F.percentile(F.col(c).cast("double"), PROBS).alias(c) for c in df.columns]).first()
    assert len(found) == 1
    for c in df.columns:
        got = found[0][f"_q_{c}"]
        assert got is want[c] is None or got == pytest.approx(want[c], rel=1e-12), c


def test_empty_table(spark):
    assert column_quantiles(spark.createDataFrame([], "x double"), ["x"], [0.5]).collect()[0]["_q_x"] is None
