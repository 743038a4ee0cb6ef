"""Feature importances of a forest grown from sums per bin."""

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from cyclestat.operators.forests import forest_importances


def _rows(spark, n=4000):
    rng = np.random.default_rng(3)
    t = pd.DataFrame(rng.normal(size=(n, 6)), columns=list("abcdef"))
    t["b"] = np.where(rng.random(n) < 0.9, 0.0, rng.random(n))  # mostly one value, like rain
    t["f"] = 1.0
    t["y"] = 5 * t["a"] + 20 * t["b"] + np.sin(3 * t["c"]) + rng.normal(size=n) / 10
    return spark.createDataFrame(t.assign(id=range(n)))


def test_importances_do_not_depend_on_partitions(spark):
    rows = _rows(spark)
    one, many = (forest_importances(rows.repartition(p), list("abcdef"), "y", ["id"], trees=5, depth=4) for p in (1, 7))
    assert np.allclose(one, many, atol=1e-9)


def test_importances_are_those_of_a_random_forest(spark):
    rows = _rows(spark)
    found = forest_importances(rows, list("abcdef"), "y", ["id"], trees=60, depth=6)
    forest = RandomForestRegressor(numTrees=60, maxDepth=6, featureSubsetStrategy="onethird", labelCol="y", seed=1)
    expected = forest.fit(VectorAssembler(inputCols=list("abcdef"), outputCol="features").transform(rows)).featureImportances
    assert abs(found.sum() - 1) < 1e-9 and found[5] == 0
    assert np.allclose(found, expected.toArray(), atol=0.06)
