"""Boosted trees grown from sums per bin, on small made-up tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cyclestat.plans import modeling

FEATURES = list("abcd")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    t = pd.DataFrame(rng.normal(size=(3000, 4)), columns=FEATURES)
    t["y"] = 50 + 20 * t["a"] * (t["b"] > 0) + 5 * np.sin(3 * t["c"]) + rng.normal(size=3000)
    return spark.createDataFrame(t.assign(id=range(3000), fold=np.arange(3000) % 3 + 1)).persist()


def _error(model, rows):
    return model.transform(rows).select(F.avg((F.col("y") - F.col("prediction")) ** 2)).first()[0] ** 0.5


@pytest.mark.parametrize("query, names", [
    (modeling.voting_blend, {"Linear Regression", "Ridge (alpha=0.01)", "Decision Tree", "Gradient Boosting",
                             "Voting (equal)", "Voting (weighted)", "Validation R2 blend"}),
    (modeling.stacking_ensembles, {"Stacking (in-sample)", "Stacking (out-of-fold)"})])
def test_ensembles_score_every_model_and_split(spark, small_root, query, names):
    sizes = {r["split"]: r["count"] for r in modeling.model_table(spark, small_root).groupBy("split").count().collect()}
    found = query(spark, small_root).collect()
    assert {(r["model"], r["split"], r["n"]) for r in found} == {(m, s, n) for m in names for s, n in sizes.items()}
    assert all(r["r2"] > 0 for r in found if r["split"] == "train")
