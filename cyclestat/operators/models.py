"""Regression models as ``pyspark.ml`` pipelines.

A model is a ``Pipeline`` of null filling, vector assembly, optional scaling
and one MLlib regressor, or boosted trees (see ``boosting``). Fitting runs distributed (normal equations or
L-BFGS/OWL-QN aggregates for linear models, per-level histogram aggregates
for trees), so the training table never goes to the driver. Fitted models
are saved with their feature order and metrics and reloaded from that
folder alone.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass, field, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.operators.boosting import BoostedTrees, Boosting
from cyclestat.operators.metrics import regression_metrics

# Histogram memory per pass for tree learners: more nodes per pass means fewer passes over the data.
TREE_MEMORY_MB = 1024


@dataclass
class ModelSpec:
    """A named regressor with its family and whether inputs are scaled."""
    name: str
    family: str
    estimator: object
    scale: bool = False
    params: dict = field(default_factory=dict)


def linear(name: str = "Linear Regression") -> ModelSpec:
    return ModelSpec(name, "linear", LinearRegression(regParam=0.0, solver="normal", standardization=False))


def ridge(alpha: float, n_rows: int, label_std: float, name: str | None = None) -> ModelSpec:
    """L2 penalty alpha on the summed squared error.

    MLlib scales its objective by 1/n and the label deviation, so the
    equivalent ``regParam`` is alpha * std(y) / n with no standardisation.
    """
    reg = alpha * label_std / max(n_rows, 1)
    return ModelSpec(name or f"Ridge (alpha={alpha:g})", "linear",
                     LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal"),
                     params={"alpha": alpha})


def lasso(alpha: float, name: str | None = None) -> ModelSpec:
    """L1 penalty alpha on half the mean squared error."""
    return ModelSpec(name or f"Lasso (alpha={alpha:g})", "linear",
                     LinearRegression(regParam=alpha, elasticNetParam=1.0, standardization=False, maxIter=200),
                     params={"alpha": alpha})


def decision_tree(depth: int = 10, name: str = "Decision Tree") -> ModelSpec:
    return ModelSpec(name, "tree", DecisionTreeRegressor(maxDepth=depth, seed=42))


def random_forest(trees: int = 100, depth: int = 15, min_leaf: int = 1, name: str = "Random Forest") -> ModelSpec:
    return ModelSpec(name, "bagging", RandomForestRegressor(numTrees=trees, maxDepth=depth,
                                                            minInstancesPerNode=min_leaf, featureSubsetStrategy="onethird",
                                                            maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True, seed=42))


def gradient_boosting(rounds: int = 100, rate: float = 0.1, depth: int = 6, subsample: float = 0.8,
                      name: str = "Gradient Boosting") -> ModelSpec:
    return ModelSpec(name, "boosting", Boosting([], "label", rounds, rate, depth, subsample))


def pipeline(spec: ModelSpec, features: list[str], label: str = "label") -> Pipeline | Boosting:
    """Null filling (0), assembly, optional standard scaling, regressor. Boosted trees need none of these before them."""
    if isinstance(spec.estimator, Boosting):
        return replace(spec.estimator, features=list(features), label=label)
    stages = [VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep")]
    est = spec.estimator.copy()
    if spec.scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    else:
        stages[0].setOutputCol("features")
    est.setFeaturesCol("features").setLabelCol(label).setPredictionCol("prediction")
    return Pipeline(stages=[*stages, est])


def fill_features(df: DataFrame, features: list[str], value: float = 0.0) -> DataFrame:
    """Null inputs become ``value`` (scoring requests fill absent inputs the same way)."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(value)) for f in features})


def fit_and_score(spec: ModelSpec, train: DataFrame, evaluate: DataFrame, features: list[str],
                  label: str = "label", split_col: str = "split") -> tuple[PipelineModel | BoostedTrees, DataFrame, float]:
    """Fit on ``train``, score every split of ``evaluate``; returns the model,
    per-split metrics and the fit time in seconds."""
    start = time.perf_counter()
    model = pipeline(spec, features, label).fit(train)
    seconds = time.perf_counter() - start
    scored = model.transform(evaluate)
    metrics = regression_metrics(scored, label, "prediction", [split_col])
    return model, metrics, seconds


def fit_scaled_target(spec: ModelSpec, train: DataFrame, features: list[str], label: str = "label") -> PipelineModel:
    """Fit on the label scaled to 0..1 over the range of ``train``; predictions are in units of the label.

    The inverse scaling is the last stage of the fitted pipeline, so it is
    stored and reloaded with the model. A range of 0 counts as 1, and
    predictions outside the range are not clipped.
    """
    low, high = train.agg(F.min(label).cast("double"), F.max(label).cast("double")).first()
    width = (high - low) or 1.0
    fitted = pipeline(spec, features, "_scaled").fit(train.withColumn("_scaled", (F.col(label) - low) / width))
    fitted.stages[-1].setPredictionCol("_scaled_prediction")
    back = SQLTransformer(statement=f"SELECT *, _scaled_prediction * {width!r}D + {low!r}D AS prediction FROM __THIS__")
    return PipelineModel([*fitted.stages, back])


def save_model(spark: SparkSession, model: PipelineModel, path: str, features: list[str], metrics: dict) -> str:
    """Write the fitted pipeline (with its scaler) plus feature order and metrics."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = json.dumps({"feature_order": features, "metrics": metrics})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str], dict]:
    """Reload a saved model from its folder alone."""
    model = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    return model, meta["feature_order"], meta["metrics"]


def linear_coefficients(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of a fitted linear pipeline, intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients)]


def feature_weights(model: PipelineModel | BoostedTrees, features: list[str]) -> list[tuple[str, float]]:
    """Coefficients of a linear pipeline, or feature importances of trees."""
    if isinstance(model, BoostedTrees):
        return list(zip(features, map(float, model.importances)))
    last = model.stages[-1]
    if hasattr(last, "intercept"):
        return linear_coefficients(model, features)
    return [(f, float(w)) for f, w in zip(features, last.featureImportances.toArray())]
