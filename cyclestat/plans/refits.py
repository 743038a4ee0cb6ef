"""When to refit a demand model, and for whom: errors by model age, and one model per station.

All fits are ridge models on hour and the eight weather measures, solved from
sums of products, so the rows are read once or twice however many models there
are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.operators import gram
from cyclestat.plans.modeling import LINEAR_FEATURES, linear_rows
from cyclestat.plans.readings import model_rows
from cyclestat.session import ensure_checkpoint_dir, scratch_path
from cyclestat.sources.feed import MEASURES

PENALTY = 1.0


def errors_by_age(rows: DataFrame, features: list[str], label: str, penalty: float = PENALTY) -> DataFrame:
    """Errors of the model of every month on every later month.

    ``rows`` has ``month`` (its first day), the features and the label, none
    null. The model of a month is fitted on all rows up to its end. Only sums
    per month reach the Spark driver; each row is then scored by all earlier
    models where it lies, and only sums per pair of months are shuffled.
    """
    spark = rows.sparkSession
    months = rows.groupBy("month").agg(gram.product_array(features, label).alias("sums")).orderBy("month").collect()
    total, models = np.zeros((len(features) + 2,) * 2), []
    for m in months:
        total = total + gram.unpack(m["sums"], len(features))
        models.append((m["month"], int(total[0, 0]), gram.fit_scaled_ridge(total, penalty).tolist()))
    fitted = spark.createDataFrame(models, "trained_through date, n_train long, coefficients array<double>")
    prediction = F.get("coefficients", F.lit(0))
    for i, f in enumerate(features, 1):
        prediction = prediction + F.get("coefficients", F.lit(i)) * F.col(f)
    error = F.col(label) - prediction
    scored = rows.join(F.broadcast(fitted), F.col("month") > F.col("trained_through"))  # one model a month
    age = (F.year("tested") - F.year("trained_through")) * 12 + F.month("tested") - F.month("trained_through")
    return scored.groupBy("trained_through", F.col("month").alias("tested"), "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.try_divide(100 * F.avg(F.abs(error)), F.avg(label)).alias("mae_pct"),
    ).select("trained_through", "tested", age.cast("int").alias("age"), "n_train", "n_test", "rmse", "mae_pct")


def model_aging(spark: SparkSession, root: str) -> DataFrame:
    """How the error of a demand model grows with the months since it was fitted."""
    ensure_checkpoint_dir(spark)
    rows = model_rows(spark, root).withColumn("hour", F.hour("ts")).dropna(subset=MEASURES)
    rows = rows.select(F.make_date(F.year("ts"), F.month("ts"), F.lit(1)).alias("month"),
                       *[F.col(f).cast("double").alias(f) for f in LINEAR_FEATURES], F.col("demand").cast("double").alias("label"))
    return errors_by_age(rows.checkpoint(), LINEAR_FEATURES, "label")


def _rmse(table: np.ndarray | None, model: np.ndarray | None) -> float | None:
    return None if table is None or model is None else float(np.sqrt(gram.scores(table, model)[0]))


def fit_per_station(rows: DataFrame, features: list[str], label: str, penalty: float = PENALTY) -> DataFrame:
    """One model per station beside a shared one, and the better of both on the validation rows.

    ``rows`` has ``station_id``, ``split``, the features and the label, none
    null. Adds to the result of :func:`station_models` the ``coefficients`` of
    the chosen model, intercept first, and a row without a station that holds
    the shared model. Every station is reduced to three tables of sums before
    any shuffle, so a busy station costs its task no more than a quiet one.
    """
    n = len(features)
    sums = rows.groupBy("station_id", "split").agg(gram.product_array(features, label).alias("sums")).groupBy("station_id").agg(
        *[F.first(F.when(F.col("split") == s, F.col("sums")), ignorenulls=True).alias(s)
          for s in ("train", "validation", "test")]).checkpoint()
    size = (n + 2) * (n + 3) // 2
    whole = list(sums.agg(*[F.sum(F.get("train", F.lit(i))) for i in range(size)]).first())
    shared = None if whole[0] is None else gram.fit_scaled_ridge(gram.unpack(whole, n), penalty)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for station, *parts in zip(batch["station_id"], batch["train"], batch["validation"], batch["test"]):
                train, validation, test = (None if p is None else gram.unpack(p, n) for p in parts)
                own = None if train is None else gram.fit_scaled_ridge(train, penalty)
                own_rmse, shared_rmse = _rmse(validation, own), _rmse(validation, shared)
                better = own_rmse is not None and shared_rmse is not None and own_rmse < shared_rmse
                model = own if better else shared
                out.append((station, 0 if train is None else int(train[0, 0]), own_rmse, shared_rmse,
                            "own" if better else "shared", _rmse(test, model), model))
            yield pd.DataFrame(out, columns=["station_id", "n_train", "own_rmse", "shared_rmse", "chosen", "test_rmse", "coefficients"])

    fitted = sums.mapInPandas(fit, "station_id long, n_train long, own_rmse double, shared_rmse double, chosen string, "
                                   "test_rmse double, coefficients array<double>")
    if shared is None:
        return fitted
    return fitted.unionByName(rows.sparkSession.createDataFrame(
        [(int(whole[0]), "shared", shared.tolist())], "n_train long, chosen string, coefficients array<double>"),
        allowMissingColumns=True)


def predict_by_station(models: DataFrame, rows: DataFrame, features: list[str] = LINEAR_FEATURES) -> DataFrame:
    """Adds ``prediction`` by the model chosen for each row's station; unknown stations get the shared model."""
    shared = models.where(F.col("station_id").isNull()).first()["coefficients"]
    own = models.where(F.col("chosen") == "own").select("station_id", F.col("coefficients").alias("_model"))
    joined = rows.join(own, "station_id", "left").withColumn(
        "_model", F.coalesce("_model", F.array(*[F.lit(c) for c in shared])))
    prediction = F.get("_model", F.lit(0))
    for i, f in enumerate(features, 1):
        prediction = prediction + F.get("_model", F.lit(i)) * F.col(f)
    return joined.withColumn("prediction", prediction).drop("_model")


def station_models(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fit a demand model per station and a shared one; keep whichever predicts the station better.

    The models are written to ``output`` (default: a fresh folder under the
    checkpoint root), from where :func:`predict_by_station` applies them.
    """
    ensure_checkpoint_dir(spark)
    path = output or scratch_path(spark, "station-models")
    fit_per_station(linear_rows(spark, root), LINEAR_FEATURES, "label").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).where(F.col("station_id").isNotNull()).drop("coefficients")
