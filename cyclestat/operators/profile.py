"""Profiling operators: shape, completeness, distributions and normality.

Each function takes any DataFrame plus column names and returns a small tidy
DataFrame. Statistics over several columns are computed in one pass: columns
are unpivoted to (measure, value) and aggregated per measure, so the partial
aggregates are combined map-side and only a few rows per task are shuffled.
Exact quantiles use ``percentile``, whose buffer holds one entry per distinct
value (small for counts and one-decimal measures).
"""

from __future__ import annotations

import sys

import math
from statistics import NormalDist

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from cyclestat.functions.columns import safe_div

# Ship this module's UDF code with the task, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def _long(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """(by..., measure, value) with values as doubles and nulls dropped."""
    by = list(by or [])
    sel = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return sel.unpivot(by, cols, "measure", "value").where(F.col("value").isNotNull())


def overview(df: DataFrame) -> DataFrame:
    """Rows, columns by kind, null cells and completeness %, in one row."""
    fields = df.schema.fields
    n_numeric = sum(isinstance(f.dataType, NUMERIC) for f in fields)
    n_text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    nulls = [F.count_if(F.col(f.name).isNull()) for f in fields]
    null_cells = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
    n_cols = len(fields)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), null_cells.cast("long").alias("null_cells")).select(
        "n_rows", F.lit(n_cols).alias("n_columns"), F.lit(n_numeric).alias("n_numeric"),
        F.lit(n_text).alias("n_text"), F.lit(n_cols - n_numeric - n_text).alias("n_other"),
        "null_cells",
        (100.0 * (1.0 - safe_div(F.col("null_cells").cast("double"),
                                 (F.col("n_rows") * n_cols).cast("double")))).alias("completeness"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and % per column; NaN counts as missing in floating columns."""
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, FLOATING):
            missing = missing | F.isnan(F.col(f.name))
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    long = wide.unpivot(["_rows"], df.columns, "column", "n_null")
    return long.select("column", F.col("n_null").cast("long"),
                       (100.0 * safe_div(F.col("n_null").cast("double"), F.col("_rows").cast("double"))).alias("pct"))


def duplicate_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows repeating an earlier row exactly (nulls equal), and their %.

    Rows are grouped by two 64-bit hashes of all their values, so a group takes
    the same small space however wide the rows are. Copies combine map-side: a
    value repeated many times costs one partial row per task before the shuffle.
    """
    cols = list(cols or df.columns)
    values = [*map(F.col, cols), *[F.col(c).isNull() for c in cols]]  # a hash alone passes over nulls
    groups = df.groupBy(F.xxhash64(*values), F.xxhash64(F.lit(1), *values)).count()
    return groups.agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("exact_duplicates")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("exact_duplicates"), F.lit(0)).cast("long").alias("exact_duplicates"),
        (100.0 * safe_div(F.col("exact_duplicates").cast("double"), F.col("rows").cast("double"))).alias("pct_exact"))


def cardinality(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: type, non-null count, distinct count and ratio, modal value.

    One scan: columns are unpivoted to (column, text, order key), counted per
    distinct value, then reduced per column. Ties for the modal value go to
    the smallest value in the column's own order.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}

    def order_key(c: str):
        t = types[c]
        if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            return F.unix_micros(F.col(c).cast("timestamp")).cast("double")
        if isinstance(t, T.DateType):
            return F.unix_date(F.col(c)).cast("double")
        if isinstance(t, NUMERIC) or isinstance(t, T.BooleanType):
            return F.col(c).cast("double")
        return F.lit(None).cast("double")

    def text(c: str):
        # Adding 0.0 turns -0.0 into 0.0, which compares equal to it.
        return (F.col(c) + 0.0 if isinstance(types[c], FLOATING) else F.col(c)).cast("string")

    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), text(c).alias("text"), order_key(c).alias("num"))
        for c in cols])).alias("s")).select("s.*").where(F.col("text").isNotNull())
    counts = stacked.groupBy("column", "text", "num").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column").agg(
        F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("text", F.struct((-F.col("n")).alias("neg_n"), F.col("num"), F.col("text"))).alias("top_value"))
    names = df.sparkSession.createDataFrame(
        [(c, types[c].simpleString(), i) for i, c in enumerate(cols)], "column string, spark_type string, ord int")
    return (F.broadcast(names).join(per_col, "column", "left")
            .select("column", "spark_type",
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    safe_div(F.col("n_distinct").cast("double"), F.col("non_null").cast("double")).alias("distinct_ratio"),
                    "top_value"))


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, median, sample std and var, min, quartiles, max, zeros."""
    by = list(by or [])
    long = _long(df, cols, by)
    stats = long.groupBy(*by, "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"),
        F.stddev_samp("value").alias("std"), F.var_samp("value").alias("var"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_if(F.col("value") == 0).alias("n_zero"))
    return stats.select("measure", *by, F.col("count").cast("long"), "mean", F.col("_q")[1].alias("median"),
                        "std", "var", "min", F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"), "max",
                        F.col("n_zero").cast("long"),
                        (100.0 * safe_div(F.col("n_zero").cast("double"), F.col("count").cast("double"))).alias("pct_zero"))


def shape_stats(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Bias-corrected skewness G1 and excess kurtosis G2, with a skew class.

    Spark's ``skewness``/``kurtosis`` are the population g1/g2; they are
    corrected as G1 = g1*sqrt(n(n-1))/(n-2) and
    G2 = ((n+1)*g2 + 6)*(n-1)/((n-2)*(n-3)).
    """
    by = list(by or [])
    long = _long(df, cols, by)
    m = long.groupBy(*by, "measure").agg(
        F.count("value").alias("n"), F.var_pop("value").alias("_v"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    n = F.col("n").cast("double")
    ok = F.col("_v") > 0
    g1 = F.when(ok & (n > 2), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    g2 = F.when(ok & (n > 3), ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    a = F.abs(F.col("skewness"))
    side = F.when(F.col("skewness") > 0, F.lit("_right")).otherwise(F.lit("_left"))
    klass = (F.when(F.col("skewness").isNull(), F.lit(None).cast("string"))
             .when(a < 0.5, F.lit("symmetric"))
             .when(a < 1, F.concat(F.lit("moderate"), side))
             .otherwise(F.concat(F.lit("high"), side)))
    return (m.select("measure", *by, F.col("n").cast("long"), g1.alias("skewness"), g2.alias("kurtosis"))
            .withColumn("skew_class", klass))


def quantiles(df: DataFrame, col: str, probs: list[float], by: list[str] | None = None,
              with_total: bool = True) -> DataFrame:
    """Linearly interpolated quantiles, one row per (group, p).

    With ``by`` and ``with_total`` a rollup adds rows with null keys for the
    whole table in the same aggregation.
    """
    by = list(by or [])
    vals = df.where(F.col(col).isNotNull())
    agg = F.percentile(F.col(col).cast("double"), probs).alias("_q")
    if by and with_total:
        g = vals.rollup(*by).agg(agg, F.grouping_id().alias("_gid"))
        g = g.where((F.col("_gid") == 0) | (F.col("_gid") == (1 << len(by)) - 1)).drop("_gid")
    elif by:
        g = vals.groupBy(*by).agg(agg)
    else:
        g = vals.agg(agg)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return g.select(*by, F.posexplode("_q").alias("_i", "value")).select(
        *by, ps[F.col("_i")].alias("p"), "value")


def iqr_outliers(df: DataFrame, cols: list[str], factor: float = 1.5) -> DataFrame:
    """Per column: IQR fences and the count and % of values strictly outside.

    The fences are one row per column (a bounded table) and are broadcast.
    """
    long = _long(df, cols)
    fences = long.groupBy("measure").agg(F.percentile("value", [0.25, 0.75]).alias("_q")).select(
        "measure", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    fences = fences.withColumns({
        "lower": F.col("q1") - factor * (F.col("q3") - F.col("q1")),
        "upper": F.col("q3") + factor * (F.col("q3") - F.col("q1"))})
    counted = long.join(F.broadcast(fences), "measure").groupBy("measure", "q1", "q3", "lower", "upper").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"),
        F.count(F.lit(1)).alias("_n"))
    return counted.select("measure", "q1", "q3", "lower", "upper", F.col("n_outliers").cast("long"),
                          (100.0 * F.col("n_outliers") / F.col("_n")).alias("pct"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency and % of each non-null value, for several columns at once."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy("column")
    return counts.select("column", "value", F.col("n").cast("long"),
                         (100.0 * F.col("n") / F.sum("n").over(total)).alias("share"))


def _bin_edges(stats: DataFrame, bins: int) -> DataFrame:
    """Bin numbers 1..bins with their edges from a one-row (lo, hi) table."""
    width = (F.col("hi") - F.col("lo")) / bins
    return stats.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        "bin", "lo", "hi",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width counts over [min, max]; left-closed, the last bin closed.

    Empty bins are kept. A constant column widens the range by 0.5 on each
    side and puts every value in bin 1.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    rng = rng.select("mn", "mx",
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.where(F.col("mn").isNotNull())
    binned = vals.crossJoin(F.broadcast(rng.select("mn", "mx"))).select(
        F.when(F.col("mn") == F.col("mx"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("mn")) * bins / (F.col("mx") - F.col("mn"))) + 1,
                    F.lit(bins))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (_bin_edges(rng, bins).join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers within 1.5 IQR, outliers, mean."""
    x = F.col(col).cast("double")
    vals = df.select(*by, x.alias("x")).where(F.col("x").isNotNull())
    q = vals.groupBy(*by).agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("_q")).select(
        *by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One row per group: bounded by the number of groups, so it is broadcast.
    j = vals.join(F.broadcast(q), by)
    inside = (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))
    res = j.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.avg("x").alias("mean"), F.count(F.lit(1)).alias("_n"),
        F.count_if(inside).alias("_in"))
    return res.select(*by, "q1", "median", "q3", "whisker_low", "whisker_high",
                      (F.col("_n") - F.col("_in")).cast("long").alias("n_outliers"), "mean")


def ecdf(df: DataFrame, col: str, n_buckets: int = 64) -> DataFrame:
    """Share of rows at or below each distinct value.

    Rows are first counted per distinct value; the running sum over values
    then runs per value-range bucket with broadcast offsets, not in one task.
    """
    from cyclestat.functions.ordering import quantile_buckets, running_sum

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bucket = quantile_buckets(counts, col, n_buckets)
    cum = running_sum(counts, "n", [col], bucket, out="_cum")
    total = counts.agg(F.sum("n").alias("_total"))
    return cum.crossJoin(F.broadcast(total)).select(
        col, F.col("n").cast("long"), (F.col("_cum") / F.col("_total")).alias("cum_share"))


def normal_quantile(p: float) -> float:
    """Standard normal quantile (inverse CDF)."""
    return NormalDist().inv_cdf(p)


def qq_table(df: DataFrame, col: str, positions: list[float] | None = None) -> DataFrame:
    """Sample quantiles against standard normal quantiles at even positions.

    The normal quantiles depend only on the positions, so they are constants
    of the plan; the data work is one exact-percentile aggregate.
    """
    positions = positions or [round(i / 100, 2) for i in range(1, 100)]
    x = F.col(col).cast("double")
    agg = df.where(x.isNotNull()).agg(F.percentile(x, positions).alias("_q"), F.avg(x).alias("_m"),
                                      F.stddev_samp(x).alias("_s"))
    theo = F.array(*[F.lit(normal_quantile(p)) for p in positions])
    ps = F.array(*[F.lit(float(p)) for p in positions])
    return agg.select("_m", "_s", F.posexplode("_q").alias("_i", "sample")).select(
        ps[F.col("_i")].alias("p"), "sample", theo[F.col("_i")].alias("theoretical"),
        safe_div(F.col("sample") - F.col("_m"), F.col("_s")).alias("standardized"))


@pandas_udf(T.DoubleType())
def _normal_cdf(z):
    import numpy as np
    import pandas as pd

    erf = np.vectorize(math.erf, otypes=[float])
    return pd.Series(0.5 * (1.0 + erf(z.to_numpy(dtype=float) / math.sqrt(2.0))), index=z.index)


def kolmogorov_pvalue(lam: F.Column, terms: int = 100) -> F.Column:
    """Asymptotic two-sided Kolmogorov p-value at ``lam = sqrt(n) * D``."""
    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                         lambda acc, k: acc + 2.0 * F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    return F.when(lam <= 0, F.lit(1.0)).otherwise(F.least(F.greatest(series, F.lit(0.0)), F.lit(1.0)))


def ks_normal_test(df: DataFrame, col: str, mean: float | None = None, std: float | None = None,
                   alpha: float = 0.05) -> DataFrame:
    """Kolmogorov-Smirnov test of standardised values against N(0, 1).

    The empirical CDF only steps at distinct values, so the gap is evaluated
    once per distinct value on both sides of the step: rows are first counted
    per value, the running count is distributed (see ``ecdf``), and the
    normal CDF runs as a vectorised pandas UDF over distinct values only.
    Returns one row: n, statistic, p_value and normal (p_value > alpha).
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("v")).where(F.col("v").isNotNull())
    params = vals.agg(F.count(F.lit(1)).alias("_n"), F.avg("v").alias("_m"), F.stddev_samp("v").alias("_s"))
    if mean is not None:
        params = params.withColumn("_m", F.lit(float(mean)))
    if std is not None:
        params = params.withColumn("_s", F.lit(float(std)))
    steps = ecdf(vals, "v").crossJoin(F.broadcast(params))
    steps = steps.withColumn("_cdf", _normal_cdf((F.col("v") - F.col("_m")) / F.col("_s")))
    gap = F.greatest(F.col("cum_share") - F.col("_cdf"),
                     F.col("_cdf") - (F.col("cum_share") - F.col("n") / F.col("_n")))
    d = steps.groupBy().agg(F.max(gap).alias("statistic"))
    out = params.crossJoin(d).select(
        F.col("_n").cast("long").alias("n"), "statistic",
        kolmogorov_pvalue(F.sqrt(F.col("_n").cast("double")) * F.col("statistic")).alias("p_value"))
    return out.withColumn("normal", F.col("p_value") > alpha)
