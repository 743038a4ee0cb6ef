"""Grouped statistics: cohorts, bands, conditions and top-k.

Everything here is a hash aggregate (partial aggregation before the shuffle)
over labelled groups. Several groupings of one table are produced from a
single scan by exploding each row into (dimension, value) pairs, so a report
over six groupings reads the data once. Windows only run over already
aggregated rows (a few per group), never over raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import col_, safe_div


def stack_dimensions(df: DataFrame, dims: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per (input row, dimension): columns ``dimension``, ``value`` (text) and ``keep``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value"))
                      for name, expr in dims.items()])
    return df.select(*keep, F.explode(pairs).alias("_d")).select("_d.dimension", "_d.value", *keep)


def group_stats(df: DataFrame, dims: dict[str, Column], value: str, drop_null_groups: bool = False,
                dim_name: str = "dimension", value_name: str = "value") -> DataFrame:
    """Count, mean, sample std, min and max of ``value`` per (dimension, group).

    ``dims`` maps a dimension name to the Column that labels a row's group;
    a null label is its own group unless ``drop_null_groups``.
    """
    long = stack_dimensions(df, dims, [value])
    if drop_null_groups:
        long = long.where(F.col("value").isNotNull())
    v = F.col(value)
    return long.groupBy("dimension", "value").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max")).withColumnsRenamed(
        {"dimension": dim_name, "value": value_name})


def right_closed_band(x: Column, edges: list[float]) -> tuple[Column, Column]:
    """Band index (1-based) and label for right-closed bands ``(a, b]``.

    The lowest band also holds its lower edge and is labelled ``[a, b]``.
    Values outside all bands, or null, get null. Edges print as integers.
    """
    idx = None
    label = None
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = ((x >= a) if i == 1 else (x > a)) & (x <= b)
        text = (f"[{int(a)}, {int(b)}]" if i == 1 else f"({int(a)}, {int(b)}]")
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return idx, label


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Right-closed equal-width bin 1..bins over [lo, hi], the lowest edge
    lowered so that ``lo`` falls in bin 1.

    The bin is one plus the number of inner edges ``lo + k*(hi-lo)/bins``
    strictly below ``x``, so values on an edge belong to the lower bin.
    """
    inner = F.sequence(F.lit(1), F.lit(max(bins - 1, 1)))
    below = F.size(F.filter(inner, lambda k: (lo + k * (hi - lo) / bins < x) & (k < bins)))
    return (below + 1).cast("int")


def top_k(df: DataFrame, k: int, order_by: list[Column], by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in the given order, with their rank."""
    w = Window.partitionBy(*(by or [])).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def arg_best(df: DataFrame, by: list[str], order_by: list[Column], out: dict[str, str]) -> DataFrame:
    """Per group, the row first in ``order_by``: its columns under new names."""
    ranked = top_k(df, 1, order_by, by, "_r")
    return ranked.select(*by, *[F.col(src).alias(dst) for src, dst in out.items()])


def condition_stats(df: DataFrame, conditions: dict[str, Column], value: str) -> DataFrame:
    """Per named condition: rows matching, share %, their mean and the overall mean.

    One scan computes every condition (``count_if`` and ``avg(when(...))``).
    """
    v = F.col(value)
    aggs = [F.count(F.lit(1)).alias("_all"), F.avg(v).alias("overall")]
    for i, c in enumerate(conditions.values()):
        aggs += [F.count_if(c).alias(f"_n{i}"), F.avg(F.when(c, v)).alias(f"_m{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("condition"), F.col(f"_n{i}").cast("long").alias("n"),
                              F.col(f"_m{i}").alias("mean"))
                     for i, name in enumerate(conditions)])
    return wide.select("_all", "overall", F.explode(rows).alias("c")).select(
        "c.condition", "c.n", (100.0 * F.col("c.n") / F.col("_all")).alias("share"), "c.mean", "overall",
        (100.0 * safe_div(F.col("c.mean") - F.col("overall"), F.col("overall"))).alias("diff_pct"))


def first_of(value: str | Column, order: list[Column]) -> Column:
    """Aggregate: ``value`` of the row that comes first in ``order``."""
    return F.min_by(col_(value), F.struct(*order))
