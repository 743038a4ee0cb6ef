"""Exact quantiles of columns with any number of distinct values.

Spark's ``percentile`` keeps every distinct value of a column in one buffer.
That suits measures with a few thousand values, not continuous ones. Here equal
values are counted first, the counts per value range show which ranges hold a
quantile, and only those ranges are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096  # value ranges counted per column


def _position(p: Column, total: Column) -> Column:
    return p * (total - 1)


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float], ranges: int = RANGES) -> DataFrame:
    """One row with ``_q_<column>``: the interpolated quantiles of each column, null if it has no values."""
    at = F.array(*[F.lit(float(p)) for p in probs])
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))

    span = counts.groupBy("column").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("n").alias("total"))
    width = F.col("high") - F.col("low")
    # Columns with infinite values or NaN have one range: still right, but sorted in one task.
    in_range = F.when((width > 0) & (width < float("inf")), F.floor((F.col("value") - F.col("low")) / width * ranges)).otherwise(0)
    ranged = counts.join(F.broadcast(span), "column").withColumn("range", in_range)  # a row per column

    per_range = ranged.groupBy("column", "range", "total").agg(F.sum("n").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("column").orderBy("range")) - F.col("rows")
    places = F.array_distinct(F.flatten(F.transform(at, lambda p: F.array(
        F.floor(_position(p, F.col("total"))), F.ceil(_position(p, F.col("total")))))))
    held = per_range.withColumns({"before": before, "places": places}).select("column", "range", "before", F.filter(
        "places", lambda x: (x >= F.col("before")) & (x < F.col("before") + F.col("rows"))).alias("places"))

    inside = Window.partitionBy("column", "range").orderBy("value")
    end = F.col("before") + F.sum("n").over(inside)
    found = (ranged.join(F.broadcast(held.where(F.size("places") > 0)), ["column", "range"])  # two rows a quantile at most
             .withColumn("end", end)
             .select("column", "total", "value", F.explode(F.filter(
                 "places", lambda x: (x >= F.col("end") - F.col("n")) & (x < F.col("end")))).alias("place"))
             .groupBy("column", "total").agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("values")))

    def interpolated(p: Column) -> Column:
        place = _position(p, F.col("total"))
        below, above = F.floor(place), F.ceil(place)
        low, high = F.col("values")[below], F.col("values")[above]
        return F.when(below == above, low).otherwise((above - place) * low + (place - below) * high)

    q = found.select("column", F.transform(at, interpolated).alias("q"))
    return q.agg(*[F.max(F.when(F.col("column") == c, F.col("q"))).alias(f"_q_{c}") for c in cols])
