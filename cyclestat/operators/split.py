"""Leakage-safe splits, folds and subsamples.

A split needs only the few rows at its cut positions, not a position for every
row. Rows are counted per hour (or per leading bits of a seeded hash), the
counts show which hours hold a cut, and only the rows of those hours are
ranked. Every other row is labelled by comparing its own key with the keys at
the cuts, without a shuffle. Random choices come from ``seeded_hash`` of the
row key, so they depend only on the seed and the key, never on partitioning or
on which executor ran a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestat.functions.columns import seeded_hash

HASH_PREFIX_SHIFT = 16  # 32-bit hash >> 16: 65,536 groups to count


def segments(df: DataFrame, order_by: list[str], group: Column, cuts: Callable[[Column], list[Column]],
             partition_by: list[str] | None = None) -> DataFrame:
    """Adds ``segment``: how many cuts lie at or before each row in ``order_by`` order.

    ``cuts`` gives 0-based positions from the number of rows (of each
    ``partition_by`` value); a cut past the last row counts for no row.
    ``group`` must not decrease along the order and should have few values.
    ``order_by`` must make rows unique.
    """
    part = F.struct(*partition_by) if partition_by else F.struct(F.lit(0).alias("all"))
    keyed = df.withColumns({"_part": part, "_group": group, "_key": F.struct(*order_by)})
    counts = keyed.groupBy("_part", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_part").orderBy("_group")) - F.col("_rows")
    counts = counts.withColumns({"_before": before, "_n": F.sum("_rows").over(Window.partitionBy("_part"))})
    inside = F.filter(F.array(*[c.cast("long") for c in cuts(F.col("_n"))]),
                      lambda c: (c >= F.col("_before")) & (c < F.col("_before") + F.col("_rows")))
    held = counts.select("_part", "_group", "_before", inside.alias("_cuts")).where(F.size("_cuts") > 0)
    position = F.col("_before") + F.row_number().over(Window.partitionBy("_part", "_group").orderBy("_key")) - 1
    bounds = (keyed.select("_part", "_group", "_key").join(F.broadcast(held), ["_part", "_group"])  # a row per cut
              .withColumn("_position", position)
              .select("_part", "_key", F.explode(F.filter("_cuts", lambda c: c == F.col("_position"))))
              .groupBy("_part").agg(F.collect_list("_key").alias("_bounds")))
    passed = F.size(F.filter("_bounds", lambda b: b <= F.col("_key")))
    return (keyed.join(F.broadcast(bounds), "_part", "left")  # a row per partition value
            .withColumn("segment", F.when(F.col("_bounds").isNotNull(), passed).otherwise(0))
            .drop("_part", "_group", "_key", "_bounds"))


def time_segments(df: DataFrame, cuts: Callable[[Column], list[Column]], ts: str, tiebreak: str) -> DataFrame:
    """``segments`` in (ts, tiebreak) order."""
    return segments(df, [ts, tiebreak], F.struct(F.to_date(ts), F.hour(ts)), cuts)


def hash_segments(df: DataFrame, cuts: Callable[[Column], list[Column]], keys: list[str], seed: int,
                  partition_by: list[str] | None = None) -> DataFrame:
    """``segments`` in seeded-hash order (ties by key)."""
    drawn = df.withColumn("_h", seeded_hash(seed, *keys))
    return segments(drawn, ["_h", *keys], F.shiftright("_h", HASH_PREFIX_SHIFT), cuts, partition_by).drop("_h")


def _named(names: list[str]) -> Column:
    return F.get(F.array(*[F.lit(n) for n in names]), F.col("segment"))


def temporal_split(df: DataFrame, ratios: tuple[float, float] = (0.7, 0.15), ts: str = "ts",
                   tiebreak: str = "station_id") -> DataFrame:
    """Adds ``split``: first floor(r1*n) rows in time order are train, up to
    floor((r1+r2)*n) validation, the rest test (computed in doubles)."""
    def cuts(n: Column) -> list[Column]:
        return [F.floor(n.cast("double") * r) for r in (ratios[0], ratios[0] + ratios[1])]

    return time_segments(df, cuts, ts, tiebreak).withColumn(
        "split", _named(["train", "validation", "test"])).drop("segment")


def random_split(df: DataFrame, keys: list[str], seed: int = 42, held_out: float = 0.3) -> DataFrame:
    """Adds ``split``: ceil(held_out*n) rows are held out, of which
    ceil(half) are test and the rest validation; the others are train."""
    def cuts(n: Column) -> list[Column]:
        held = F.ceil(n.cast("double") * held_out)
        return [n - held, n - F.ceil(held / 2.0)]

    return hash_segments(df, cuts, keys, seed).withColumn(
        "split", _named(["train", "validation", "test"])).drop("segment")


def stratified_split(df: DataFrame, keys: list[str], stratum: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Adds ``split``: within each stratum of m rows, ceil(test*m) rows in
    seeded-hash order are test, the rest train."""
    return hash_segments(df, lambda m: [F.ceil(m * test)], keys, seed, [stratum]).withColumn(
        "split", _named(["test", "train"])).drop("segment")


def expanding_folds(df: DataFrame, k: int = 5, ts: str = "ts", tiebreak: str = "station_id") -> DataFrame:
    """One row per (row, fold, role): fold f tests the f-th of the last k
    blocks of n // (k+1) rows and trains on every earlier row."""
    def cuts(n: Column) -> list[Column]:
        return [n - (k - f) * F.floor(n / (k + 1)) for f in range(k)]

    folds = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f >= F.col("segment"))
    return time_segments(df, cuts, ts, tiebreak).withColumn("fold", F.explode(folds)).select(
        *df.columns, "fold", F.when(F.col("fold") == F.col("segment"), "test").otherwise("train").alias("role"))


def k_folds(df: DataFrame, keys: list[str], k: int = 5, shuffle: bool = True, seed: int = 42,
            ts: str = "ts", tiebreak: str = "station_id") -> DataFrame:
    """Adds ``fold`` 1..k: consecutive runs of a seeded shuffle (or of time
    order); the first n % k folds get one row more."""
    def cuts(n: Column) -> list[Column]:
        return [f * F.floor(n / k) + F.least(F.lit(f), n % k) for f in range(1, k)]

    cut = hash_segments(df, cuts, keys, seed) if shuffle else time_segments(df, cuts, ts, tiebreak)
    return cut.withColumn("fold", F.col("segment") + 1).drop("segment")


def subsample(df: DataFrame, keys: list[str], ratio: float, seed: int = 42) -> DataFrame:
    """Exactly floor(n*ratio) rows, the first in seeded-hash order; a larger
    ratio with the same seed gives a superset."""
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be in (0, 1]")
    cut = hash_segments(df, lambda n: [F.floor(n.cast("double") * ratio)], keys, seed)
    return cut.where("segment = 0").drop("segment")


def nested_samples(df: DataFrame, keys: list[str], ratios: list[float], seed: int = 42) -> DataFrame:
    """Adds ``sample``: the number (from 1) of the first ratio whose ``subsample`` holds the row.

    ``ratios`` must rise; rows that no subsample holds get the number after the last.
    """
    cut = hash_segments(df, lambda n: [F.floor(n.cast("double") * r) for r in ratios], keys, seed)
    return cut.withColumn("sample", F.col("segment") + 1).drop("segment")


def exact_split_sizes(n: int, ratios: tuple[float, float] = (0.7, 0.15)) -> tuple[int, int, int]:
    """Train, validation and test sizes of ``temporal_split`` for n rows."""
    a = math.floor(n * ratios[0])
    b = math.floor(n * (ratios[0] + ratios[1]))
    return a, b - a, n - b
