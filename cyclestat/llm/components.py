"""Connected components of large graphs by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that every linked id can reach: one row (``id``, ``component``) per id with a link.

    Each round takes the smallest label among an id's neighbours and then that
    label's own label, so long chains shrink quickly. Labels are checkpointed
    every round; nothing but one number per round reaches the driver. Links
    may repeat, run either way or join an id with itself; null ends are ignored.
    """
    there = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id is not null and other is not null")
    both = there.union(there.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct().checkpoint()
    labels = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("component"))
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        stepped = lower.join(roots, "component", "left").select(
            "id", F.coalesce("root", "component").alias("component"), "old").checkpoint()
        labels = stepped.select("id", "component")
        if stepped.where("component != old").isEmpty():
            return labels
