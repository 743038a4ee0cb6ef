"""Exact duplicates by merging sorted runs of text digests up a tree.

Every partition reduces its texts to a run: one entry for each distinct text,
with its digest, how many rows have it and which of them stays. In each round
a node takes the runs of several nodes and merges them, so a text that fills a
third of the corpus is never more than a few entries at any node. The last
round has one entry for each text, which every partition then looks up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir, scratch_path

#: Runs that one node merges in a round.
FAN_IN = 16
#: A text is known by these: its SHA-256 digest, and its length and a second hash to verify equal digests.
TEXT_KEY = ("digest", "length", "check")


def merge_runs(rows: DataFrame, best, fan_in: int = FAN_IN) -> DataFrame:
    """Merge the runs of all partitions: one row for each text with ``size`` and ``best``, the row that stays.

    ``rows`` has the text key, ``run`` (its partition) and ``at``, by which
    the aggregate ``best`` (``F.min`` or ``F.max``) picks a row. Aggregates of
    structs sort their input, so every round sends and merges sorted runs.
    """
    last = rows.agg(F.max("run")).first()[0] or 0
    level = rows.select("run", *TEXT_KEY, F.lit(1).cast("long").alias("size"), "at")
    while True:
        level = level.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *TEXT_KEY).agg(
            F.sum("size").alias("size"), best("at").alias("at"))
        last //= fan_in
        if not last:
            return level.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
                     fan_in: int = FAN_IN) -> DataFrame:
    """Which rows repeat the text of another row, byte for byte, and which row of each text stays.

    Returns one row per input row: the id, ``keep_id`` (the id that stays),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256``. The
    ``largest`` or ``smallest`` id stays; a row without an id only if no other
    has the text. Exactly one row of each text is kept, even if ids repeat.
    Null texts count as empty ones. An empty table gives an empty result.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    known = F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    path = scratch_path(docs.sparkSession, "digests")
    docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("length"),
                F.xxhash64(text).alias("check"), known.alias("known"), F.spark_partition_id().alias("run"),
                F.monotonically_increasing_id().alias("place")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    merged = merge_runs(rows.withColumn("at", F.struct("known", "id", "place")), best, fan_in).where("size > 1")
    # Partitions look up each of their texts once, so the rows of a very common text stay spread over all of them.
    answers = rows.select("run", *TEXT_KEY).distinct().join(merged, list(TEXT_KEY))
    return rows.join(answers, ["run", *TEXT_KEY], "left").select(
        F.col("id").alias(id_col), F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("at.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("at.place") == F.col("place"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    ensure_checkpoint_dir(spark)
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
