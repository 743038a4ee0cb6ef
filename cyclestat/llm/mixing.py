"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and cut into blocks
of equal numbers of words. The mix is a sequence of slots. Multiples of the
golden ratio, taken modulo one, pick each slot's source from the cumulative
weights, so every stretch of the mix is close to the target weights. The n-th
slot of a source takes its n-th block, starting over after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most often a source may be repeated.
SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 4096
#: Documents are laid out in runs of about this many, each ordered by one task.
RUN_DOCUMENTS = 20_000
#: Slots that one row of the schedule covers.
SLOTS_PER_ROW = 1024

_GOLDEN = (5 ** 0.5 - 1) / 2


def water_filling(sizes: DataFrame, total: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Adds ``target``: each source's part of ``total`` by ``weight``, none above ``max_repeats`` times its ``size``.

    What a full source cannot take is shared among the others by weight. The
    sources that are full are the first in order of size per weight, so one
    running sum finds the level that the others reach.
    """
    ratio = max_repeats * F.col("size") / F.col("weight")
    order = Window.orderBy(ratio, "rank").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(ratio, "rank").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(F.sum(max_repeats * F.col("size")).over(order), F.lit(0.0))
    levels = sizes.withColumn("level", (F.lit(float(total)) - filled) / F.sum("weight").over(later)) \
        .withColumn("open", F.col("level") <= ratio)
    everyone = Window.partitionBy()
    level = F.min(F.when(F.col("open"), F.struct(ratio.alias("ratio"), "rank", "level"))).over(everyone)["level"]
    return levels.withColumn("target", F.least(max_repeats * F.col("size"), F.coalesce(
        level * F.col("weight"), max_repeats * F.col("size")))).drop("level", "open")


def _slots(targets: DataFrame, total: float, block: int) -> DataFrame:
    """The schedule: ``slot``, ``rank`` of its source and ``turn``, how many slots the source had before."""
    spark = targets.sparkSession
    shares = targets.where("target > 0").select("rank", F.sum("target").over(
        Window.orderBy("rank")).alias("upto"), "target").select(
            "rank", ((F.col("upto") - F.col("target")) / total).alias("low"), (F.col("upto") / total).alias("high"))
    # A range of slots per row; a source's slots in it are counted first, so that no task ranks all slots of a source.
    n_slots = int(total // block) + 1
    n_rows = n_slots // SLOTS_PER_ROW + 1
    points = spark.range(n_rows).select(F.col("id").alias("row"), F.explode(F.sequence(
        F.col("id") * SLOTS_PER_ROW, (F.col("id") + 1) * SLOTS_PER_ROW - 1)).alias("slot")).where(F.col("slot") < n_slots)
    points = points.withColumn("point", F.pmod((F.col("slot") + 0.5) * _GOLDEN, F.lit(1.0)))
    bounds = F.array_sort(F.collect_list(F.struct("high", "rank")))  # one entry per source
    known = shares.agg(bounds.alias("bounds"))
    picked = F.filter("bounds", lambda b: b["high"] > F.col("point"))
    drawn = points.crossJoin(F.broadcast(known)).select(
        "row", "slot", F.coalesce(F.get(picked, F.lit(0)), F.element_at("bounds", -1))["rank"].alias("rank"))
    counts = drawn.groupBy("rank", "row").agg(F.count("*").alias("n"))
    before = Window.partitionBy("rank").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = F.row_number().over(Window.partitionBy("rank", "row").orderBy("slot")) - 1
    return drawn.join(counts, ["rank", "row"]).select("slot", "rank", (F.col("before") + inside).alias("turn"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS,
                block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all sources: what each document gives, and the schedule of its parts.

    The first table has one row per document: id, ``size`` in words,
    ``source_size``, ``target`` of the source and ``taken``, the words that
    the mix takes of it, repeats counted. The second has the mix in order:
    ``slot``, id, and the range of words (``first``, ``last``) to take. Sources
    go by code point, null last, and ``weights`` repeat over them. A source
    takes exactly its target, rounded to a word: its last slot is cut short, or
    takes the rest where the schedule gave it a slot too few. Texts without
    words, null ones too, take part with size 0; repeated rows are documents
    of their own in no fixed order among themselves.
    """
    n_words = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        n_words.cast("long").alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    by_place = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("rank", place).withColumn(
        "weight", F.element_at(by_place, (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))).checkpoint()
    words = sources.agg(F.sum("size")).first()[0] or 0
    total = float(share * words)
    targets = water_filling(sources, total, max_repeats).checkpoint()

    # Lay the documents of each source end to end in a random but repeatable order.
    joined = sized.join(targets.select(F.col("source").alias("s"), "rank", "documents", "target",
                                       F.col("size").alias("source_size")), F.col("source").eqNullSafe(F.col("s")))
    draw = F.xxhash64(F.lit("mix"), F.col("id"))
    runs = F.ceil(F.col("documents") / RUN_DOCUMENTS)
    laid = joined.withColumn("draw", draw).withColumn("run", F.pmod(F.shiftright("draw", 20), runs))
    lengths = laid.groupBy("rank", "run").agg(F.sum("size").alias("length"))
    before = Window.partitionBy("rank").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("length")
    inside = Window.partitionBy("rank", "run").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = laid.join(lengths, ["rank", "run"]).select(
        "id", "size", "rank", "source_size", "target",
        (F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("from")).checkpoint()

    # Each slot takes a stretch of its source's words; the source is read again from its start when it ends.
    slots = _slots(targets, total, block) if words else _slots(targets.limit(0), 1.0, block).limit(0)
    last = Window.partitionBy("rank")
    wanted = F.round("target").cast("long")
    stretches = slots.join(targets.select("rank", wanted.alias("wanted"), F.col("size").alias("source_size")), "rank")
    turns = stretches.groupBy("rank").agg(F.max("turn").alias("final"))
    missing = targets.where(wanted > 0).join(turns, "rank", "left_anti").select(
        "rank", F.lit(int(total // block) + 1).cast("long").alias("slot"), F.lit(0).cast("long").alias("turn"),
        wanted.alias("wanted"), F.col("size").alias("source_size"), F.lit(0).cast("long").alias("final"))
    stretches = stretches.join(turns, "rank").unionByName(missing).select(
        "slot", "rank", "source_size", (F.col("turn") * block).alias("begin"),
        F.when(F.col("turn") == F.col("final"), F.col("wanted"))
        .otherwise(F.least("wanted", (F.col("turn") + 1) * block)).alias("finish")).where("begin < finish")
    lap = F.explode(F.sequence(F.floor(F.col("begin") / F.col("source_size")),
                               F.floor((F.col("finish") - 1) / F.col("source_size"))))
    stretches = stretches.withColumn("lap", lap).select(
        "slot", "rank", "lap", F.greatest(F.lit(0), F.col("begin") - F.col("lap") * F.col("source_size")).alias("begin"),
        F.least("source_size", F.col("finish") - F.col("lap") * F.col("source_size")).alias("finish"))

    # Documents and stretches meet in the blocks of the source that they touch.
    touched = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / block), F.floor((F.col(b) - 1) / block)))
    parts = laid.where("size > 0").select("id", "rank", "from", (F.col("from") + F.col("size")).alias("to")) \
        .withColumn("cell", touched("from", "to"))
    met = parts.join(stretches.withColumn("cell", touched("begin", "finish")), ["rank", "cell"])
    start = F.greatest("from", "begin", F.col("cell") * block)
    end = F.least("to", "finish", (F.col("cell") + 1) * block)
    met = met.where(start < end).select("slot", "lap", "id", "rank", "from", (start - F.col("from")).alias("first"),
                                        (end - F.col("from")).alias("last"))
    # A document with words is known by its source and place there, even if ids repeat.
    given = met.groupBy("rank", "from").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    plan = laid.where("size > 0").join(given, ["rank", "from"], "left").unionByName(
        laid.where("size = 0").withColumn("taken", F.lit(0).cast("long"))).select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return plan, met.select("slot", "lap", F.col("id").alias(id_col), "first", "last")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    ensure_checkpoint_dir(spark)
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))[0]
