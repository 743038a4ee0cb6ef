"""From raw documents to a training mix, in five stages.

Each stage reads the documents that the stage before it kept, applies one
operator and writes its result. The last stage returns the training mix.

Ids of documents must be unique and not null, as the stages find documents by
them. Null and empty texts pass every stage but the mix, which takes nothing of
them: they hold no toxic term, no repeated line, no word run and no benchmark
item. Of equal or nearly equal texts the smallest id stays. Other columns are
kept as they are. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm import decontaminate, line_dedup, minhash, mixing, toxicity
from cyclestat.session import ensure_checkpoint_dir, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    ensure_checkpoint_dir(spark)
    scores = toxicity.score_toxicity(docs, toxicity.toxicity_model(spark, sf_dir))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each long line only where it first stands; drop documents that have no words left."""
    ensure_checkpoint_dir(spark)
    kept = line_dedup.remove_repeated_lines(docs)
    return kept.where(~F.col("emptied")).select(
        *(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    ensure_checkpoint_dir(spark)
    groups = minhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    ensure_checkpoint_dir(spark)
    found = decontaminate.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: how many words of each document to take."""
    ensure_checkpoint_dir(spark)
    return mixing.mix_sources(docs)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
