"""The corpus pipeline on the smallest documents, with rows added that each stage must treat in a known way."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cyclestat.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def docs(spark, small_root):
    """Ordinary documents with another column, and made-up odd ones: missing and empty texts, copies and a benchmark item."""
    ensure_checkpoint_dir(spark)
    found = spark.read.parquet(f"{small_root}/documents.parquet")
    item = spark.read.parquet(f"{small_root}/benchmark.parquet").where(F.length("text") > 200).first()["text"]
    line = "This sentence was made up for the test and stands in no other document at all, number {}."
    odd = [(10_001, None), (10_002, ""), (10_003, item), (10_004, line.format("one") * 3), (10_005, line.format("one") * 3),
           (10_006, f"First of all, a beginning.\n{line.format('two')}\nThe end."), (10_007, f"Something else.\n{line.format('two')}\nOver now.")]
    rows = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in odd], found.schema)
    return found.union(rows).withColumn("size", F.lit("kept")).checkpoint()


def ids(table):
    return {r["doc_id"] for r in table.select("doc_id").collect()}


def test_stages_keep_columns_and_clean_documents(spark, small_root, docs):
    stages, before = dict(corpus_pipeline.STAGES), ids(docs)
    for name in ("toxicity", "line dedup", "near duplicates", "decontamination"):
        kept = stages[name](spark, docs, small_root).checkpoint()
        assert kept.schema.names == docs.schema.names and kept.count() == len(ids(kept)), name
        assert ids(kept) <= before and len(ids(kept)) > 0.6 * len(before), name
        assert {10_001, 10_002} <= ids(kept), name
        if name == "line dedup":
            text = {r["doc_id"]: r["text"] for r in kept.where("doc_id > 10000").collect()}
            assert "number two" in text[10_006] and text[10_007] == "Something else.\nOver now." and 10_005 not in text
        if name == "near duplicates":
            assert 10_004 in ids(kept) and 10_005 not in ids(kept)
        if name == "decontamination":
            assert 10_003 not in ids(kept) and 10_006 in ids(kept)
    mix = {r["doc_id"]: r["taken"] for r in stages["mixing"](spark, docs, small_root).collect()}
    assert set(mix) == before and mix[10_001] == mix[10_002] == 0


def test_every_stage_takes_an_empty_table(spark, small_root, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_root).count() == 0, name
