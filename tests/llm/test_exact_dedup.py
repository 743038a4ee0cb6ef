"""Exact duplicates against grouping in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from cyclestat.llm import exact_dedup
from cyclestat.session import ensure_checkpoint_dir

FIELDS = "doc_id long, text string, run int, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts; one fills a third of the rows, and some differ by case, a space or composed letters only."""
    draw = random.Random(3)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 300_000, "common text"]
    out = [(i, draw.choice(texts)) for i in range(150)] + [(i, "common text") for i in range(150, 230)]
    return out + [(i, f"only here {i}") for i in range(230, 250)]


@pytest.mark.parametrize("keep, fan_in", [("largest", 2), ("smallest", 3), ("largest", 16)])
def test_one_row_of_each_text_stays(spark, rows, keep, fan_in):
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame([(*row, 1, "other columns") for row in rows], FIELDS).repartition(13)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    pick = max if keep == "largest" else min
    expected = {i: (pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    found = exact_dedup.exact_duplicates(docs, keep=keep, fan_in=fan_in).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_repeated_and_missing_ids_leave_one_row(spark, keep):
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (None, "t"), (None, "u"), (None, "u")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs, keep=keep).collect()
    assert sorted((r["text_sha256"][:4], r["keep_id"], r["group_size"]) for r in found if r["kept"]) == sorted(
        [(hashlib.sha256(b"t").hexdigest()[:4], 1, 3), (hashlib.sha256(b"u").hexdigest()[:4], None, 2)])
    assert exact_dedup.exact_duplicates(docs.limit(0), keep=keep).count() == 0
