"""Importance resampling against a plain version that takes the CRC of every word and word pair."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from cyclestat.llm import resampling
from cyclestat.llm.words import chunks
from cyclestat.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, buckets):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: missing, empty, very long, with words of many lengths and characters of several bytes."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abÄé9漢") for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 70]))) for _ in range(200)]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "  ", "\n", "-", "'"]) for _ in range(n))
    return [None, "", "...", "One", "one two", "x" * 70_000 + " y", text(30_000), *(text(draw.randint(0, 90)) for _ in range(120))]


def test_buckets_of_words_and_pairs(texts):
    for chunk in chunks(pa.array(texts), 5000):
        found = resampling.features(chunk, 1000)
        for row in range(chunk.rows):
            n, expected = runs(texts[chunk.first + row], 1000)
            assert found.words[row] == n
            assert Counter(found.bucket[found.row == row].tolist()) == Counter(expected)


def test_weights_scores_and_ranks(spark, texts):
    ensure_checkpoint_dir(spark)
    target = [None, "", *texts[8:14]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, place string")
    found = {r[0]: tuple(r[1:]) for r in resampling.resample(
        docs.repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), buckets=500).collect()}
    s = Counter(b for t in texts for b in runs(t, 500)[1])
    t = Counter(b for x in target for b in runs(x, 500)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + 500.0) / ((s[b] + 1.0) * (t.total() + 500.0)))) for b in range(500)]
    expected, able = {}, []
    for i, text in enumerate(texts):
        n, mine = runs(text, 500)
        weight = sum(gain[b] for b in mine) // len(mine) if mine else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(mine), weight, score, None]
        if n >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        expected[i][3] = rank
    assert found == {i: tuple(row) for i, row in expected.items()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    ensure_checkpoint_dir(spark)
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)] * 2, "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0), percent=100)
    assert sorted(r["rank"] for r in found.where("rank is not null").collect()) == [1, 2, 3, 4, 5, 6]
    assert found.count() == 8
    assert resampling.resample(docs.limit(0), docs).count() == 0
