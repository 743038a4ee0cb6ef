"""Choosing documents that read like a target text collection, by importance resampling.

A text is a bag of words and word pairs, each counted in a bucket by its CRC.
Buckets that are fuller in the target than in the corpus speak for a document.
Documents are drawn without replacement by adding random noise to their weight
and taking the highest.

The distinct words of a block of texts, bounded by spaces, form an
Aho-Corasick automaton. Each word carries its CRC and length, so one scan gives
the payloads of all words in order, and the CRC of a word pair follows from the
payloads of two neighbours without looking at the text again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.llm.words import PLAIN_WORD, chunks
from cyclestat.session import ensure_checkpoint_dir

BUCKETS = 10_000
#: Only documents with this many words can be drawn, and this percentage of them is.
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Bytes of text whose words share an automaton.
BLOCK_BYTES = 8 << 20

#: Word bytes stay, all others become spaces.
_SPACED = np.where(PLAIN_WORD, np.arange(256), 0x20).astype(np.uint8)


def _shift_tables() -> np.ndarray:
    """For every power of two, what that many zero bytes make of each byte of a CRC."""
    single = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    single ^= single[0]  # the plain table, without the conditioning at either end
    value = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(value >> np.uint32(8)) ^ single[value & np.uint32(0xFF)]]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low = np.uint32(0xFF)
    return (table[0][crc & low] ^ table[1][crc >> np.uint32(8) & low] ^ table[2][crc >> np.uint32(16) & low]
            ^ table[3][crc >> np.uint32(24)])


_SHIFTS = _shift_tables()


def join_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from the CRC of each and the length of the second."""
    moved = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        held = np.flatnonzero(length >> power & 1)
        moved[held] = _apply(_SHIFTS[power], moved[held])
    return moved ^ second


class Features(NamedTuple):
    """Bucket and text of every word and word pair, and the number of words of every text."""

    bucket: np.ndarray
    row: np.ndarray
    words: np.ndarray


def features(chunk, buckets: int = BUCKETS) -> Features:
    """Scan a block of texts for its words and word pairs."""
    spaced, ends = _SPACED[chunk.lower().data].tobytes(), chunk.offsets.tolist()
    text = b"".join(b" %b \n" % spaced[a:b] for a, b in zip(ends, ends[1:]))
    known = list(set(text.split()))
    crc = np.array([0, *map(zlib.crc32, known)], np.uint32)
    before = np.array([0, *(zlib.crc32(word + b" ") for word in known)], np.uint32)
    length = np.array([0, *map(len, known)], np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    automaton.add_word("\n", 0)  # the end of a text
    for number, word in enumerate(known, 1):
        automaton.add_word(f" {word.decode('latin-1')} ", number)
    automaton.make_automaton()
    seen = np.fromiter(map(itemgetter(1), automaton.iter(text.decode("latin-1"))), np.int64)
    row = np.cumsum(seen == 0)
    is_word = seen > 0
    pair = np.flatnonzero(is_word[:-1] & is_word[1:])
    left, right = seen[pair], seen[pair + 1]
    values = np.concatenate([crc[seen[is_word]], join_crc(before[left], crc[right], length[right])])
    return Features((values % np.uint32(buckets)).astype(np.int64), np.concatenate([row[is_word], row[pair]]),
                    np.bincount(row[is_word], minlength=chunk.rows)[:chunk.rows])


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and word pairs of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), BLOCK_BYTES):
                total += np.bincount(features(chunk, buckets).bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket at most
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus shares, smoothed by one, rounded down."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without words) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), BLOCK_BYTES):
                found = features(chunk, len(gains))
                size = found.words + np.maximum(found.words - 1, 0)
                sums = np.zeros(chunk.rows, np.int64)
                np.add.at(sums, found.row, gains[found.bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows), pa.array(found.words), pa.array(size),
                     pa.array(sums // np.maximum(size, 1))], names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Draw the documents that are most like ``target``, with noise that depends on ``seed`` and the id alone.

    Returns one row per document: the id, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1, 2, ... for those drawn, by falling score, ties
    to the smaller id; null for the others). Null and empty texts have no
    features and weight 0, and a missing id counts as an empty one. Repeated
    rows are documents of their own. An empty target leaves the noise and how
    common a document's words are; an empty corpus gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8),
                  16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    able = F.col("n_words") >= min_words
    # A sort spreads all documents over the tasks in order of rank; places and the sizes of the parts then give the rank.
    weighed = weigh(docs, gains, id_col, text_col).checkpoint()  # sorting looks at its input twice
    ordered = weighed.withColumn("score", F.col("weight") + noise).withColumn("able", able).orderBy(
        F.desc("able"), F.desc("score"), "id").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("able").alias("able"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),  # a row per partition
                           F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("part", part).join(offsets, "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quarter of the documents drawn to read like the benchmark texts."""
    ensure_checkpoint_dir(spark)
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
