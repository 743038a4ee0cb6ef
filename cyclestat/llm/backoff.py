"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

Documents are grouped into blocks. Each block lists its distinct n-grams with
their counts, split by hash into parts; each part adds up the counts of its
n-grams over all blocks and sends them back; each block then scores its
documents. N-grams travel as packed arrays in hash order, one row per block
and part, since a row for each n-gram takes several times the disk and time.
A document is scored by the other documents: its own counts are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.words import chunks, combine, mix, SpanHash, windows, words
from cyclestat.session import ensure_checkpoint_dir

ORDER = 2
#: Documents are scored by longer n-grams too: common word pairs alone do not make a sentence.
DOCUMENT_ORDER = 3
#: The share of a shorter n-gram's score that an unseen longer one gets.
BACKOFF = 0.4
#: Text bytes per block. The number of packed rows is at most the square of the number of blocks, so very large
#: corpora want larger blocks.
BLOCK_BYTES = 6 << 20

#: Bits of an n-gram's hash.
HASH_BITS = 56
#: Stands for any word, so that its count is the number of words.
_ANY_WORD = np.uint64(0x51F42D4C957F2D)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers by significance of their bytes, compressed: the leading zeros of small ones take almost nothing."""
    return zstandard.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """N-grams of 1 to ``order`` words, each with its last word's number, and the first word of every text."""
    grams, ends = [[] for _ in range(order)], [[] for _ in range(order)]
    firsts, done = [np.zeros(1, np.int64)], 0
    for chunk in chunks(texts):
        chunk = chunk.lower()
        found = words(chunk)
        hashes = SpanHash(chunk.data)(found.starts, found.ends)
        for n in range(1, order + 1):
            at = windows(found, n)
            grams[n - 1].append(mix(combine(hashes, n)[at] + np.uint64(n)) >> np.uint64(64 - HASH_BITS))
            ends[n - 1].append(at + n - 1 + done)
        firsts.append(found.rows[1:] + done)
        done += len(hashes)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return [join(g, np.uint64) for g in grams], [join(e, np.int64) for e in ends], np.concatenate(firsts)


def _requests(docs: DataFrame, order: int, bits: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        grams, _, firsts = _grams(table["text"].combine_chunks(), order)
        distinct, counts = np.unique(np.concatenate(grams), return_counts=True)
        place = np.searchsorted(distinct, _ANY_WORD)
        distinct, counts = np.insert(distinct, place, _ANY_WORD), np.insert(counts, place, firsts[-1])
        part = (distinct >> np.uint64(HASH_BITS - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part)) + 1
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        # Sorted hashes are sent as their differences, which are smaller.
        grams = [pack(np.diff(found, prepend=np.uint64(0))) for found in np.split(distinct, cuts)]
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(starts), pa.int64()),
                         "part": part[starts], "grams": pa.array(grams, pa.binary()),
                         "counts": pa.array(list(map(pack, np.split(counts, cuts))), pa.binary())})

    return docs.groupBy("block").applyInArrow(run, "block bigint, part bigint, grams binary, counts binary")


def _totals(requests: DataFrame) -> DataFrame:
    """The same rows, with each n-gram's count over all blocks."""

    def run(table: pa.Table) -> pa.Table:
        grams = [np.cumsum(unpack(g)) for g in table["grams"]]
        counts = np.concatenate([unpack(c) for c in table["counts"]])
        distinct, inverse = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, inverse, counts)
        parts = np.split(total[inverse], np.cumsum([len(g) for g in grams])[:-1])
        return pa.table({"block": table["block"], "part": table["part"],
                         "totals": pa.array(list(map(pack, parts)), pa.binary())})

    return requests.groupBy("part").applyInArrow(run, "block bigint, part bigint, totals binary")


def score_texts(texts: pa.Array, order: int, totals: np.ndarray, backoff: float = BACKOFF) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed log10 scores of a block's texts.

    ``totals`` holds the corpus counts of the block's distinct n-grams (and of
    any word) in hash order.
    """
    grams, ends, firsts = _grams(texts, order)
    n_rows, n_words = len(firsts) - 1, np.diff(firsts)
    distinct = np.unique(np.concatenate(grams))
    distinct = np.insert(distinct, np.searchsorted(distinct, _ANY_WORD), _ANY_WORD)
    row = np.repeat(np.arange(n_rows), n_words)
    elsewhere = []  # per word: how often other texts have the n-gram that ends there; 0 where there is none
    for gram, end in zip(grams, ends):
        inverse, own = np.unique(mix(gram ^ mix(row[end].astype(np.uint64))), return_inverse=True, return_counts=True)[1:]
        counts = np.zeros(len(row), np.int64)
        counts[end] = totals[np.searchsorted(distinct, gram)] - own[inverse]
        elsewhere.append(counts)
    rest = np.maximum(totals[np.searchsorted(distinct, _ANY_WORD)] - n_words, 1)[row]
    score = np.maximum(elsewhere[0], 0.5) / rest  # a word that no other text has counts as half a sighting
    for n in range(1, order):
        # The context's own count elsewhere: the shorter n-gram that ends one word earlier.
        context = np.concatenate([[0], elsewhere[n - 1][:-1]]) if len(row) else elsewhere[n - 1]
        seen = elsewhere[n] > 0
        possible = np.zeros(len(row), bool)
        possible[ends[n]] = True
        score = np.where(seen, elsewhere[n] / np.maximum(context, 1), np.where(possible, backoff * score, score))
    return n_words, np.bincount(row, np.log10(score), n_rows) if n_rows else np.zeros(0)


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                   backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by the n-grams of all other texts.

    Returns the id, ``n_words``, ``log_score`` (sum of log10 scores) and
    ``perplexity`` (null without words). Words are runs without ASCII white
    space, A-Z in lower case. Null and empty texts have no words; repeated rows
    are texts of their own, and so support each other.
    """
    size = docs.select(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    bits = (n_blocks - 1).bit_length()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks)).cast("long").alias("block"))
    totals = _totals(_requests(texts, order, bits))

    def run(mine: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        counts = np.concatenate([unpack(t) for t in answers["totals"]] or [np.zeros(0, np.int64)])
        n_words, log_score = score_texts(mine["text"].combine_chunks(), order, counts, backoff)
        return pa.table({"id": mine["id"], "n_words": pa.array(n_words, pa.int64()), "log_score": pa.array(log_score, pa.float64())})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        run, f"id {kind}, n_words bigint, log_score double")
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score", F.when(
        F.col("n_words") > 0, F.pow(F.lit(10.0), -F.col("log_score") / F.col("n_words"))).alias("perplexity"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    ensure_checkpoint_dir(spark)
    return backoff_scores(spark.read.parquet(f"{root}/documents.parquet"), order=DOCUMENT_ORDER)
