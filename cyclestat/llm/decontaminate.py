"""Benchmark decontamination by searching benchmark texts in suffix arrays of the training texts.

Every task sorts the suffixes of its share of the training texts (its shard)
and looks up every suffix of every benchmark item by binary search. That gives
the longest verbatim matches and where they are; a training text mostly made
of such matches is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.words import PLAIN_WORD, SpanHash, chunks, mix, words
from cyclestat.session import ensure_checkpoint_dir

#: A match has at least this many words, or is a whole shorter item.
MIN_MATCH = 13
#: Benchmark words sent to the tasks at once; a larger benchmark is searched in several passes.
WORDS_PER_PASS = 4_000_000

_MATCHES = "array<struct<item:string,first:int,last:int>>"
_MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))


class TestSuffixes(NamedTuple):
    """Suffixes of benchmark items: their next words (0 beyond the window), window length and item."""

    __test__ = False

    words: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def _windows_of(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` words from each start, with 0 from each end on."""
    places = starts[:, None] + np.arange(n)
    inside = places < ends[:, None]
    return np.where(inside, np.append(hashes, np.uint64(0))[np.minimum(places, len(hashes))], np.uint64(0))


def item_suffixes(names: list[str], texts: list[str | None], n: int = MIN_MATCH) -> TestSuffixes:
    """All item suffixes of ``n`` words or more, and whole shorter items. Items without words have none."""
    parts, lengths, owners = [np.zeros((0, n), np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for chunk in chunks(pa.array(texts, pa.string())):
        chunk = chunk.lower()
        found = words(chunk, PLAIN_WORD)
        hashes = np.maximum(SpanHash(chunk.data)(found.starts, found.ends), np.uint64(1))
        row = found.row_of()
        ends = found.rows[row + 1] if len(row) else row
        starts = np.arange(len(row))
        keep = (ends - starts >= n) | (starts == found.rows[row])
        parts.append(_windows_of(hashes, starts[keep], ends[keep], n))
        lengths.append(np.minimum(ends - starts, n)[keep])
        owners.append(row[keep] + chunk.first)
    return TestSuffixes(np.concatenate(parts), np.concatenate(lengths), np.concatenate(owners), names)


def _search(shard: np.ndarray, query: np.ndarray, length: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of all queries in sorted rows, comparing the first ``length`` words of each."""
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(shard), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        at = np.minimum(middle, len(shard) - 1)
        less, equal = np.zeros(len(query), bool), np.ones(len(query), bool)
        for column in range(shard.shape[1]):
            live = equal & (column < length)
            if not live.any():
                break
            value = shard[at, column]
            less |= live & (value < query[:, column])
            equal &= ~live | (value == query[:, column])
        after = less | equal if right else less
        low = np.where(open_ & after, middle + 1, low)
        high = np.where(open_ & ~after, middle, high)
    return low


def _leading_pairs(table: np.ndarray) -> np.ndarray:
    return mix(table[:, 0] + mix(table[:, 1]))


def _matches(hashes: np.ndarray, ends: np.ndarray, tests: TestSuffixes, openings: np.ndarray,
             pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where benchmark windows stand in the shard: first word, length and item of each occurrence."""
    # Only suffixes that begin like a benchmark suffix can match one: two equal words, or one for one-word items.
    following = np.where(np.arange(1, len(hashes) + 1) < ends, np.append(hashes[1:], np.uint64(0)), np.uint64(0))
    both = mix(hashes + mix(following))
    near = np.zeros(len(hashes), bool)
    for known, value in ((pairs, both), (openings, hashes)):
        if len(known):
            near |= known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value
    starts = np.flatnonzero(near)
    if not len(starts):
        return starts, starts, starts
    table = _windows_of(hashes, starts, ends[starts], tests.words.shape[1])
    order = np.lexsort(table.T[::-1])
    table, starts = table[order], starts[order]
    low = _search(table, tests.words, tests.length, right=False)
    count = _search(table, tests.words, tests.length, right=True) - low
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return starts[np.repeat(low, count) + within], np.repeat(tests.length, count), np.repeat(tests.item, count)


def _merged(first: np.ndarray, length: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the windows of one item that overlap or touch, which gives its longest matches."""
    order = np.lexsort((first, item))
    first, last, item = first[order], (first + length)[order], item[order]
    if not len(first):
        return first, last, item
    base = item * (last.max() + 1)
    reach = np.maximum.accumulate(last + base) - base
    new = np.ones(len(first), bool)
    new[1:] = (item[1:] != item[:-1]) | (first[1:] > reach[:-1])
    heads = np.flatnonzero(new)
    return first[heads], reach[np.append(heads[1:], len(first)) - 1], item[heads]


def _one_pass(docs: DataFrame, id_col: str, tests: TestSuffixes) -> DataFrame:
    """Number of words and the matches of every training text."""
    openings = np.unique(tests.words[tests.length == 1, 0])
    pairs = np.unique(_leading_pairs(tests.words[tests.length > 1]))
    names = pa.array(tests.names, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                chunk = chunk.lower()
                found = words(chunk, PLAIN_WORD)
                row = found.row_of()
                hashes = np.maximum(SpanHash(chunk.data)(found.starts, found.ends), np.uint64(1))
                first, length, item = _matches(hashes, found.rows[1:][row], tests, openings, pairs)
                # One merge for all texts: a key for each pair of text and item keeps them apart.
                keys, key = np.unique(row[first] * max(1, len(names)) + item, return_inverse=True)
                first, last, key = _merged(first, length, key)
                text, item = np.divmod(keys[key], max(1, len(names))) if len(keys) else (key, key)
                offsets = np.searchsorted(text, np.arange(chunk.rows + 1))
                base = found.rows[text]
                spans = pa.StructArray.from_arrays(
                    [pc.take(names, pa.array(item)), pa.array((first - base).astype(np.int32)),
                     pa.array((last - base).astype(np.int32))], fields=list(_MATCH_TYPE.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows), pa.array(np.diff(found.rows)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans, type=_MATCH_TYPE)],
                    names=[id_col, "n_words", "matches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {kind}, n_words bigint, matches {_MATCHES}")


def covered_words(matches: Column) -> Column:
    """Words that lie in any match, each counted once."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["first"], m["last"])))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, start, lambda done, m: F.struct(
        F.greatest(done["end"], m["last"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), m["last"] - F.greatest(m["first"], done["end"]))).cast("long").alias("n")),
        lambda done: done["n"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """Find benchmark items in training texts.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. A match is a run of 13 words or more shared word for word, or a
    whole item that is shorter. Returns the id, ``n_words``, ``matches`` (item
    and half-open range of words, the longest runs), ``n_hit`` (words in any
    match) and ``contaminated`` (at least a twentieth of the words).

    The benchmark is sent to the tasks in passes of at most ``words_per_pass``
    words (a single longer item is a pass of its own). Null and empty texts or
    items match nothing, items without an id are left out, and repeated items
    are reported once each. Ids must be unique if there is more than one pass.
    """
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
    texts = docs.select(id_col, F.col(text_col).cast("string"))
    passes, names, bodies, size = [], [], [], 0
    for row in items.toLocalIterator():
        n = len(row["text"]) // 2 + 1  # no text has more words
        if names and size + n > words_per_pass:
            passes.append(_one_pass(texts, id_col, item_suffixes(names, bodies)))
            names, bodies, size = [], [], 0
        names.append(row["item"])
        bodies.append(row["text"])
        size += n
    found = _one_pass(texts, id_col, item_suffixes(names, bodies))
    if passes:
        for other in passes:
            found = found.union(other)
        found = found.groupBy(id_col).agg(F.max("n_words").alias("n_words"),
                                          F.flatten(F.collect_list("matches")).alias("matches"))
    hit = F.col("n_hit")
    return found.withColumn("n_hit", covered_words(F.col("matches"))) \
        .withColumn("contaminated", (hit > 0) & (20 * hit >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, which items it holds, and whether it should go."""
    ensure_checkpoint_dir(spark)
    found = benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contaminated", "matches")
