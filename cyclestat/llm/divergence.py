"""How far the sources of a language differ in their words, from in-mapper stripes.

Every partition folds whole documents into stripes: for each term of a
language, the number of documents that have it and its count in every source.
A partition that holds many stripes hands them on and starts anew. Stripes of
one term are merged after a shuffle, and merged stripes give the divergence of
every pair of sources and the terms that set a source apart.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.session import ensure_checkpoint_dir, scratch_path

#: A term counts if this many documents of its language have it.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Counts that a partition holds before it hands its stripes on.
MAX_HELD = 400_000
#: Cells of a matrix of terms and sources compared at once.
CELLS = 2_000_000

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_STRIPE = "lang string, term string, documents bigint, sources array<int>, counts array<bigint>"


_NAMES = ["lang", "term", "documents", "sources", "counts"]


def _stripe_batch(lang: pa.Array, term: pa.Array, documents: np.ndarray, row: np.ndarray, source: np.ndarray,
                  count: np.ndarray) -> pa.RecordBatch:
    """Stripes from a table of single counts, which ``row`` assigns to the terms in order."""
    offsets = pa.array(np.searchsorted(row, np.arange(len(term) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [lang, term, pa.array(documents, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(source, pa.int32())),
         pa.ListArray.from_arrays(offsets, pa.array(count, pa.int64()))], names=_NAMES)


def _stripes_of(lang: str, documents: Counter, counts: dict[int, Counter]) -> pa.RecordBatch:
    place = {term: i for i, term in enumerate(documents)}
    row = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in counts.values()])
    source = np.repeat(np.fromiter(counts, np.int64), [len(c) for c in counts.values()])
    count = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in counts.values()])
    order = np.argsort(row, kind="stable")
    return _stripe_batch(pa.repeat(lang, len(place)), pa.array(list(place), pa.binary()).cast(pa.string()),
                         np.fromiter(documents.values(), np.int64, len(place)), row[order], source[order], count[order])


def fold_stripes(texts: DataFrame, places: dict[str, dict[str, int]], max_held: int = MAX_HELD) -> DataFrame:
    """Stripes of every partition of ``text``, ``lang`` and ``source``; ``places`` numbers the sources of a language."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, counts, held = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), 0

        def spill() -> Iterator[pa.RecordBatch]:
            for lang in documents:
                if documents[lang]:
                    yield _stripes_of(lang, documents[lang], counts[lang])
            documents.clear()
            counts.clear()

        for batch in batches:
            for text, lang, source in zip(*batch.columns):
                lang = lang.as_py()
                mine = counts[lang][places[lang][source.as_py()]]
                before = len(mine)
                # Bytes are lower-cased as ASCII only, and no byte of a longer character is an ASCII one.
                terms = _TERM.findall(text.as_buffer().to_pybytes().lower())
                mine.update(terms)
                documents[lang].update(set(terms))
                held += len(mine) - before
                if held > max_held:
                    yield from spill()
                    held = 0
        yield from spill()

    return texts.select("text", "lang", "source").mapInArrow(fold, _STRIPE)


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add up neighbouring stripes of the same term."""
    lang, term = batch.column(0), batch.column(1)
    new = np.ones(batch.num_rows, bool)
    differs = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1]))
    new[1:] = differs.to_numpy(zero_copy_only=False)
    heads, key = np.flatnonzero(new), np.cumsum(new) - 1
    source = batch.column(3).flatten().to_numpy().astype(np.int64)
    row = np.repeat(key, np.diff(batch.column(3).offsets.to_numpy()))
    order = np.lexsort((source, row))
    row, source, count = row[order], source[order], batch.column(4).flatten().to_numpy()[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (source[1:] != source[:-1])))
    at = pa.array(heads)
    return _stripe_batch(lang.take(at), term.take(at), np.add.reduceat(batch.column(2).to_numpy(), heads),
                         row[first], source[first], np.add.reduceat(count, first))


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """One stripe for each term of a language. Equal terms arrive next to each other, so one is held back at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([open_, batch] if open_ else [batch]).combine_chunks()
                done = _merged(table.to_batches()[0])
                yield done.slice(0, done.num_rows - 1)
                open_ = done.slice(done.num_rows - 1)
        if open_:
            yield open_

    return stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, _STRIPE)


def share(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division so that no product leaves 64 bits."""
    rest, whole = count + 2, total + 2 * terms
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // whole
        rest = rest % whole
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Triangular discrimination of two shares, rounded down."""
    return (p - q) * (p - q) // (p + q)


def _divergences(stripes: DataFrame, totals: dict[str, np.ndarray], sizes: dict[str, int], top: int) -> DataFrame:
    """Partial results of every partition: sums over its terms for pairs of sources, and its leading terms of each."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(total), len(total)), np.int64) for lang, total in totals.items()}
        leading = defaultdict(list)
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                total, terms = totals[lang], sizes[lang]
                mine = np.flatnonzero(langs == lang)
                for part in np.array_split(mine, len(mine) * len(total) // CELLS + 1):
                    rows = batch.take(pa.array(part))
                    counts = np.zeros((len(part), len(total)), np.int64)
                    lengths = np.diff(rows.column(3).offsets.to_numpy())
                    counts[np.repeat(np.arange(len(part)), lengths), rows.column(3).flatten().to_numpy()] = \
                        rows.column(4).flatten().to_numpy()
                    p = share(counts, total, terms)
                    q = share(counts.sum(axis=1), total.sum(), terms)
                    names = rows.column(1)
                    for source in range(len(total)):
                        sums[lang][source, source + 1:] += gap(p[:, source, None], p[:, source + 1:]).sum(axis=0)
                        own = np.flatnonzero((counts[:, source] > 0) & (p[:, source] > q))
                        value = gap(p[own, source], q[own])
                        if len(own) > top:  # ties with the last place are settled by name below
                            best = value >= np.partition(value, -top)[-top]
                            own, value = own[best], value[best]
                        found = [(-v, names[i].as_py()) for v, i in zip(value.tolist(), own.tolist())]
                        leading[lang, source] = sorted(leading[lang, source] + found)[:top]
        out = [(lang, int(a), "pair", int(b), None, int(sums[lang][a, b]))
               for lang in sums for a, b in zip(*np.nonzero(sums[lang]))]
        out += [(lang, source, "term", None, term, -value) for (lang, source), found in leading.items() for value, term in found]
        columns = list(zip(*out)) if out else [()] * 6
        kinds = [pa.string(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["lang", "place", "part", "other", "term", "value"])

    return stripes.mapInArrow(emit, "lang string, place int, part string, other int, term string, value bigint")


def source_divergences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                       min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, max_held: int = MAX_HELD) -> DataFrame:
    """Compare the sources of each language by the shares of their terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case, in
    at least ``min_documents`` documents of their language. Shares are whole
    numbers of a billion, smoothed by two. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has every other
    source with the summed gap of all terms; part ``term`` the ``top`` terms
    that stand out from the language. Ties go by item. Null texts, languages
    and sources count as empty strings, a source without terms takes part, and
    an empty table gives an empty result. Repeated rows count each time.

    The list of sources and their totals go to the tasks: the result has a row
    for every pair of them, so the list is small wherever the result is.
    """
    spark = docs.sparkSession
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    groups = texts.select("lang", "source").distinct().checkpoint()
    places = defaultdict(dict)
    for lang, source in sorted(map(tuple, groups.collect())):
        places[lang][source] = len(places[lang])
    path = scratch_path(spark, "stripes")
    merge_stripes(fold_stripes(texts, dict(places), max_held)).where(F.col("documents") >= min_documents).write.parquet(path)
    stripes = spark.read.schema(_STRIPE).parquet(path)

    sizes = dict.fromkeys(places, 0) | {r[0]: r[1] for r in stripes.groupBy("lang").agg(F.count("*")).collect()}
    totals = {lang: np.zeros(len(names), np.int64) for lang, names in places.items()}
    counted = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c"))
    for lang, place, total in counted.groupBy("lang", "c.sources").agg(F.sum("c.counts")).collect():
        totals[lang][place] = total

    numbered = spark.createDataFrame([(lang, source, place) for lang, names in places.items() for source, place in names.items()],
                                     "lang string, source string, place int")
    partial = _divergences(stripes, totals, sizes, top).groupBy("lang", "place", "part", "other", "term").agg(
        F.sum("value").alias("value")).checkpoint()
    other = numbered.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    low, high = F.least("place", "other"), F.greatest("place", "other")
    sums = partial.where("part = 'pair'").select("lang", F.col("place").alias("low"), F.col("other").alias("high"), "value")
    pairs = numbered.join(other, "lang").where("place != other").withColumns({"low": low, "high": high}) \
        .join(sums, ["lang", "low", "high"], "left").select(
            "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    terms = partial.where("part = 'term'").join(numbered, ["lang", "place"]).select(
        "lang", "source", "part", F.col("term").alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.union(terms).withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far every source of the documents is from the others of its language, and its telling terms."""
    ensure_checkpoint_dir(spark)
    return source_divergences(spark.read.parquet(f"{root}/documents.parquet"))
