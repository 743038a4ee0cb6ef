"""Near-duplicate documents by fast similarity sketches and exact verification.

A text is the set of its word shingles. A sketch holds one small hash per
coordinate: in every round each shingle falls into a hashed bin, bins keep
their smallest value of the first round that reached them, and late rounds
serve one bin each, so every coordinate fills even for a single shingle. Texts
that share a band of coordinates are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.components import connected_components
from cyclestat.llm.words import SpanHash, chunks, combine, mix, windows, words
from cyclestat.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
#: With 32 bands of 4 coordinates, one pair in 200,000 at a similarity of 0.75 shares no band.
BANDS = 32
BAND_SIZE = 4
#: Length of a parity string, in words of 64 bits.
PARITY_WORDS = 16

_ROUND_SEED = np.uint64(0xA0761D6478BD642F)


def _shingles(chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row, ordered by row: their rows and hashes."""
    chunk = chunk.lower()
    found = words(chunk)
    hashes = SpanHash(chunk.data)(found.starts, found.ends)
    row = found.row_of()
    at = windows(found, n)
    values, rows = [combine(hashes, n)[at]], [row[at]]
    sizes = np.diff(found.rows)
    for size in range(1, n):  # a shorter text is one shingle
        short = np.flatnonzero(sizes == size)
        values.append(combine(hashes, size)[found.rows[short]])
        rows.append(short)
    value, row = np.concatenate(values), np.concatenate(rows)
    first = np.unique(mix(value ^ mix(row.astype(np.uint64))), return_index=True)[1]
    value, row = value[first], row[first]
    order = np.argsort(row, kind="stable")
    return row[order], value[order]


def sketch(row: np.ndarray, value: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Sketches of all rows with a shingle: ``size`` values each. ``row`` must be sorted."""
    result = np.zeros(n_rows * size, np.uint64)
    filled = np.zeros(n_rows * size, bool)
    for turn in range(2 * size):
        if not len(row):
            break
        drawn = mix(value ^ mix(np.full(1, turn + 1, np.uint64) * _ROUND_SEED))
        place = drawn % np.uint64(size) if turn < size else np.full(len(row), turn - size, np.uint64)
        slot = row.astype(np.uint64) * np.uint64(size) + place
        packed = np.sort(slot << np.uint64(32) | drawn >> np.uint64(32))
        slot = (packed >> np.uint64(32)).astype(np.int64)
        first = np.ones(len(slot), bool)
        first[1:] = slot[1:] != slot[:-1]
        first &= ~filled[slot]
        result[slot[first]] = mix((packed[first] & np.uint64(0xFFFFFFFF)) + (np.uint64(turn + 1) << np.uint64(32)))
        filled[slot[first]] = True
        open_ = ~filled.reshape(n_rows, size).all(axis=1)
        row, value = row[open_[row]], value[open_[row]]
    return result.reshape(n_rows, size)


def _signatures(docs: DataFrame, n: int, bands: int, band_size: int) -> DataFrame:
    """Per document: size and hash of its shingle set, and a key for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                row, value = _shingles(chunk, n)
                bounds = np.searchsorted(row, np.arange(chunk.rows + 1))
                sums = []
                for salt in (1, 2):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value + np.uint64(salt)), dtype=np.uint64)])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                coordinates = sketch(row, value, chunk.rows, bands * band_size)
                keys = np.zeros((chunk.rows, bands), np.uint64)
                for place in range(band_size):
                    keys = mix(keys + coordinates[:, place::band_size] + np.uint64(place))
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                sizes = np.diff(bounds)
                keys = keys[sizes > 0].view(np.int64)
                lengths = np.where(sizes > 0, bands, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows), pa.array(sizes), pa.array(sums[0]),
                     pa.array(sums[1]), pa.ListArray.from_arrays(
                         pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(keys.ravel()))],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def parity(row: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
    """A bit string per row, as ``PARITY_WORDS`` integers: which bits an odd number of its shingles fall on.

    Shingles that two sets share cancel out, so two sets differ in at least as many shingles as their strings in bits.
    """
    size = 64 * PARITY_WORDS
    bit = (mix(value + np.uint64(3)) % np.uint64(size)).astype(np.int64)
    place, times = np.unique(row.astype(np.int64) * size + bit, return_counts=True)
    bits = np.zeros(n_rows * size, np.uint8)
    bits[place[times % 2 == 1]] = 1
    return np.packbits(bits).view(np.int64)


def _shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                row, value = _shingles(chunk, n)
                bounds = np.searchsorted(row, np.arange(chunk.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.rows),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(value.view(np.int64))),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(chunk.rows + 1, dtype=np.int32) * np.int32(PARITY_WORDS)),
                         pa.array(parity(row, value, chunk.rows)))],
                    names=["id", "shingles", "parity"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, shingles array<bigint>, parity array<bigint>")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(right, "b").join(left, "a") \
        .where(100 * common >= round(100 * similarity) * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _plausible(held: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """Adds ``common``, the most shingles a class can share, and ``parity``; drops members that cannot be similar to any.

    A shingle that only one of the classes has is never shared. In a crowd of
    copies that went too far apart, those shingles alone rule out nearly all
    pairs. The best partner of a class has as many shingles as it can share,
    or the nearest number that the band offers. No similar pair is lost.
    """
    crowd = held.select(F.col("class").alias("id")).distinct()
    alone = full.join(crowd, "id", "left_semi").select("id", F.explode("shingles").alias("shingle")) \
        .groupBy("shingle").agg(F.count("*").alias("held"), F.min("id").alias("class")).where("held = 1") \
        .groupBy("class").agg(F.count("*").alias("alone"))
    sizes = held.groupBy("band").agg(F.min("n").alias("low_n"), F.max("n").alias("high_n"))
    held = held.join(alone, "class", "left").join(sizes, "band").withColumn(
        "common", F.col("n") - F.coalesce("alone", F.lit(0)))
    partner = F.greatest("low_n", F.least("high_n", "common"))
    return held.where(F.col("common") >= similarity * (F.col("n") + partner - F.col("common")) - 1e-9) \
        .drop("alone", "low_n", "high_n").join(full.select(F.col("id").alias("class"), "parity"), "class").checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    similarity: float = MIN_SIMILARITY, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id of the
    group. A text with fewer words than a shingle is one shingle; a text
    without words has none and stands alone. Documents with equal sets are
    compared once. Where documents share a band, all are compared with the best
    connected one, then with the best one not joined to it, and at last each
    with every one in another group that it can be similar to, as far as their
    counts and parity strings tell.
    Rows without an id are left out, and repeated ids count once per row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    signed = _signatures(texts, shingle_words, bands, band_size).checkpoint()
    sets = ["set_a", "set_b"]
    # Equal sets are one class, named by its smallest id.
    classes = signed.where("n_shingles > 0").groupBy(*sets).agg(
        F.min("id").alias("class"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")).checkpoint()
    placed = classes.select("class", "n", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
    members = placed.join(shared, "band").checkpoint()
    degree = members.groupBy("class").agg(F.sum("held").alias("degree")).checkpoint()
    members = members.drop("held").join(degree, "class").checkpoint()
    wanted = degree.select(F.col("class").alias("id"))
    full = _shingle_sets(texts.join(wanted, "id", "left_semi"), shingle_words).dropDuplicates(["id"]).checkpoint()

    near_size = F.least("n", "n_b") >= similarity * F.greatest("n", "n_b") - 1e-9
    links = tested = grouped = None
    for turn in ("centre", "second", "rest"):
        held = members if grouped is None else members.join(
            grouped.select(F.col("id").alias("class"), "component"), "class", "left")
        held = held.withColumn("component", F.coalesce("component", "class") if grouped is not None else F.col("class"))
        if grouped is not None:
            split = held.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            held = held.join(split.where("low != high").select("band"), "band")
        if turn == "rest":
            held = _plausible(held, full, similarity)
            other = held.select("band", F.col("class").alias("b"), F.col("n").alias("n_b"),
                                F.col("common").alias("common_b"), F.col("component").alias("component_b"),
                                F.col("parity").alias("parity_b"))
            most = F.least("common", "common_b")
            apart = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i))))
                        for i in range(PARITY_WORDS))
            met = held.withColumnRenamed("class", "a").join(other, "band").where("component < component_b").where(
                most >= similarity * (F.col("n") + F.col("n_b") - most) - 1e-9).where(
                (1 + similarity) * apart <= (1 - similarity) * (F.col("n") + F.col("n_b")) + 1e-6)
        else:
            centres = held.groupBy("band").agg(F.max(F.struct("degree", "class", "n", "component")).alias("c"))
            if turn == "second":
                centres = held.join(centres, "band").where(F.col("component") != F.col("c.component")) \
                    .groupBy("band").agg(F.max(F.struct("degree", "class", "n", "component")).alias("c"))
            centres = centres.select("band", F.col("c.class").alias("b"), F.col("c.n").alias("n_b"),
                                     F.col("c.component").alias("component_b"))
            met = held.withColumnRenamed("class", "a").join(centres, "band").where("component != component_b")
        pairs = met.where(near_size).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        tested = pairs if tested is None else tested.union(pairs)
        if pairs.isEmpty():
            continue
        found = _verified(pairs, full, similarity).checkpoint()
        links = found if links is None else links.union(found)
        grouped = connected_components(links)
    named = classes.select(*sets, "class")
    if grouped is not None:
        named = named.join(grouped.withColumnRenamed("id", "class"), "class", "left")
    else:
        named = named.withColumn("component", F.col("class"))
    return signed.select("id", "n_shingles", *sets).join(named, sets, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")).otherwise(F.col("id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document; the document that names its group is kept."""
    ensure_checkpoint_dir(spark)
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
