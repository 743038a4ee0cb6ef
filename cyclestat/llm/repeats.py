"""Removal of long strings that stand more than once in a corpus, byte for byte.

Every window of ``length`` bytes is filed under one of its substrings, the one
with the smallest hash, so equal windows meet wherever they stand. Around such
an anchor, intervals of equal contexts are expanded breadth first: backward
one byte at a time, splitting each interval by the byte that precedes it (the
character the Burrows-Wheeler transform holds there), and likewise forward.
Common prefixes are found by increasing length; contexts that occur once drop
out, and expansion stops at the wanted length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.words import SpanHash, chunks, mix
from cyclestat.session import ensure_checkpoint_dir, scratch_path

#: Strings of this many bytes that stand anywhere else are removed.
MIN_BYTES = 400
#: Bytes of an anchor.
ANCHOR_BYTES = 100
#: Different surroundings of anchors compared by one call; an anchor with more is compared by window hashes.
MAX_CONTEXTS = 20_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by running minima of blocks from either side."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1:width - 1 + size])


def _contexts(chunk, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: row, first window, windows in the run, repeats of the run, and hashes."""
    n, size = len(chunk.data), length - anchor + 1
    empty = {k: np.zeros(0, np.int64) for k in ("row", "first", "windows", "times", "anchor", "context", "offset")}
    starts = np.arange(max(0, n - length + 1))
    row = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))[:len(starts)]
    inside = starts + length <= chunk.offsets[row + 1] if len(starts) else np.zeros(0, bool)
    if not inside.any():
        return empty
    hashed = SpanHash(chunk.data)
    places = np.arange(n - anchor + 1)
    grams = hashed(places, places + anchor)
    # Equal hashes are told apart by place, so the leftmost wins wherever the window stands.
    best = _smallest(grams >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64), size)
    at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts, row, at = starts[inside], row[inside], at[:len(inside)][inside]
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    first, count = starts[heads], np.diff(np.append(heads, len(starts)))
    context = hashed(first, first + count - 1 + length)
    row, anchors, offset = row[heads], grams[at[heads]], at[heads] - first
    # Periodic text repeats one context over and over: keep one row for all of it.
    new = np.ones(len(first), bool)
    new[1:] = (context[1:] != context[:-1]) | (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    return {"row": row[heads], "first": first[heads] - chunk.offsets[row[heads]], "windows": count[heads],
            "times": np.diff(np.append(heads, len(first))), "anchor": anchors[heads].view(np.int64),
            "context": context[heads].view(np.int64), "offset": offset[heads]}


def _expand(text: np.ndarray, anchor_at: np.ndarray, ends: np.ndarray, groups: np.ndarray, step: int,
            depth: int) -> np.ndarray:
    """Classes of equal contexts for 0 to ``depth`` bytes before (``step`` -1) or from (+1) each anchor's start.

    Row d holds a class for every context, or -1 where nothing else in its
    group shares d bytes. ``ends`` are the places where the contexts end.
    """
    classes = np.full((depth + 1, len(groups)), -1, np.int32)
    alive, current = np.arange(len(groups)), groups
    for d in range(depth + 1):
        if d:
            place = anchor_at[alive] - d if step < 0 else anchor_at[alive] + d - 1
            inside = place >= ends[alive] if step < 0 else place < ends[alive]
            alive, place = alive[inside], place[inside]
            current = current[inside].astype(np.int64) * 256 + text[place]
        if not len(alive):
            break
        inverse, counts = np.unique(current, return_inverse=True, return_counts=True)[1:]
        shared = counts[inverse] > 1
        alive, current = alive[shared], inverse[shared]
        classes[d, alive] = current
    return classes


def repeated_windows(groups: np.ndarray, texts: list[bytes], offsets: np.ndarray, windows: np.ndarray,
                     length: int = MIN_BYTES) -> np.ndarray:
    """For contexts grouped by anchor, which windows another context has too: a row per context, True from left to right."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes) - sizes
    groups = np.unique(groups, return_inverse=True)[1]
    depth = int(offsets.max(initial=0))
    before = _expand(text, begins + offsets, begins, groups, -1, depth)
    after = _expand(text, begins + offsets, begins + sizes, groups, 1, length)
    found = np.zeros((len(texts), int(windows.max(initial=0))), bool)
    for d in range(depth + 1):
        place = offsets - d
        left, right = before[d], after[length - d]
        held = np.flatnonzero((place >= 0) & (place < windows) & (left >= 0) & (right >= 0))
        if len(held):
            inverse, counts = np.unique(left[held].astype(np.int64) << 32 | right[held], return_inverse=True,
                                        return_counts=True)[1:]
            held = held[counts[inverse] > 1]
            found[held, place[held]] = True
    return found


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every run of True."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    return row, start, np.nonzero(edges == -1)[1]


_RUN_FIELDS = "anchor bigint, context bigint, begin int, finish int"


def _run_table(anchor: np.ndarray, context: np.ndarray, found: np.ndarray) -> pa.Table:
    row, start, end = _runs(found)
    return pa.table({"anchor": pa.array(anchor[row], pa.int64()), "context": pa.array(context[row], pa.int64()),
                     "begin": pa.array(start, pa.int32()), "finish": pa.array(end, pa.int32())})


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_BYTES,
                   anchor: int = ANCHOR_BYTES, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Where strings of ``length`` bytes start that also start anywhere else: id, ``begin``, ``finish``.

    Ranges are byte offsets of such starts, the end exclusive; they may touch.
    Texts are UTF-8 bytes, and matches never cross documents. Null and short
    texts have none. Rows without an id are left out; ids must be unique, or
    the copies of a row count as one place of several texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    names = ["first", "windows", "times", "anchor", "context", "offset"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = _contexts(chunk, length, anchor)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found["row"] + chunk.first)),
                     *(pa.array(found[name], pa.int64() if name in ("anchor", "context") else pa.int32()) for name in names)],
                    names=["id", *names])

    spark = docs.sparkSession
    path = scratch_path(spark, "windows")
    texts.mapInArrow(scan, f"id {kind}, first int, windows int, times int, anchor bigint, context bigint, offset int") \
        .write.parquet(path)
    every = spark.read.parquet(path)
    met = every.groupBy("anchor").agg(F.sum("times").alias("held")).where("held > 1").select("anchor")
    places = every.join(met, "anchor")
    copied = places.groupBy("anchor", "context").agg(
        F.sum("times").alias("copies"), F.min(F.struct("id", "first", "windows", "offset")).alias("at")).checkpoint()
    # Where all surroundings of an anchor are equal there is nothing to compare: every window is repeated.
    varied = copied.groupBy("anchor").agg(F.count("*").alias("contexts")).where("contexts > 1")
    wanted = copied.join(varied, "anchor").select(
        "anchor", "context", "contexts", "at.*").withColumn("size", F.col("windows") - 1 + length)

    by_text = wanted.groupBy("id").agg(F.collect_list(F.struct(
        "anchor", "context", "contexts", "first", "windows", "offset", "size")).alias("cuts"))  # bounded by the text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(0)
            cuts = batch.column(1)
            owner = np.repeat(np.arange(len(cuts)), np.diff(cuts.offsets.to_numpy()))
            flat = cuts.flatten()
            first, size = flat.field("first").to_numpy(), flat.field("size").to_numpy()
            bodies = [t.as_buffer().to_pybytes() for t in text]
            yield pa.RecordBatch.from_arrays(
                [*(flat.field(name) for name in ("anchor", "context", "contexts", "windows", "offset")),
                 pa.array([bodies[o][f:f + s] for o, f, s in zip(owner.tolist(), first.tolist(), size.tolist())], pa.binary())],
                names=["anchor", "context", "contexts", "windows", "offset", "body"])

    cuts = texts.join(by_text, "id").select("text", "cuts").mapInArrow(
        cut, "anchor bigint, context bigint, contexts bigint, windows int, offset int, body binary").checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table[name].to_numpy()
        found = repeated_windows(column("anchor"), table["body"].to_pylist(), column("offset"), column("windows"), length)
        return _run_table(column("anchor"), column("context"), found)

    small = cuts.where(F.col("contexts") <= max_contexts)
    n_groups = max(1, small.count() * 2 // max_contexts)
    found = small.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(n_groups))).groupBy("group") \
        .applyInArrow(compare, _RUN_FIELDS)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint8)
                place = np.arange(len(data) - length + 1)
                hashed = SpanHash(data)
                halves = mix(hashed(place, place + length // 2)) + hashed(place + length // 2, place + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), batch.column(0)[i].as_py())), pa.array(np.full(len(place), batch.column(1)[i].as_py())),
                     pa.array(place.astype(np.int32)), pa.array(hashed(place, place + length).view(np.int64)),
                     pa.array(halves.view(np.int64))], names=["anchor", "context", "begin", "one", "two"])

    # Very common anchors: count the windows themselves, which Spark adds up before it shuffles them.
    common = cuts.where(F.col("contexts") > max_contexts).select("anchor", "context", "body") \
        .mapInArrow(fingerprints, "anchor bigint, context bigint, begin int, one bigint, two bigint")
    again = common.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = found.union(common.join(again, ["one", "two"]).select(
        "anchor", "context", "begin", (F.col("begin") + 1).alias("finish")))
    found = found.join(copied.where("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_anti")
    runs = found.groupBy("anchor", "context").agg(F.collect_list(F.struct("begin", "finish")).alias("runs"))
    whole = copied.where("copies > 1").select("anchor", "context", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    hits = places.join(runs.union(whole), ["anchor", "context"])
    # Contexts that follow one another in periodic text are repeated as a whole.
    all_of = F.array(F.struct(F.lit(0).alias("begin"), (F.col("windows") * F.col("times")).alias("finish")))
    return hits.select("id", "first", F.explode(F.coalesce("runs", all_of)).alias("run")).select(
        F.col("id").alias(id_col), (F.col("first") + F.col("run.begin")).alias("begin"),
        (F.col("first") + F.col("run.finish")).alias("finish"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_BYTES) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes that are left; they can break a character in two. Null
    texts are empty. See ``repeated_spans`` for ids.
    """
    spans = repeated_spans(docs, id_col, text_col, length).groupBy(F.col(id_col).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("begin", "finish"))).alias("runs"))  # bounded by the text
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                body, parts, done, n, out = text.as_buffer().to_pybytes(), [], 0, 0, 0
                if runs.is_valid:
                    begin, finish = runs.values.field("begin").to_numpy(), runs.values.field("finish").to_numpy() + length - 1
                    reach = np.maximum.accumulate(finish)
                    heads = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
                    for start, end in zip(begin[heads].tolist(), reach[np.append(heads[1:], len(begin)) - 1].tolist()):
                        parts.append(body[done:start])
                        done, n, out = end, n + 1, out + end - start
                parts.append(body[done:])
                sizes.append(len(body))
                removed.append(out)
                counts.append(n)
                kept.append(b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(spans, "id", "left").mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text that also stands elsewhere, and a digest of the rest."""
    ensure_checkpoint_dir(spark)
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_bytes") - F.col("n_removed")).alias("n_kept"))
