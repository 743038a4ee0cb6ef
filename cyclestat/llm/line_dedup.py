"""Removal of lines that repeat earlier ones, up to a few edits.

The longer a line, the more edits it may differ by. A line of k permitted edits
is cut into k + 1 cells, counted from either end. Among the cells of one end,
one is free of edits and moved by no more places than there are cells before
it; windows at a few places of each cell therefore meet whatever the move. Lines
that share a window are compared: letter counts rule out most pairs, and an edit
distance decides the others. Lines too short for edits are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclestat.llm.components import connected_components
from cyclestat.llm.words import SpanHash, chunks, mix, words
from cyclestat.session import ensure_checkpoint_dir, scratch_path

#: Shorter lines repeat only as a whole, and only from a few words on: the shortest are ordinary phrases.
MIN_CHARS = 50
MIN_WORDS = 5
#: Lines may differ by one edit for so many characters, up to ``MAX_EDITS``.
CHARS_PER_EDIT = 30
MAX_EDITS = 4
#: More lines that share a window are divided by length and letters before they are compared.
MAX_COMPARED = 1024

#: Places of the windows in a cell with so many cells before it; their differences cover every move by that many places.
_PLACES = ((0,), (0, 1), (0, 1, 2))
#: Letters whose number divides crowded lines, and the width of a division.
_DIVIDING = ("", "eaéà", "tnrs", "oiu0123456789")
_DIVISION = 12


def permitted_edits(size: int) -> int:
    """How many edits a line of ``size`` characters may be away from a longer one."""
    return min(max(size // CHARS_PER_EDIT, 1), MAX_EDITS)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions or substitutions apart.

    For each number of edits, keeps how far into ``a`` every diagonal gets.
    """
    goal = len(b) - len(a)
    if abs(goal) > edits:
        return False

    def slide(i: int, d: int) -> int:
        """Follow equal letters in steps that double while they match and halve where they do not."""
        last, step = min(len(a), len(b) - d), 16
        while i < last:
            end = min(i + step, last)
            if a[i:end] == b[i + d:end + d]:
                i, step = end, 2 * step
            elif end - i == 1:
                break
            else:
                step = (end - i) // 2
        return i

    reach = {0: slide(0, 0)}
    for e in range(1, edits + 1):
        if reach.get(goal) == len(a):
            return True
        following = {}
        for d in range(-e, e + 1):
            # Substitute, skip a letter of b, or skip a letter of a.
            i = max(reach.get(d, -2) + 1, reach.get(d - 1, -1), reach.get(d + 1, -2) + 1)
            if i >= max(0, -d) and d <= len(b):
                following[d] = slide(min(i, len(a), len(b) - d), d)
        reach = following
    return reach.get(goal) == len(a)


def _window_keys(hashed: SpanHash, at: np.ndarray, first: np.ndarray, size: np.ndarray, min_chars: int) -> pa.ListArray:
    """Keys of the windows of every line, given its first character and its size; shorter lines have none.

    Cells are as wide as the shortest line of a band of sizes needs. A line that
    a shorter band can reach by edits is filed there too.
    """
    bounds = [max(min_chars, 2)]
    while bounds[-1] <= size.max(initial=0):
        low = bounds[-1]
        bounds.append((low // CHARS_PER_EDIT + 1) * CHARS_PER_EDIT if low < MAX_EDITS * CHARS_PER_EDIT else low * 5 // 4)
    edits, bounds = np.array([permitted_edits(low) for low in bounds]), np.array(bounds)
    own = np.searchsorted(bounds, size, "right") - 1
    below = np.flatnonzero(own > 0)
    below = below[size[below] < bounds[own[below]] + edits[own[below] - 1]]
    line = np.concatenate([np.flatnonzero(own >= 0), below])
    band = np.concatenate([own[own >= 0], own[below] - 1])
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for k in range(1, MAX_EDITS + 1):
        mine = edits[band] == k
        lines, bands = line[mine], band[mine]
        cell = bounds[bands] // (k + 1)
        for side, cells in enumerate(((k + 2) // 2, (k + 1) // 2)):
            for i in range(cells):
                width = cell - _PLACES[i][-1]
                for place in _PLACES[i]:
                    begin = first[lines] + (size[lines] - i * cell - place - width if side else i * cell + place)
                    keys.append(mix(hashed(at[begin], at[begin + width]) + mix((bands * 16 + side * 8 + i).astype(np.uint64))))
                    owners.append(lines)
    owner = np.concatenate(owners)
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(size)))])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                    pa.array(np.concatenate(keys)[np.argsort(owner, kind="stable")].view(np.int64)))


def _lines_of(chunk, min_chars: int, min_words: int) -> dict:
    """Lines of every row that may repeat: number in the text, bytes, hash, and a function for the keys of their windows."""
    breaks = np.flatnonzero(chunk.data == 0x0A)
    starts = np.union1d(breaks + 1, chunk.offsets[:-1])
    row = np.searchsorted(chunk.offsets, starts, "right") - 1
    inside = row < chunk.rows
    starts, row = starts[inside], row[inside]
    ends = np.minimum(np.append(breaks, len(chunk.data))[np.searchsorted(breaks, starts)], chunk.offsets[row + 1])
    number = np.arange(len(starts)) - np.searchsorted(starts, chunk.offsets[row])
    letters = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    first = np.searchsorted(letters, starts)
    size = np.searchsorted(letters, ends) - first
    begun = words(chunk).starts
    keep = (size >= min_chars) | (np.searchsorted(begun, ends) - np.searchsorted(begun, starts) >= min_words)
    starts, ends, row, number, first, size = (x[keep] for x in (starts, ends, row, number, first, size))
    hashed, at = SpanHash(chunk.data), np.append(letters, len(chunk.data))
    return {"row": row, "number": number, "start": starts - chunk.offsets[row], "size": ends - starts,
            "line": hashed(starts, ends).view(np.int64), "windows": lambda: _window_keys(hashed, at, first, size, min_chars)}


def _compare(table: pa.Table) -> pa.Table:
    """Links that join all lines of a group which are near each other, directly or through others.

    Every line is compared with those that no earlier one has reached.
    """
    ids, bodies = table["line"].to_pylist(), table["body"].to_pylist()
    sizes = np.array([len(body) for body in bodies])
    counts = np.stack([np.bincount(np.frombuffer(body.encode("utf-32-le", "surrogatepass"), np.uint32) % 32, minlength=32)
                       for body in bodies]).astype(np.int32)
    edits = np.clip(sizes // CHARS_PER_EDIT, 1, MAX_EDITS)
    left, links = np.arange(len(ids)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            # An edit changes the size by one at most, and the letter counts by two in all.
            most = np.minimum(edits[left], edits[i])
            near = np.abs(sizes[left] - sizes[i]) <= most
            near[near] = np.abs(counts[left[near]] - counts[i]).sum(axis=1) <= 2 * most[near]
            for place in np.flatnonzero(near).tolist():
                j = int(left[place])
                near[place] = within_edits(bodies[i], bodies[j], int(most[place]))
                if near[place]:
                    links.append((ids[i], ids[j]))
                    reached.append(j)
            left = left[~near]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _divided(lines: DataFrame) -> DataFrame:
    """Lines with a ``part``, such that two lines within the permitted edits share one: an edit changes no count by more than one."""
    parts = []
    for i, letters in enumerate(_DIVIDING):
        count = F.length("body") - (F.length(F.translate("body", letters, "")) if letters else F.lit(0))
        near = F.array_distinct(F.array(*(F.floor((count + moved) / _DIVISION) for moved in (0, MAX_EDITS))))
        lines = lines.withColumn(f"part{i}", F.explode(near))
        parts.append(f"part{i}")
    return lines.withColumn("part", F.xxhash64(*parts)).drop(*parts)


def line_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                 max_compared: int = MAX_COMPARED, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines of all texts with their class: equal, or a few edits apart directly or through others.

    One row per line: id, ``number`` in its text from 0, ``start`` and ``size``
    in bytes, ``line_class``, and ``first``, true for the line of the class
    with the smallest id and number. Lines end at line feeds. Lines shorter than
    ``min_chars`` share a class only if they are equal, and have no row with
    fewer than ``min_words`` words. Null texts have no lines, rows without an
    id are left out, and ids must be unique.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = _lines_of(chunk, min_chars, min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found["row"] + chunk.first)), *(
                        pa.array(found[n].astype(np.int32)) for n in ("number", "start", "size")),
                     pa.array(found["line"])], names=["id", "number", "start", "size", "line"])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = _lines_of(chunk, min_chars, min_words)
                if not len(found["line"]):
                    continue
                keys = found["windows"]()
                lines = np.repeat(found["line"], np.diff(keys.offsets.to_numpy()))
                keys = keys.flatten().to_numpy()
                once = np.unique(mix(lines.view(np.uint64) ^ mix(keys.view(np.uint64))), return_index=True)[1]  # copies in a chunk are filed once
                yield pa.RecordBatch.from_arrays([pa.array(lines[once]), pa.array(keys[once])], names=["line", "key"])

    path = scratch_path(spark, "lines")
    texts.mapInArrow(scan, f"id {kind}, number int, start int, size int, line bigint").write.parquet(path)
    lines = spark.read.parquet(path)
    # One shuffle by window: each finds its first and last line there, and lines that have a window to themselves go.
    window = Window.partitionBy("key")
    filed = texts.select("text").mapInArrow(file, "line bigint, key bigint").select(
        "line", "key", F.min("line").over(window).alias("low"), F.max("line").over(window).alias("high"))
    met = filed.where("low != high").select("key", "line").distinct().checkpoint()
    # Near lines share most of their windows; windows of the same lines are looked at once.
    groups = met.groupBy("key").agg(F.count("*").alias("held"), F.bit_xor("line").alias("mark")) \
        .groupBy("held", "mark").agg(F.min("key").alias("key"))
    cuts = lines.join(met.select("line").distinct(), "line").groupBy("line").agg(F.min(F.struct("id", "start", "size")).alias("at")) \
        .select("line", "at.*").groupBy("id").agg(F.collect_list(F.struct("line", "start", "size")).alias("cuts"))  # bounded by the text
    bodies = texts.join(cuts, "id").select(F.encode("text", "UTF-8").alias("body"), F.explode("cuts").alias("cut")).select(
        "cut.line", F.decode(F.expr("substring(body, cut.start + 1, cut.size)"), "UTF-8").alias("body"))
    compared = met.join(groups, "key").join(bodies, "line").select("key", "held", "line", "body").checkpoint()
    few = compared.where(F.col("held") <= max_compared).withColumn("part", F.lit(0).cast("long"))
    many = _divided(compared.where(F.col("held") > max_compared))
    links = few.unionByName(many).drop("held").groupBy("key", "part").applyInArrow(_compare, "a bigint, b bigint")
    classes = connected_components(links).select(F.col("id").alias("line"), "component")
    classed = lines.join(classes, "line", "left").withColumn("line_class", F.coalesce("component", "line"))
    heads = classed.groupBy("line_class").agg(F.min(F.struct("id", "number")).alias("head"))
    return classed.join(heads, "line_class").select(
        F.col("id").alias(id_col), "number", "start", "size", "line_class",
        (F.struct("id", "number") == F.col("head")).alias("first"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that stand earlier, in the same text or in one with a smaller id.

    Adds ``n_removed`` (lines) and ``emptied``: true if lines were removed and
    no word is left. All other columns stay; texts without such lines stay as
    they are, null ones too.
    """
    repeated = line_classes(docs, id_col, text_col, min_chars).where(~F.col("first")).groupBy(
        F.col(id_col).alias("_id")).agg(F.collect_set("number").alias("_lines"))  # bounded by the text
    numbers = F.coalesce("_lines", F.array().cast("array<int>"))
    left = F.array_join(F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains(numbers, i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(left)
    return docs.join(repeated, F.col(id_col) == F.col("_id"), "left").withColumns({
        text_col: text, "n_removed": F.size(numbers).cast("long")}).withColumn(
            "emptied", (F.col("n_removed") > 0) & ~F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).drop("_id", "_lines")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines of some length, how many repeat earlier ones, and the classes of its lines."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = line_classes(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("first")).alias("n_repeated"),
        F.array_sort(F.collect_set("line_class")).alias("line_classes"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"),
        F.coalesce("line_classes", F.array().cast("array<bigint>")).alias("line_classes"))
