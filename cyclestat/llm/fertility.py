"""Quality rules from how a public tokeniser copes with a text.

Ordinary prose packs several characters into a token. Symbol soup, shouted
text, tables of fragments and broken encodings fall apart into short tokens
and raw bytes, and endless repetition uses few different tokens. A text is
compared with the other texts of its language: it is rejected when a measure
lies outside that language's band.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestat.llm.words import SPACED_WORD, SpanHash, chunks, combine, mix, windows, words
from cyclestat.session import ensure_checkpoint_dir

SYMBOLS = b"#*$%&|<>"
VOCABULARY_FILE = "piece_bpe_32k.model"

#: Fewer words than this fail the base rules, as do texts with over half of their words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A band reaches this many interquartile ranges beyond the quartiles, and no less than the floor of its measure.
BAND_WIDTH = 3.0
BAND_FLOORS = {"chars_per_token": 0.1, "byte_share": 0.02, "token_entropy": 0.15}

_FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
           "n_repeat_words": pa.int64(), "n_tokens": pa.int64(), "chars_per_token": pa.float64(),
           "byte_share": pa.float64(), "token_entropy": pa.float64()}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(chunk, tokenizer, is_byte: np.ndarray) -> dict[str, np.ndarray]:
    found = words(chunk)
    n_rows, row_of = chunk.rows, found.row_of()
    hashed = SpanHash(chunk.data)
    word_ids = hashed(found.starts, found.ends)
    chars = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    word_chars = _sums(chars[found.ends] - chars[found.starts], found.rows)

    # Lines: between line feeds, and never across rows.
    breaks = np.flatnonzero(chunk.data == 0x0A)
    line_starts = np.union1d(breaks + 1, chunk.offsets[:-1])
    line_starts = line_starts[line_starts < len(chunk.data)]
    line_row = np.searchsorted(chunk.offsets, line_starts, "right") - 1
    following = np.searchsorted(breaks, line_starts)
    ends = np.append(breaks, len(chunk.data))[following]
    line_ends = np.minimum(ends, chunk.offsets[line_row + 1])
    worded = np.searchsorted(found.starts, line_ends) > np.searchsorted(found.starts, line_starts)
    line_row, keys = line_row[worded], hashed(line_starts[worded], line_ends[worded])
    distinct = np.unique(mix(keys ^ mix(line_row.astype(np.uint64))), return_index=True)[1]
    dup_lines = np.bincount(line_row, minlength=n_rows) - np.bincount(line_row[distinct], minlength=n_rows)

    # Words inside three-word windows that the same text has twice or more.
    at = windows(found, 3)
    inverse, times = np.unique(mix(combine(word_ids, 3)[at] ^ mix(row_of[at].astype(np.uint64))),
                               return_inverse=True, return_counts=True)[1:]
    repeated = at[times[inverse] > 1]
    covered = np.zeros(len(word_ids), bool)
    for place in range(3):
        covered[repeated + place] = True

    # White space parts the tokeniser's pieces, so each distinct word is encoded once.
    first, inverse = np.unique(word_ids, return_index=True, return_inverse=True)[1:]
    raw = chunk.data.tobytes()
    pieces = tokenizer.encode([raw[s:e].decode("utf-8", "replace")
                               for s, e in zip(found.starts[first].tolist(), found.ends[first].tolist())],
                              num_threads=1) if len(first) else []
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ids = np.fromiter((i for piece in pieces for i in piece), np.int64, int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    bytes_in = _sums(is_byte[ids], np.append(begins, len(ids)))
    per_word = sizes[inverse]
    n_tokens, n_bytes = _sums(per_word, found.rows), _sums(bytes_in[inverse], found.rows)
    within = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    token_of = ids[np.repeat(begins[inverse], per_word) + within]
    pairs, times = np.unique(np.repeat(row_of, per_word) * len(is_byte) + token_of, return_counts=True)
    spread = np.bincount(pairs // len(is_byte), times * np.log2(times), n_rows)
    tokens = np.maximum(n_tokens, 1)
    return {"n_words": np.diff(found.rows), "word_chars": word_chars,
            "n_symbols": _sums(np.isin(chunk.data, np.frombuffer(SYMBOLS, np.uint8)), chunk.offsets),
            "n_dup_lines": dup_lines, "n_repeat_words": _sums(covered, found.rows), "n_tokens": n_tokens,
            "chars_per_token": word_chars / tokens, "byte_share": n_bytes / tokens,
            "token_entropy": np.maximum(0.0, np.log2(tokens) - spread / tokens)}


def text_measures(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                  group_col: str | None = "lang") -> DataFrame:
    """Word, repetition and tokeniser measures of every text.

    Returns the id, ``band_group`` (the value of ``group_col``) and one column
    per measure: words are runs without ASCII white space; ``chars_per_token``,
    ``byte_share`` (tokens that are raw bytes) and ``token_entropy`` (bits)
    come from the vocabulary file. A null or empty text has zeros. Repeated
    rows are measured each, ids may be null, and other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([tokenizer.is_byte(i) for i in range(tokenizer.get_piece_size())])
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                measured = _measure(chunk, tokenizer, is_byte)
                kept = batch.slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [kept.column(0), kept.column(1), *(pa.array(measured[k], t) for k, t in _FIELDS.items())],
                    names=[id_col, "band_group", *_FIELDS])

    kinds = ", ".join(f"{k} {'bigint' if t == pa.int64() else 'double'}" for k, t in _FIELDS.items())
    group = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    picked = docs.select(id_col, group.alias("band_group"), F.col(text_col).cast("string"))
    return picked.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, band_group string, {kinds}")


def fertility_verdicts(measures: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Adds ``base_failed``, ``out_of_band`` and ``kept`` to text measures.

    Each group's band spans its quartiles widened by ``width`` interquartile
    ranges (at least the measure's floor). Quartiles come from the group's
    texts that pass the base rules. Long texts use more different tokens, so
    entropy is judged relative to the logarithm of the number of tokens. A
    group with no such text has no band and rejects nothing by it.
    """
    base = measures.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "_entropy": F.col("token_entropy") / F.log2(F.greatest(F.col("n_tokens"), F.lit(2)))})
    judged = {"chars_per_token": "chars_per_token", "byte_share": "byte_share", "token_entropy": "_entropy"}
    quartiles = base.where(~F.col("base_failed")).groupBy(F.col("band_group").alias("_group")).agg(
        *(F.percentile_approx(column, [0.25, 0.75], 1000).alias(f"_q_{name}") for name, column in judged.items()))
    outside = F.lit(False)
    for name, column in judged.items():
        low, high = F.col(f"_q_{name}")[0], F.col(f"_q_{name}")[1]
        margin = F.greatest(width * (high - low), F.lit(BAND_FLOORS[name]))
        worse = F.col(column) > high + margin if name == "byte_share" else F.col(column) < low - margin
        outside = outside | F.coalesce(worse, F.lit(False))
    return (base.join(quartiles, F.col("band_group").eqNullSafe(F.col("_group")), "left")
            .withColumn("out_of_band", outside)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("out_of_band"))
            .drop("_group", "_entropy", *(f"_q_{name}" for name in judged)))


def fertility_rules(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Keep or reject every document by repetition, length and tokeniser bands of its language.

    ``tokenizers`` is the folder of public vocabularies; by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    ensure_checkpoint_dir(spark)
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    measures = text_measures(spark.read.parquet(f"{root}/documents.parquet"), vocabulary).checkpoint()
    return fertility_verdicts(measures).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "byte_share", "token_entropy", "out_of_band")
